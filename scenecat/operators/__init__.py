"""Transformations that take DataFrames and return DataFrames."""
