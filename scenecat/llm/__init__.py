"""Operators that turn a crawled text corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` contains the prebuilt jobs.
"""
