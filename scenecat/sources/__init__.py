"""Readers for tables, stored responses, uploaded files, archives and live services."""
