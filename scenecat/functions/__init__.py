"""Column expressions for names, dates, JSON, geometry and search predicates."""
