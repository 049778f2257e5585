"""End-to-end workflows over a set of tables: search, plan, order, transfer and report."""
