"""Writers for tables and archive files that can be safely interrupted and rerun."""
