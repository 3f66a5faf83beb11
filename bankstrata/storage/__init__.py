"""Parquet tables with atomic commits, and the control tables that record every load."""
