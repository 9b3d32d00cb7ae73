"""Incremental refresh of stored history from landed files read as streams."""
