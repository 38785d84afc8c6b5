"""Data sources and sinks: source tables, stored tables, backups and bulk sinks."""
