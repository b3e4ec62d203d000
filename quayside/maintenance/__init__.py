"""Maintenance jobs that repair or restructure stored tables. Each is safe to rerun after a failure."""
