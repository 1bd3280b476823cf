"""Readers for the source tables, CSV export parsing and the versioned table store."""
