"""Schemas, typed loads and the table store."""
