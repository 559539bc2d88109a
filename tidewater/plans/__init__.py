"""Batch jobs over the named tables of a folder; each takes (spark, folder)."""
