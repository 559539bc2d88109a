"""Preparing training data for language models: filtering, deduplication, packing, search.

Every operator takes and returns DataFrames.  ``queries`` applies each one to
whole tables; nothing outside this subpackage imports it.
"""
