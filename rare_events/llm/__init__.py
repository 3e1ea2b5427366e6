"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Per-document operators are column expressions, so they need no shuffle and the caller aliases the
result. The others take and return DataFrames. `jobs` applies each operator to its input table.
"""
