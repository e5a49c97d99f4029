"""Operators for preparing language-model training text: filtering, deduplication, decontamination,
sharding and packing. Every operator takes and returns DataFrames and covers all rows and whole texts."""
