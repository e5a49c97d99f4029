"""Readers and writers for the raw, curated, analytics, results and metadata layers."""
