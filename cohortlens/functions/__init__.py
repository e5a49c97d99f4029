"""Column expressions shared by quality rules and curation, so both parse values the same way."""
