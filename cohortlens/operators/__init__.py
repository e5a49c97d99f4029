"""DataFrame operators: quality rules, curation, temporal cohort logic and estimators."""
