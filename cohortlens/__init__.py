"""cohortlens: quality-gated new-user cohort studies on longitudinal registry extracts, as Spark jobs.

The library grades raw multi-site extracts with structural and clinical quality rules, standardises and
deduplicates them into a partitioned curated layer, builds a new-user cohort with washout and as-of joins,
and estimates treatment effects (logistic models, g-computation, inverse-probability weighting,
Kaplan-Meier curves and Cox models). Every step is a DataFrame job; model fits send only small
aggregates to the driver.
"""

from cohortlens.study import Study

__all__ = ["Study"]
