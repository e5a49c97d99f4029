"""As-of joins between one anchor date per patient and that patient's dated events.

Each helper joins events to anchors on the patient key (skew-safe) with the date bounds as a
residual, then reduces per patient with an aggregate, so duplicates and hot patients collapse
map-side. There is one anchor per patient, so the join output never exceeds the event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import skew_safe_join


def events_in_window(events: DataFrame, anchors: DataFrame, key: str, event_date: str, anchor_date: str,
                     lo_days: int | None, hi_days: int | None, lo_open: bool = False, hi_open: bool = False,
                     heavy_rows: int | None = None) -> DataFrame:
    """Events dated within [anchor + lo_days, anchor + hi_days] (ends optionally open or unbounded).

    Adds ``day`` = days from the anchor to the event.
    """
    joined = skew_safe_join(events, anchors, key, "inner", heavy_rows)
    day = F.datediff(F.col(event_date), F.col(anchor_date))
    cond = F.lit(True)
    if lo_days is not None:
        cond = cond & ((day > lo_days) if lo_open else (day >= lo_days))
    if hi_days is not None:
        cond = cond & ((day < hi_days) if hi_open else (day <= hi_days))
    return joined.withColumn("day", day).where(cond)


def first_by(df: DataFrame, key: str, value: Column, order: Column, name: str) -> DataFrame:
    """Per key, ``value`` of the row with the smallest ``order`` (a struct orders field by field)."""
    return df.groupBy(key).agg(F.min_by(value, order).alias(name))


def eye_order(eye: str = "eye") -> list[Column]:
    """Tie-break on eye in ascending text order with a null eye last."""
    return [F.col(eye).isNull(), F.col(eye)]
