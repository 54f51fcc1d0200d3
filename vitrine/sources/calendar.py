"""Generated sources: a run of consecutive days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_series(spark: SparkSession, start: str, end: str, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` (ISO dates), both ends included.

    Built on ``spark.range``, so the days are generated in parallel rather
    than as one array in one row.
    """
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if d1 < d0:
        raise ValueError(f"end {end} is before start {start}")
    return spark.range(0, (d1 - d0).days + 1).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias(name))
