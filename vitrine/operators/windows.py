"""Ordering operators: positions, lags, ranks, sorts and top-k.

Window operators take ``by``, a list of series keys: the window is
partitioned on them, so many series are processed in parallel, one task per
group of series. Without keys the window runs over one partition, which is
only meant for small, already aggregated tables (a monthly series).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by or [])


def _columns(order) -> list[Column]:
    items = order if isinstance(order, (list, tuple)) else [order]
    return [F.col(o) if isinstance(o, str) else o for o in items]


def series_window(order, by=()) -> Window:
    """``Window.partitionBy(*by).orderBy(*order)``."""
    keys = _keys(by)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*_columns(order))


def period_index(series: DataFrame, order=("year", "month"), by=(), name: str = "month_index") -> DataFrame:
    """Number the rows of each series 0, 1, 2, ... in ``order``."""
    return series.withColumn(name, (F.row_number().over(series_window(order, by)) - 1).cast("int"))


def add_lags(series: DataFrame, value: str, order: str = "month_index", lags=(1, 2, 3), by=(),
             prefix: str | None = None) -> DataFrame:
    """Add the value ``k`` rows earlier in its series, for each ``k`` in ``lags``.

    Lags count rows, not calendar periods: a month without sales is skipped.
    """
    w = series_window(order, by)
    prefix = prefix or f"{value}_lag_"
    return series.withColumns({f"{prefix}{k}": F.lag(value, k).over(w) for k in lags})


def rank_by(df: DataFrame, value: str, by=(), name: str = "rank") -> DataFrame:
    """Rank descending (nulls first); ties share a rank and leave a gap."""
    w = series_window([F.col(value).desc_nulls_first()], by)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def sort_rows(df: DataFrame, keys, descending=(), case_insensitive=()) -> DataFrame:
    """Sort on several keys: ascending keys put nulls last, descending keys first.

    Keys named in ``case_insensitive`` compare lower-cased.
    """
    cols = []
    for k in _keys(keys):
        c = F.lower(F.col(k)) if k in case_insensitive else F.col(k)
        cols.append(c.desc_nulls_first() if k in descending else c.asc_nulls_last())
    return df.orderBy(*cols)


def top_k(df: DataFrame, value: str, k: int, tiebreak=()) -> DataFrame:
    """At most ``k`` rows with the largest ``value`` (ties cut by ``tiebreak`` ascending).

    Spark plans ``orderBy(...).limit(k)`` as a take-ordered: each task keeps
    its own ``k`` best rows and only those reach the final merge.
    """
    return df.orderBy(F.col(value).desc_nulls_first(), *[F.col(t).asc() for t in _keys(tiebreak)]).limit(k)
