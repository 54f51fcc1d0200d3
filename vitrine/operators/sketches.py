"""Approximate aggregates for dashboards at large scale.

Distinct counts use mergeable HyperLogLog sketches (exact coupon lists while a group is small),
quantiles use Spark's Greenwald-Khanna summaries, and heavy hitters use frequent-items
sketches, so each task ships a bounded summary whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: about 0.8% relative standard error.
HLL_LOG_K = 14
# Rank error of percentile_approx is count / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LOG_K) -> Column:
    """Estimated distinct count of non-null values, from a mergeable HLL sketch."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(c: Column | str, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles; each is an actual value of the group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, quantiles, accuracy)


def heavy_hitters(df: DataFrame, item: str, top: int = 20, k: int = 10_000,
                  min_share: float = 0.0) -> DataFrame:
    """``item`` and ``n`` of the up to ``top`` most frequent non-null values, with estimated counts.

    One pass with a mergeable frequent-items sketch of at most ``k`` counters per task. Only
    values whose estimate reaches ``min_share`` of all counted rows are returned.
    """
    found = df.where(F.col(item).isNotNull()).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(`{item}`, {top}, {k})").alias("found"))
    return (found.select("total", F.explode("found").alias("f")).where(F.col("f.count") >= F.col("total") * min_share)
            .select(F.col("f.item").alias("item"), F.col("f.count").alias("n")))
