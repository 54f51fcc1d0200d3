"""Enrichment joins that never change the row count of the enriched side.

A lookup side is first reduced to one row per key with an aggregate (which
Spark pre-aggregates before the shuffle, so a hot key cannot overload one
task); only then is it left-joined. Join strategy is left to adaptive
execution, which broadcasts a side whose measured size is small and splits
skewed partitions otherwise. Only sides with a proven row bound are
broadcast explicitly (:func:`broadcast_if_bounded`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast on the strength of an exact count.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its exact row count is known and under ``limit``."""
    return F.broadcast(df) if rows is not None and rows <= limit else df


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def latest_by(df: DataFrame, keys, values, order: str, pick: str = "last") -> DataFrame:
    """One row per key: the ``values`` of the row with the greatest (or least) ``order``.

    The values travel as one struct, so fields never mix between rows.
    """
    keys, values = _as_list(keys), _as_list(values)
    chooser = F.max_by if pick == "last" else F.min_by
    packed = chooser(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_vt_pick")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_vt_pick.{v}").alias(v) for v in values])


def lookup_last(df: DataFrame, lookup: DataFrame, on: str, values, order: str,
                lookup_on: str | None = None) -> DataFrame:
    """Left-join the values of the last lookup row (greatest ``order``) per key."""
    lookup_on = lookup_on or on
    reduced = latest_by(lookup.filter(F.col(lookup_on).isNotNull()), lookup_on, values, order)
    if lookup_on != on:
        reduced = reduced.withColumnRenamed(lookup_on, on)
    return df.join(reduced, on, "left")


def lookup_dimension(df: DataFrame, dim: DataFrame, on: str, values, surrogate_key: str,
                     dim_on: str | None = None, pick: str = "lowest", dim_rows: int | None = None) -> DataFrame:
    """Left-join dimension attributes by natural key.

    Duplicated natural keys are tolerated: the lowest (or, with
    ``pick="highest"``, the highest) surrogate key wins. Misses give nulls.
    """
    dim_on = dim_on or on
    values = _as_list(values)
    chooser = F.min_by if pick == "lowest" else F.max_by
    reduced = (dim.filter(F.col(dim_on).isNotNull()).groupBy(dim_on)
               .agg(chooser(F.struct(*[F.col(v) for v in values]), F.col(surrogate_key)).alias("_vt_pick"))
               .select(F.col(dim_on).alias(on), *[F.col(f"_vt_pick.{v}").alias(v) for v in values]))
    return df.join(broadcast_if_bounded(reduced, dim_rows), on, "left")


def resolve_date_keys(df: DataFrame, dim_date: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Look up one calendar in several roles: ``{date column: key column}``.

    The calendar has one row per day of a fixed range, a proven bound, so it
    is broadcast. A null or out-of-range date gives a null key.
    """
    cal = F.broadcast(dim_date.select("full_date", "date_key"))
    out = df
    for date_col, key_col in roles.items():
        role = cal.select(F.col("full_date").alias(f"_vt_{key_col}_d"), F.col("date_key").alias(key_col))
        out = out.join(role, out[date_col] == role[f"_vt_{key_col}_d"], "left").drop(f"_vt_{key_col}_d")
    return out


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to dimensions on their surrogate keys; null keys drop out."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def join_facts(delivery: DataFrame, items: DataFrame, on: str = "order_id") -> DataFrame:
    """Inner-join the delivery fact to its order items (one to many)."""
    return delivery.join(items, on, "inner")
