"""Deduplication, change detection, type-1 upserts and constraint audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.keys import assign_surrogate_keys


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def dedupe_first(df: DataFrame, keys, order: str) -> DataFrame:
    """Keep the first row (least ``order``) per key.

    An aggregate with ``min_by`` rather than a window: it is pre-aggregated
    before the shuffle, so even a key holding a third of the rows costs one
    small partial row per task.
    """
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_vt_first"))
    return picked.select(*keys, *[F.col(f"_vt_first.{c}").alias(c) for c in rest]).select(*df.columns)


def dedupe_with_rejects(df: DataFrame, keys, order: str, row_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split into (first row per key, every other row).

    ``row_id`` (default ``order``) must be unique per row: the duplicates are
    the rows whose id was not picked, an anti join on a uniformly spread
    column, so a hot key does not skew it.
    """
    row_id = row_id or order
    kept = dedupe_first(df, keys, order)
    duplicates = df.join(kept.select(row_id), row_id, "left_anti")
    return kept, duplicates


def detect_changes(source: DataFrame, dim: DataFrame, key: str, tracked: list[str],
                   surrogate_key: str) -> DataFrame:
    """Label each source row ``insert``, ``update`` or ``unchanged`` against ``dim``.

    A tracked attribute changes when it differs null-safely. Returns the
    source columns plus ``change`` and the dimension's surrogate key.
    """
    current = dim.select(key, surrogate_key, *[F.col(t).alias(f"_vt_cur_{t}") for t in tracked])
    joined = source.join(current, key, "left")
    same: Column = F.lit(True)
    for t in tracked:
        same = same & F.col(t).eqNullSafe(F.col(f"_vt_cur_{t}"))
    change = (F.when(F.col(surrogate_key).isNull(), "insert")
              .when(~same, "update").otherwise("unchanged"))
    return joined.withColumn("change", change).drop(*[f"_vt_cur_{t}" for t in tracked])


def upsert_dimension(dim: DataFrame, source: DataFrame, key: str, tracked: list[str],
                     surrogate_key: str, keep: list[str] | None = None,
                     max_key: int | None = None) -> DataFrame:
    """Slowly changing dimension, type 1, as a new snapshot.

    People only in ``dim`` stay unchanged; people in both keep their surrogate
    key and the ``keep`` columns and take the ``tracked`` columns from the
    source; new people get keys numbered on from the largest key, in natural
    key order. Nothing is deleted, and applying the same source twice changes
    nothing.
    """
    keep = keep or []
    columns = dim.columns
    src = source.select(key, *keep, *tracked)
    untouched = dim.join(src.select(key), key, "left_anti")
    updated = (dim.select(key, surrogate_key, *keep)
               .join(src.select(key, *tracked), key, "inner"))
    new_rows = src.join(dim.select(key), key, "left_anti")
    if max_key is None:
        max_key = dim.agg(F.max(surrogate_key)).first()[0] or 0
    inserted = assign_surrogate_keys(new_rows, surrogate_key, key, start_after=int(max_key))
    return (untouched.select(*columns)
            .unionByName(updated.select(*columns))
            .unionByName(inserted.select(*columns)))


def check_constraints(primary: dict[str, tuple[DataFrame, str]],
                      foreign: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """One violation count per constraint, as ``constraint_name, violations``.

    ``primary`` maps a name to (table, key): violations are rows whose key is
    null or whose key value occurs more than once. ``foreign`` maps a name to
    (child, column, parent, parent key): violations are child rows whose
    non-null value is absent from the parent. A null foreign key is legal.
    """
    parts = []
    for name, (table, k) in primary.items():
        per_key = table.groupBy(k).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.agg(F.coalesce(F.sum(F.when(F.col(k).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
                          .alias("violations"))
        parts.append(bad.select(F.lit(name).alias("constraint_name"), F.col("violations").cast("bigint")))
    for name, (child, c, parent, pk) in foreign.items():
        # Counted per key first, so that a key with many rows is one row of the join.
        orphans = (child.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("_vt_fk")).agg(F.count("*").alias("n"))
                   .join(parent.select(F.col(pk).alias("_vt_fk")), "_vt_fk", "left_anti"))
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("constraint_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
