"""Dense surrogate keys and global ranks without a single-partition window.

A ``row_number()`` over an unpartitioned window funnels every row through one
task. Instead rows are range-partitioned on the ordering (boundaries come from
a sample, so partitions stay balanced whatever the key distribution), sorted
within each partition and tagged with ``monotonically_increasing_id`` (the
partition index in the upper bits, the position in the lower 33 bits). The
tagged rows are written once to the shared checkpoint area, which fixes the
sampled boundaries; the per-partition row counts (one row per partition, a
bound set by the partition count) then give each partition its offset.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.storage import materialize

_POSITION_BITS = 33
_TAG = "_vt_tag"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _tagged(df: DataFrame, order: list[Column], num_partitions: int | None, name: str) -> DataFrame:
    n = _partitions(df, num_partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return materialize(ordered.withColumn(_TAG, F.monotonically_increasing_id()), name)


def _with_offsets(tagged: DataFrame) -> DataFrame:
    """Adds ``_vt_pos``: the 0-based global position of each tagged row."""
    part = F.shiftright(F.col(_TAG), _POSITION_BITS)
    local = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = dict(tagged.groupBy(part).count().collect())  # one row per partition
    offsets = list(itertools.accumulate((counts.get(p, 0) for p in range(max(counts, default=0))), initial=0))
    return tagged.withColumn("_vt_pos", F.array(*[F.lit(o).cast("bigint") for o in offsets])[part.cast("int")] + local)


def _order_columns(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in (order if isinstance(order, (list, tuple)) else [order])]


def assign_surrogate_keys(df: DataFrame, key: str, order, start_after: int = 0,
                          num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... (after ``start_after``) in the given order into column ``key``.

    ``order`` must be a unique ordering (the natural key or the file order),
    so the numbering is deterministic.
    """
    tagged = _tagged(df, _order_columns(order), num_partitions, f"keys-{key}")
    out = _with_offsets(tagged)
    out = out.withColumn(key, (F.col("_vt_pos") + F.lit(start_after + 1)).cast("bigint"))
    return out.drop(_TAG, "_vt_pos").select(key, *df.columns)


def global_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True,
                nulls_first: bool = True, num_partitions: int | None = None) -> DataFrame:
    """``1 + number of rows with a strictly better value``, computed without one big task.

    Equal values fall into the same range partition, so the rank of a value is
    one plus the global position of its first row. That first position is
    found by an aggregate on the value (partially aggregated, so ties cannot
    pile up in one task) and joined back.
    """
    c = F.col(value)
    if descending:
        o = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        o = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    positioned = _with_offsets(_tagged(df, [o], num_partitions, f"rank-{value}"))
    first = positioned.groupBy(value).agg(F.min("_vt_pos").alias("_vt_first"))
    ranked = positioned.join(first, positioned[value].eqNullSafe(first[value])).drop(first[value])
    return (ranked.withColumn(name, (F.col("_vt_first") + 1).cast("int"))
            .drop(_TAG, "_vt_pos", "_vt_first").select(*df.columns, name))
