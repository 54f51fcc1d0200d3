"""Totals over every subtree of a forest, by parallel tree contraction.

Each round takes off all leaves, adding what they hold to their parents (rake), and bridges
inner nodes with a single child (compress). Of neighbours in such a chain only the one with the
least random number is bridged, so that all of a round can be done at once. The rounds grow with
the logarithm of the tree, however deep or wide it is. The bridged nodes are then put back,
every step reaching twice as far along the bridges, until each has its total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.storage import materialize


def subtree_totals(nodes: DataFrame, values: list[str], most_rounds: int = 500) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node and all below it.

    ``nodes`` has one row per node: ``node``, ``parent`` (null for a root) and ``values``, which
    are never null. Every parent is a node itself. No row gives no rows.
    """
    kids = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    live = nodes.join(kids, "node", "left").select(
        "node", "parent", F.coalesce("kids", F.lit(0)).alias("kids"),
        *[F.col(v).alias(f"own_{v}") for v in values], *[F.lit(0).cast("long").alias(f"edge_{v}") for v in values])
    live = materialize(live, "tree")

    totals, bridges = [], []
    for number in range(most_rounds):
        totals.append(live.where("kids = 0").select("node", *[F.col(f"own_{v}").alias(v) for v in values]))
        inner = materialize(_rake(live, values), "tree")
        if inner.isEmpty():
            return _put_back(reduce(DataFrame.unionAll, totals), bridges, values)
        live, bridged = _compress(inner, values, number)
        bridges.append(bridged)
    raise RuntimeError(f"the tree was not contracted in {most_rounds} rounds; it may hold a cycle")


def _rake(live: DataFrame, values: list[str]) -> DataFrame:
    """The nodes that had children, with what their leaves held, the number of children left and the last one."""
    leaf, stays = F.col("kids") == 0, F.col("kids") > 0
    below = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.when(stays, 1)).alias("left"), F.max(F.when(stays, F.col("node"))).alias("child"),
        *[F.sum(F.when(leaf, F.col(f"own_{v}") + F.col(f"edge_{v}")).otherwise(0)).alias(f"raked_{v}") for v in values],
        *[F.sum(F.when(stays, F.col(f"edge_{v}")).otherwise(0)).alias(f"child_edge_{v}") for v in values])
    return live.where(stays).join(below, "node").select(
        "node", "parent", F.col("left").alias("kids"), "child",
        *[(F.col(f"own_{v}") + F.col(f"raked_{v}")).alias(f"own_{v}") for v in values],
        *[f"edge_{v}" for v in values], *[f"child_edge_{v}" for v in values])


def _compress(inner: DataFrame, values: list[str], number: int) -> tuple[DataFrame, DataFrame]:
    """The nodes left after bridging, and the bridged ones with the child that each leads to."""
    draw = {name: F.xxhash64(F.lit(number), name) for name in ("node", "parent", "child")}
    bridged = F.coalesce((F.col("kids") == 1) & F.col("parent").isNotNull()
                         & (draw["node"] < draw["parent"]) & (draw["node"] < draw["child"]), F.lit(False))
    over = inner.where(bridged).select(
        F.col("child").alias("node"), F.col("parent").alias("above"),
        *[(F.col(f"own_{v}") + F.col(f"edge_{v}")).alias(f"over_{v}") for v in values])
    live = inner.where(~bridged).join(over, "node", "left").select(
        "node", F.coalesce("above", "parent").alias("parent"), "kids", *[f"own_{v}" for v in values],
        *[(F.col(f"edge_{v}") + F.coalesce(f"over_{v}", F.lit(0))).alias(f"edge_{v}") for v in values])
    return live, inner.where(bridged).select(
        "node", "child", *[(F.col(f"own_{v}") + F.col(f"child_edge_{v}")).alias(v) for v in values])


def _put_back(totals: DataFrame, bridges: list[DataFrame], values: list[str]) -> DataFrame:
    """Totals of all nodes: a bridged one has its own sum and all that its child has."""
    known = totals.select("node", F.lit(None).cast(totals.schema["node"].dataType).alias("child"), *values)
    if bridges:
        ahead = materialize(reduce(DataFrame.unionAll, bridges), "bridges")
        while not ahead.isEmpty():
            reached = known.unionAll(ahead).select(
                F.col("node").alias("child"), F.col("child").alias("next"), *[F.col(v).alias(f"next_{v}") for v in values])
            moved = materialize(ahead.join(reached, "child").select(
                "node", F.col("next").alias("child"), *[(F.col(v) + F.col(f"next_{v}")).alias(v) for v in values]), "bridges")
            known = known.unionAll(moved.where("child IS NULL"))
            ahead = moved.where("child IS NOT NULL")
    return known.drop("child")
