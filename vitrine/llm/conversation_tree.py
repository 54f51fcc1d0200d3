"""The tree of all beginnings that conversations share, for training that computes each once.

A node is one distinct sequence of first turns. It is known by two 64-bit numbers, the XOR of
hashes of its turns and their places, so that the numbers of all beginnings of a conversation
are running aggregates. A conversation may hold any share of all turns: running aggregates are
taken in stretches of its turns, which are then joined by the totals of earlier stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import bound_batches
from vitrine.llm.tree_totals import subtree_totals
from vitrine.sources.storage import materialize

STRETCH_BITS = 10  # a stretch holds 1,024 consecutive turn numbers
SLICE_BITS = 12  # ids of conversations are written out for 4,096 numbers at a time
NODE = ["depth", "a", "b"]


def _running(rows: DataFrame, place: str, order: list[str],
             sums: dict[str, tuple[Callable, Column, Callable]]) -> DataFrame:
    """Add running aggregates of each conversation: name to (aggregate, its argument, how two are combined)."""
    rows = rows.withColumn("stretch", F.coalesce(F.shiftright(place, STRETCH_BITS), F.lit(-1 << 60)))
    inside = (Window.partitionBy("conv_id", "stretch").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy("conv_id").orderBy("stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    found = [f"{name}_here" for name in sums]
    stretches = rows.groupBy("conv_id", "stretch").agg(
        *[aggregate(value).alias(f"{name}_here") for name, (aggregate, value, _) in sums.items()])
    stretches = stretches.select(
        "conv_id", "stretch", F.lag("stretch").over(Window.partitionBy("conv_id").orderBy("stretch")).alias("last"),
        *[aggregate(f"{name}_here").over(earlier).alias(f"{name}_before") for name, (aggregate, _, _) in sums.items()]
    ).where("last IS NOT NULL").drop("last")
    rows = rows.select("*", *[aggregate(value).over(inside).alias(f"{name}_here")
                              for name, (aggregate, value, _) in sums.items()])
    return rows.join(stretches, ["conv_id", "stretch"], "left").select(
        *[c for c in rows.columns if c not in ("stretch", *found)],
        *[combine(F.col(f"{name}_here"), F.coalesce(f"{name}_before", F.lit(0))).alias(name)
          for name, (_, _, combine) in sums.items()])


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with the turns of each conversation numbered from 1.

    The order is that of the given turn, null first; equal turns follow role and text, and
    repeated rows all count. A null role or text becomes empty, other columns are left out.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("given"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return _running(turns, "given", ["given", "role", "text"], {"turn": (F.sum, F.lit(1), Column.__add__)}).select(
        "conv_id", "turn", "role", "text")


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns.

    ``turns`` is as ``number_turns`` returns it; gaps between turns don't matter. ``members`` may
    name more conversations (``conv_id``), which have no turns. A conversation is a member of
    every node that it begins with; one without an id is left out, and without any member there
    is no node. Columns: ``conv_id``, the smallest member, which with ``depth`` names the node;
    ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes of its
    subtree; ``saved_tokens``, the characters of last turns that its subtree need not repeat;
    ``ends_sha256``, the digest of the ids of conversations that end here.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.length("text").cast("long").alias("chars"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")).alias("body"))
    placed = _running(turns, "turn", ["turn"], {"depth": (F.sum, F.lit(1), Column.__add__)})
    placed = placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "body").alias("own_a"),
                           F.xxhash64("body", "depth").alias("own_b"))
    placed = materialize(_running(placed, "depth", ["depth"], {
        "a": (F.bit_xor, F.col("own_a"), Column.bitwiseXOR), "b": (F.bit_xor, F.col("own_b"), Column.bitwiseXOR)}), "turns")

    whole = placed.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("own_a").alias("a"),
                                          F.bit_xor("own_b").alias("b"))
    if members is not None:
        nothing = [F.lit(0).cast("long").alias(c) for c in NODE]
        whole = whole.unionAll(members.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), *nothing))
        whole = whole.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("a").alias("a"),
                                             F.bit_xor("b").alias("b"))
    root = whole.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nodes = placed.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
        F.max(F.col("a").bitwiseXOR(F.col("own_a"))).alias("up_a"), F.max(F.col("b").bitwiseXOR(F.col("own_b"))).alias("up_b"))
    empty = F.lit(0).cast("long")
    nodes = nodes.unionByName(root.select(
        *[empty.alias(c) for c in (*NODE, "chars")], "n_convs", "conv_id", *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")]))
    nodes = materialize(nodes, "nodes")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(above, ["depth", "up_a", "up_b"], "left").join(digest_ends(whole), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return _add_totals(materialize(tree, "nodes"))


def _add_totals(tree: DataFrame) -> DataFrame:
    """Add children, leaves and saved characters.

    Below a node with one member lies the rest of one conversation: one leaf, nothing saved. Only
    the nodes that conversations share, and the root, need sums over subtrees.
    """
    shared = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    node, parent = F.struct("conv_id", "depth"), F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count(F.when(~shared, 1)).alias("single"))
    tree = materialize(tree.join(children, ["conv_id", "depth"], "left").select(
        *tree.columns, F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("single", F.lit(0)).alias("single")), "nodes")
    totals = subtree_totals(tree.where(shared).select(
        node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return tree.join(totals.select("node.*", "n_leaves", "saved_tokens"), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), "ends_sha256")


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each node.

    Ids are first joined in slices of a few thousand numbers, wherever they lie. A node's slices
    then pass through its digest one by one, so that no task holds all of them.
    """
    slices = ends.groupBy(*NODE, F.shiftright("conv_id", SLICE_BITS).alias("slice")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key == node:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _digests(done)
        if digest:
            yield _digests([(*node, digest.hexdigest())])

    return bound_batches(slices).repartition(*NODE).sortWithinPartitions(*NODE, "slice").mapInArrow(
        run, "depth long, a long, b long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                      names=[*NODE, "ends_sha256"])
