"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits the vectors at medians along the line between two random ones. A query takes
leaves from a queue that all trees share, nearest first: a leaf is as far as the largest margin
by which the query lies on the other side of a split on the way to it. The vectors of those
leaves are then ranked by their exact inner products.

The forest is fitted to a bounded sample. By comparison with a full search there, each depth
gets the number of leaves that a search has to take, and the depth with the least work for the
size of the whole table is used: trees grow with the table where its vectors lie in clusters.
All vectors are indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.storage import materialize

TREES = 8
DEPTHS = (6, 11)  # least and most splits on the way to a leaf
LEAF_SAMPLE = 16  # vectors of the sample that a leaf needs for its splits to be sound
VISIT = 100  # vectors that can be scored in the time it takes to send a query to one more leaf
SAMPLE = 20_000  # vectors that the forest is fitted to, at most about
TRIALS = 300  # of them searched for to set the number of leaves
BLOCK = 8192  # vectors or queries of one leaf that meet in one group


@dataclass
class Forest:
    """Splits of all trees by level order, and how many leaves a search takes."""

    planes: np.ndarray  # tree, node, dimension
    medians: np.ndarray  # tree, node
    reach: int = 0

    @property
    def depth(self) -> int:
        return self.planes.shape[1].bit_length()

    @property
    def size(self) -> int:
        """Leaves of all trees."""
        return TREES << self.depth

    def scored(self, rows: int) -> int:
        """About how many vectors a query is compared with in a table of ``rows``."""
        return self.reach * rows // (1 << self.depth)

    @classmethod
    def fit(cls, vectors: np.ndarray, k: int, recall: float, rows: int = 0, seed: int = 1) -> Forest:
        """Fit to distinct ``vectors``, a sample of ``rows``, to find ``recall`` of the ``k`` nearest."""
        draw = np.random.default_rng(seed)
        deepest = min(max((len(vectors) // LEAF_SAMPLE).bit_length() - 1, DEPTHS[0]), DEPTHS[1])
        planes = np.zeros((TREES, (1 << deepest) - 1, vectors.shape[1]))
        medians = np.zeros(planes.shape[:2])
        for tree in range(TREES):
            parts = [np.arange(len(vectors))]
            for node in range(planes.shape[1]):
                part = parts[node]
                if len(part) > 1:
                    one, other = vectors[draw.choice(part, 2, replace=False)]
                    planes[tree, node] = (one - other) / np.linalg.norm(one - other)
                    sides = vectors[part] @ planes[tree, node]
                    medians[tree, node] = np.median(sides)
                    right = sides > medians[tree, node]
                    parts += [part[~right], part[right]]
                else:
                    parts += [part, part[:0]]
        # The upper levels of deep trees are the shallower trees.
        forests = [cls(planes[:, :(1 << depth) - 1], medians[:, :(1 << depth) - 1]) for depth in range(DEPTHS[0], deepest + 1)]
        if len(vectors) <= k:
            forests[0].reach = forests[0].size
            return forests[0]
        tried = draw.permutation(len(vectors))[:TRIALS]
        scores = vectors[tried] @ vectors.T
        scores[np.arange(len(tried)), tried] = -np.inf
        best = np.argpartition(-scores, k - 1, 1)[:, :k]
        for forest in forests:
            forest.reach = forest._reach(vectors, tried, best, recall)
        return min(forests, key=lambda forest: forest.scored(max(rows, len(vectors))) + VISIT * forest.reach)

    def _reach(self, vectors: np.ndarray, tried: np.ndarray, best: np.ndarray, recall: float) -> int:
        """Leaves to take so that ``recall`` of the ``best`` neighbours of those ``tried`` are found."""
        turns = np.argsort(np.argsort(self.distances(vectors[tried]), 1), 1)
        leaves = self.leaves(vectors)
        found = np.min([turns[np.arange(len(tried))[:, None], leaves[best, tree]]
                        for tree in range(TREES)], 0)
        return int(np.quantile(found, recall)) + 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        out = np.zeros((len(vectors), TREES), np.int64)
        for tree in range(TREES):
            right = vectors @ self.planes[tree].T > self.medians[tree]
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + right[np.arange(len(vectors)), node]
            out[:, tree] = node - ((1 << self.depth) - 1) + (tree << self.depth)
        return out

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """How far each leaf is from each query: the largest margin on the wrong side."""
        out = []
        for tree in range(TREES):
            margins = queries @ self.planes[tree].T - self.medians[tree]
            far = np.zeros((len(queries), 1))
            for level in range(self.depth):
                own = margins[:, (1 << level) - 1:(2 << level) - 1]
                far = np.stack([np.maximum(far, own), np.maximum(far, -own)], 2).reshape(len(queries), -1)
            out.append(far)
        return np.concatenate(out, 1)


def _matrix(column) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else column.tolist()
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1)


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """``id`` and ``vector``, as bytes of doubles, of the usable rows with ``size`` numbers."""
    usable = rows.where(_usable()).where(F.size("vector") == size)

    def pack(batches):
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy() + 0.0  # -0.0 becomes 0.0
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * (8 * size)
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed], names=["id", "vector"])

    return usable.mapInArrow(pack, "id long, vector binary")


def _usable() -> F.Column:
    return (F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """``node`` (the smallest id), ``vector`` and the ``most`` smallest ``ids`` of equal vectors.

    No search for fewer neighbours than ``most`` can return a further id.
    """
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (rows.withColumn("turn", turn).where(F.col("turn") <= most)
            .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
            .select(F.col("ids")[0].alias("node"), "vector", "ids"))


def _search(nodes: DataFrame, asked: DataFrame, forest: Forest, k: int) -> DataFrame:
    """``query``, ``vec_id`` and ``score`` of the best ids in each leaf that a query visits.

    Leaves with more than ``BLOCK`` vectors or queries are dealt out in blocks, each block of
    vectors meeting each block of queries.
    """
    blocks = 1 + nodes.count() * TREES // forest.size // BLOCK
    query_blocks = 1 + asked.count() * forest.reach // forest.size // BLOCK
    step = max((1 << 16) // forest.reach, 1)  # queries sent to their leaves at a time

    def index(batches):
        for batch in batches:
            found = forest.leaves(_matrix(batch.column("vector")))
            rows = pa.array(np.repeat(np.arange(len(found)), TREES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel()), *[batch.column(c).take(rows) for c in ("node", "vector", "ids")]],
                names=["leaf", "node", "vector", "ids"])

    def visit(batches):
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                queue = np.argsort(forest.distances(_matrix(part.column("vector"))), 1, kind="stable")
                rows = pa.array(np.repeat(np.arange(len(part)), forest.reach))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queue[:, :forest.reach].ravel()), *[part.column(c).take(rows) for c in ("node", "vector")]],
                    names=["leaf", "query", "vector"])

    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []}).astype({"ids": object})
        scores = _matrix(queries["vector"]) @ _matrix(vectors["vector"]).T
        best = np.argsort(-scores, 1, kind="stable")[:, :k + 1]
        return pd.DataFrame({
            "query": np.repeat(queries["query"].to_numpy(), best.shape[1]),
            "ids": vectors["ids"].to_numpy()[best.ravel()],
            "score": np.take_along_axis(scores, best, 1).ravel()})

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = (nodes.mapInArrow(index, "leaf long, node long, vector binary, ids array<long>")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
               .withColumn("query_block", every(query_blocks)))
    visits = (asked.mapInArrow(visit, "leaf long, query long, vector binary")
              .withColumn("query_block", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int"))
              .withColumn("block", every(blocks)))
    keys = ["leaf", "block", "query_block"]
    found = visits.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInPandas(
        rank, "query long, ids array<long>, score double")
    return found.select("query", F.explode("ids").alias("vec_id"), "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each row of ``queries``, some rows of the same table.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id and a row is no neighbour of itself. ``recall`` is what
    the search aims at. Rows whose vector is null, zero, of another length than most or holds a
    null or non-finite number take no part, nor do rows without an id; repeated rows count once.
    Equal vectors are indexed and searched for once, so any number of them costs as much as one.
    """
    columns = [F.col(vec_id).cast("long").alias("id"),
               F.transform(vector, lambda x: x.cast("double")).alias("vector")]
    vectors, queries = vectors.select(*columns), queries.select(*columns)
    size = vectors.where(_usable()).agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    nodes = materialize(_distinct_vectors(_packed(vectors, size), k + 1), "vectors")
    asked = materialize(_packed(queries, size).distinct().join(nodes, "vector")
                        .select(F.col("id").alias("query_id"), "node", "vector"), "queries")
    rows = nodes.count()
    sample = nodes.sample(min(1.0, SAMPLE / max(rows, 1)), 3).select("vector").toPandas()
    if sample.empty:
        return nodes.selectExpr("node query_id", "1 rank", "node vec_id", "0D score").where("false")
    forest = Forest.fit(_matrix(sample["vector"]), k, recall, rows)

    found = _search(nodes, asked.select("node", "vector").distinct(), forest, k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select("query_id", F.col("node").alias("query")).join(found, "query")
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
