"""Packing of tokenized documents into training sequences along a space-filling curve.

Every document gets a point in a few dimensions, a random projection of its hashed word
counts, and the place of that point on a Hilbert curve. Documents are sorted by range of the
curve and laid end to end in that order, so that neighbours in a sequence are alike, and cut
at the sequence length. The ranges are encoded side by side and stored; their token counts then
tell where each begins, so that sequences run across ranges and only the very last one is padded.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.pieces import piece_encoder
from vitrine.llm.text_arrays import (LOWER, as_binary, blocks, find_words, hash_spans, map_columns,
                                     spread)
from vitrine.session import scratch_path

LENGTH = 4096
END_OF_DOCUMENT = 2
WORD_LEVEL = "word_bpe_49k.json"
DIMENSIONS, LEVELS = 4, 8  # of the curve: axes, and bits on each
_AXES = np.random.default_rng(11).standard_normal((1 << 12, DIMENSIONS)).astype(np.float32)


def hilbert_keys(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Places on the Hilbert curve of points with ``levels``-bit integer coordinates.

    From the coarsest bit down, each axis whose bit is set mirrors the finer bits of the first
    axis, and each other one swaps them with it; the Gray code of the bits left, read across
    the axes, is the place.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(levels - 1, 0, -1):
        bit, finer = 1 << level, (1 << level) - 1
        for axis in range(len(axes)):
            high = (axes[axis] & bit) > 0
            change = np.where(high, finer, (axes[0] ^ axes[axis]) & finer)
            axes[0] ^= change
            axes[axis] ^= np.where(high, 0, change) if axis else 0
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros(axes.shape[1], np.int64)
    for level in range(levels - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(levels - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


def curve_places(raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Place on the curve of each text of a block, by the direction of its word counts."""
    lowered = LOWER[raw]
    starts, ends, texts = find_words(raw, bounds)
    buckets = (hash_spans(lowered, starts, ends) >> np.uint64(52)).astype(np.int64)
    borders = np.searchsorted(texts, np.arange(len(bounds)))
    sums = np.zeros((len(texts) + 1, DIMENSIONS))
    np.cumsum(_AXES[buckets], 0, out=sums[1:])
    points = (sums[borders[1:]] - sums[borders[:-1]]) / np.sqrt(np.maximum(np.diff(borders), 1))[:, None]
    cells = np.clip((points / 8 + 0.5) * (1 << LEVELS), 0, (1 << LEVELS) - 1)
    return {"place": hilbert_keys(cells.astype(np.int64))}


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence ``sequence_id``; ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    integers, and ``doc_tokens`` is the document's number of ids, the end mark included. A
    document is its text's ids by ``tokenizer`` (a path that every executor can read) and the
    end mark; a null text has the end mark alone. Every row of ``docs`` is packed, repeated rows
    and rows without an id too. Equal input gives equal sequences, in whatever order it comes.
    """
    placed = map_columns(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                         curve_places, "text", "place long")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["place", "doc_id", "text"]
    sorted_docs = placed.repartitionByRange(parts, "place", "doc_id").sortWithinPartitions(*order)

    def encode(batches):
        encoder, part, before = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text")):
                starts, ends, texts = find_words(raw, bounds)
                ids, sizes = encoder.encode(raw, starts, ends)
                totals = np.append(0, np.cumsum(sizes))[np.searchsorted(texts, np.arange(len(bounds)))]
                count = np.diff(totals) + 1
                stream = np.full(len(ids) + len(count), END_OF_DOCUMENT, "<u4")
                begins = np.cumsum(count) - count
                stream[spread(begins, count - 1)] = ids
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.full(len(count), part)),
                     pa.array(before + begins), pa.array(count), as_binary(stream, np.append(begins, len(stream)))],
                    names=["doc_id", "part", "before", "doc_tokens", "ids"])
                before += len(stream)

    stored = scratch_path(spark, "encoded")
    sorted_docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, part long, before long, doc_tokens long, ids binary").write.parquet(stored, compression="zstd")
    encoded = spark.read.parquet(stored)
    # One row per range: few, whatever the number of documents.
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
              .select("part", F.coalesce(earlier, F.lit(0)).alias("range_start")))
    place = F.col("range_start") + F.col("before")
    pieces = (encoded.join(F.broadcast(ranges), "part").withColumn("place", place)
              .withColumn("sequence_id", F.explode(F.expr(f"sequence(place div {length}, (place + doc_tokens - 1) div {length})")))
              .withColumn("begin", F.greatest("place", F.col("sequence_id") * length))
              .withColumn("length", F.least(F.col("place") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length) - F.col("begin"))
              .withColumn("start", F.col("begin") - F.col("place")))
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", (F.col("begin") % length).alias("offset"),
        F.expr("substring(ids, CAST(4 * start + 1 AS INT), CAST(4 * length AS INT))").alias("ids"))


def packed_pieces(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document is packed, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_LEVEL)
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
