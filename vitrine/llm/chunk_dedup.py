"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over the bytes of a text decides where chunks end: after a word at which
the hash of the last 16 bytes falls in a given share of its range. Inserting or deleting text
moves only the chunks around the change, so a copied passage falls into the same chunks
wherever it stands. Chunks are compared by digest. The document with the smallest id keeps a
repeated chunk; elsewhere, chunks that repeat are removed where enough of them stand in a row
to make a passage, which leaves phrases that texts share by chance alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import (blocks, bound_batches, find_words, hash_spans, restore,
                                     set_aside)
from vitrine.sources.storage import materialize

PASSAGE_WORDS = 16  # repeated words in a row, from which on they are removed
#: UTF-8 beginnings of scripts without blanks: Thai and Lao, Burmese, Khmer, Chinese and Japanese, rare Chinese.
NO_BLANKS = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0BF)]
WINDOW = 16  # bytes that the rolling hash looks at
SHARE = (1 << 16) // 3  # hashes below it may end a chunk
BROADCAST_ROWS = 1_000_000
_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of it and the 15 bytes before: twice the last hash plus its code.

    Only the upper 16 bits of the code are used, so older bytes have been shifted out. Doubling
    the window four times computes all positions at once.
    """
    hashes = _GEAR[raw] & np.uint32(0xFFFF)
    for reach in (1, 2, 4, 8):
        older = hashes[:-reach] << np.uint32(reach)
        hashes = hashes.copy()
        hashes[reach:] += older
    return hashes & np.uint32(0xFFFF)


def find_units(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, text number and size of the units between which chunks may end.

    A unit is a word, of size 2, or a character of a script that writes words without blanks,
    of size 1, as its words have about two characters.
    """
    starts, ends, texts = find_words(raw, bounds)
    leads = np.flatnonzero(raw >= 0xE0)
    opening = raw[leads].astype(np.int64) << 8 | raw[leads + 1]
    leads = leads[np.any([(opening >= first) & (opening <= last) for first, last in NO_BLANKS], 0)]
    if not len(leads):
        return starts, ends, texts, np.full(len(starts), 2)
    starts, ends, _ = find_words(raw, np.concatenate([bounds, leads, leads + np.where(raw[leads] < 0xF0, 3, 4)]))
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1, np.where(np.isin(starts, leads), 1, 2)


def cut_chunks(raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """``text``, ``number`` in it, ``digest``, ``start``, ``end`` and ``size`` of a block's chunks.

    A chunk ends at a unit where the hash is low and was not at the two units before, which
    gives three units at least and seven on average. Chunks cover all words of a text. The
    digest is of the units alone, whatever white space parts them; the size is in half words.
    """
    starts, ends, texts, sizes = find_units(raw, bounds)
    low = (gear_hashes(raw)[ends - 1] < SHARE) & (ends - bounds[texts] >= WINDOW)
    last = low.copy()
    last[1:] &= ~low[:-1] | (texts[1:] != texts[:-1])
    last[2:] &= ~low[:-2] | (texts[2:] != texts[:-2])
    if len(last):
        last[:-1] |= texts[1:] != texts[:-1]
        last[-1] = True
    stops = np.flatnonzero(last) + 1
    begins = np.append(0, stops)[:len(stops)]
    owners = texts[begins]
    total = np.append(0, np.cumsum(sizes))
    digests = hash_spans(hash_spans(raw, starts, ends), begins, stops)
    return {"text": owners, "number": np.arange(len(stops)) - np.searchsorted(owners, owners),
            "digest": digests.view(np.int64), "start": starts[begins], "end": ends[stops - 1],
            "size": total[stops] - total[begins]}


def _list_chunks(docs: DataFrame, *columns: str) -> DataFrame:
    """A row for each chunk of ``docs``: digest, number, whether it is a passage by itself, and ``columns`` of ``docs``."""
    def chunk(batches):
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text")):
                chunks = cut_chunks(raw, bounds)
                rows = pa.array(chunks["text"])
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks["digest"]), pa.array(chunks["number"]), pa.array(chunks["size"] >= 2 * PASSAGE_WORDS)]
                    + [part.column(c).take(rows) for c in columns], names=["digest", "number", "long", *columns])

    kinds = "".join(f", {c} long" for c in columns)
    return bound_batches(docs).select("text", *columns).mapInArrow(chunk, f"digest long, number long, long boolean{kinds}")


def _long_runs(repeats: DataFrame) -> DataFrame:
    """Of each text's repeated chunks, those next to another one or long; texts without any are left out."""
    near = F.expr("""filter(numbers, (n, i) ->
        (i > 0 and numbers[i - 1] = n - 1) or (i < size(numbers) - 1 and numbers[i + 1] = n + 1)
        or array_contains(alone, n))""")
    return (repeats.groupBy("id", "version")
            .agg(F.sort_array(F.collect_set("number")).alias("numbers"), F.collect_set(F.expr("if(long, number, null)")).alias("alone"))
            .select("id", "version", near.alias("numbers")).where("size(numbers) > 0"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_words``, how many.

    A passage stays in the document with the smallest id, and repeats inside one document stay.
    Where a script has no blanks, two characters count as a word. The text around a passage is kept to the byte. A null text stays null; a document without
    an id is neither changed nor compared; rows with the same id count as one document, whose
    passages are not compared with each other. A column ``removed_words`` of ``docs`` is replaced.
    """
    keep = [c for c in docs.columns if c not in (text, "removed_words")]
    docs = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"),
                       F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"))
    usable = docs.where("id is not null and text is not null")
    shared = (_list_chunks(usable, "id").groupBy("digest")
              .agg(F.min("id").alias("owner"), F.max("id").alias("other")).where("owner < other"))
    shared = materialize(shared.select("digest", "owner"), "shared-chunks")
    repeats = _list_chunks(usable, "id", "version").join(shared, "digest").where("id > owner")
    runs = materialize(_long_runs(repeats), "repeats")

    def cut(batches):
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text")):
                part = batch.slice(first, last - first)
                texts, removed = _cut_runs(raw, bounds, part.column("numbers"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                    names=["row", "text", "removed_words"])

    few = runs.count() <= BROADCAST_ROWS
    marked = docs.join(F.broadcast(runs.select("id", "version")) if few else runs.select("id", "version"),
                       ["id", "version"], "left_semi").join(runs, ["id", "version"])
    others = docs.join(F.broadcast(runs.select("id", "version")) if few else runs.select("id", "version"),
                       ["id", "version"], "left_anti")
    schema = docs.select("row", "text", F.lit(0).cast("long").alias("removed_words")).schema
    changed = marked.select("row", "text", "numbers").mapInArrow(cut, schema)
    return (changed.unionAll(others.select("row", "text", F.lit(0).cast("long")))
            .select(*[F.col("row")[c].alias(c) for c in keep], F.col("text").alias(text), "removed_words"))


def _cut_runs(raw: np.ndarray, bounds: np.ndarray, numbers: pa.Array) -> tuple[list[str], list[int]]:
    """Texts without their runs of repeated chunks (``numbers``) of ``PASSAGE_WORDS`` or more."""
    chunks = cut_chunks(raw, bounds)
    borders = np.searchsorted(chunks["text"], np.arange(len(bounds)))
    texts, removed = [], []
    for row, marked in enumerate(numbers.to_pylist()):
        marked = borders[row] + np.array(marked)
        runs = np.split(marked, np.flatnonzero(np.diff(marked) > 1) + 1)
        kept, count, at = [], 0, bounds[row]
        for run in runs:
            size = int(chunks["size"][run].sum())
            if size >= 2 * PASSAGE_WORDS:
                kept.append(raw[at:chunks["start"][run[0]]])
                at, count = chunks["end"][run[-1]], count + (size + 1) // 2
        kept.append(raw[at:bounds[row + 1]])
        texts.append(np.concatenate(kept).tobytes().decode("utf-8"))
        removed.append(count)
    return texts, removed


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text")).withColumn("changed", F.col("removed_words") > 0)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed and ``n_chars`` brought up to date."""
    cut = remove_repeats(set_aside(docs, "doc_id", "text", "n_chars"))
    return restore(cut.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text"))
                                  .otherwise(F.col("n_chars"))), docs, "doc_id", "text", "n_chars")
