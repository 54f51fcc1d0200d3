"""Ranked search for the documents that share the rarest words with each item of a query set.

Of a document only the words that some item has can matter. Reduced to those, many documents are
the same bag of words: copies, and texts that differ in other words. Documents with the same bag
and the same length factor form a class, found by hash and confirmed by comparing them. A class is
scored once, and its members follow by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import (LOWER, as_binary, blocks, bound_batches, find_words, hash_spans, map_columns,
                                     spread)
from vitrine.sources.storage import materialize

#: Bytes of words: ASCII letters and digits, and all of other scripts.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
ITEMS_AT_ONCE = 2000  # items searched in one pass over the documents; further ones take further passes
LAST = np.iinfo(np.int64).max


def _hash_terms(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, with A to Z in lower case."""
    starts, ends, texts = find_words(raw, bounds, LETTERS)
    return hash_spans(LOWER[raw], starts, ends), texts


class QueryTerms:
    """The words of a block of items: sorted hashes, and the items that have each."""

    def __init__(self, texts: list[str | None]) -> None:
        found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, raw, bounds in blocks(pa.array(texts, pa.string())):
            hashes, numbers = _hash_terms(raw, bounds)
            found[0].append(hashes)
            found[1].append(numbers + first)
        hashes, items = np.concatenate(found[0]), np.concatenate(found[1])
        self.hashes, terms = np.unique(hashes, return_inverse=True)
        pairs = np.unique(terms * max(len(texts), 1) + items)
        self.items = pairs % max(len(texts), 1)
        self.sizes = np.bincount(pairs // max(len(texts), 1), minlength=len(self.hashes))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.n_items = len(texts)

    def bags(self, raw: np.ndarray, bounds: np.ndarray) -> dict:
        """Number of words of each text, and its words among these: number in the upper half, count in the lower."""
        hashes, texts = _hash_terms(raw, bounds)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        pairs, counts = np.unique(texts[known] * len(self.hashes) + at[known], return_counts=True)
        owners, terms = np.divmod(pairs, len(self.hashes))
        return {"n": np.bincount(texts, minlength=len(bounds) - 1),
                "bag": as_binary((terms << 32 | counts).astype("<i8"), np.searchsorted(owners, np.arange(len(bounds))))}


def _bag_blocks(column: pa.Array, rows: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First and last row, term numbers, their counts, and the row of each, for up to ``rows`` bags at a time."""
    for first, last, raw, bounds in blocks(column, max_rows=rows):
        values = np.frombuffer(raw.tobytes(), "<i8")
        yield first, last, values >> 32, values & 0xFFFFFFFF, np.repeat(np.arange(last - first), np.diff(bounds) // 8)


def _document_frequencies(bags: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term is; every task sends one count per term."""
    def run(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for _, _, terms, _, _ in _bag_blocks(batch.column("bag"), 1 << 15):
                total += np.bincount(terms, minlength=n_terms)
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], names=["term", "n"])

    found = np.zeros(n_terms, np.int64)
    for term, n in bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found


def _best_classes(classes: DataFrame, terms: QueryTerms, weights: np.ndarray, k: int) -> DataFrame:
    """``item, score, members``: the ``k`` best classes of every item in each partition."""
    rows = max(1, (1 << 21) // max(len(terms.items), 1))  # bags that meet all postings within 16 MB

    def best(item: np.ndarray, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        order = np.lexsort([first, -score, item])
        begins = np.searchsorted(item[order], item[order])
        return order[np.arange(len(order)) - begins < k]

    def run(batches):
        item, score, first = (np.zeros(0, np.int64) for _ in range(3))
        members = pa.array([], pa.list_(pa.int64()))
        least = np.ones(terms.n_items, np.int64)  # the score that an item's next class must reach
        for batch in batches:
            lengths, ids = batch.column("m").to_numpy(), batch.column("members")
            firsts = ids.flatten().fill_null(LAST).to_numpy()[np.cumsum(np.append(0, ids.value_lengths().to_numpy()))[:-1]]
            for begin, end, term, count, row in _bag_blocks(batch.column("bag"), rows):
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * lengths[begin:end][row]))
                sizes = terms.sizes[term]
                cells = np.repeat(row, sizes) * terms.n_items + terms.items[spread(terms.starts[term], sizes)]
                sums = np.zeros((end - begin) * terms.n_items, np.int64)
                np.add.at(sums, cells, np.repeat(gain, sizes))
                good = np.flatnonzero(sums.reshape(-1, terms.n_items) >= least)
                if not len(good):
                    continue
                new_row, new_item = np.divmod(good, terms.n_items)
                item, score = np.append(item, new_item), np.append(score, sums[good])
                first = np.append(first, firsts[begin:end][new_row])
                kept = best(item, score, first)
                held = len(members)
                old, new = kept[kept < held], kept[kept >= held] - held
                order = np.concatenate([old, new + held])
                members = pa.concat_arrays([members.take(pa.array(old)), ids.take(pa.array(begin + new_row[new]))])
                item, score, first = item[order], score[order], first[order]
                full = np.bincount(item, minlength=terms.n_items) == k
                lowest = np.full(terms.n_items, LAST)
                np.minimum.at(lowest, item, score)
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), members], names=["item", "score", "members"])

    return classes.select("m", "bag", "members").mapInArrow(run, "item long, score long, members array<long>")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of ``docs`` that fit each item best.

    A word found ``tf`` times adds its weight, higher for rarer words, times a share that grows with
    ``tf`` and falls with the document's length. All is counted in whole numbers, so that results
    don't depend on the order of work. Equal scores go by ascending document id, a missing id last.
    Documents that share no word with an item are not returned for it; an empty text on either side
    matches nothing. Repeated documents and repeated items all count on their own.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    results = [_search_block(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                             spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)],
                                                   f"item long, item_id {items.schema['item_id'].dataType.simpleString()}"),
                             QueryTerms([row["text"] for row in block]), k)
               for block in batched(items.toLocalIterator(), ITEMS_AT_ONCE)]
    found = [r for r in results if r is not None]
    if not found:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                                         "rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def _search_block(docs: DataFrame, items: DataFrame, terms: QueryTerms, k: int) -> DataFrame | None:
    if not len(terms.hashes):
        return None
    bags = materialize(map_columns(docs, terms.bags, "text", "n long, bag binary", ["doc_id"]), "bags")
    n_docs, n_words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                        for df in _document_frequencies(bags, len(terms.hashes))])

    bags = bags.where(F.length("bag") > 0).select(
        "doc_id", "bag", F.expr(f"100 - 90 + (90 * n * {n_docs}L) div {n_words}L").alias("m"))
    same = [F.xxhash64("m", "bag").alias("hash"), "m", "bag"]
    # Members beyond the k-th of a class can't be among the k best of any item.
    place = F.row_number().over(Window.partitionBy("hash", "m", "bag").orderBy(F.col("doc_id").asc_nulls_last()))
    classes = (bags.select("doc_id", *same).withColumn("place", place).where(F.col("place") <= k)
               .groupBy("hash", "m", "bag").agg(F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"].alias("members")))
    scored = _best_classes(bound_batches(classes), terms, weights, k)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = (scored.select("item", "score", F.explode("members").alias("doc_id"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return ranked.join(F.broadcast(items), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents closest in wording to every benchmark item, to look for leaked passages."""
    return search_documents(*[spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")])
