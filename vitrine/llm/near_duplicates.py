"""Near-duplicate documents by MinHash signatures in an LSH forest.

Documents are compared by their sets of 5-word shingles. Equal sets are one class from the
start, whatever their number. One signature per class is then sorted in several orders, each
beginning at another part of the signature, so that similar documents stand close together in
some order, by their longest common prefix. Documents that share the first slots of an order
form a region. A small region is compared whole. In a larger one the prefix grows, each part of
the region as deep as it needs, until few documents share it.

What a deeper prefix parts, and what lies on the border of two tasks, is not lost: the documents
of such regions are joined on their rarest shingles. Two sets of a given similarity always share
one of those, so that this finds every link left between groups, while shingles that a whole
family of documents has are never joined on. All candidates are confirmed on the whole shingle
sets. Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.text_arrays import (LOWER, blocks, find_words, hash_spans, keyed, map_columns, mix,
                                     restore, set_aside, shingles)
from vitrine.sources.storage import materialize

SLOTS, PER_ORDER = 96, 8  # one byte per slot; an order begins at every eighth slot
SHARED = 3  # slots that a region shares at least: 24 bits, by chance one pair in 16 million
WHOLE = 48  # documents that are compared whole; where more share a prefix, it grows
PAIRS = 4  # plausible pairs a document, above which only neighbours are taken
STRETCH = 100_000  # rows of an order that are looked at together
COUNTERS = 1 << 16  # of shingles: enough to tell common ones from rare ones, however many there are
BROADCAST_IDS = 1_000_000
_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 2**32, SLOTS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, SLOTS, dtype=np.uint32)


def shingle_sets(raw: np.ndarray, bounds: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct shingles of a block's texts, each keyed by its text number.

    A-Z count as a-z. Fewer words than ``size`` form one shingle; without words there is none.
    """
    raw = LOWER[raw]
    starts, ends, texts = find_words(raw, bounds)
    words = hash_spans(raw, starts, ends)
    runs, firsts = shingles(words, texts, size)
    borders = np.searchsorted(texts, np.arange(len(bounds)))
    short = np.flatnonzero((np.diff(borders) > 0) & (np.diff(borders) < size))
    whole = hash_spans(words, borders[short], borders[short + 1])
    keys = np.sort(np.concatenate([keyed(texts[firsts], runs), keyed(short, whole)]))
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def sign_texts(raw: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
    """Size, digest and MinHash signature of each text's shingle set."""
    n = len(bounds) - 1
    keys = shingle_sets(raw, bounds)
    borders = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(48))
    sizes = np.diff(borders)
    hashes = mix(keys & np.uint64((1 << 48) - 1))
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    digests = mix(sums[borders[1:]] - sums[borders[:-1]])
    slots = np.zeros((n, SLOTS), np.uint8)
    some = np.flatnonzero(sizes)
    if len(some):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for slot in range(SLOTS):
            least = np.minimum.reduceat(short * _FACTORS[slot] + _SHIFTS[slot], borders[some])
            slots[some, slot] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return {"n_shingles": sizes, "digest": digests.view(np.int64),
            "signature": pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(SLOTS), n, [None, pa.py_buffer(slots)]).cast(pa.binary())}


def _rows(column: pa.Array) -> np.ndarray:
    """Signatures of an Arrow column as a matrix of bytes."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, SLOTS)


def _adaptive_runs(regions: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """A number for each row of a sorted stretch: rows with the same one are to be compared whole.

    Runs begin as regions. One with more than ``WHOLE`` rows is parted where the next slot
    changes, until it is small enough or the signature ends.
    """
    begins = np.append(True, regions[1:] != regions[:-1])
    for depth in range(SHARED, SLOTS):
        firsts = np.flatnonzero(begins)
        sizes = np.diff(np.append(firsts, len(regions)))
        large = np.flatnonzero(np.repeat(sizes > WHOLE, sizes))
        if not len(large):
            break
        begins[large[1:]] |= slots[large[1:], depth] != slots[large[1:] - 1, depth]
    return np.cumsum(begins)


def _neighbours(regions: np.ndarray, ids: np.ndarray, slots: np.ndarray, enough: int, border: bool) -> pa.RecordBatch:
    """Plausible pairs (a, b) of a stretch, and (a, a) for each row whose region was not compared whole."""
    runs = _adaptive_runs(regions, slots)
    pairs, found = [], np.zeros(len(ids), np.int64)
    for ahead in range(1, min(WHOLE, len(ids))):
        # Next neighbours are compared across the runs of a region too.
        left = np.flatnonzero((regions if ahead == 1 else runs)[ahead:] == (regions if ahead == 1 else runs)[:-ahead])
        if not len(left):
            break
        near = left[(slots[left] == slots[left + ahead]).sum(1) >= enough]
        np.add.at(found, near, 1)
        pairs.append(np.stack([near, near + ahead]))
    low, high = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), np.int64)

    sizes = np.bincount(runs)
    crowded = np.bincount(runs, found) > PAIRS * sizes
    few = ~crowded[runs[low]] | (high - low == 1)
    firsts = np.flatnonzero(np.append(True, regions[1:] != regions[:-1]))
    lengths = np.diff(np.append(firsts, len(regions)))
    rest = np.repeat(lengths > WHOLE, lengths) | crowded[runs]
    if border:
        rest |= (regions == regions[0]) | (regions == regions[-1])
    low, high = np.sort(ids[np.stack([low[few], high[few]])], 0)
    return pa.RecordBatch.from_arrays([pa.array(np.append(low, ids[rest])), pa.array(np.append(high, ids[rest]))],
                                      names=["a", "b"])


def find_candidates(classes: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs (a, b) of class ids whose signatures agree well enough, and the ``id`` of the rest.

    ``classes`` has ``id`` and ``signature``. Two similar classes that are no pair are both among
    the rest, save for those that no order brings together (one in 90,000 at a similarity of 0.85).
    """
    enough = int(SLOTS * similarity - 5 * np.sqrt(SLOTS * similarity * (1 - similarity)))
    turns = F.explode(F.sequence(F.lit(0), F.lit(SLOTS - PER_ORDER), F.lit(PER_ORDER)))
    rows = classes.select("id", "signature", turns.alias("first")).select(
        "id", "first", F.expr("concat(substring(signature, first + 1), substring(signature, 1, first))").alias("signature"))
    rows = rows.select("id", "signature", F.xxhash64("first", F.substring("signature", 1, SHARED)).alias("region"))

    def scan(batches):
        held, size, border = [], 0, True
        for batch in batches:
            held.append((batch.column("region").to_numpy(), batch.column("id").to_numpy(),
                         _rows(batch.column("signature"))))
            size += len(batch)
            if size >= STRETCH:
                stretch = [np.concatenate(parts) for parts in zip(*held)]
                whole = int(np.searchsorted(stretch[0], stretch[0][-1]))  # the last region may go on
                cut = whole or size  # one that fills the stretch is cut; its rows are among the rest
                yield _neighbours(*[part[:cut] for part in stretch], enough, border or not whole)
                held, size, border = [tuple(part[cut:] for part in stretch)], size - cut, not whole
        if size:
            yield _neighbours(*[np.concatenate(parts) for parts in zip(*held)], enough, True)

    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(rows.repartitionByRange(parts, "region", "signature").sortWithinPartitions("region", "signature")
                        .mapInArrow(scan, "a long, b long").distinct(), "neighbours")
    return found.where("a != b"), found.where("a = b").select(F.col("a").alias("id"))


def _shingle_weights(texts: DataFrame) -> np.ndarray:
    """How many shingles fall to each of ``COUNTERS`` counters: a common shingle has a high one."""
    def run(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, raw, bounds in blocks(batch.column("text")):
                total += np.bincount((shingle_sets(raw, bounds) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["counter", "n"])

    weights = np.zeros(COUNTERS, np.int64)
    for counter, n in texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        weights[counter] = n
    return weights


def rare_shingle_pairs(texts: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of ``texts`` (id, component, text), in other components, that may be linked.

    Every text's shingles are put in one order, rare ones first. Two sets that share enough have a
    common one so early that what follows can still reach ``percent``: among the first few of the
    smaller set, and the first somewhat more of the larger. Each set also has 256 bits, of which
    every shingle turns one over: sets that differ in more bits than they may in shingles are no
    candidates, which spares the members of a loose family the comparison of their texts.
    """
    weights = _shingle_weights(texts)
    bits = [f"bits{n}" for n in range(4)]

    def run(batches):
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text")):
                keys = shingle_sets(raw, bounds)
                owners, values = (keys >> np.uint64(48)).astype(np.int64), (keys & np.uint64((1 << 48) - 1)).astype(np.int64)
                order = np.lexsort([values, weights[values & (COUNTERS - 1)], owners])
                sizes = np.bincount(owners, minlength=last - first)
                places = np.arange(len(keys)) - (np.cumsum(sizes) - sizes)[owners]
                flips = np.zeros((len(bits), len(keys) + 1), np.int64)
                flips[(values >> 16) & 3, np.arange(1, len(keys) + 1)] = np.int64(1) << ((values >> 18) & 63)
                flips = np.bitwise_xor.accumulate(flips, 1)
                turned = flips[:, np.cumsum(sizes)] ^ flips[:, np.cumsum(sizes) - sizes]
                sizes = sizes[owners]
                early = places <= sizes + -percent * sizes // 100
                rows = pa.array(first + owners[early])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("component").take(rows), pa.array(values[order][early]),
                     pa.array(places[early]), pa.array(sizes[early]), *[pa.array(b[owners[early]]) for b in turned]],
                    names=["id", "component", "shingle", "place", "size", *bits])

    rows = materialize(texts.select("id", "component", "text").mapInArrow(
        run, "id long, component long, shingle long, place long, size long, " + ", ".join(f"{b} long" for b in bits)), "rare_shingles")
    large = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "place", "size", *bits)])
    apart = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in bits), F.lit(0))
    may_differ = F.expr(f"size + other_size - 2 * ceil({percent} * (size + other_size) / {100 + percent})")
    reach = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    both = rows.where(f"place <= size - ceil({2 * percent} * size / {100 + percent})").join(large, "shingle").where(
        (F.col("component") != F.col("other_component")) & (F.col("size") <= F.col("other_size"))
        & ((100 + percent) * reach >= percent * (F.col("size") + F.col("other_size"))) & (apart <= may_differ))
    return both.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _wanted_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is among ``ids``.

    The ids are broadcast up to ``BROADCAST_IDS`` of them, counted here, and joined by shuffle beyond.
    """
    wanted = materialize(ids.distinct(), "candidates")
    few = wanted.count() <= BROADCAST_IDS
    return texts.join(F.broadcast(wanted) if few else wanted, "id", "left_semi")


def confirm_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have a Jaccard similarity of ``percent`` or more.

    ``texts`` has ``id`` and ``text``. Only texts of candidates are moved.
    """
    texts = _wanted_texts(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches):
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column("text_a")):
                sets = [shingle_sets(raw, bounds)]
                part = batch.slice(first, last - first)
                counts = np.zeros(last - first, np.int64)
                other = np.zeros(last - first, np.int64)
                for start, stop, raw, bounds in blocks(part.column("text_b")):
                    keys = shingle_sets(raw, bounds) + (np.uint64(start) << np.uint64(48))
                    other += np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=last - first)
                    common = np.intersect1d(sets[0], keys, assume_unique=True)
                    counts += np.bincount((common >> np.uint64(48)).astype(np.int64), minlength=last - first)
                own = np.bincount((sets[0] >> np.uint64(48)).astype(np.int64), minlength=last - first)
                linked = (100 * counts >= percent * (own + other - counts)) & (counts > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).filter(pa.array(linked)) for c in ("a", "b")], names=["a", "b"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets reaches ``percent``;
    ``component_id`` is the smallest id that links lead to, and the document with that id is
    ``kept``. A text that is null or has no words is linked with nothing. Rows that repeat an id
    are the same document. A row without an id stands alone and is kept, without a component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(map_columns(docs, sign_texts, "text", "n_shingles long, digest long, signature binary",
                                     ["doc_id"]), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same = materialize(usable.groupBy("n_shingles", "digest").agg(
        F.min("doc_id").alias("id"), F.any_value("signature").alias("signature")), "classes")
    pairs, rest = find_candidates(same, percent / 100)
    texts = docs.withColumnRenamed("doc_id", "id")
    links = materialize(confirm_links(pairs, texts, percent), "links")
    groups = connected_components(links)
    if not rest.isEmpty():
        apart = _wanted_texts(rest, texts).join(groups, F.col("id") == F.col("node"), "left").select(
            "id", F.coalesce("component", "id").alias("component"), "text")
        more = confirm_links(materialize(rare_shingle_pairs(materialize(apart, "rest"), percent), "pairs"), texts, percent)
        groups = connected_components(links.unionAll(more))
    found = same.join(groups, F.col("id") == F.col("node"), "left").select(
        "n_shingles", "digest", F.coalesce("component", "id").alias("component_id"))
    return (signed.drop("signature").join(found, ["n_shingles", "digest"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a Jaccard similarity of 0.85."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those linked, at a similarity of 0.8 or more, to one with a smaller id."""
    repeats = group_near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    repeats = materialize(repeats, "repeats")
    few = repeats.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(repeats) if few else repeats, "doc_id", "left_anti").select(*docs.columns)
