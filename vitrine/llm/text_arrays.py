"""Whole columns of text as byte arrays, for vectorised work inside tasks.

An Arrow string column already is one long byte buffer with offsets. The helpers here cut
it into blocks of bounded size and find and hash words in a block without a Python loop
over rows. White space is the ASCII kind (space, tab to carriage return) throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_draw = np.random.default_rng(20)
_CODES = _draw.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACES = _draw.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def blocks(column: pa.Array, max_bytes: int = 1 << 20,
           max_rows: int = 1 << 15) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into (first row, last row + 1, bytes, bounds) of about ``max_bytes``.

    ``bounds`` has one entry more than there are rows. A null counts as an empty text, and a
    text above the limit is a block of its own, so that no text is ever cut.
    """
    binary = pa.types.is_binary(column.type)
    texts = pc.fill_null(column.cast(pa.large_binary() if binary else pa.large_string()), b"" if binary else "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if n == 0:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, n)
        yield first, last, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def bound_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df``, whose session from now on hands Python at most ``rows`` rows at a time.

    Spark's default of 10,000 whole texts would take up much of an executor's memory.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= rows:
        df.sparkSession.conf.set(setting, str(rows))
    return df


def find_words(raw: np.ndarray, bounds: np.ndarray,
               letters: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of ``letters``, by default all but white space."""
    if not len(raw):
        return (np.zeros(0, np.int64),) * 3
    solid = letters[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(bounds, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of bytes or of 64-bit values.

    One running sum serves all spans, however they overlap; equal contents hash alike
    wherever they stand.
    """
    up, down = _places(len(values) + 1)
    terms = (_CODES[values] if values.dtype == np.uint8 else values) * up[:len(values)]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, texts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words inside one text, and the number of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for place in range(size):
        total += words[place:place + n] * _PLACES[place]
    firsts = np.flatnonzero(texts[:n] == texts[size - 1:])
    return mix(total[firsts]), firsts


def keyed(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One sortable value of text number (below 2^16) and the upper 48 bits of a hash."""
    return (texts.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``; an empty stretch sums to zero."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the stretches that begin at ``starts`` and are ``sizes`` long, one after another."""
    skipped = starts - (np.cumsum(sizes) - sizes)
    return np.arange(sizes.sum()) + np.repeat(skipped, sizes)


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of ``values`` between neighbouring ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def map_columns(df: DataFrame, compute, text: str, schema: str, keep: list[str] | None = None) -> DataFrame:
    """Add the columns that ``compute(raw, bounds)`` returns (name to values) to ``df``.

    ``keep`` names the columns of ``df`` to return, all by default; new columns replace old
    ones of the same name. Each block of texts is worked on by itself.
    """
    added = StructType.fromDDL(schema)
    names = set(added.fieldNames())
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    out = StructType([df.schema[c] for c in kept] + added.fields)

    def run(batches):
        for batch in batches:
            for first, last, raw, bounds in blocks(batch.column(text)):
                part = batch.slice(first, last - first)
                new = compute(raw, bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(new[f.name]) for f in added],
                    names=kept + added.names)

    columns = kept if text in kept else [*kept, text]
    return bound_batches(df).select(*columns).mapInArrow(run, out)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns as they are and all others in one struct, ``others``.

    An operator may then add columns of any name; ``restore`` undoes it.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest, F.lit(None).alias("_")).alias("others"))


def restore(df: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs``, in their order, from a frame derived from ``set_aside``."""
    return df.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns])
