"""Token counts that follow edits without encoding whole texts again.

A text is a row of stretches of a few words that the tokenizer encodes apart from each other.
They are the leaves of a segment tree, whose nodes hold the bytes and tokens below them; the root
holds those of the text. The trees are a column of the table of texts and are stored with it. An
edit finds its leaves from the root down; only these and the neighbours that it touches are encoded
again, and the sums above them are brought up to date. The next edit starts from the new tree.

    counted = count_texts(docs, tokenizer)            # store this table
    edited = edit_texts(attach_edits(counted, edits), tokenizer)   # and this, for later edits
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.bpe import BYTE_LEVEL, ChunkEncoder, chunk_encoder
from vitrine.llm.text_arrays import SOLID, bound_batches, map_columns
from vitrine.sources.storage import materialize

#: What is masked before training: e-mail addresses, and long hexadecimal keys.
MASKS = {"email": r"[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+", "key": r"\b[0-9a-f]{32,}\b"}
LEAF_WORDS = 16
EDITS = "array<struct<start:long,stop:long,new:string>>"


def leaf_ends(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the leaves of a block's texts end, in order; each has up to ``LEAF_WORDS`` words.

    A leaf ends before white space that follows another character, as the tokenizer always splits
    there. White space outside ASCII begins with the byte C2 or E1 to E3; no leaf ends after a
    character that begins alike, which costs little.
    """
    ends = np.flatnonzero(SOLID[raw[:-1]] & ~SOLID[raw[1:]]) + 1
    two, three = raw[np.maximum(ends - 2, 0)], raw[np.maximum(ends - 3, 0)]
    ends = ends[(two != 0xC2) & ((three < 0xE1) | (three > 0xE3))]
    before = np.searchsorted(ends, bounds)
    number = np.arange(len(ends)) - before[np.searchsorted(bounds, ends, "right") - 1]
    return np.unique(np.concatenate([ends[number % LEAF_WORDS == LEAF_WORDS - 1], bounds[1:]]))


class CountTree:
    """A segment tree over the leaves of a text; every node holds the bytes and tokens below it."""

    def __init__(self, leaves: np.ndarray) -> None:
        size = 1 << max(len(leaves) - 1, 0).bit_length()
        level = np.zeros((size, 2), np.int32)
        level[:len(leaves)] = leaves
        levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            levels.append(level)
        self.sums = np.concatenate([np.zeros((1, 2), np.int32), *reversed(levels)])

    @classmethod
    def load(cls, stored: bytes) -> CountTree:
        tree = cls.__new__(cls)
        tree.sums = np.frombuffer(stored, "<i4").reshape(-1, 2).copy()
        return tree

    def dump(self) -> bytes:
        return self.sums.astype("<i4").tobytes()

    @property
    def total(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int, int]:
        """The leaf that holds the byte at ``place``, where it starts and where it ends."""
        node, start, size = 1, 0, len(self.sums) // 2
        while node < size:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - size, start, start + int(self.sums[node, 0])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Put ``leaves`` in the places ``first`` to ``last``; the tree grows if they are too few."""
        size = len(self.sums) // 2
        if len(leaves) > last - first + 1:
            after = self.sums[size + last + 1:]  # leaves before the first one keep their places
            self.sums = CountTree(np.concatenate([self.sums[size:size + first], leaves, after[after[:, 0] > 0]])).sums
            return
        low, high = size + first, size + last
        self.sums[low:high + 1] = 0
        self.sums[low:low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 1:2] + self.sums[2 * low + 1:2 * high + 2:2]


def count_leaves(data: bytes, encoder: ChunkEncoder, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tokens of every leaf of the texts in ``data``, and the number of leaves before each text."""
    bounds = np.array([0, len(data)]) if bounds is None else bounds
    if not data:
        return np.zeros((0, 2), np.int32), np.zeros(len(bounds), np.int64)
    ends = leaf_ends(np.frombuffer(data, np.uint8), bounds)
    ends = ends[ends > 0]
    places = bounds.tolist()
    ids = np.concatenate([encoder.numbers(data[s:e].decode("utf-8")) for s, e in zip(places[:-1], places[1:]) if e > s])
    tokens = np.searchsorted(np.cumsum(encoder.sizes[ids]), ends, "right")
    leaves = np.stack([np.diff(ends, prepend=0), np.diff(tokens, prepend=0)], 1).astype(np.int32)
    return leaves, np.searchsorted(ends, bounds, "right")


def edit_text(data: bytes, tree: CountTree, edits: Iterable[tuple[int, int, bytes]],
              encoder: ChunkEncoder) -> tuple[bytes, int]:
    """The text after ``edits``, to which ``tree`` is brought up to date, and the bytes encoded again.

    An edit puts new bytes in place of those from start to stop. Edits are in order; they do not
    overlap and do not cut characters. Those that touch the same leaves are encoded in one go.
    """
    groups: list[list] = []
    for start, stop, new in edits:
        # The bytes on both sides belong to the leaves encoded again, so that their outer ends stay.
        first, begin, _ = tree.find(max(start - 1, 0))
        last, _, end = tree.find(min(stop, max(len(data) - 1, 0)))
        if groups and first <= groups[-1][1]:
            groups[-1][1], groups[-1][3] = max(groups[-1][1], last), max(groups[-1][3], end)
            groups[-1][4].append((start, stop, new))
        else:
            groups.append([first, last, begin, end, [(start, stop, new)]])
    pieces, encoded, rest = [], 0, len(data)
    for first, last, begin, end, changes in reversed(groups):  # from the end, so that earlier places stay
        parts, at = [], begin
        for start, stop, new in changes:
            parts += [data[at:start], new]
            at = stop
        piece = b"".join([*parts, data[at:end]])
        tree.replace(first, last, count_leaves(piece, encoder)[0])
        pieces += [data[end:rest], piece]
        rest, encoded = begin, encoded + len(piece)
    return b"".join([data[:rest], *reversed(pieces)]), encoded


def count_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``tree``, the stored segment tree of each text, to ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file. A null text counts as empty, repeated rows
    get the same tree, an empty table stays empty, and columns with the new names are replaced.
    """
    def count(raw, bounds):
        leaves, places = count_leaves(raw.tobytes(), chunk_encoder(tokenizer), bounds)
        trees = [CountTree(leaves[s:e]) for s, e in zip(places[:-1], places[1:])]
        return {"n_tokens": [t.total for t in trees], "tree": [t.dump() for t in trees]}

    return map_columns(docs, count, text, "n_tokens long, tree binary")


def attach_edits(counted: DataFrame, edits: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add the column ``edits`` from a table of edits: ``key``, ``start``, ``stop`` and ``new``.

    Places are characters counted from 0, and ``stop`` is the first one that stays; a null ``new``
    deletes. Edits without a text, a start or a stop change nothing.
    """
    listed = (edits.where("start is not null and stop is not null").groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct("start", "stop", "new"))).cast(EDITS).alias("edits")))
    return counted.drop("edits").join(listed, key, "left")


def find_masks(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``edits`` that puts the names of ``MASKS`` in place of what they find."""
    every = re.compile("|".join(f"(?P<{name}>{mask})" for name, mask in MASKS.items()), re.ASCII)
    keys = re.compile(f"(?P<key>{MASKS['key']})", re.ASCII)

    def find(raw, bounds):
        data, found = raw.tobytes(), []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = data[start:end].decode("utf-8")
            # The search for addresses is slow, and a text without an at sign has none.
            found.append([{"start": m.start(), "stop": m.end(), "new": f"<{m.lastgroup}>"}
                          for m in (every if "@" in own else keys).finditer(own)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("new", pa.string())]))
        return {"edits": pa.array(found, kind)}

    return map_columns(docs, find, text, f"edits {EDITS}")


def in_bytes(text: str, edits: list[dict]) -> list[tuple[int, int, bytes]]:
    """Edits by character as edits by byte, in order and inside the text.

    Where edits overlap, a later one replaces only what those before it have left.
    """
    places = None
    if not text.isascii():
        raw = np.frombuffer(text.encode(), np.uint8)
        places = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
    found, least = [], 0
    for edit in sorted(edits, key=lambda e: (e["start"], e["stop"])):
        start = min(max(edit["start"], least), len(text))
        least = min(max(edit["stop"], start), len(text))
        span = (start, least) if places is None else (int(places[start]), int(places[least]))
        found.append((*span, (edit["new"] or "").encode()))
    return found


def edit_texts(counted: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Apply the column ``edits`` to texts counted before; text, ``n_tokens`` and ``tree`` follow.

    Adds ``bytes_encoded``, which is 0 for texts without edits; these keep all they had. The
    result takes further edits.
    """
    out = StructType([f for f in counted.schema if f.name not in ("edits", "bytes_encoded")]).add("bytes_encoded", "long")

    def edit(batches):
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            lengths = pc.fill_null(pc.list_value_length(columns.pop("edits")), 0).to_numpy(zero_copy_only=False)
            again = np.zeros(len(batch), np.int64)
            touched = np.flatnonzero(lengths)
            new = {text: [], "n_tokens": [], "tree": []}
            for row in touched.tolist():
                own = columns[text][row].as_py() or ""
                tree = CountTree.load(columns["tree"][row].as_py())
                edited, again[row] = edit_text(own.encode(), tree, in_bytes(own, batch.column("edits")[row].as_py()), encoder)
                for name, value in ((text, edited.decode("utf-8")), ("n_tokens", tree.total), ("tree", tree.dump())):
                    new[name].append(value)
            if len(touched):
                mask = pa.array(lengths > 0)
                for name, values in new.items():
                    columns[name] = pc.replace_with_mask(columns[name], mask, pa.array(values, columns[name].type))
            columns["bytes_encoded"] = pa.array(again)
            yield pa.RecordBatch.from_arrays([columns[name] for name in out.names], names=out.names)

    return bound_batches(counted.drop("bytes_encoded")).mapInArrow(edit, out)


def masked_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document before and after addresses and keys are masked.

    Returns ``doc_id``, ``n_tokens``, ``n_edits`` (masks applied), ``n_tokens_masked`` and
    ``bytes_encoded_again``, one row per document.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = materialize(count_texts(docs, tokenizer), "token_trees")
    masks = find_masks(counted).withColumns({"before": F.col("n_tokens"), "n_edits": F.size("edits").cast("long")})
    return edit_texts(masks, tokenizer).select(
        "doc_id", F.col("before").alias("n_tokens"), "n_edits", F.col("n_tokens").alias("n_tokens_masked"),
        F.col("bytes_encoded").alias("bytes_encoded_again"))
