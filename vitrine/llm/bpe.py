"""BPE encoding and decoding of whole texts, with encoded chunks shared across documents.

A rolling hash cuts texts into chunks that are alike wherever the same passage stands, and each
worker encodes a chunk that it has seen before only once. A cut may fall anywhere, even inside a
word, so every join is repaired: the last parts of the text so far are encoded again together
with the beginning of the next chunk, until a part ends where one of that chunk's own parts
begins. The tokenizer splits a text from left to right and merges inside each part alone, so
from there on the stored ids are exactly those of the whole text. Where no such place is near,
both sides are encoded as one.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.chunk_dedup import gear_hashes
from vitrine.llm.pieces import PieceEncoder, piece_encoder
from vitrine.llm.text_arrays import map_columns, spread

CHUNK_BYTES = 256  # on average
HEAD_PARTS = 4  # parts at a chunk's beginning where a join may come to agree with it
#: Characters after a part that the split pattern may look at, as in ``'re``.
LOOKAHEAD = 2
MOST_CHUNKS, MOST_PARTS = 100_000, 400_000  # kept per worker; then the store starts anew
BYTE_LEVEL = "byte_bpe_50k.json"


def chunk_ends(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the chunks of a block's texts end, in order: at low hashes between two characters."""
    ends = np.zeros(len(raw) + 1, bool)
    ends[1:-1] = (gear_hashes(raw)[:-1] < (1 << 16) // CHUNK_BYTES) & (raw[1:] & 0xC0 != 0x80)
    ends[bounds] = True
    ends[0] = False
    return np.flatnonzero(ends)


class Chunk(NamedTuple):
    """Ids of a chunk's parts up to ``safe``; what follows may still change the parts after it.

    ``head`` holds the places where its first parts begin, each with the bytes of ids before it.
    """

    ids: bytes
    safe: int
    head: dict[int, int]


class PartIds(dict):
    """Ids of the parts into which the tokenizer splits texts, as little-endian bytes."""

    def __init__(self, encoder: PieceEncoder) -> None:
        super().__init__()
        self.merge = encoder.merge
        self.of_rank = [number.tobytes() for number in encoder.ids.astype("<u4")]

    def __missing__(self, part: str) -> bytes:
        ids = b"".join([self.of_rank[rank] for rank in self.merge(part.encode())])
        if len(part) <= 64:
            if len(self) >= MOST_PARTS:
                self.clear()
            self[part] = ids
        return ids


class ChunkEncoder:
    """Encodes texts chunk by chunk as the byte-level tokenizer file at ``path`` does."""

    def __init__(self, path: str) -> None:
        self.encoder = piece_encoder(path)
        self.ids_of = PartIds(self.encoder).__getitem__
        self.specials = re.compile("|".join(map(re.escape, self.encoder.specials)) or r"(?!)")
        self.chunks: dict[str, Chunk] = {}
        spellings = self.encoder.spellings
        self.sizes = np.array([len(spellings.get(n, b"")) for n in range(max(spellings) + 1)])  # bytes of each token

    def split(self, text: str) -> list[str]:
        """The parts that are merged apart. Letters of later scripts are told by the library itself."""
        if text.isascii() or max(text) < "ɐ":
            return self.encoder.split(text)
        return [text[s:e] for _, (s, e) in self.encoder.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def read(self, text: str) -> Chunk:
        """Encode a chunk by itself."""
        parts = self.split(text)
        ids = list(map(self.ids_of, parts))
        safe, sure = len(text), len(parts)
        while sure and safe > len(text) - LOOKAHEAD:
            sure -= 1
            safe -= len(parts[sure])
        head, start, size = {}, 0, 0
        for number in range(min(HEAD_PARTS, sure) + 1):
            if start + LOOKAHEAD <= len(text):
                head[start] = size
            if number < sure:
                start += len(parts[number])
                size += len(ids[number])
        return Chunk(b"".join(ids[:sure]), safe, head)

    def stored(self, text: str) -> Chunk:
        """The chunk as encoded when it was first seen."""
        chunk = self.chunks.get(text)
        if chunk is None:
            if len(self.chunks) >= MOST_CHUNKS:
                self.chunks.clear()
            chunk = self.read(text)
            if len(text) <= 16 * CHUNK_BYTES:
                self.chunks[text] = chunk
        return chunk

    def join(self, rest: str, text: str, chunk: Chunk) -> tuple[bytes, int] | None:
        """Encode ``rest`` again with the beginning of the chunk ``text`` after it.

        Returns the ids up to the first place where both agree and how many bytes of the chunk's
        own ids they replace, or nothing if they do not agree within its head.
        """
        if not rest:
            return b"", 0
        ids, end = [], -len(rest)
        for part in self.split(rest + text[:max(chunk.head, default=-LOOKAHEAD) + LOOKAHEAD]):
            ids.append(self.ids_of(part))
            end += len(part)
            if end in chunk.head:
                return b"".join(ids), chunk.head[end]
        return None

    def encode_chunks(self, texts: list[str]) -> bytes:
        """Ids of the text that the chunks ``texts`` make up, which holds no special tokens."""
        found, rest, at, taken = [], "", 0, 1
        while at < len(texts):
            text, joint = "".join(texts[at:at + taken]), None
            at += taken
            if taken == 1:
                chunk = self.stored(text)
                joint = self.join(rest, text, chunk)
            if joint is None:
                text = rest + text
                chunk, joint = self.read(text), (b"", 0)
                # A part that goes on and on takes in ever more chunks, so that it is read few times.
                taken = 1 if chunk.safe else 2 * taken
            found += [joint[0], chunk.ids[joint[1]:]]
            rest = text[chunk.safe:]
        return b"".join([*found, *map(self.ids_of, self.split(rest) if rest else [])])

    def numbers(self, text: str) -> np.ndarray:
        """Ids of a text in one go, with those of special tokens written out in it."""
        if (text.isascii() or max(text) < "ɐ") and not self.specials.search(text):
            return self.encoder.ids[np.frombuffer(self.encoder.split_and_merge(text, set()), np.uint32)]
        return np.array(self.encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file; its chunks serve later tasks too."""
    return ChunkEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, the token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library, readable on
    every executor. Special tokens written out in a text get their own ids, as the library does
    by default. A null text is empty and has no ids, repeated rows get the same ids, and an empty
    table stays empty. ``keep`` names the other columns to return, all by default; columns called
    ``n_tokens`` or ``ids`` are replaced.
    """
    def encode(raw, bounds):
        encoder, data = chunk_encoder(tokenizer), raw.tobytes()
        ends = chunk_ends(raw, bounds)
        places = np.searchsorted(ends, bounds, "right").tolist()
        starts, ends = [0, *ends.tolist()], ends.tolist()
        special = any(s.encode() in data for s in encoder.encoder.specials)
        ids = []
        for first, last in zip(places[:-1], places[1:]):
            texts = [data[s:e].decode("utf-8") for s, e in zip(starts[first:last], ends[first:last])]
            whole = "".join(texts) if special else ""
            ids.append(encoder.numbers(whole).astype("<u4").tobytes() if special and encoder.specials.search(whole)
                       else encoder.encode_chunks(texts))
        return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}

    return map_columns(docs, encode, text, "n_tokens long, ids binary", keep)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; bytes that are no UTF-8 become U+FFFD."""
    def decode(raw, bounds):
        spellings = piece_encoder(tokenizer).spellings
        sizes = np.zeros(max(spellings) + 1, np.int64)
        for number, spelling in spellings.items():
            sizes[number] = len(spelling)
        letters = np.frombuffer(b"".join(spellings[n] for n in sorted(spellings)), np.uint8)
        starts = np.cumsum(sizes) - sizes
        numbers = np.frombuffer(raw.tobytes(), "<u4")
        places = np.append(0, np.cumsum(sizes[numbers]))[bounds // 4]
        data = letters[spread(starts[numbers], sizes[numbers])].tobytes()
        return {"decoded": [data[s:e].decode("utf-8", "replace") for s, e in zip(places[:-1], places[1:])]}

    return map_columns(docs, decode, ids, "decoded string", keep)


def encoded_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer, keep=["doc_id"])
    return decode_ids(encoded, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
