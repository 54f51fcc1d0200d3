"""Token ids of short pieces of text, each distinct piece encoded once per worker.

A BPE tokenizer first splits text by a pattern and then merges inside each part alone, so a
text may be encoded piece by piece wherever the pattern has to split anyway. Most pieces of
natural text are seen again and again; their ids are kept in sorted arrays by hash.

Plain pieces go through the byte-pair merges of ``tiktoken``, which gives the same ids several
times faster; anything unusual goes through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from vitrine.llm.text_arrays import hash_spans, spread

BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = "</w>"
MOST_PIECES = 800_000  # kept per worker; then the store starts anew


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes pieces as the tokenizer file at ``path`` does, without adding special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(config | {"truncation": None, "padding": None}))
        self.specials = [t["content"] for t in config["added_tokens"]]
        model = config["model"]
        #: The end of a word is a byte that UTF-8 never uses.
        self.end = b"\xff" if model["end_of_word_suffix"] else b""
        pattern = BYTE_LEVEL_SPLIT
        if self.end:
            pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        byte_of = _byte_of_symbol()

        def spell(symbol: str) -> bytes:
            if self.end and symbol.endswith(WORD_END):
                return bytes(byte_of[c] for c in symbol.removesuffix(WORD_END)) + self.end
            return bytes(byte_of[c] for c in symbol)

        ranks = {bytes([b]): b for b in range(256)}
        if self.end:
            ranks |= {bytes([b]) + self.end: 256 + b for b in range(256)}
        for left, right in model["merges"]:
            ranks.setdefault(spell(left) + spell(right), len(ranks))
        core = tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.merge, self.split_and_merge = core.encode_single_piece, core.encode_to_tiktoken_buffer
        self.ids = np.zeros(len(ranks), np.uint32)
        for symbol, number in model["vocab"].items():
            self.ids[ranks[spell(symbol)]] = number
        self.spellings = {number: spell(symbol) for symbol, number in model["vocab"].items()}
        self.spellings |= {t["id"]: t["content"].encode() for t in config["added_tokens"]}
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1, np.uint64)
        self.places = np.zeros(1, np.int32)  # of each key, in the order of arrival
        self.starts, self.sizes = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self.stored = np.zeros(0, np.uint32)

    def encode_piece(self, piece: str) -> np.ndarray:
        """Ids of one piece of text."""
        if (not piece.isascii() and max(piece) >= "ɐ") or any(s in piece for s in self.specials):
            return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.uint32)
        if self.end:
            piece = piece.lower()
        ranks = []
        for part in self.split(piece):
            ranks += self.merge(part.encode() + self.end)
        return self.ids[ranks] if ranks else np.zeros(0, np.uint32)

    def encode(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces [start, end) of ``raw`` in a row, and how many each piece has."""
        hashes, firsts, inverse = np.unique(hash_spans(raw, starts, ends), return_index=True,
                                            return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        new = np.flatnonzero(self.keys[at] != hashes)
        if len(new):
            if len(self.keys) > MOST_PIECES:
                self._forget()
                new = np.arange(len(hashes))
            data = raw.tobytes()
            found = [self.encode_piece(data[s:e].decode("utf-8"))
                     for s, e in zip(starts[firsts[new]].tolist(), ends[firsts[new]].tolist())]
            sizes = np.array([len(ids) for ids in found], np.int32)
            self.starts = np.concatenate([self.starts, len(self.stored) + np.cumsum(sizes, dtype=np.int32) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.stored = np.concatenate([self.stored, *found])
            keys = np.concatenate([self.keys, hashes[new]])
            places = np.concatenate([self.places, np.arange(len(self.starts) - len(new), len(self.starts), dtype=np.int32)])
            order = np.argsort(keys, kind="stable")
            self.keys, self.places = keys[order], places[order]
            at = np.searchsorted(self.keys, hashes)
        places = self.places[at][inverse]
        sizes = self.sizes[places]
        return self.stored[spread(self.starts[places], sizes)], sizes


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; what it has seen serves later tasks too."""
    return PieceEncoder(path)
