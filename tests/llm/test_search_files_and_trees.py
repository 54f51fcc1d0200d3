"""Ranked search, token files and trees of beginnings against plain Python on small built rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrine.llm import lexical_search, token_files
from vitrine.llm.conversation_tree import number_turns, prefix_tree
from vitrine.llm.packing import WORD_LEVEL
from vitrine.llm.tree_totals import subtree_totals

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def rank_all(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every item against every document."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    frequency = Counter(term for _, b in bags for term in b)
    found = []
    for item, text, *_ in items:
        scores = []
        for doc_id, bag in bags:
            factor = 10 + 90 * bag.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * factor)) for t in set(terms(text)) if t in bag)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: odd ones, prose over few words, copies, and one of more than a megabyte."""
    draw = np.random.default_rng(8)
    words = ["Alpha", "beta", "gamma-ray", "Δelta", "日本", "x1", "été", "omega", "rho", "sigma", "tau", "phi"]
    prose = [" ".join(draw.choice(words, draw.integers(1, 30))) for _ in range(150)]
    return [None, "", " .,- \n", "<|endoftext|> end", *prose, *[prose[0]] * 40, " ".join(draw.choice(words, 200_000))]


def test_search_equals_scoring_every_pair(spark, texts, monkeypatch):
    docs = [(i, t, 5) for i, t in enumerate(texts)] + [(7, texts[7], 5), (None, "omega rho", 5)]
    items = [("a", "alpha BETA unknown", 1), ("b", None, 1), ("b", "omega, rho; omega", 1), ("c", "...", 1),
             (None, "日本 été", 1), ("d", texts[4], 1)]
    tables = [spark.createDataFrame(docs, "doc_id long, text string, rank int").repartition(5),
              spark.createDataFrame(items, "item_id string, text string, score int")]
    key = lambda r: (str(r[0]), r[3], r[1])
    for at_once in (2000, 2):  # all items in one pass, and in three
        monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
        got = lexical_search.search_documents(*tables, k=6)
        assert sorted(map(tuple, got.collect()), key=key) == sorted(rank_all(docs, items, 6), key=key)
    for docs, items in ((tables[0].limit(0), tables[1]), (tables[0], tables[1].limit(0))):
        empty = lexical_search.search_documents(docs, items)
        assert empty.columns == ["item_id", "rank", "doc_id", "score"] and empty.count() == 0


def test_token_files_give_back_every_id(spark, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_LEVEL)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)] + [(9, texts[3], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    token_files.write_token_files(docs, path, scratch, length=100)
    got = token_files.read_token_files(spark, scratch).collect()
    place, order = 0, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    got.sort(key=lambda r: r["start"])
    for row, (doc_id, text, _) in zip(got, order, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, place, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        place += len(ids)

    tokens = 0
    for part in spark.read.parquet(f"{scratch}/{token_files.FILES}").collect():
        reader = token_files.SequenceReader(f"{scratch}/{part['name']}.tokens.arrow")
        before = pa.total_allocated_bytes()
        sequences = [reader[i] for i in range(len(reader))]
        assert pa.total_allocated_bytes() - before < 1 << 16  # views, no copies
        assert all(len(ids) == len(mask) == 100 for ids, mask in sequences)
        assert all(mask.true_count == 100 for _, mask in sequences[:-1])
        flat = np.concatenate([ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences])
        assert np.array_equal(flat, reader.tokens(0, part["n_tokens"]))
        tokens += len(flat)
        with pytest.raises(IndexError):
            reader[len(reader)]
    assert tokens == place

    token_files.write_token_files(docs.limit(0), path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def plain_tree(rows: list[tuple], turnless: list[int]) -> list[tuple]:
    conversations = defaultdict(list, {c: [] for c in turnless})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in conversations.items()}
    members, children, totals, found = defaultdict(list), defaultdict(list), {}, []
    for conv_id, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if whole[c] == node)
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def test_tree_of_beginnings_matches_a_plain_one(spark):
    # Made-up chat turns: few texts, so that beginnings coincide, one long conversation and its copy.
    draw, rows = np.random.default_rng(3), []
    for conv_id in range(-40, 200):
        for turn in range(draw.integers(1, 7)):
            rows.append((conv_id, turn, ("user", "assistant")[turn % 2], "ab🙂"[:draw.integers(1, 4)], 0))
    rows += [(c, t, "user", f"turn {t}", 0) for c in (9000, 9001) for t in range(2500)]
    rows += [(300, None, None, None, 0), (300, None, "user", "x", 0), (300, 1, "user", "b", 0), (300, 1, "user", "a", 0),
             (300, 1, "user", "a", 0), (None, 0, "user", "a", 0), (301, 5, "us", "era", 0), (302, 5, "user", "a", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    turnless = spark.createDataFrame([(7000,), (0,), (None,)], "conv_id long")
    got = prefix_tree(number_turns(table), turnless)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain_tree(rows, [7000, 0])
    assert prefix_tree(number_turns(table.limit(0))).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_totals(spark, shape):
    draw = np.random.default_rng(5)
    above = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: int(draw.integers(max(0, i - 9), i))}[shape]
    parents = [None, None] + [above(i) for i in range(2, 400)]
    weights = draw.integers(0, 50, 400).tolist()
    totals = list(weights)
    for node in range(399, 1, -1):
        totals[parents[node]] += totals[node]
    table = spark.createDataFrame(list(zip(range(400), parents, weights)), "node long, parent long, weight long")
    assert dict(subtree_totals(table, ["weight"]).collect()) == dict(enumerate(totals))
