"""Operators over documents against plain Python on small rows, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import (bpe, chunk_dedup, language_id, near_duplicates, packing, quality, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, others int"
# Made-up texts: no words, white space of all kinds, special tokens, scripts, repeats.
ODD = [None, "", " \n\t", "x", "a  b\n\n c", "a <|endoftext|> b", "Ünï cödé\u0085 x", "日本語 テキスト　全角", "it's IT'S 12ab",
       "one two three four", "one two three four five", "ONE two three four five", "🙂 🙂🙂", "a\r\nb\x1cc"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(draw: np.random.Generator, n: int, letters: str = "aeioulnrst") -> list[str]:
    return ["".join(draw.choice(list(letters), draw.integers(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, prose in two made-up languages, near copies, exact copies, and repeated or missing ids."""
    draw, rows = np.random.default_rng(4), []
    texts = list(ODD)
    for number in range(60):
        text = prose(draw, 120, "aeioulnrst" if number % 2 else "aäöüskhtzw")
        texts.append(" ".join(text))
        if number % 6 == 0:
            for changes in (0, 1, 2, 6, 30):
                copy = list(text)
                for place in draw.choice(120, changes, replace=False):
                    copy[place] = "changed"
                texts.append(" ".join(copy))
    passage = " ".join(prose(draw, 60))
    texts += [" ".join([*prose(draw, 40), passage, *prose(draw, 30)]) for _ in range(4)]
    for doc_id, text in enumerate(texts):
        lang = None if doc_id % 9 == 0 else "de" if re.search("[äöü]", text or "") else "en"
        rows.append((doc_id, text, lang, "s", 1, "clash", 7))
    rows += [rows[20], (None, texts[20], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def byte_level() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.BYTE_LEVEL)


def test_statistics_match_a_plain_count(docs):
    got = quality.score_quality(docs, keep=["doc_id", "text"]).collect()
    assert len(got) == docs.count()
    for row in got:
        own = words(row["text"])
        runs = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        repeated = {j for i in range(len(own) - 4) if runs[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (row["text"] or "").split("\n") if words(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", row["text"] or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))


def test_outliers_go_and_clean_documents_stay(spark):
    draw = np.random.default_rng(8)
    rows = [(i, " ".join(w + "#$" * (i % 50 == 0) for w in prose(draw, 80)), "en", "s") for i in range(600)]
    got = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in got.collect()} == {i for i in range(600) if i % 50}


def test_small_groups_are_judged_by_wider_ones(spark):
    """Made-up texts, with symbols in the last of a small source, a rare language and a small table."""
    draw = np.random.default_rng(9)
    groups = [("en", "large")] * 400 + [("en", "small")] * 10 + [("xx", "rare")] * 10
    rows = [(i, " ".join(w + "#$" * (i in (409, 419)) for w in prose(draw, 80)), *g) for i, g in enumerate(groups)]
    for part, junk in ((rows, {409, 419}), (rows[380:410], {409})):
        table = spark.createDataFrame(part, "doc_id long, text string, lang string, source string")
        got = quality.score_quality(table).collect()
        assert len(got) == len(part) and all(r["distance"] is not None for r in got)
        assert {r["doc_id"] for r in got if not r["kept"]} == junk


def test_languages_are_told_apart_and_strangers_rejected(docs):
    models = language_id.fit_languages(docs)
    got = language_id.identify_languages(docs, models).collect()
    for row in got:
        letters = sum(c.isalpha() for c in row["text"] or "")
        assert (row["lang_pred"] == "und") == (letters == 0) and 0 <= row["score"] <= 1
        if letters > 300:
            assert row["accepted"] and row["lang_pred"] == ("de" if re.search("[äöü]", row["text"]) else "en")
    strange = docs.sparkSession.createDataFrame([("bcdfgjqvx " * 30,)], "text string")
    assert not language_id.identify_languages(strange, models).first()["accepted"]
    assert language_id.fit_languages(docs.limit(0)) is None


def test_outliers_are_found_where_they_abound(spark):
    # Made-up source in which two of five documents are symbols and capitals.
    draw, rows = np.random.default_rng(1), []
    for doc_id in range(500):
        junk = doc_id % 5 < 2
        words_of = prose(draw, 60) if not junk else ["".join(draw.choice(list("AB#$%"), draw.integers(8, 20))) for _ in range(40)]
        rows.append((doc_id, " ".join(words_of), "en", "s"))
    got = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert all(r["kept"] == (r["doc_id"] % 5 >= 2) for r in got.collect())


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.where("doc_id is not null").distinct().collect()
    sets = {}
    for row in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(row["text"])]
        sets[row["doc_id"]] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:  # smallest id reachable, by plain relaxation
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        if row["doc_id"] is None:
            assert row["kept"] and row["component_id"] is None
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])


@pytest.mark.parametrize("whole", [near_duplicates.WHOLE, 2000])
def test_close_pairs_are_found_in_a_family_of_looser_ones(spark, monkeypatch, whole):
    """Made-up forms with a similarity of 0.76, each with one copy that is 0.86 like it.

    With the smaller ``whole``, their regions are too large to be compared whole.
    """
    monkeypatch.setattr(near_duplicates, "WHOLE", whole)
    form, rows = [f"form{i}" for i in range(260)], []
    for number in range(700):
        own = [f"own{number}x{i}" for i in range(41)]
        new = [f"new{number}x{i}" for i in range(22)]
        rows += [(number, " ".join(form + own)), (number + 1000, " ".join(form + own[:19] + new))]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {doc_id: doc_id % 1000 for doc_id, _ in rows}


def test_one_of_two_documents_stays_from_a_similarity_of_four_fifths(spark):
    words_of = [f"w{i}" for i in range(104)]
    texts = [words_of, words_of[:94] + [f"x{i}" for i in range(10)], words_of[:90] + [f"y{i}" for i in range(14)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).orderBy("doc_id").collect()] == [0, 2]


def test_repeated_passages_stay_once(docs):
    got = {r["doc_id"]: r for r in chunk_dedup.remove_repeats(docs).where("doc_id is not null").collect()}
    last = sorted(got)[-4:]
    assert got[last[0]]["removed_words"] == 0 and got[last[0]]["n_words"] == "clash"
    for doc_id in last[1:]:
        assert 35 <= got[doc_id]["removed_words"] <= 60
        assert len(words(got[doc_id]["text"])) == 130 - got[doc_id]["removed_words"]
    assert got[0]["text"] is None


def test_passages_of_scripts_without_blanks_stay_once(spark):
    # Made-up strings of characters, not real sentences.
    draw = np.random.default_rng(8)
    for first in (0x4E00, 0x0E01, 0x20000):
        own = ["".join(map(chr, first + draw.integers(0, 40, 300))) for _ in range(3)]
        passage = "".join(map(chr, first + draw.integers(0, 40, 200)))
        texts = [own[0] + passage, own[1][:100] + passage + "。 end " + own[1][100:], own[2]]
        got = chunk_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        got = {r["doc_id"]: r for r in got.collect()}
        assert got[0]["text"] == texts[0] and got[2]["text"] == texts[2]
        left = len(got[1]["text"]) - len(texts[1]) + len(passage)
        assert 0 <= left <= 50 and got[1]["text"].startswith(own[1][:100]) and got[1]["text"].endswith(own[1][100:])
        assert abs(got[1]["removed_words"] - (len(passage) - left) / 2) < 1


def test_ids_and_texts_round_trip(docs, byte_level):
    tokenizer = Tokenizer.from_file(byte_level)
    for row in bpe.decode_ids(bpe.encode_texts(docs, byte_level), byte_level).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == (row["text"] or "")


def test_joins_inside_words_and_scripts_are_repaired(byte_level):
    encoder, tokenizer, draw = bpe.chunk_encoder(byte_level), Tokenizer.from_file(byte_level), np.random.default_rng(1)
    letters = ["a", "word", " ", "  ", "\n", "'", "'s", "'r", "e", "ll", "1", ".", "é", "日本", "мир", "🙂", "\u00a0", "\u3000", "\x1c"]
    for _ in range(3000):
        chunks = ["".join(draw.choice(letters, draw.integers(1, 7))) for _ in range(draw.integers(1, 7))]
        ids = tokenizer.encode("".join(chunks), add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode_chunks(chunks), "<u4").tolist() == ids, chunks


def test_a_chunk_that_documents_share_is_encoded_once(byte_level, monkeypatch):
    encoder, read = bpe.ChunkEncoder(byte_level), []
    monkeypatch.setattr(bpe.ChunkEncoder, "read", lambda self, text, plain=bpe.ChunkEncoder.read: read.append(text) or plain(self, text))
    shared = " ".join(prose(np.random.default_rng(8), 300))
    for opening in ("", "other words first, ", "x"):
        text = (opening + shared).encode()
        ends = bpe.chunk_ends(np.frombuffer(text, np.uint8), np.array([0, len(text)])).tolist()
        encoder.encode_chunks([text[s:e].decode() for s, e in zip([0, *ends], ends)])
    assert sum(map(len, read)) < 2 * len(shared)


def test_very_long_texts_keep_their_ids(spark, byte_level):
    draw, tokenizer = np.random.default_rng(6), Tokenizer.from_file(byte_level)
    texts = [" ".join(prose(draw, 250_000)), "".join(prose(draw, 3_000)), "é" * 5_000, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_texts(rows, byte_level).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids


def test_counts_follow_one_edit_after_another(byte_level):
    encoder, tokenizer, draw = bpe.chunk_encoder(byte_level), Tokenizer.from_file(byte_level), np.random.default_rng(5)
    for _ in range(150):
        text = "".join(draw.choice(["a", "word", " ", "  ", "\n", "'s", "é", "1", "日", "\u3000"], draw.integers(0, 200)))
        tree = token_counts.CountTree(token_counts.count_leaves(text.encode(), encoder)[0])
        for _ in range(4):
            places = np.sort(draw.integers(0, len(text) + 1, 2 * draw.integers(1, 4))).tolist()
            edits = [{"start": start, "stop": stop, "new": str(draw.choice(["", " ", "new", "\n\n", "some more words " * 30]))}
                     for start, stop in zip(places[::2], places[1::2])]
            data, _ = token_counts.edit_text(text.encode(), tree, token_counts.in_bytes(text, edits), encoder)
            for edit in reversed(edits):
                text = text[:edit["start"]] + edit["new"] + text[edit["stop"]:]
            assert data.decode() == text
            tree = token_counts.CountTree.load(tree.dump())
            assert tree.total == len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert tree.sums[1, 0] == len(data)


def test_a_second_edit_encodes_only_its_surroundings(spark, byte_level, scratch):
    tokenizer, text = Tokenizer.from_file(byte_level), " ".join(prose(np.random.default_rng(2), 5_000))
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "short", None)], "doc_id long, text string, tree string")
    table = token_counts.count_texts(rows, byte_level)
    for number, place in enumerate((9_000, 9_010, len(text) + 50)):
        table.write.parquet(f"{scratch}/{number}")
        edits = spark.createDataFrame([(1, place, place + 3, "é new"), (2, 0, 0, "from nothing"), (3, 1, 99, None), (3, None, 2, "lost"), (4, 0, 1, "nowhere")],
                                      "doc_id long, start long, stop long, new string")
        table = token_counts.edit_texts(token_counts.attach_edits(spark.read.parquet(f"{scratch}/{number}"), edits), byte_level)
        text = text[:place] + "é new" + text[place + 3:]
        found = {row["doc_id"]: row for row in table.collect()}
        assert found[1]["text"] == text and found[3]["text"] == "s" and found[2]["text"] == "from nothing" * (number + 1)
        assert 0 < found[1]["bytes_encoded"] < 600
        for row in found.values():
            assert row["n_tokens"] == len(tokenizer.encode(row["text"], add_special_tokens=False).ids)


def test_masked_counts_are_those_of_the_masked_text(spark, byte_level, scratch):
    tokenizer, key = Tokenizer.from_file(byte_level), "0123456789abcdef" * 2
    # Made-up addresses and keys.
    texts = [None, "", "no mask", f"key {key}.", f"{key}0 and a.b+c@mail.example.org, x@y", "a@b.c d@e.f", "é@ü.de " + "x" * 90 + "@b.cd"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = token_counts.masked_token_counts(spark, scratch, byte_level).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        data, edits = text.encode(), 0
        for name, pattern in token_counts.MASKS.items():
            data, found = re.subn(pattern.encode(), b"<%s>" % name.encode(), data)
            edits += found
        counts = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in (text, data.decode())]
        assert [row["n_tokens"], row["n_tokens_masked"], row["n_edits"]] == [*counts, edits], text


def test_packing_keeps_every_id_in_place(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_LEVEL)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, length=64).toPandas()
    rows["size"] = rows["ids"].str.len() // 4
    assert (rows["size"] == rows["length"]).all() and rows.groupby("sequence_id")["size"].sum().max() <= 64
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == np.append(0, part["size"].cumsum())[:-1].tolist()
    expected = Counter(token for row in docs.collect()
                       for token in tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2])
    assert Counter(np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()) == expected
    one = rows[rows["doc_id"] == 30].sort_values("start")
    text = docs.where("doc_id = 30").first()["text"]
    assert np.frombuffer(b"".join(one["ids"]), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("parts", ["1", "60"])
def test_only_the_last_sequence_is_padded(spark, docs, parts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_LEVEL)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        rows = packing.pack_documents(docs, path, length=64).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    filled = rows.groupby("sequence_id")["length"].sum()
    assert filled.index.tolist() == list(range(len(filled))) and (filled[:-1] == 64).all()


def test_the_curve_moves_one_step_at_a_time():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_stages_return_documents_and_take_empty_tables(spark, docs):
    import corpus_pipeline

    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, "")
            assert kept.columns == table.columns and kept.count() <= table.count(), name
            if table is docs:
                assert {r["n_words"] for r in kept.collect()} <= {"clash", None}
        assert corpus_pipeline.pack_sequences(spark, table, "").count() >= table.count()
