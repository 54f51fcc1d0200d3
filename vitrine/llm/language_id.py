"""Language identification with character language models.

For each language an interpolated Kneser-Ney model over character 5-grams gives the
probability of every character after the four before it. A text is assigned to the language
with the lowest cross-entropy per character, and rejected when even that lies far above what
texts of the language showed in calibration.

The models of all languages share sorted arrays of n-gram codes with one column of log
probabilities per language, so scoring a character is one binary search, whatever the number
of languages.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import (blocks, bound_batches, map_columns, restore, set_aside,
                                     sum_by_text)

ORDER = 5
BITS = 12  # of a character within an n-gram code; larger code points are folded
UNKNOWN = "und"
#: Nats per character above the calibrated mean that are always accepted, and the deviations on top.
SLACK, DEVIATIONS = 0.4, 6.0


def _letter(code: int) -> int:
    """A letter or mark in lower case, a blank for anything else."""
    char = chr(code)
    if unicodedata.category(char)[0] not in "LM":
        return 32
    return ord(char.lower()[0])


_LETTERS = np.array([_letter(code) for code in range(1 << 16)], np.uint32)
_IS_LETTER = np.array([chr(code).isalpha() for code in range(1 << 16)])


def read_characters(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of the texts of a block, their new bounds, and each text's number of letters.

    Letters are lower-cased, any run of other characters is one blank, and every text is
    preceded by ``ORDER - 1`` blanks, so that no n-gram reaches into the text before.
    """
    points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    firsts = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=firsts[1:])
    bounds = firsts[bounds]
    low = np.minimum(points, 0xFFFF)
    codes, letters = _LETTERS[low], _IS_LETTER[low]
    far = np.flatnonzero(points > 0xFFFF)
    codes[far] = [_letter(p) for p in points[far]]
    letters[far] = [chr(p).isalpha() for p in points[far]]

    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    kept = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    new = kept[bounds] + (ORDER - 1) * np.arange(len(bounds))
    stream = np.full(new[-1], 32, np.uint64)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(kept[bounds]))
    stream[np.arange(len(texts)) + (ORDER - 1) * (texts + 1)] = codes[keep] & ((1 << BITS) - 1)
    return stream, new, sum_by_text(letters, bounds)


def ngram_codes(stream: np.ndarray, order: int) -> np.ndarray:
    """Code of the n-gram that ends at each character; the first ones are cut short."""
    codes = stream.copy()
    for back in range(1, order):
        codes[back:] |= stream[:-back] << np.uint64(BITS * back)
    return codes


def _at(codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in sorted ``codes``, and whether they are there."""
    places = np.minimum(np.searchsorted(codes, keys), len(codes) - 1)
    return places, codes[places] == keys


@dataclass
class LanguageModels:
    """Kneser-Ney models of several languages over shared sorted arrays.

    For each order from 1 to ``ORDER``: ``grams`` and their ``logs`` (a column per language),
    and ``contexts`` with the log weight that a missing n-gram leaves to the next lower order.
    ``mean`` and ``spread`` calibrate the cross-entropy of each language.
    """

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: float
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """Fit to each language's 5-gram codes and their counts."""
        languages = sorted(counts)
        levels = [{name: counts[name] for name in languages}]
        for order in range(ORDER - 1, 0, -1):  # how many different characters precede each n-gram
            mask = np.uint64((1 << (BITS * order)) - 1)
            levels.insert(0, {name: np.unique(levels[0][name][0] & mask, return_counts=True)
                              for name in languages})
        alphabet = len(np.unique(np.concatenate([codes for codes, _ in levels[0].values()]))) + 1
        out = cls(languages, [], [], [], [], -np.log(alphabet))
        for order, level in enumerate(levels, 1):
            grams = np.unique(np.concatenate([codes for codes, _ in level.values()]))
            contexts, inside = np.unique(grams >> np.uint64(BITS), return_inverse=True)
            chances = np.empty((len(grams), len(languages)))
            weights = np.ones((len(contexts), len(languages)))
            for column, name in enumerate(languages):
                codes, seen = level[name]
                found = np.zeros(len(grams))
                found[np.searchsorted(grams, codes)] = seen
                ones, twos = np.count_nonzero(seen == 1), np.count_nonzero(seen == 2)
                discount = ones / (ones + 2 * twos) if ones and twos else 0.5
                total = np.bincount(inside, found, len(contexts))
                kinds = np.bincount(inside, found > 0, len(contexts))
                known = total > 0
                weights[known, column] = discount * kinds[known] / total[known]
                lower = np.full(len(grams), 1 / alphabet)
                if order > 1:
                    mask = np.uint64((1 << (BITS * (order - 1))) - 1)
                    lower = np.exp(out.logs[-1][np.searchsorted(out.grams[-1], grams & mask), column])
                chances[:, column] = (np.maximum(found - discount, 0) / np.maximum(total, 1)[inside]
                                      + weights[inside, column] * lower)
            out.grams.append(grams)
            out.logs.append(np.log(chances).astype(np.float32))
            out.contexts.append(contexts)
            out.weights.append(np.log(weights).astype(np.float32))
        return out

    def entropies(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text (rows) and language, and letter counts."""
        stream, bounds, letters = read_characters(raw, bounds)
        codes = ngram_codes(stream, ORDER)
        places, hit = _at(self.grams[-1], codes)
        logs = self.logs[-1][places]
        left = np.flatnonzero(~hit)
        carried = np.zeros((len(left), len(self.languages)), np.float32)
        for order in range(ORDER, 0, -1):
            keys = codes[left] & np.uint64((1 << (BITS * order)) - 1)
            places, hit = _at(self.grams[order - 1], keys)
            logs[left[hit]] = carried[hit] + self.logs[order - 1][places[hit]]
            left, carried, keys = left[~hit], carried[~hit], keys[~hit]
            places, hit = _at(self.contexts[order - 1], keys >> np.uint64(BITS))
            carried[hit] += self.weights[order - 1][places[hit]]
        logs[left] = carried + self.floor
        sizes = np.maximum(np.diff(bounds) - (ORDER - 1), 1)
        inner = np.ones(len(stream), bool)  # the blanks before a text don't count
        for blank in range(ORDER - 1):
            inner[bounds[:-1] + blank] = False
        sums = [sum_by_text(np.where(inner, logs[:, k], 0).astype(np.float64), bounds)
                for k in range(len(self.languages))]
        return -np.stack(sums, 1) / sizes[:, None], letters

    def identify(self, raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """``lang_pred``, ``score`` and ``accepted`` of each text."""
        entropies, letters = self.entropies(raw, bounds)
        best = entropies.argmin(1)
        rows = np.arange(len(best))
        evidence = np.minimum(letters, 100)[:, None]
        odds = np.exp(-evidence * (entropies - entropies[rows, best][:, None])).sum(1)
        limit = self.mean[best] + SLACK + DEVIATIONS * self.spread[best] / np.sqrt(np.maximum(letters, 1))
        some = letters > 0
        return {"lang_pred": np.where(some, np.array(self.languages, object)[best], UNKNOWN),
                "score": np.where(some, 1 / odds, 0.0),
                "accepted": some & (entropies[rows, best] <= limit)}


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = 2500, seed: int = 5) -> LanguageModels | None:
    """Fit the models to about ``per_language`` random labelled documents of each language.

    The sample bounds the models' size and what reaches the driver: the summed 5-gram counts.
    Four fifths of it are counted and the rest calibrates the rejection. Rows without text or
    language are left out; None comes back when no row is left.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))])
    rows = (rows.withColumn("draw", F.rand(seed)).where(F.col("draw") < share[F.col("lang")])
            .withColumn("tried", F.col("draw") >= 0.8 * share[F.col("lang")]).where("text is not null"))

    languages = sorted(sizes)

    def count(batches):
        for batch in batches:
            names, texts = np.array(batch.column("lang").to_pylist(), object), batch.column("text")
            for name in sorted(set(names)):
                for _, _, raw, bounds in blocks(texts.filter(pa.array(names == name)), 4 << 20):
                    stream, bounds, _ = read_characters(raw, bounds)
                    inner = np.ones(len(stream), bool)
                    for blank in range(ORDER - 1):
                        inner[bounds[:-1] + blank] = False
                    codes, n = np.unique(ngram_codes(stream, ORDER)[inner], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"number": np.full(len(codes), languages.index(name), np.int32), "code": codes.view(np.int64), "n": n})

    counted = (bound_batches(rows).where("not tried").select("lang", "text")
               .mapInArrow(count, "number int, code long, n long")
               .groupBy("number", "code").agg(F.sum("n").alias("n")).toArrow().sort_by("code"))
    if not len(counted):
        return None
    numbers, codes, seen = (counted.column(c).to_numpy() for c in ("number", "code", "n"))
    models = LanguageModels.from_counts({
        languages[k]: (codes[numbers == k].view(np.uint64), seen[numbers == k]) for k in np.unique(numbers)})

    def measure(raw, bounds):
        entropies, letters = models.entropies(raw, bounds)
        return {"entropy": entropies.min(1), "letters": letters}

    tried = map_columns(rows.where("tried"), measure, "text", "entropy double, letters long",
                        ["lang"]).where("letters > 0").toPandas()
    models.mean, models.spread = np.full((2, len(models.languages)), np.inf)
    for column, name in enumerate(models.languages):
        part = tried[tried["lang"] == name]
        if len(part):
            models.mean[column] = part["entropy"].mean()
            apart = (part["entropy"] - models.mean[column]) * np.sqrt(part["letters"])
            models.spread[column] = np.sqrt(np.mean(apart ** 2))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1, against the other languages) and ``accepted``.

    The columns ``keep`` (all by default) come back too, but for ones named like a new column.
    A text that is null or has no letter is ``und`` and not accepted, as is every text when
    there are no models. Equal texts get equal answers; ties go to the first language by name.
    """
    def identify(raw, bounds):
        if models is None:
            n = len(bounds) - 1
            return {"lang_pred": [UNKNOWN] * n, "score": np.zeros(n), "accepted": np.zeros(n, bool)}
        return models.identify(raw, bounds)

    return map_columns(docs, identify, text, "lang_pred string, score double, accepted boolean", keep)


def held_out_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from models that saw three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    models = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), models, keep=["doc_id", "held_out"])


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is accepted; a missing ``lang`` is filled in."""
    models = fit_languages(docs)
    found = identify_languages(set_aside(docs, "text", "lang"), models)
    found = found.where("accepted").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return restore(found, docs, "text", "lang")
