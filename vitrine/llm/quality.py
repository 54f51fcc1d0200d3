"""Quality rules: plain repetition limits, then robust multivariate outliers.

Every text gets a vector of transformed statistics. For each language and source a minimum
covariance determinant (MCD) estimate gives the centre and the spread of the cleanest half
of the documents, and documents far from it by Mahalanobis distance are rejected.

The estimate is found by concentration steps that run as Spark aggregates over all rows:
start from medians, keep the half of the group nearest to the centre, compute its mean and
covariance, and repeat. Each group is spread over several salted keys for the joins, so that
a source with a third of all documents is no single task's work.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vitrine.llm.text_arrays import (SOLID, find_words, hash_spans, keyed, map_columns, restore,
                                     set_aside, shingles, sum_by_text)
from vitrine.sources.storage import materialize

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"
#: Transformed statistics, each with the least spread (standard deviation) it is taken to have.
#: Most clean texts have no symbols and no repeats at all; the floor keeps the covariance regular
#: and says how far from nothing is still ordinary.
FEATURES = {"word_length": 0.10, "symbols": 0.045, "repeats": 0.13, "capitals": 0.08}
SALTS = 16
BROADCAST_GROUPS = 20_000
#: Columns that the work adds to a row.
WORKING = {*FEATURES, "salt", "lang_key", "source_key", "group", "fits", "centre", "inverse", "distance", "base_failed", "kept"}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_POINT = (np.arange(256) & 0xC0) != 0x80


def count_statistics(raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics of each text in a block, over its white-space separated words."""
    starts, ends, texts = find_words(raw, bounds)
    words = hash_spans(raw, starts, ends)
    n = len(bounds) - 1
    n_words = np.bincount(texts, minlength=n)

    runs, firsts = shingles(words, texts)
    keys = keyed(texts[firsts], runs)
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    covered = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        found = firsts[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + 5, -1)
    repeated = np.cumsum(covered)[:-1] > 0

    solid = SOLID[raw]
    breaks = np.flatnonzero(raw == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    full = np.flatnonzero(sum_by_text(solid, np.append(line_starts, len(raw))) > 0)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_texts = np.searchsorted(bounds, line_starts, "right") - 1
    lines = np.sort(keyed(line_texts, hash_spans(raw, line_starts, line_ends)))
    again = lines[1:][lines[1:] == lines[:-1]] >> np.uint64(48)
    return {
        "n_words": n_words,
        "word_chars": sum_by_text(solid & _POINT[raw], bounds),
        "n_symbols": sum_by_text(_SYMBOL[raw], bounds),
        "n_dup_lines": np.bincount(again.astype(np.int64), minlength=n),
        "n_repeat_words": np.bincount(texts[repeated], minlength=n),
        "n_capitals": sum_by_text(_CAPITAL[raw], bounds),
    }


def _features() -> dict[str, F.Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
    }


def _attach(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join stored one-row-per-group values to the rows of the groups.

    Up to ``BROADCAST_GROUPS`` groups, counted here, are broadcast. More are joined by shuffle,
    with a copy of each group for every salt, so that a large group is shared out.
    """
    if groups.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), keys, how)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    return rows.join(groups.withColumn("salt", salts), [*keys, "salt"], how)


def _grouped(stats: DataFrame, least: int) -> DataFrame:
    """Add ``group``, whose estimate judges a row, and ``fits``, the groups whose estimates it enters.

    The group is language and source, or where fewer than ``least`` rows pass all documents of the
    language, or else the whole table.
    """
    keys = ["lang_key", "source_key"]
    counts = materialize(stats.groupBy(*keys).agg(F.count_if(~F.col("base_failed")).alias("n")), "counts")
    languages = counts.groupBy("lang_key").agg(F.sum("n").alias("in_lang"), F.min("n").alias("fewest"))
    rare = not languages.where(F.col("in_lang") < least).isEmpty()
    own = F.when(F.col("n") >= least, F.xxhash64(*keys))
    wide = F.when(F.col("in_lang") >= least, F.xxhash64("lang_key"))
    table = F.lit(0).cast("long")
    groups = counts.join(languages, "lang_key").select(
        *keys, F.coalesce(own, wide, table).alias("group"),
        F.array_compact(F.array(own, F.when(F.col("fewest") < least, wide), F.when(F.lit(rare), table))).alias("fits"))
    return _attach(stats, materialize(groups, "groups"), keys).drop(*keys)


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(covariance: pd.Series) -> pd.Series:
    """Upper triangles of covariance matrices to whole inverses, with the floors added."""
    size = len(FEATURES)
    full = np.zeros((len(covariance), size, size))
    for k, (i, j) in enumerate(combinations_with_replacement(range(size), 2)):
        full[:, i, j] = full[:, j, i] = [row[k] for row in covariance]
    full += np.diag(np.square(list(FEATURES.values())))
    return pd.Series(list(np.linalg.inv(full).reshape(len(full), size * size)))


def _distance() -> F.Column:
    """Squared Mahalanobis distance of a row from its group's ``centre`` under ``inverse``."""
    apart = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    return sum(apart[i] * apart[j] * F.col("inverse")[i * len(apart) + j]
               for i in range(len(apart)) for j in range(len(apart)))


def shrinkage(share: float) -> float:
    """How much the covariance of the nearest ``share`` of normal data falls short of the whole.

    The closed form of the chi-square distribution with as many degrees as there are
    features, an even number.
    """
    def below(x: float, degrees: int) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))

    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, len(FEATURES)) < share else (low, middle)
    return below(low, len(FEATURES) + 2) / share


def fit_groups(stats: DataFrame, steps: int = 3, share: float = 0.5) -> DataFrame:
    """``centre`` and ``inverse`` covariance per ``group``.

    ``share`` of a group's rows form the concentrated subset, which ``steps`` concentration
    steps refine from a start at the medians with the least spreads.
    """
    pairs = list(combinations_with_replacement(FEATURES, 2))
    none = F.array(*[F.lit(0.0) for _ in pairs])
    model = (stats.groupBy("group")
             .agg(*[F.percentile_approx(n, 0.5, 1000).alias(n) for n in FEATURES])
             .select("group", F.array(*FEATURES).alias("centre"), none.alias("covariance")))
    for _ in range(steps):
        model = materialize(model.select("group", "centre", _inverse("covariance").alias("inverse")), "mcd")
        near = _attach(stats, model, ["group"]).withColumn("distance", _distance())
        limits = near.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        near = _attach(near, materialize(limits, "limits"), ["group"]).where("distance <= limit")
        spread = [(F.covar_pop(a, b) / shrinkage(share)).alias(f"c{k}") for k, (a, b) in enumerate(pairs)]
        model = near.groupBy("group").agg(*[F.avg(n).alias(n) for n in FEATURES], *spread).select(
            "group", F.array(*FEATURES).alias("centre"),
            F.array(*[f"c{k}" for k in range(len(pairs))]).alias("covariance"))
    return materialize(model.select("group", "centre", _inverse("covariance").alias("inverse")), "mcd")


def score_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  keep: list[str] | None = None, least: int = 200, cutoff: float = 30.0) -> DataFrame:
    """Statistics and verdict of every document, beside the columns ``keep`` (all by default).

    ``base_failed``: under 10 words, or over a fifth of the words in repeated 5-word runs.
    ``kept``: not failed, and no outlier (``distance`` above ``cutoff``) among the documents
    of its language and source. A group with fewer than ``least`` sound documents is judged among
    all of its language, and where these are too few among the whole table, of any size. Null languages
    and sources are groups of their own, a null text has no words, repeated rows are judged
    row by row, and columns of ``docs`` named like a new one are replaced. ``cutoff`` lies
    above the 99.9 % point of normal data (18.5), as statistics of clean prose have long tails.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in WORKING]
    stats = map_columns(docs.withColumns({"lang_key": F.xxhash64(F.col(lang).isNull(), lang),
                                          "source_key": F.xxhash64(F.col(source).isNull(), source)}),
                        count_statistics, text, STATISTICS, [*keep, "lang_key", "source_key"])
    stats = stats.withColumns({
        "base_failed": F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"),
        "salt": F.monotonically_increasing_id() % SALTS, **_features()})
    stats = _grouped(materialize(stats, "statistics"), least)
    model = fit_groups(stats.where("not base_failed").select(F.explode("fits").alias("group"), "salt", *FEATURES))
    scored = _attach(stats, model, ["group"], "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return scored.withColumn("kept", kept).drop(*FEATURES, "salt", "group", "fits", "centre", "inverse")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics, base rule and outlier verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_quality(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    used = ("text", "lang", "source")
    return restore(score_quality(set_aside(docs, *used)).where("kept"), docs, *used)
