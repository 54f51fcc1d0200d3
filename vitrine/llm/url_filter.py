"""URL filter: explicit rules first, then naive Bayes over the words of host and path.

Host names are often words run together. A unigram model learnt from page titles splits each
part of a host into its likeliest words by dynamic programming, and a multinomial naive Bayes
model over the words of host and path judges the pages that no rule covers. It learns from
the pages that the rules do cover, but not the words by which the rules themselves decide: these
tell nothing about pages elsewhere.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vitrine.sources.storage import materialize

#: Verdict, host and path. A rule fits the host with all subdomains and paths that begin alike.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
DICTIONARY = 50_000  # most frequent words that names are split into
LONGEST_WORD = 24
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_urls(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``, both empty for a null url or one without ``://``."""
    def part(n: int) -> F.Column:
        return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", n), F.lit(""))

    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def apply_rules(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits, or nulls."""
    rule = verdict = F
    for decision, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = rule.when(fits, host + path), verdict.when(fits, decision)
    return pages.withColumns({"rule": rule, "verdict": verdict})


class WordSplitter:
    """Splits names written without blanks into the likeliest words of a unigram model."""

    def __init__(self, counts: dict[str, int]) -> None:
        total = sum(counts.values()) + 1
        self.logs = {word: np.log(n / total) for word, n in counts.items()}
        self.new = np.log(1 / total)
        self.split = lru_cache(100_000)(self._split)

    def __reduce__(self):
        return _restored, (self.logs, self.new)

    def _split(self, name: str) -> tuple[str, ...]:
        """Best words by Viterbi search; an unknown word costs more with every letter."""
        scores, cuts = [0.0], [0]
        for end in range(1, len(name) + 1):
            best = max((scores[start] + self.logs.get(name[start:end], self.new - 2.3 * (end - start)), -start)
                       for start in range(max(0, end - LONGEST_WORD), end))
            scores.append(best[0])
            cuts.append(-best[1])
        words, end = [], len(name)
        while end:
            words.append(name[cuts[end]:end])
            end = cuts[end]
        return tuple(reversed(words))


def _restored(logs: dict[str, float], new: float) -> WordSplitter:
    splitter = WordSplitter({})
    splitter.logs, splitter.new = logs, new
    return splitter


def learn_words(titles: DataFrame, most: int = DICTIONARY) -> WordSplitter:
    """A splitter from the ``most`` frequent words of all rows of ``titles`` (column ``title``)."""
    words = titles.select(F.explode(F.split(F.lower("title"), r"[^\p{L}\p{N}]+")).alias("word")).where("word != ''")
    counts = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return WordSplitter({r["word"]: r["count"] for r in counts.collect()})


def add_words(pages: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Add ``words`` of host and path. The last part of the host and plain numbers are left out."""
    @F.pandas_udf(ArrayType(StringType()))
    def words(host: pd.Series, path: pd.Series) -> pd.Series:
        def of(name: str, rest: str) -> list[str]:
            parts = [p for p in re.split(r"[^\w]|_", name.rpartition(".")[0]) if p]
            found = [w for part in parts for w in splitter.split(part)]
            return found + ["/" + w for w in re.split(r"[^\w]|_", rest.lower()) if w and not w.isdigit()]
        return pd.Series([of(*pair) for pair in zip(host, path)], dtype=object)

    return pages.withColumn("words", words("host", "path"))


def words_of_rules(rules: list[tuple[str, str, str]]) -> list[str]:
    """The words of host and path, as ``add_words`` gives them, that rules look for."""
    hosts = {w for _, host, _ in rules for w in host.split(".")[:-1]}
    return sorted(hosts | {f"/{w}" for _, _, path in rules for w in path.lower().split("/") if w})


def learn_verdicts(labelled: DataFrame, ignored: list[str]) -> DataFrame:
    """What each ``word`` adds to the log odds of ``block``, its ``weight``.

    Counts cover all rows of ``labelled`` (``words`` and ``verdict``) and are smoothed by one; the
    ``ignored`` words are counted but get no weight. Both verdicts count as equally likely beforehand,
    since the share that rules block says nothing of other pages. Unless both occur there is
    nothing to tell apart, and no word has a weight.
    """
    blocked = F.count_if(F.col("verdict") == "block")
    counts = materialize(labelled.select("verdict", F.explode("words").alias("word"))
                         .groupBy("word").agg((blocked + 1).alias("block"), (F.count("*") - blocked + 1).alias("allow")), "words")
    block, allow, words = counts.agg(F.sum("block"), F.sum("allow"), F.count("*")).first()
    if not words or words in (block, allow):
        return counts.limit(0).select("word", F.lit(0.0).alias("weight"))
    return counts.where(~F.col("word").isin(ignored)).select("word", (F.log(F.col("block") / block) - F.log(F.col("allow") / allow)).alias("weight"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], splitter: WordSplitter,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``odds`` (of blocking, in logs) to ``pages``.

    A rule decides where one fits; elsewhere a page is blocked when its odds are above zero, so
    that even odds allow it, as for a null or odd url, which has no words. Repeated rows get the same verdict, and an empty table stays empty. Columns of
    ``pages`` with these names, ``words`` or ``row_number`` are replaced or left out.
    """
    known = add_words(apply_rules(split_urls(pages.drop("words", "row_number"), url), rules), splitter)
    known = materialize(known.withColumn("row_number", F.monotonically_increasing_id()), "urls")
    weights = learn_verdicts(known.where("verdict is not null"), words_of_rules(rules))
    sums = (known.select("row_number", F.explode("words").alias("word")).join(weights, "word")
            .groupBy("row_number").agg(F.sum("weight").alias("odds")))
    judged = known.drop("odds").join(sums, "row_number", "left").withColumn("odds", F.coalesce("odds", F.lit(0.0)))
    return judged.drop("words", "row_number").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("odds") > 0, "block").otherwise("allow")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    splitter = learn_words(pages.select(F.regexp_extract("html", "<title>([^<]*)", 1).alias("title")))
    return judge_urls(pages.select("page_id", "url"), RULES, splitter).select(
        "page_id", "host", "path", "rule", "verdict", "odds")
