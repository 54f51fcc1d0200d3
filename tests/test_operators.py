"""Operators checked against brute-force Python on small generated rows.

Inputs include a hot key holding a third of the rows, ties and nulls.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.operators import dimensions as D
from vitrine.operators import keys as K
from vitrine.operators import lookups as L
from vitrine.operators import routing as R
from vitrine.operators import sketches as S
from vitrine.operators import windows as W
from vitrine.sources.calendar import date_series


def _skewed_rows(n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}"
        rows.append((i * 10 + rng.randint(0, 9), key, rng.choice([None, 1, 2, 3, 5, 8])))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(_skewed_rows(), "ord long, key string, v int")


def test_route_rows_sends_each_row_once(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, x int")
    yes, no = R.route_rows(df, F.col("x") > 0)
    assert sorted(r.id for r in yes.collect()) == [1]
    assert sorted(r.id for r in no.collect()) == [2, 3]


def test_require_keys_and_placeholder(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, None, "b"), (3, "a", None), (4, '""', "b")],
                               "id int, p string, q string")
    ok, bad = R.require_keys(df, ["p", "q"])
    assert sorted(r.id for r in ok.collect()) == [1, 4]
    assert sorted(r.id for r in bad.collect()) == [2, 3]
    kept, rejected = R.reject_placeholder(df, "p", '""')
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert sorted(r.id for r in rejected.collect()) == [2, 4]


def test_above_average_is_exact_on_decimals(spark):
    df = spark.createDataFrame([(1, "1.00"), (2, "2.00"), (3, "3.00"), (4, None)], "id int, v string")
    df = df.withColumn("v", F.col("v").cast("decimal(18,2)"))
    assert [r.id for r in R.above_average(df, "v", df).collect()] == [3]


def test_dedupe_first_keeps_least_order(skewed):
    rows = _skewed_rows()
    expected = {}
    for o, k, v in sorted(rows):
        expected.setdefault(k, (o, k, v))
    got = {r.key: (r.ord, r.key, r.v) for r in D.dedupe_first(skewed, "key", "ord").collect()}
    assert got == expected


def test_dedupe_with_rejects_partitions_rows(skewed):
    kept, dups = D.dedupe_with_rejects(skewed, "key", "ord")
    k, d = {r.ord for r in kept.collect()}, {r.ord for r in dups.collect()}
    assert not (k & d)
    assert k | d == {r[0] for r in _skewed_rows()}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_surrogate_keys_are_dense_in_order(skewed, parts):
    out = K.assign_surrogate_keys(skewed, "sk", "ord", start_after=100, num_partitions=parts).collect()
    by_order = sorted(out, key=lambda r: r.ord)
    assert [r.sk for r in by_order] == list(range(101, 101 + len(by_order)))


def test_global_rank_matches_brute_force(skewed):
    rows = _skewed_rows()
    ranked = {r.ord: r.rank for r in K.global_rank(skewed, "v", "rank", num_partitions=4).collect()}
    # Descending, nulls first: rank = 1 + rows with a strictly better value.
    for o, _, v in rows:
        strictly_before = sum(1 for _, _, x in rows if (v is not None and (x is None or x > v)))
        assert ranked[o] == 1 + strictly_before, (o, v)


def test_detect_changes_and_upsert(spark):
    dim = spark.createDataFrame(
        [(1, "c1", "p1", "A", "x"), (2, "c2", "p2", "B", "y"), (3, "c3", "p3", "C", None)],
        "sk long, cid string, person string, city string, state string")
    source = spark.createDataFrame(
        [("c9", "p2", "B", "y"), ("c8", "p3", "C", "z"), ("c7", "p5", "E", "e"), ("c6", "p4", "D", "d")],
        "cid string, person string, city string, state string")
    labels = {r.person: (r.change, r.sk) for r in
              D.detect_changes(source, dim, "person", ["city", "state"], "sk").collect()}
    assert labels == {"p2": ("unchanged", 2), "p3": ("update", 3), "p5": ("insert", None), "p4": ("insert", None)}

    once = D.upsert_dimension(dim, source, "person", ["city", "state"], "sk", keep=["cid"])
    got = {r.person: tuple(r) for r in once.collect()}
    assert got == {
        "p1": (1, "c1", "p1", "A", "x"), "p2": (2, "c2", "p2", "B", "y"), "p3": (3, "c3", "p3", "C", "z"),
        "p4": (4, "c6", "p4", "D", "d"), "p5": (5, "c7", "p5", "E", "e")}
    twice = D.upsert_dimension(once, source, "person", ["city", "state"], "sk", keep=["cid"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_check_constraints_counts_violations(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    child = spark.createDataFrame([(1,), (3,), (None,), (3,)], "k long")
    out = {r.constraint_name: r.violations for r in
           D.check_constraints({"pk": (parent, "k")}, {"fk": (child, "k", parent, "k")}).collect()}
    assert out == {"pk": 3, "fk": 2}


def test_lookups_keep_row_count(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "id int, nk string")
    dim = spark.createDataFrame([(10, "a", "x"), (11, "a", "y"), (12, "b", "w")], "sk long, nk string, attr string")
    low = {r.id: r.attr for r in L.lookup_dimension(facts, dim, "nk", ["attr"], "sk").collect()}
    high = {r.id: r.attr for r in L.lookup_dimension(facts, dim, "nk", ["attr"], "sk", pick="highest").collect()}
    assert low == {1: "x", 2: "w", 3: None, 4: None}
    assert high == {1: "y", 2: "w", 3: None, 4: None}
    lookup = spark.createDataFrame([(5, "a", "late"), (1, "a", "early"), (2, "b", "only")], "o long, nk string, val string")
    last = {r.id: r.val for r in L.lookup_last(facts, lookup, "nk", ["val"], "o").collect()}
    assert last == {1: "late", 2: "only", 3: None, 4: None}


def test_date_series_and_date_keys(spark):
    days = date_series(spark, "2016-01-01", "2018-12-31")
    assert days.count() == 1096
    from vitrine.plans.warehouse import build_dim_date
    cal = build_dim_date(spark)
    keyed = spark.createDataFrame([("2016-01-01",), ("2018-12-31",), ("2019-01-02",), (None,)], "d string")
    keyed = keyed.withColumn("d", F.to_date("d"))
    out = {str(r.d): r.k for r in L.resolve_date_keys(keyed, cal, {"d": "k"}).collect()}
    assert out == {"2016-01-01": 1, "2018-12-31": 1096, "2019-01-02": None, "None": None}


def test_window_operators(spark):
    rows = [("s1", 2017, m, float(m * 10)) for m in range(1, 7)] + [("s2", 2018, m, float(100 - m)) for m in (3, 1, 2)]
    df = spark.createDataFrame(rows, "s string, year int, month int, sales double")
    idx = W.period_index(df, by=["s"])
    lagged = W.add_lags(idx, "sales", "month_index", (1, 2), by=["s"]).orderBy("s", "month_index").collect()
    s1 = [r for r in lagged if r.s == "s1"]
    assert [r.month_index for r in s1] == list(range(6))
    assert [r.sales_lag_1 for r in s1] == [None, 10.0, 20.0, 30.0, 40.0, 50.0]
    assert [r.sales_lag_2 for r in s1] == [None, None, 10.0, 20.0, 30.0, 40.0]
    s2 = [r for r in lagged if r.s == "s2"]
    assert [r.month for r in s2] == [1, 2, 3]

    scores = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", None), ("e", 1)], "n string, v int")
    ranks = {r.n: r.rank for r in W.rank_by(scores, "v").collect()}
    assert ranks == {"d": 1, "b": 2, "a": 3, "c": 3, "e": 5}
    top = [r.n for r in W.top_k(scores.filter("v is not null"), "v", 2, tiebreak=["n"]).collect()]
    assert top == ["b", "a"]
    ordered = [r.n for r in W.sort_rows(scores, ["v", "n"], descending=["v"]).collect()]
    assert ordered == ["d", "b", "a", "c", "e"]


def test_heavy_hitters_find_the_hot_items(spark):
    rng = random.Random(3)
    items = ["hot"] * 3000 + ["warm"] * 900 + [f"cold{rng.randint(0, 5000)}" for _ in range(5100)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    found = S.heavy_hitters(df, "item", top=5, k=500, min_share=0.05).collect()
    exact = Counter(items)
    assert [r.item for r in found] == ["hot", "warm"]
    bound = len(items) / 51
    for r in found:
        assert abs(exact[r.item] - r.n) <= bound


def test_approx_distinct_and_quantiles_are_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("x"), (F.col("id") % 2).alias("g"))
    out = df.groupBy("g").agg(S.approx_distinct("x").alias("d"),
                              S.approx_quantiles("x", [0.5]).alias("q")).collect()
    for r in out:
        assert abs(r.d - 2500) / 2500 < 0.05
        assert abs(r.q[0] - 2500) < 100
