"""Empty series, exact percentages, and reject files that keep values as they are."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import analytics, forecast, reports
from vitrine.sources import storage


def test_percentages_round_the_exact_quotient(spark):
    rows = spark.createDataFrame([(5001, 10001), (1, 3), (2, 3), (1, 800), (0, 5), (5, 5)], "part long, whole long")
    got = [str(r[0]) for r in rows.select(analytics.percentage("part", "whole")).collect()]
    assert got == ["50.00", "33.33", "66.67", "0.13", "0.00", "100.00"]


def test_empty_series_give_no_rows(spark, small_dir):
    series = reports.monthly_series(jobs.sales_extract(spark, small_dir).limit(0))
    assert reports.overall_growth(series).count() == 0
    assert reports.histogram(series).count() == 0
    assert forecast.next_period_features(forecast.forecast_features(series)).count() == 0
    assert reports.sales_chart_data(jobs.sales_extract(spark, small_dir).limit(0)).count() == 0


def test_reject_files_keep_raw_values_and_count_rows(spark, scratch):
    # Made-up values with surrounding blanks, quotes and an inner line break.
    values = [" AB ", 'say "x"; y', "two\nlines", "\tq"]
    rows = spark.createDataFrame([(v,) for v in values], "seller_id string")
    assert storage.write_rejects(rows, scratch) == len(values)
    back = spark.read.options(sep=";", header=True, multiLine=True, escape='"').csv(scratch)
    assert {r[0] for r in back.collect()} == set(values)


def test_top_products_are_within_bounds(spark, small_dir):
    found = {r["product_id"]: r["lines"] for r in jobs.approx_top_products(spark, small_dir).collect()}
    lines = jobs.RawFiles(spark, small_dir)["order_lines"].select(jobs.normalize_id("product_id").alias("p"))
    exact = Counter({r["p"]: r["count"] for r in lines.where("p is not null").groupBy("p").count().collect()})
    total = sum(exact.values())
    assert {p for p, n in exact.items() if n > total / 50} <= set(found)
    assert all(exact[p] >= total / 200 and abs(exact[p] - n) <= total / 1000 for p, n in found.items())


def test_chart_data_agrees_with_the_series(spark, small_dir):
    rows = jobs.sales_chart_data(spark, small_dir).groupBy("series").agg(F.count("*").alias("n"), F.sum("value").alias("v"))
    got = {r["series"]: (r["n"], r["v"]) for r in rows.collect()}
    series = jobs.monthly_sales_series(spark, small_dir).select(F.count("*"), F.sum("sales").cast("double")).first()
    assert got["sales"][0] == got["trend"][0] == series[0] == got["distribution"][1]
    assert abs(got["sales"][1] - series[1]) < 1e-6 and got["mean"][0] == got["median"][0] == 1
    assert got["top_categories"][0] == got["top_states"][0] == 10
