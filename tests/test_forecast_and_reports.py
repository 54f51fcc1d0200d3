"""Forecast, report and approximate jobs, which have no single exact answer.

The forecaster is checked for held-out accuracy on a series it can learn,
the band and the next-period features for consistency with their inputs,
and the approximate aggregates against exact ones.
"""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import forecast, reports


def _series(spark, values, states=("s1",)):
    rows = []
    for state in states:
        for i, v in enumerate(values):
            year, month = 2016 + (8 + i) // 12, (8 + i) % 12 + 1
            rows.append((state, year, month, float(v), 10 + i))
    df = spark.createDataFrame(rows, "customer_state string, year int, month int, sales double, orders long")
    return df.withColumn("sales", F.col("sales").cast("decimal(28,2)")).withColumn(
        "year_month", F.format_string("%d-%02d", "year", "month"))


def test_features_lags_and_next_period(spark):
    values = [100 + 10 * i for i in range(12)]
    feats = forecast.forecast_features(_series(spark, values)).orderBy("month_index").collect()
    assert [r.month_index for r in feats] == list(range(3, 12))
    for r in feats:
        i = r.month_index
        assert r.sales == values[i]
        assert (r.sales_lag_1, r.sales_lag_2, r.sales_lag_3) == (values[i - 1], values[i - 2], values[i - 3])
        assert math.isclose(r.sales_ma_3, sum(values[i - 2:i + 1]) / 3)
        assert math.isclose(r.sales_growth, values[i] / values[i - 1] - 1)
    nxt = forecast.next_period_features(forecast.forecast_features(_series(spark, values))).first()
    last = feats[-1]
    assert nxt.month_index == 12 and nxt.month_of_year == last.month_of_year % 12 + 1
    assert (nxt.sales_lag_1, nxt.sales_lag_2, nxt.sales_lag_3) == (last.sales, last.sales_lag_1, last.sales_lag_2)
    assert (nxt.sales_ma_3, nxt.sales_growth, nxt.orders) == (last.sales_ma_3, last.sales_growth, last.orders)


def test_holdout_split_and_recent_stats(spark):
    feats = forecast.forecast_features(_series(spark, range(1, 15), states=("a", "b")), ["customer_state"])
    split = forecast.holdout_split(feats, by=["customer_state"]).groupBy("customer_state", "split").count()
    counts = {(r.customer_state, r.split): r["count"] for r in split.collect()}
    assert counts == {("a", "test"): 3, ("a", "train"): 8, ("b", "test"): 3, ("b", "train"): 8}
    stats = forecast.recent_stats(feats, by=["customer_state"]).collect()
    for r in stats:
        recent = list(range(9, 15))
        mean = sum(recent) / 6
        assert math.isclose(r.recent_mean, mean)
        assert math.isclose(r.recent_std, math.sqrt(sum((x - mean) ** 2 for x in recent) / 5))


def test_forecaster_learns_a_repeating_pattern(spark):
    pattern = [100, 180, 140, 220]
    feats = forecast.forecast_features(_series(spark, pattern * 8))
    split = forecast.holdout_split(feats)
    model = forecast.fit_forecaster(split.filter("split = 'train'"), trees=30)
    scored = forecast.predict_sales(feats, model)
    metrics = {r.split: r for r in forecast.regression_metrics(scored).collect()}
    assert metrics["train"].r2 > 0.95
    assert metrics["test"].rmse < 15
    band = forecast.next_month_forecast(feats, model).first()
    assert band.lower_bound <= band.predicted <= band.upper_bound
    assert band.current_month == "2019-04"


def test_metrics_match_definitions(spark):
    scored = spark.createDataFrame([("test", 1.0, 2.0), ("test", 3.0, 3.0), ("test", 5.0, 4.0)],
                                   "split string, actual double, predicted double")
    r = forecast.regression_metrics(scored).first()
    assert math.isclose(r.rmse, math.sqrt(2 / 3))
    assert math.isclose(r.r2, 1 - 2 / 8)


def test_histogram_and_trend_match_numpy(spark):
    np = pytest.importorskip("numpy")
    values = [3.0, 7.5, 1.0, 9.0, 4.2, 4.4, 8.1, 2.2, 6.6, 5.0, 1.0, 9.0]
    series = _series(spark, values)
    hist = reports.histogram(series).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=15)
    assert [r.months for r in hist] == list(counts)
    assert all(math.isclose(r.bin_start, e) for r, e in zip(hist, edges[:-1]))
    line = reports.trend_lines(series).first()
    slope, intercept = np.polyfit(range(len(values)), values, 1)
    assert math.isclose(line.slope, slope) and math.isclose(line.intercept, intercept)
    stats = reports.summary_stats(series).first()
    assert math.isclose(stats.median_sales, float(np.median(values)))
    assert math.isclose(stats.std_sales, float(np.std(values, ddof=1)))


def test_forecast_jobs_on_delivered_tables(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    scored = jobs.predict_sales(spark, source).collect()
    assert {r.split for r in scored} == {"train", "test"}
    assert sum(r.split == "test" for r in scored) == 3
    nxt = jobs.next_month_forecast(spark, source).collect()
    assert len(nxt) == 1 and nxt[0].lower_bound <= nxt[0].predicted <= nxt[0].upper_bound
    by_state = jobs.next_month_forecast_by_state(spark, source).collect()
    assert len({r.customer_state for r in by_state}) == len(by_state) > 1


def test_business_insights_lines(spark, small_dir):
    lines = [r.text for r in jobs.business_insights_report(spark, small_dir).orderBy("line_no").collect()]
    assert re.fullmatch(r"1\. Total Revenue: R\$ [\d,]+\.\d\d across \d+ months", lines[0])
    top = {r.dimension: r for r in jobs.top_contributors(spark, small_dir).collect()}
    assert lines[1] == f"2. Best Category: '{top['category'].name}' accounts for {top['category'].share:.1f}% of revenue"
    assert lines[2] == f"3. Key Market: State '{top['state'].name}' generates {top['state'].share:.1f}% of sales"


def test_approximate_aggregates_are_near_exact(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    w_exact = jobs.loaded_warehouse(spark, source)
    f = (w_exact.fact_order_items.join(w_exact.dim_customer, "customer_key")
         .join(w_exact.dim_product.select("product_key"), "product_key")
         .join(w_exact.dim_date, "date_key"))
    exact = {(r.year, r.month): (r.b, r.o) for r in f.groupBy("year", "month").agg(
        F.count_distinct("customer_unique_id").alias("b"), F.count_distinct("order_id").alias("o")).collect()}
    approx = {(r.year, r.month): (r.buyers, r.orders) for r in jobs.approx_distinct_buyers_by_month(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for k, (b, o) in exact.items():
        assert abs(approx[k][0] - b) <= max(2, 0.05 * b)
        assert abs(approx[k][1] - o) <= max(2, 0.05 * o)
    lines = jobs.RawFiles(spark, source)["order_lines"].select(jobs.normalize_id("product_id").alias("p"))
    top_exact = lines.filter("p is not null").groupBy("p").count().orderBy(F.desc("count")).first()
    top_found = jobs.approx_top_products(spark, source).first()
    assert top_found.product_id == top_exact.p


def test_forecaster_repeats_and_ignores_the_holdout(spark):
    values = [120, 150, 170, 160, 200, 210, 190, 230, 260, 250, 280, 300, 310, 290]
    feats = forecast.forecast_features(_series(spark, values))
    split = forecast.holdout_split(feats)
    train = split.filter("split = 'train'")
    first = forecast.predict_sales(feats, forecast.fit_forecaster(train, trees=10)).orderBy("month_index").collect()
    again = forecast.predict_sales(feats, forecast.fit_forecaster(train, trees=10)).orderBy("month_index").collect()
    assert [r.predicted for r in first] == [r.predicted for r in again]
    # Training rows all come before the held-out months, and there are exactly three of those.
    months = {r.split: (r.lo, r.hi, r.n) for r in split.groupBy("split").agg(
        F.min("month_index").alias("lo"), F.max("month_index").alias("hi"), F.count(F.lit(1)).alias("n")).collect()}
    assert months["train"][1] < months["test"][0] and months["test"][2] == 3
    metrics = {r.split: r for r in forecast.regression_metrics(
        forecast.predict_sales(feats, forecast.fit_forecaster(train, trees=10))).collect()}
    assert metrics["train"].r2 > 0
