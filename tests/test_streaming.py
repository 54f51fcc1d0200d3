"""Streaming loads give the batch results, whatever the file split and restarts.

Each test writes the small raw tables as several files arriving one after
another, runs the stream on the first files, stops, delivers the rest and
restarts from the checkpoint, then compares with the batch load.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from vitrine.plans import warehouse as wh
from vitrine.plans.loaded import loaded_warehouse
from vitrine.sources.raw import RawFiles
from vitrine.sources.storage import materialize, read_table
from vitrine.streaming import loads


def _deliver(df, folder, pieces=3):
    """Write ``df`` as ``pieces`` files cut at src_line boundaries; return the file folders."""
    lo, hi = df.agg(F.min("src_line"), F.max("src_line")).first()
    step = (hi - lo) // pieces + 1
    paths = []
    for i in range(pieces):
        part = df.filter((F.col("src_line") >= lo + i * step) & (F.col("src_line") < lo + (i + 1) * step))
        path = f"{folder}/part-{i:04d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(df, spark, scratch, name):
    """Raw files in a staging folder, copied into the watched folder one by one."""
    staged = f"{scratch}/staged-{name}"
    _deliver(df, staged)
    return [spark.read.parquet(f"{staged}/part-{i:04d}") for i in range(3)]


def _arrive(parts, folder, upto, start=0):
    for i in range(start, upto):
        parts[i].repartition(2).write.parquet(f"{folder}/part-{i:04d}")


def test_latest_review_stream_equals_batch(spark, small_dir, scratch):
    reviews = RawFiles(spark, small_dir)["reviews"]
    parts = _stage(reviews, spark, scratch, "reviews")
    inbox, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _arrive(parts, inbox, 1)
    loads.start_latest_review(loads.raw_stream(spark, f"{inbox}/*", "reviews"), sink, ckpt).awaitTermination()
    _arrive(parts, inbox, 3, start=1)
    loads.start_latest_review(loads.raw_stream(spark, f"{inbox}/*", "reviews"), sink, ckpt).awaitTermination()
    # A third start with nothing new must change nothing.
    loads.start_latest_review(loads.raw_stream(spark, f"{inbox}/*", "reviews"), sink, ckpt).awaitTermination()
    ok, msg = same_rows(loads.read_latest_review(spark, sink).collect(), wh.latest_reviews(reviews).collect())
    assert ok, msg


def test_fact_and_monthly_streams_equal_batch(spark, small_dir, scratch):
    raw = RawFiles(spark, small_dir)
    w = loaded_warehouse(spark, small_dir)
    context = wh.order_context(raw["shop_orders"], raw["shoppers"], w.dim_customer)
    parts = _stage(raw["order_lines"], spark, scratch, "lines")
    inbox = f"{scratch}/in"

    def run():
        stream = loads.raw_stream(spark, f"{inbox}/*", "order_lines")
        loads.start_fact_order_items(stream, w, context, f"{scratch}/fact", f"{scratch}/fact-ckpt").awaitTermination()
        stream = loads.raw_stream(spark, f"{inbox}/*", "order_lines")
        loads.start_monthly_sales(stream, w, context, f"{scratch}/monthly", f"{scratch}/monthly-ckpt").awaitTermination()

    _arrive(parts, inbox, 2)
    run()
    _arrive(parts, inbox, 3, start=2)
    run()
    ok, msg = same_rows(loads.read_fact_order_items(spark, f"{scratch}/fact").collect(),
                        w.fact_order_items.collect())
    assert ok, msg
    from vitrine.plans import analytics
    ok, msg = same_rows(loads.read_monthly_sales(spark, f"{scratch}/monthly").collect(),
                        analytics.monthly_sales_trend(w).collect())
    assert ok, msg


@pytest.mark.parametrize("files", [1, 3, 8])
def test_customer_deliveries_of_any_number_of_files_equal_batch(spark, small_dir, scratch, files):
    raw = RawFiles(spark, small_dir)
    notices, location, ckpt = f"{scratch}/notices", f"{scratch}/wh", f"{scratch}/ckpt"
    expected = wh.build_dim_customer(raw["shoppers"]).table
    for name in ("shoppers", "shopper_updates"):
        raw[name].repartition(files).write.parquet(f"{scratch}/{name}")
        loads.announce_delivery(spark, f"{scratch}/{name}", notices)
        loads.start_customer_upserts(loads.delivery_stream(spark, notices), location, ckpt).awaitTermination()
        if name == "shopper_updates":
            expected = wh.upsert_dim_customer(expected, raw[name]).table
        ok, msg = same_rows(read_table(spark, location, "dim_customer").collect(), expected.collect())
        assert ok, msg


def test_lines_wait_for_orders_that_arrive_later(spark, odd_dir, scratch):
    raw = RawFiles(spark, odd_dir)
    w = loaded_warehouse(spark, odd_dir)
    lines, orders = _stage(raw["order_lines"], spark, scratch, "lines"), _stage(raw["shop_orders"], spark, scratch, "orders")
    orders.reverse()

    def run():
        streams = [loads.raw_stream(spark, f"{scratch}/{name}/*", name) for name in ("order_lines", "shop_orders")]
        loads.start_orders_and_lines(*streams, raw["shoppers"], w, f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
        return loads.read_line_outcomes(spark, f"{scratch}/sink")

    _arrive(lines, f"{scratch}/order_lines", 2)
    _arrive(orders, f"{scratch}/shop_orders", 1)
    early = {r.outcome: r["count"] for r in run().groupBy("outcome").count().collect()}
    _arrive(lines, f"{scratch}/order_lines", 3, start=2)
    _arrive(orders, f"{scratch}/shop_orders", 3, start=1)
    late = run()
    assert early["waiting"] > late.where("outcome = 'waiting'").count()
    assert late.count() == raw["order_lines"].count()
    ok, msg = same_rows(late.where("outcome = 'loaded'").select("fact.*").collect(), w.fact_order_items.collect())
    assert ok, msg
    assert run().where("outcome = 'loaded'").count() == w.fact_order_items.count()


@pytest.fixture()
def unmerged_joins(spark):
    """Joins keep every partition that they shuffle rows to, as those of large tables do."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_lines_without_an_order_are_spread_over_tasks(spark, small_dir, scratch, monkeypatch, unmerged_joins):
    raw = RawFiles(spark, small_dir)
    stored = {}

    def store(df, name, *codec):
        stored[name] = materialize(df.withColumn("task", F.spark_partition_id()), name, *codec)
        return stored[name]

    monkeypatch.setattr(loads, "materialize", store)
    raw["order_lines"].write.parquet(f"{scratch}/order_lines/all")
    raw["shop_orders"].limit(1).write.parquet(f"{scratch}/shop_orders/one")
    streams = [loads.raw_stream(spark, f"{scratch}/{name}/*", name) for name in ("order_lines", "shop_orders")]
    loads.start_orders_and_lines(*streams, raw["shoppers"], loaded_warehouse(spark, small_dir),
                                 f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    tasks = [r["count"] for r in stored["met-lines"].groupBy("task").count().collect()]
    assert sum(tasks) >= raw["order_lines"].count() and max(tasks) < sum(tasks) / 2
