"""Loads and reports read and compute each table once, and only the tables that they need."""

from __future__ import annotations

import pytest

from vitrine import jobs
from vitrine.functions.cleaning import compact_id, full_id
from vitrine.plans import forecast, load, reports
from vitrine.plans import warehouse as wh
from vitrine.sources import raw as raw_files
from vitrine.sources.raw import RawFiles, raw_schema, write_csv
from vitrine.sources.storage import read_table

MONTHS = 10


@pytest.fixture()
def delivery(spark, scratch) -> str:
    """A made-up delivery: one order of one line in each of ten months."""
    ids = [f"{n:032x}" for n in range(MONTHS)]
    days = [f"2017-{n + 1:02d}-05 10:00:00" for n in range(MONTHS)]
    tables = {
        "shoppers": [(n, i, i, "01001", "recife", "pe") for n, i in enumerate(ids)],
        "sellers": [(0, "a" * 32, "01001", "natal", "rn")],
        "products": [(0, "b" * 32, "toys", *["1"] * 7)],
        "shop_orders": [(n, i, i, "delivered", d, d, d, d, d) for n, (i, d) in enumerate(zip(ids, days))],
        "order_lines": [(n, i, "1", "b" * 32, "a" * 32, d, str(100 + n * n), "5") for n, (i, d) in enumerate(zip(ids, days))],
        "reviews": [(n, i, i, "5", None, "fine", d, d) for n, (i, d) in enumerate(zip(ids, days))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, raw_schema(name)).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _counted(monkeypatch, module, name: str) -> list:
    calls, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args, **more: calls.append(name) or real(*args, **more))
    return calls


@pytest.mark.parametrize("fact, other", [("fact_delivery", "fact_order_items"), ("fact_order_items", "fact_delivery")])
def test_reading_one_fact_does_not_load_the_other(spark, delivery, fact, other):
    stored = []
    w = wh.build_warehouse(RawFiles(spark, delivery), lambda df, name: stored.append(name) or df)
    assert getattr(w, fact).count() == MONTHS
    assert fact in stored and other not in stored
    assert getattr(w, other).count() == MONTHS and stored.count("order-context") == 1


def test_streams_that_need_only_dimensions_load_no_facts(spark, delivery):
    stored = []
    w = wh.build_warehouse(RawFiles(spark, delivery), lambda df, name: stored.append(name) or df)
    assert w.dim_customer.count() == MONTHS and w.dim_seller.count() == 1 and not stored


def test_the_delivery_fact_with_seller_uses_the_loaded_orders(spark, delivery, monkeypatch):
    contexts = _counted(monkeypatch, wh, "order_context")
    assert jobs.load_fact_delivery(spark, delivery).count() == MONTHS
    assert {r.seller_key for r in jobs.load_fact_delivery_with_seller(spark, delivery).collect()} == {1}
    assert len(contexts) == 1


@pytest.mark.parametrize("job", ["next_month_forecast", "next_month_forecast_by_state", "forecast_with_saved_model"])
def test_a_forecast_reads_the_sales_once(spark, delivery, monkeypatch, job):
    fit = forecast.fit_forecaster
    monkeypatch.setattr(forecast, "fit_forecaster", lambda train, trees: fit(train, trees=2))
    [row] = (result := getattr(jobs, job)(spark, delivery)).collect()
    assert row.current_month == "2017-10"
    assert all("forecast-features" in file for file in result.inputFiles())


def test_the_report_run_extracts_the_sales_once(spark, delivery, monkeypatch):
    extracts = _counted(monkeypatch, reports, "sales_extract")
    monkeypatch.setattr(forecast, "MIN_MONTHS", MONTHS + 1)  # leaves out the slow fit
    counts = dict(jobs.analytics_report_run(spark, delivery).collect())
    assert counts["sales_extract"] == counts["monthly_sales_series"] == MONTHS
    assert len(extracts) == 1


def test_compact_ids_keep_every_difference(spark):
    values = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "sixteen letters.", "", '""', "é" * 16, "a" * 33, None]
    rows = spark.createDataFrame([(v,) for v in values], "id string").select("id", compact_id("id").alias("short"))
    found = rows.select("id", "short", full_id("short").alias("back")).collect()
    assert [r.back for r in found] == values
    assert len({r.short and bytes(r.short) for r in found}) == len(values) and len(found[0].short) == 16


def test_a_load_from_csv_copies_only_tables_that_it_reads_again(spark, delivery, scratch, monkeypatch):
    # A made-up line whose order is not in the delivery, with white space and capitals in its ids.
    strange = (MONTHS, " ORDER of nobody\t", "1", "b" * 32, "A" * 32, None, "7", "1")
    lines = spark.createDataFrame([strange], raw_schema("order_lines"))
    for name in ("shoppers", "sellers", "products", "shop_orders", "order_lines", "reviews"):
        table = RawFiles(spark, delivery)[name]
        write_csv(table.unionByName(lines) if name == "order_lines" else table, f"{scratch}/csv/{name}.csv")
    copied, materialize = [], raw_files.materialize
    monkeypatch.setattr(raw_files, "materialize", lambda df, name, *codec: copied.append(name) or materialize(df, name, *codec))
    report = load.run_load(spark, RawFiles(spark, f"{scratch}/csv", fmt="csv"), f"{scratch}/loaded")
    assert {r.table_name: (r.row_count, r.rejected_rows) for r in report.collect() if "fact" in r.table_name} == {
        "fact_order_items": (MONTHS, 1), "fact_delivery": (MONTHS, 0)}
    assert [tuple(r) for r in read_table(spark, f"{scratch}/loaded", load.QUARANTINE).collect()] == [strange]
    assert sorted(copied) == ["order_lines", "products", "sellers", "shoppers"]
