"""The restartable warehouse load and the raw CSV reader."""

from __future__ import annotations

import os

import pytest

from compare import same_rows
from vitrine.plans import warehouse as wh_plans
from vitrine.plans.load import run_load
from vitrine.sources import storage
from vitrine.sources.raw import RAW_COLUMNS, raw_schema, read_csv

TABLES = ["dim_date", "dim_customer", "dim_seller", "dim_product", "fact_order_items", "fact_delivery"]


def _tables(spark, location):
    return {t: storage.read_table(spark, location, t).collect() for t in TABLES}


def test_rerun_replaces_tables_without_copies(spark, small_dir, scratch):
    location = f"{scratch}/warehouse"
    first = {r.table_name: (r.row_count, r.rejected_rows) for r in run_load(spark, small_dir, location).collect()}
    tables_once = _tables(spark, location)
    second = {r.table_name: (r.row_count, r.rejected_rows) for r in run_load(spark, small_dir, location).collect()}
    assert first == second
    assert set(first) == set(TABLES)
    assert first["dim_date"] == (1096, 0)
    for t in TABLES:
        ok, msg = same_rows(storage.read_table(spark, location, t).collect(), tables_once[t])
        assert ok, (t, msg)
    assert os.path.isdir(f"{location}/_rejects/dim_seller/duplicate_id".removeprefix("file:"))


def test_a_load_that_stops_part_way_leaves_the_old_warehouse(spark, small_dir, odd_dir, scratch, monkeypatch):
    location = f"{scratch}/warehouse"
    run_load(spark, small_dir, location)
    before = _tables(spark, location)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped after the dimensions")

    with monkeypatch.context() as patch:
        patch.setattr(wh_plans, "build_fact_delivery", stop)
        with pytest.raises(RuntimeError, match="stopped after"):
            run_load(spark, odd_dir, location)
    assert _tables(spark, location) == before


def test_create_warehouse_keeps_existing_tables(spark, scratch):
    from vitrine.plans.warehouse import SCHEMAS
    location = f"{scratch}/empty"
    assert sorted(storage.create_warehouse(spark, location, SCHEMAS)) == sorted(SCHEMAS)
    assert storage.create_warehouse(spark, location, SCHEMAS) == []
    assert storage.read_table(spark, location, "fact_delivery").count() == 0


def test_publish_swaps_snapshots(spark, scratch):
    location = f"{scratch}/tables"
    storage.publish_table(spark.range(3).toDF("x"), location, "t")
    storage.publish_table(spark.range(5).toDF("x"), location, "t")
    assert sorted(r.x for r in storage.read_table(spark, location, "t").collect()) == [0, 1, 2, 3, 4]
    # Replaying a named snapshot rewrites it instead of adding rows.
    storage.publish_table(spark.range(2).toDF("x"), location, "t", snapshot="batch-7")
    storage.publish_table(spark.range(2).toDF("x"), location, "t", snapshot="batch-7")
    assert storage.read_table(spark, location, "t").count() == 2


def test_read_csv_keeps_quoted_line_breaks_and_file_order(spark, scratch):
    path = f"{scratch}/reviews.csv".removeprefix("file:")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    header = ",".join(RAW_COLUMNS["reviews"])
    # Made-up review rows: a message with a CRLF line break, doubled quotes and an empty score.
    body = [
        'r1,o1,5,,"good, fast",2018-01-02 00:00:00,2018-01-03 10:00:00',
        'r2,o1,,"title","line one\r\nline two ""quoted""",2018-01-05,2018-01-06',
        'r3,o2, 4 ,,,2018-02-01,',
    ]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\n" + "\n".join(body) + "\n")
    df = read_csv(spark, path, raw_schema("reviews", with_line=False), multiline=True)
    rows = df.orderBy("src_seq").collect()
    assert [r.review_id for r in rows] == ["r1", "r2", "r3"]
    assert rows[1].review_comment_message == 'line one\r\nline two "quoted"'
    assert rows[1].review_score is None and rows[2].review_score == " 4 "
    assert rows[0].review_comment_message == "good, fast"
