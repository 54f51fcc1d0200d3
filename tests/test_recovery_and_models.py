"""Appends, recovered order lines, saved forecasters, CSV deliveries and reject files."""

from __future__ import annotations

import os

import pytest

from compare import same_rows
from vitrine import jobs
from vitrine.plans import forecast, load, model_store
from vitrine.plans.loaded import loaded_warehouse
from vitrine.sources import storage
from vitrine.sources.bucketed import create_buckets, upsert_buckets
from vitrine.sources.raw import RawFiles, write_csv


def test_a_commit_is_appended_once(spark, scratch, monkeypatch):
    storage.publish_table(spark.range(3).toDF("x"), scratch, "t")
    more = spark.range(3, 5).toDF("y")

    def stop(*_args):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "publish_snapshots", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            storage.append_table(more, scratch, "t", "delivery-2", {"y": "x"})
    assert storage.read_table(spark, scratch, "t").count() == 3
    assert [storage.append_table(more, scratch, "t", "delivery-2", {"y": "x"}) for _ in range(2)] == [True, False]
    assert sorted(r.x for r in storage.read_table(spark, scratch, "t").collect()) == [0, 1, 2, 3, 4]
    storage.publish_table(spark.range(1).toDF("x"), scratch, "t")
    assert storage.read_table(spark, scratch, "t").count() == 1


def test_recovered_lines_are_loaded_once(spark, odd_dir, scratch, monkeypatch):
    location, raw = f"{scratch}/warehouse", RawFiles(spark, odd_dir)
    jobs.load_warehouse(spark, odd_dir, location)
    delivery = jobs.wh_plans.upsert_dim_customer(storage.read_table(spark, location, "dim_customer"), raw["shopper_updates"])
    storage.publish_table(delivery.table, location, "dim_customer")
    before = storage.read_table(spark, location, "fact_order_items").collect()
    waiting = storage.read_table(spark, location, load.QUARANTINE).count()

    def stop(*_args):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "publish_snapshots", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load.recover_lines(spark, location, raw)
    first = load.recover_lines(spark, location, raw).collect()
    recovered = [r for r in first if r.recovered]
    assert len(first) == waiting and recovered and all(r.customer_key for r in recovered)
    after = storage.read_table(spark, location, "fact_order_items").collect()
    assert len(after) == len(before) + len(recovered)
    added = sorted(after, key=repr)
    for row in sorted(before, key=repr):
        added.remove(row)
    assert sorted((r.order_id, r.customer_key) for r in added) == sorted((r.order_id, r.customer_key) for r in recovered)

    second = load.recover_lines(spark, location, raw).collect()
    assert {r.src_line for r in second} == {r.src_line for r in first if not r.recovered}
    assert not any(r.recovered for r in second)
    assert storage.read_table(spark, location, "fact_order_items").count() == len(after)


def test_a_saved_forecaster_serves_its_own_data_only(spark, small_dir, scratch, monkeypatch):
    first = jobs.forecast_with_saved_model(spark, small_dir, store=scratch, trees=3).first()
    split = jobs.forecast_holdout_split(spark, small_dir).where("split = 'train'").collect()
    assert first.trained_months == len(split) and first.trained_through == max(r.year_month for r in split)
    assert first.predicted == first.predicted_at_fit > 0

    def refuse(*_args, **_kwargs):
        raise AssertionError("fitted again")

    monkeypatch.setattr(forecast, "fit_forecaster", refuse)
    assert jobs.forecast_with_saved_model(spark, small_dir, store=scratch, trees=3).first() == first
    features = jobs.forecast_features(spark, small_dir)
    key = model_store.data_key(features, by=(), trees=3)
    assert key == model_store.data_key(features.repartition(5), trees=3, by=())
    for other in (features.where("month_index > 5"), features.withColumn("sales", features.sales + 1), features.union(features)):
        assert model_store.load_forecaster(spark, scratch, model_store.data_key(other, by=(), trees=3)) is None
    with pytest.raises(AssertionError, match="fitted again"):
        jobs.forecast_with_saved_model(spark, small_dir, store=scratch, trees=4)


def test_csv_deliveries_load_the_same_warehouse(spark, odd_dir, scratch):
    for number, name in enumerate(["shoppers", "sellers", "products", "shop_orders", "order_lines", "reviews"]):
        write_csv(RawFiles(spark, odd_dir)[name].repartition(number % 3 + 1), f"{scratch}/csv/{name}.csv")
    location = f"{scratch}/warehouse"
    report = load.run_load(spark, RawFiles(spark, f"{scratch}/csv", fmt="csv"), location)
    described = {r.table_name: r for r in load.describe_load(spark, location, report).collect()}
    for name, table in loaded_warehouse(spark, odd_dir).tables().items():
        expected = table.replace("", None, ["review_comment_message"]) if name == "fact_delivery" else table
        expected = expected.collect()
        ok, message = same_rows(storage.read_table(spark, location, name).collect(), expected)
        assert ok, (name, message)
        if name != "dim_date":
            assert described[name].filled_values == sum(v is not None for row in expected for v in row)
            assert described[name].text_length == sum(len(v) for row in expected for v in row if isinstance(v, str))


def test_windows_reject_files_mark_what_the_encoding_lacks(spark, scratch):
    # Made-up values: accents, typographic signs, an emoji, control codes, line breaks and quotes.
    values = ["ação €5 – “x”", "🙂 日本", "a\x85b\x81", 'say "x"; y\r\nnew\nline', " padded\t", None, ""]
    rows = spark.createDataFrame(list(enumerate(values)), "src_line long, value string").coalesce(1)
    assert storage.write_rejects(rows, scratch, encoding="windows-1252") == len(values)
    back = dict(storage.read_rejects(spark, scratch, rows.schema, "windows-1252").collect())
    assert back == dict(enumerate(["ação €5 – “x”", "? ??", "a?b?", values[3], " padded\t", None, None]))
    [name] = [n for n in os.listdir(scratch) if n.endswith(".csv")]
    with open(f"{scratch}/{name}", "rb") as file:
        data = file.read()
    assert data.startswith(b"src_line;value\r\n") and "ação €5 – “x”".encode("cp1252") in data


def test_a_small_delivery_rewrites_few_buckets(spark, scratch):
    people = spark.range(1, 501).selectExpr("id AS key", "concat('p', id) AS person", "'A' AS city", "'account' AS account")
    create_buckets(people, scratch, "people", "person", buckets=16)
    first = storage.current_folders(spark, scratch, "people")
    delivery = spark.createDataFrame([("p7", "B", "x"), ("p8", "A", "x"), ("new2", "C", "y"), ("new1", "C", "y")],
                                     "person string, city string, account string")

    def deliver(rows):
        return upsert_buckets(rows, scratch, "people", "person", ["city"], "key", ["account"], buckets=16)

    deliver(delivery)
    second = storage.current_folders(spark, scratch, "people")
    assert len(first) == len(second) == 16 and 1 <= len(set(second) - set(first)) <= 3
    expected = {r.person: tuple(r) for r in people.collect()} | {
        "p7": (7, "p7", "B", "account"), "new1": (501, "new1", "C", "y"), "new2": (502, "new2", "C", "y")}
    assert {r.person: tuple(r) for r in storage.read_table(spark, scratch, "people").collect()} == expected
    for again in (delivery, delivery.limit(0)):
        deliver(again)
        assert storage.current_folders(spark, scratch, "people") == second


def test_clean_up_spares_open_readers_and_other_runs(spark, scratch, monkeypatch):
    for size in (1, 2):
        storage.publish_table(spark.range(size), scratch, "t")
    with storage.OpenVersion(spark, scratch, 1) as reader:
        for size in (3, 4, 5):
            storage.publish_table(spark.range(size), scratch, "t")
        with monkeypatch.context() as patch:
            patch.setattr(storage, "_WRITTEN", set())
            assert storage.clean_up(spark, scratch, keep=2) == []
        assert storage.clean_up(spark, scratch, keep=2) == [2, 3] and storage.clean_up(spark, scratch, keep=2) == []
        assert reader.read("t").count() == 1
        assert [storage.read_table(spark, scratch, "t", version=v).count() for v in (4, 5)] == [4, 5]
    assert storage.clean_up(spark, scratch, keep=2) == [1] and storage.versions(spark, scratch) == [4, 5]
    assert len([n for n in os.listdir(f"{scratch}/t") if n.startswith("snapshot")]) == 2
