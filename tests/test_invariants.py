"""Laws the load and the queries keep on the odd table set (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from vitrine import jobs
from vitrine.plans import warehouse as wh
from vitrine.plans.loaded import loaded_warehouse
from vitrine.sources.raw import RawFiles


def test_every_raw_row_is_kept_rejected_or_dropped(spark, odd_dir):
    raw = RawFiles(spark, odd_dir)
    customers = wh.build_dim_customer(raw["shoppers"])
    assert (customers.table.count() + customers.rejects["missing_unique_id"].count()
            + customers.rejects["repeated_person"].count()) == raw["shoppers"].count()
    sellers = wh.build_dim_seller(raw["sellers"])
    assert (sellers.table.count() + sellers.rejects["missing_id"].count()
            + sellers.rejects["duplicate_id"].count()) == raw["sellers"].count()
    products = wh.build_dim_product(raw["products"])
    assert products.table.count() + products.rejects["bad_id"].count() == raw["products"].count()
    w = loaded_warehouse(spark, odd_dir)
    assert (w.fact_order_items.count() + w.rejects["fact_order_items"]["missing_id"].count()
            == raw["order_lines"].count())


def test_rollup_subtotals_add_up(spark, odd_dir):
    rows = jobs.sales_rollup_state_category(spark, odd_dir).collect()
    detail = [r for r in rows if r.customer_state is not None and r.product_category_name is not None]
    grand = [r for r in rows if r.customer_state is None and r.product_category_name is None]
    assert len(grand) == 1
    assert sum(r.total_sales or 0 for r in detail) == grand[0].total_sales
    for state in {r.customer_state for r in detail}:
        sub = [r for r in rows if r.customer_state == state and r.product_category_name is None]
        assert sum(r.total_sales or 0 for r in detail if r.customer_state == state) == (sub[0].total_sales or 0)


def test_lookups_keep_fact_row_count(spark, odd_dir):
    w = loaded_warehouse(spark, odd_dir)
    assert jobs.sales_extract(spark, odd_dir).count() <= w.fact_order_items.count()
    assert (w.fact_delivery.select("order_id").distinct().count() == w.fact_delivery.count())


@pytest.mark.parametrize("name", ["monthly_sales_trend", "seller_revenue_ranking", "load_dim_customer",
                                  "order_latest_review", "sales_histogram_by_state"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, odd_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(jobs, name)(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = same_rows(few, many)
    assert ok, msg


@pytest.mark.parametrize("name", ["load_fact_order_items", "load_fact_delivery", "monthly_sales_trend",
                                  "high_value_well_reviewed", "seller_on_time_rate", "forecast_features_by_state",
                                  "validate_entity_ids", "approx_order_value_quantiles_by_state"])
def test_no_row_at_a_time_python(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_ids_normalise_before_lookups(spark, odd_dir):
    w = loaded_warehouse(spark, odd_dir)
    for table, column in [("dim_customer", "customer_unique_id"), ("dim_seller", "seller_id"),
                          ("fact_order_items", "order_id")]:
        df = getattr(w, table)
        bad = df.filter(F.col(column) != F.lower(F.btrim(F.col(column)))).count()
        assert bad == 0, table


def test_delivery_fact_with_seller_credits_last_line(spark, small_dir):
    raw = RawFiles(spark, small_dir)
    w = loaded_warehouse(spark, small_dir)
    context = wh.order_context(raw["shop_orders"], raw["shoppers"], w.dim_customer)
    plain = wh.build_fact_delivery(context, raw["reviews"], w.dim_date).table
    seller = wh.build_fact_delivery(context, raw["reviews"], w.dim_date, with_seller=True,
                                    order_lines=raw["order_lines"], dim_seller=w.dim_seller).table
    assert seller.columns == plain.columns + ["seller_key"]
    assert seller.count() == plain.count()
    by_order = {r.order_id: r.seller_key for r in seller.collect()}
    lines = raw["order_lines"].select("src_line", jobs.normalize_id("order_id").alias("o"),
                                      jobs.normalize_id("seller_id").alias("s")).collect()
    last = {}
    for r in sorted(lines, key=lambda r: r.src_line):
        if r.o is not None:
            last[r.o] = r.s
    keys = {r.seller_id: r.seller_key for r in w.dim_seller.collect()}
    for order_id, key in by_order.items():
        assert key == keys.get(last.get(order_id)), order_id


def test_facts_meet_by_order_without_a_shuffle(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.high_value_well_reviewed(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [order_id" in plan and "hashpartitioning(order_id" not in plan
