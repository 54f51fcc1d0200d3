"""Runnable jobs: each takes a Spark session and the folder of raw delivery files.

These are the entry points a scheduler calls. Each reads the raw tables
(``<source_dir>/<name>.parquet``), runs the library's DataFrame functions and
returns the result as a lazy DataFrame. The warehouse is loaded once per
application and state of the source folder (see :mod:`vitrine.plans.loaded`);
a forecaster is fitted once for its data and saved (see :mod:`vitrine.plans.model_store`).
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.functions.cleaning import HEX32_PATTERN, UUID_PATTERN, normalize_id, strip_ws
from vitrine.operators import sketches
from vitrine.operators.dimensions import check_constraints
from vitrine.operators.lookups import latest_by
from vitrine.plans import analytics, buyers, forecast, load, model_store, profile, reports
from vitrine.plans import warehouse as wh_plans
from vitrine.plans.loaded import loaded_warehouse
from vitrine.sources.raw import ORDER_COLUMN, RAW_COLUMNS, RawFiles, raw_schema
from vitrine.sources import storage
from vitrine.session import scratch_path

# --------------------------------------------------------------------------- loads


def _published(spark: SparkSession, loaded: wh_plans.Load, table: str, reject_names: list[str]) -> DataFrame:
    location = scratch_path(spark, "warehouse")
    storage.publish_table(loaded.table, location, table)
    for name in reject_names:
        storage.write_rejects(loaded.rejects[name], f"{location}/_rejects/{table}/{name}",
                              encoding=load.REJECT_OUTPUTS[table][name])
    return storage.read_table(spark, location, table)


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the customer file, quarantine rows without a person id, key one row per person."""
    loaded = wh_plans.build_dim_customer(RawFiles(spark, source_dir)["shoppers"])
    return _published(spark, loaded, "dim_customer", ["missing_unique_id"])


def load_dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the seller file, quarantine null ids, log duplicate sellers, key the rest."""
    loaded = wh_plans.build_dim_seller(RawFiles(spark, source_dir)["sellers"])
    return _published(spark, loaded, "dim_seller", ["missing_id", "duplicate_id"])


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the product file, reject unusable ids, fill categories, key rows in file order."""
    loaded = wh_plans.build_dim_product(RawFiles(spark, source_dir)["products"])
    return _published(spark, loaded, "dim_product", ["bad_id"])


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of the warehouse, one row per day."""
    return wh_plans.build_dim_date(spark)


def load_fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines resolved to keys, amounts parsed, lines missing ids quarantined."""
    w = loaded_warehouse(spark, source_dir)
    return _published(spark, wh_plans.Load(w.fact_order_items, w.rejects["fact_order_items"]),
                      "fact_order_items", ["missing_id"])


def load_fact_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered order with keys, delivery days, late flag and latest review."""
    return _published(spark, wh_plans.Load(loaded_warehouse(spark, source_dir).fact_delivery), "fact_delivery", [])


def load_fact_delivery_with_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery fact with the seller of each order's last line."""
    w, raw = loaded_warehouse(spark, source_dir), RawFiles(spark, source_dir)
    loaded = wh_plans.build_fact_delivery(w.context, raw["reviews"], w.dim_date, with_seller=True,
                                        order_lines=raw["order_lines"], dim_seller=w.dim_seller)
    return _published(spark, loaded, "fact_delivery", []).select(
        "order_id", "customer_key", "seller_key", "date_key_purchase", "date_key_estimated", "date_key_delivered",
        "delivery_time_days", "is_late", "review_score", "review_comment_message")


def upsert_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_customer after applying the later customer delivery as a type-1 update."""
    raw = RawFiles(spark, source_dir)
    current = loaded_warehouse(spark, source_dir).dim_customer
    loaded = wh_plans.upsert_dim_customer(current, raw["shopper_updates"])
    return _published(spark, loaded, "dim_customer", ["missing_unique_id"])


def customer_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert / update / unchanged label for each person of the customer update delivery."""
    raw = RawFiles(spark, source_dir)
    current = loaded_warehouse(spark, source_dir).dim_customer
    return wh_plans.customer_changes(current, raw["shopper_updates"])


def load_warehouse(spark: SparkSession, source_dir: str, location: str | None = None,
                   reject_dir: str | None = None) -> DataFrame:
    """Load the whole warehouse from raw files and report rows and rejects per table."""
    location = location or scratch_path(spark, "warehouse")
    return load.run_load(spark, source_dir, location, reject_dir)


def recover_rejected_lines(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Retry quarantined order lines after a later customer delivery and load those with a known buyer.

    ``location`` holds a loaded warehouse that has taken the delivery. Without it, one is
    published first from the raw files.
    """
    raw = RawFiles(spark, source_dir)
    if location is None:
        location = scratch_path(spark, "warehouse")
        w = loaded_warehouse(spark, source_dir)
        tables = w.tables() | {"dim_customer": wh_plans.upsert_dim_customer(w.dim_customer, raw["shopper_updates"]).table,
                               load.QUARANTINE: w.rejects["fact_order_items"]["missing_id"]}
        storage.publish_snapshots(spark, location, {
            name: storage.write_snapshot(df, location, name) for name, df in tables.items() if name != "fact_delivery"})
    return load.recover_lines(spark, location, raw)


#: The logs for manual follow-up: raw file, table whose load set the rows aside, and why.
REJECT_FILES = {
    "customer_missing_id": ("shoppers", "dim_customer", "missing_unique_id"),
    "seller_missing_id": ("sellers", "dim_seller", "missing_id"),
    "seller_duplicate": ("sellers", "dim_seller", "duplicate_id"),
    "product_bad_id": ("products", "dim_product", "bad_id"),
    "order_line_missing_id": ("order_lines", "fact_order_items", "missing_id"),
}


def export_reject_files(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the reject and duplicate logs of the load as text files under ``output``, and read them back.

    One row per file, raw line and column: ``file, src_line, column_name, value``.
    """
    output = output or scratch_path(spark, "reject-files")
    rejects = loaded_warehouse(spark, source_dir).rejects
    held = None
    for file, (source, table, reason) in REJECT_FILES.items():
        encoding = load.REJECT_OUTPUTS[table][reason]
        storage.write_rejects(rejects[table][reason], f"{output}/{file}", encoding=encoding)
        rows = storage.read_rejects(spark, f"{output}/{file}", raw_schema(source), encoding)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RAW_COLUMNS[source]]))
        rows = rows.select(F.lit(file).alias("file"), ORDER_COLUMN, cells.alias("cell")).select("file", ORDER_COLUMN, "cell.*")
        held = rows if held is None else held.unionByName(rows)
    return held


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One violation count per primary and foreign key of the star schema."""
    return audit(loaded_warehouse(spark, source_dir))


def audit(w: wh_plans.Warehouse) -> DataFrame:
    primary = {
        "pk_dim_customer": (w.dim_customer, "customer_key"),
        "pk_dim_seller": (w.dim_seller, "seller_key"),
        "pk_dim_product": (w.dim_product, "product_key"),
        "pk_dim_date": (w.dim_date, "date_key"),
    }
    foreign = {
        "fk_fact_order_items_customer_key": (w.fact_order_items, "customer_key", w.dim_customer, "customer_key"),
        "fk_fact_order_items_seller_key": (w.fact_order_items, "seller_key", w.dim_seller, "seller_key"),
        "fk_fact_order_items_product_key": (w.fact_order_items, "product_key", w.dim_product, "product_key"),
        "fk_fact_order_items_date_key": (w.fact_order_items, "date_key", w.dim_date, "date_key"),
        "fk_fact_delivery_customer_key": (w.fact_delivery, "customer_key", w.dim_customer, "customer_key"),
        "fk_fact_delivery_date_key_purchase": (w.fact_delivery, "date_key_purchase", w.dim_date, "date_key"),
        "fk_fact_delivery_date_key_estimated": (w.fact_delivery, "date_key_estimated", w.dim_date, "date_key"),
        "fk_fact_delivery_date_key_delivered": (w.fact_delivery, "date_key_delivered", w.dim_date, "date_key"),
    }
    return check_constraints(primary, foreign)


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows set aside by the warehouse load, per source file and reason."""
    w = loaded_warehouse(spark, source_dir)
    raw = RawFiles(spark, source_dir)
    parts = [
        ("shoppers", "missing_unique_id", w.rejects["dim_customer"]["missing_unique_id"]),
        ("shoppers", "repeated_person", w.rejects["dim_customer"]["repeated_person"]),
        ("sellers", "missing_id", w.rejects["dim_seller"]["missing_id"]),
        ("sellers", "duplicate_id", w.rejects["dim_seller"]["duplicate_id"]),
        ("products", "bad_id", w.rejects["dim_product"]["bad_id"]),
        ("order_lines", "missing_id", w.rejects["fact_order_items"]["missing_id"]),
        ("shop_orders", "not_delivered", w.rejects["fact_delivery"]["not_delivered"]),
        ("shop_orders", "missing_id", raw["shop_orders"].filter(normalize_id("order_id").isNull())),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("source"), F.lit(r).alias("reason"), "rows")
               for s, r, df in parts]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out.filter(F.col("rows") > 0)


# Identifier columns of each raw file, audited by validate_entity_ids.
ID_COLUMNS = {
    "shoppers": ["customer_id", "customer_unique_id"],
    "shopper_updates": ["customer_id", "customer_unique_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id", "customer_id"],
    "order_lines": ["order_id", "product_id", "seller_id"],
    "reviews": ["review_id", "order_id"],
}


def validate_entity_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, missing and malformed identifiers per id column of every raw file (one scan per file)."""
    raw = RawFiles(spark, source_dir)
    parts = []
    for table, columns in ID_COLUMNS.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in columns:
            v = normalize_id(c)
            aggs.append(F.count_if(v.isNull()).alias(f"{c}__missing"))
            aggs.append(F.count_if(v.isNotNull() & ~(v.rlike(HEX32_PATTERN) | v.rlike(UUID_PATTERN)))
                        .alias(f"{c}__malformed"))
        stats = raw[table].agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("missing"),
                     F.col(f"{c}__malformed").alias("malformed")) for c in columns]))
        parts.append(stats.select(F.lit(table).alias("table_name"), "rows", stacked.alias("s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("s.column_name").alias("column_name"), "rows",
                      F.col("s.missing").alias("missing"), F.col("s.malformed").alias("malformed"),
                      (F.col("rows") - F.col("s.missing") - F.col("s.malformed")).alias("valid"))


def pick_rows(df: DataFrame, positions: list[int], order: str = ORDER_COLUMN) -> DataFrame:
    """Rows at the given 1-based positions in ``order``; a short input gives fewer rows.

    Only the first ``max(positions)`` rows are taken (a distributed top-k),
    so the numbering window runs over a bounded set.
    """
    from pyspark.sql import Window
    head = df.orderBy(order).limit(max(positions))
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(order)).cast("int"))
    return numbered.filter(F.col("position").isin(positions))


def seller_reject_sample(spark: SparkSession, source_dir: str, missing_position: int = 50,
                         duplicate_position: int = 10) -> DataFrame:
    """The sampled rows of the seller reject logs (missing ids, duplicate sellers)."""
    loaded = wh_plans.build_dim_seller(RawFiles(spark, source_dir)["sellers"])
    cols = ["position", ORDER_COLUMN, "seller_id", "seller_city", "seller_state"]
    missing = pick_rows(loaded.rejects["missing_id"], [missing_position]).select(F.lit("missing_id").alias("log"), *cols)
    dups = pick_rows(loaded.rejects["duplicate_id"], [duplicate_position]).select(F.lit("duplicate").alias("log"), *cols)
    return missing.unionByName(dups)


def order_latest_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review that counts for each order: its last row in the review file."""
    return wh_plans.latest_reviews(RawFiles(spark, source_dir)["reviews"])


# --------------------------------------------------------------------------- warehouse queries

def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_sales_trend(loaded_warehouse(spark, source_dir))


def sales_rollup_state_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_rollup_state_category(loaded_warehouse(spark, source_dir))


def top_categories_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_categories_ranked(loaded_warehouse(spark, source_dir))


def high_value_well_reviewed(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.high_value_well_reviewed(loaded_warehouse(spark, source_dir))


def avg_order_value_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.avg_order_value_by_state(loaded_warehouse(spark, source_dir))


def on_time_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.on_time_rate_by_state(loaded_warehouse(spark, source_dir))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.freight_share_by_category(loaded_warehouse(spark, source_dir))


def late_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_rate_by_month(loaded_warehouse(spark, source_dir))


def delivery_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.delivery_time_by_state(loaded_warehouse(spark, source_dir))


def late_delivery_review_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_delivery_review_impact(loaded_warehouse(spark, source_dir))


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_review_scores(loaded_warehouse(spark, source_dir))


def seller_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_on_time_rate(loaded_warehouse(spark, source_dir),
                                         RawFiles(spark, source_dir)["order_lines"])


def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_review_scores(loaded_warehouse(spark, source_dir),
                                          RawFiles(spark, source_dir)["order_lines"])


def review_terms_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_terms_by_score(loaded_warehouse(spark, source_dir))


def repeat_buyer_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers.repeat_buyer_rate_by_state(loaded_warehouse(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers.customer_rfm_scores(loaded_warehouse(spark, source_dir))


def categories_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers.categories_bought_together(sales_extract(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers.customer_cohort_retention(loaded_warehouse(spark, source_dir))


def load_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with history: each person's addresses and the days they held."""
    raw = RawFiles(spark, source_dir)
    history = buyers.customer_history(raw["shop_orders"], raw["shoppers"])
    return _published(spark, wh_plans.Load(history), "customer_history", [])


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawFiles(spark, source_dir)
    return analytics.late_delivery_causes(loaded_warehouse(spark, source_dir), raw["shop_orders"], raw["order_lines"])


def profile_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each column of every raw file, as it arrived."""
    raw = RawFiles(spark, source_dir)
    return profile.profile_columns({name: raw[name] for name in RAW_COLUMNS})


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders by month, state and category with all their totals, stored as one table."""
    return _published(spark, wh_plans.Load(reports.sales_cube(sales_extract(spark, source_dir))), "sales_cube", [])


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers.sales_reconciliation(loaded_warehouse(spark, source_dir))


def seller_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_revenue_ranking(loaded_warehouse(spark, source_dir))


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seller_monthly_revenue(loaded_warehouse(spark, source_dir))


# --------------------------------------------------------------------------- extract and series

def sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_extract(loaded_warehouse(spark, source_dir))


def sales_extract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profile_extract(sales_extract(spark, source_dir))


def monthly_sales_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_series(sales_extract(spark, source_dir)).orderBy("year", "month")


def _series(spark: SparkSession, source_dir: str, by=()) -> DataFrame:
    return reports.monthly_series(sales_extract(spark, source_dir), by)


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.summary_stats(_series(spark, source_dir))


def sales_overall_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.overall_growth(_series(spark, source_dir))


def monthly_sales_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.histogram(_series(spark, source_dir)).orderBy("bin")


def monthly_sales_linear_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = reports.linear_trend(_series(spark, source_dir))
    return t.select("year_month", "month_index", F.col("sales").cast("double").alias("sales"),
                    "slope", "intercept", "fitted")


def monthly_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    m = reports.moving_average(_series(spark, source_dir))
    return m.select("year_month", F.col("sales").cast("double").alias("sales"), "sales_ma_3")


def monthly_growth_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    g = reports.period_growth(_series(spark, source_dir))
    return g.select("year_month", F.col("sales").cast("double").alias("sales"), "sales_growth")


def monthly_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _series(spark, source_dir, ["customer_state"])
    return s.select("customer_state", "year", "month", "year_month", "sales", "orders")


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _series(spark, source_dir, ["product_category_name"])
    return s.select("product_category_name", "year", "month", "year_month", "sales", "orders")


def monthly_sales_summary_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.summary_stats(_series(spark, source_dir, ["customer_state"]), by=["customer_state"])


def sales_growth_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    by = ["customer_state"]
    s = _series(spark, source_dir, by)
    g = reports.period_growth(s, by=by)
    overall = reports.overall_growth(s, by=by).select("customer_state", "growth_pct")
    return (g.join(overall, "customer_state")
            .select("customer_state", "year_month", F.col("sales").cast("double").alias("sales"),
                    "sales_growth", F.col("growth_pct").alias("overall_growth_pct")))


def moving_average_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    by = ["product_category_name"]
    m = reports.moving_average(_series(spark, source_dir, by), by=by)
    return m.select("product_category_name", "year_month", F.col("sales").cast("double").alias("sales"), "sales_ma_3")


def linear_trend_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    by = ["product_category_name"]
    return reports.trend_lines(_series(spark, source_dir, by), by=by)


def sales_histogram_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    by = ["customer_state"]
    return reports.histogram(_series(spark, source_dir, by), by=by)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.share_of_total(sales_extract(spark, source_dir), "product_category_name")


def state_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.share_of_total(sales_extract(spark, source_dir), "customer_state")


def revenue_leaders_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_leaders(sales_extract(spark, source_dir), "product_category_name")


def revenue_leaders_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_leaders(sales_extract(spark, source_dir), "customer_state")


def sales_chart_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_chart_data(sales_extract(spark, source_dir))


def top_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_contributors(sales_extract(spark, source_dir))


def business_insights_report(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """The three-line insights report, also written as text headed KEY INSIGHTS."""
    extract = sales_extract(spark, source_dir)
    report = reports.business_insights(extract, reports.monthly_series(extract))
    write_insights(report, output or scratch_path(spark, "insights"))
    return report


def write_insights(report: DataFrame, path: str) -> None:
    """Write the report lines under a ``KEY INSIGHTS`` heading as one text file."""
    spark = report.sparkSession
    heading = spark.createDataFrame([(0, "KEY INSIGHTS")], "line_no int, text string")
    (heading.unionByName(report).coalesce(1).sortWithinPartitions("line_no")
     .select("text").write.mode("overwrite").text(path))


# --------------------------------------------------------------------------- forecasting

_MODEL_LOCK = threading.Lock()
_MODELS: dict[tuple[str, str], forecast.Forecaster] = {}
_STORES: dict[str, str] = {}


def _features(spark: SparkSession, source_dir: str, by=()) -> DataFrame:
    return forecast.forecast_features(_series(spark, source_dir, by), by)


def _stored_features(spark: SparkSession, source_dir: str, by=()) -> DataFrame:
    """The feature table, computed once for all the steps of a forecast: it has one row per month and series."""
    return storage.materialize(_features(spark, source_dir, by), "forecast-features")


def model_folder(spark: SparkSession) -> str:
    """Where this application saves its forecasters unless told otherwise."""
    return _STORES.setdefault(spark.sparkContext.applicationId, scratch_path(spark, "models"))


def fitted_forecaster(spark: SparkSession, features: DataFrame, by=(), trees: int = 100,
                      store: str | None = None) -> forecast.Forecaster:
    """The forecaster for these features, fitted on training rows only and saved in ``store``.

    One that an earlier run saved there for the same data is loaded instead.
    """
    store = store or model_folder(spark)
    with _MODEL_LOCK:
        key = model_store.data_key(features, by=tuple(by), trees=trees)
        if (store, key) not in _MODELS:
            _MODELS[store, key] = (model_store.load_forecaster(spark, store, key)
                                   or _fit_and_save(spark, store, key, features, by, trees))[0]
        return _MODELS[store, key]


def _fit_and_save(spark: SparkSession, store: str, key: str, features: DataFrame, by, trees: int):
    forecast.require_months(features, by)
    train = forecast.holdout_split(features, by=by).filter(F.col("split") == "train")
    fitted = forecast.fit_forecaster(train, trees=trees)
    months, latest = train.agg(F.count("*"), F.max("year_month")).first()
    predicted = None if by else forecast.next_month_forecast(features, fitted).first()["predicted"]
    fit = model_store.Fit(months, latest, predicted)
    model_store.save_forecaster(spark, store, key, fitted, fit)
    return fitted, fit


def forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(spark, source_dir)


def forecast_features_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(spark, source_dir, ["customer_state"])


def forecast_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.holdout_split(_features(spark, source_dir)).select("month_index", "year_month", "split")


def recent_sales_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.recent_stats(_features(spark, source_dir))


def recent_sales_stats_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    by = ["customer_state"]
    return forecast.recent_stats(_features(spark, source_dir, by), by=by)


def next_period_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.next_period_features(_features(spark, source_dir))


def predict_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    features = _stored_features(spark, source_dir)
    return forecast.predict_sales(features, fitted_forecaster(spark, features))


def forecast_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.regression_metrics(predict_sales(spark, source_dir))


def next_month_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    features = _stored_features(spark, source_dir)
    return forecast.next_month_forecast(features, fitted_forecaster(spark, features))


def forecast_with_saved_model(spark: SparkSession, source_dir: str, store: str | None = None,
                              trees: int = 100) -> DataFrame:
    """Next month's revenue by the forecaster saved in ``store``, beside what it forecast when fitted.

    Only when the store has none for exactly this data is one fitted and saved first. The forecast
    always comes from the saved files.
    """
    store = store or model_folder(spark)
    features = _stored_features(spark, source_dir)
    key = model_store.data_key(features, by=(), trees=trees)
    saved = model_store.load_forecaster(spark, store, key)
    if saved is None:
        _fit_and_save(spark, store, key, features, (), trees)
        saved = model_store.load_forecaster(spark, store, key)
    forecaster, fit = saved
    return forecast.next_month_forecast(features, forecaster).select(
        F.lit(fit.trained_months).cast("long").alias("trained_months"), F.lit(fit.trained_through).alias("trained_through"),
        "current_month", F.lit(fit.predicted_at_fit).alias("predicted_at_fit"), "predicted")


def next_month_forecast_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-state forecast from one pooled model, with each state's holdout RMSE."""
    by = ["customer_state"]
    feats = _stored_features(spark, source_dir, by)
    model = fitted_forecaster(spark, feats, by)
    eligible = feats.groupBy(*by).count().filter(F.col("count") >= forecast.MIN_MONTHS - len(forecast.LAGS)).select(*by)
    feats = feats.join(eligible, by, "left_semi")
    scored = forecast.predict_sales(feats, model, by)
    rmse = forecast.regression_metrics(scored.filter(F.col("split") == "test"), by=by).select(
        *by, F.col("rmse").alias("holdout_rmse"))
    return forecast.next_month_forecast(feats, model, by).join(rmse, by, "left")


def analytics_report_run(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Extract, describe, forecast and report in one run; each result written under ``output``."""
    output = output or scratch_path(spark, "analytics")
    results: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{output}/{name}")
        results[name] = spark.read.parquet(f"{output}/{name}")
        return results[name]

    # Later results read the stored extract and the stored series, not the warehouse again.
    extract = keep("sales_extract", sales_extract(spark, source_dir))
    series = keep("monthly_sales_series", reports.monthly_series(extract).orderBy("year", "month"))
    keep("monthly_sales_summary", reports.summary_stats(series))
    keep("sales_overall_growth", reports.overall_growth(series))
    keep("revenue_leaders_category", reports.revenue_leaders(extract, "product_category_name"))
    keep("revenue_leaders_state", reports.revenue_leaders(extract, "customer_state"))
    try:
        features = storage.materialize(forecast.forecast_features(series), "forecast-features")
        forecaster = fitted_forecaster(spark, features)
        scored = keep("predict_sales", forecast.predict_sales(features, forecaster))
        keep("forecast_holdout_metrics", forecast.regression_metrics(scored))
        keep("next_month_forecast", forecast.next_month_forecast(features, forecaster))
    except forecast.SeriesTooShort as err:
        print(f"forecast skipped: {err}")
    report = reports.business_insights(extract, series)
    write_insights(report, f"{output}/insights.txt")
    keep("business_insights_report", report)
    rows = [(name, df.count()) for name, df in results.items()]
    schema = StructType([StructField("result", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- approximate

def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying persons and orders per month (HLL sketches)."""
    w = loaded_warehouse(spark, source_dir)
    f = (w.fact_order_items.select("order_id", "customer_key", "product_key", "date_key")
         .join(w.dim_customer.select("customer_key", "customer_unique_id"), "customer_key")
         .join(w.dim_product.select("product_key"), "product_key")
         .join(F.broadcast(w.dim_date.select("date_key", "year", "month")), "date_key"))
    return f.groupBy("year", "month").agg(sketches.approx_distinct("customer_unique_id").alias("buyers"),
                                          sketches.approx_distinct("order_id").alias("orders"))


def approx_order_value_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of order value per customer state."""
    w = loaded_warehouse(spark, source_dir)
    f = w.fact_order_items.join(w.dim_customer.select("customer_key", "customer_state"), "customer_key")
    orders = (f.groupBy("customer_state", "order_id").agg(F.sum("total_price").cast("double").alias("value"))
              .filter(F.col("value").isNotNull()))
    q = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        sketches.approx_quantiles("value", [0.25, 0.5, 0.75, 0.9]).alias("q"))
    return q.select("customer_state", "orders", *[F.col("q")[i].alias(n) for i, n in
                                                   enumerate(["p25", "p50", "p75", "p90"])])


def approx_delivery_days_median_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    w = loaded_warehouse(spark, source_dir)
    f = (w.fact_delivery.filter(F.col("delivery_time_days").isNotNull())
         .join(w.dim_customer.select("customer_key", "customer_state"), "customer_key"))
    q = f.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("timed"),
        sketches.approx_quantiles("delivery_time_days", [0.5, 0.9]).alias("q"))
    return q.select("customer_state", "timed", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold in the most order lines, from one pass with a frequent-items sketch."""
    lines = RawFiles(spark, source_dir)["order_lines"].select(normalize_id("product_id").alias("product_id"))
    hh = sketches.heavy_hitters(lines, "product_id", top=20, min_share=1 / 60)
    return hh.select(F.col("item").alias("product_id"), F.col("n").alias("lines"))
