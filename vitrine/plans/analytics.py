"""Analytical queries over the star schema.

Each function takes a :class:`~vitrine.plans.warehouse.Warehouse` and returns
a lazy DataFrame. Joins are on surrogate keys; the calendar (a fixed number of
days) is the only side broadcast by hint, the rest is left to adaptive
execution. Aggregations are partial-then-final, so hot sellers or products
are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitrine.operators.keys import global_rank
from vitrine.operators.lookups import latest_by
from vitrine.operators.routing import above_average
from vitrine.operators.windows import rank_by, top_k
from vitrine.functions.cleaning import clean_date, normalize_id
from vitrine.plans.warehouse import Warehouse
from vitrine.sources.raw import ORDER_COLUMN
from vitrine.sources.storage import materialize

REVENUE = DecimalType(28, 2)
RATE = DecimalType(5, 2)


def _calendar(wh: Warehouse) -> DataFrame:
    return F.broadcast(wh.dim_date.select("date_key", "year", "month", "month_name"))


def sum_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Sum of a measure per group (nulls skipped; null when all are null)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def count_distinct_by(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Exact count of distinct non-null values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def rollup_totals(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Detail rows, a subtotal per leading key prefix and a grand total."""
    return df.rollup(*keys).agg(F.sum(value).cast(REVENUE).alias(name))


def sum_per_distinct(df: DataFrame, keys: list[str], value: str, unit: str, name: str) -> DataFrame:
    """Sum of ``value`` divided by the distinct count of ``unit``, unrounded."""
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(value), F.count_distinct(unit)).cast("double").alias(name))


def conditional_rate(df: DataFrame, keys: list[str], condition, total: str, hits: str, rate: str) -> DataFrame:
    """Row count, rows meeting ``condition`` and their percentage rounded half up to 2 decimals."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), F.count_if(condition).alias(hits))
    return agg.withColumn(rate, percentage(hits, total))


def percentage(part: str, whole: str) -> Column:
    """``part`` of ``whole`` in percent, the exact quotient rounded half up to 2 decimals.

    Whole hundredths are counted in integers, since a decimal division would round first.
    """
    hundredths = F.expr(f"(20000 * {part} + {whole}) div (2 * nullif({whole}, 0))")
    return (hundredths.cast(DecimalType(20, 0)) * F.lit("0.01").cast(DecimalType(3, 2))).cast(RATE)


# --------------------------------------------------------------------------- item fact queries

def monthly_sales_trend(wh: Warehouse) -> DataFrame:
    """Revenue and distinct orders per calendar month, in date order."""
    f = wh.fact_order_items.join(_calendar(wh), "date_key")
    out = f.groupBy("year", "month", "month_name").agg(
        F.sum("total_price").cast(REVENUE).alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"))
    return out.orderBy("year", "month")


def sales_rollup_state_category(wh: Warehouse) -> DataFrame:
    """Revenue by state and category with state subtotals and a grand total."""
    f = (wh.fact_order_items.select("customer_key", "product_key", "total_price")
         .join(wh.dim_customer.select("customer_key", "customer_state"), "customer_key")
         .join(wh.dim_product.select("product_key", "product_category_name"), "product_key"))
    out = rollup_totals(f, ["customer_state", "product_category_name"], "total_price", "total_sales")
    return out.orderBy(F.col("customer_state").asc_nulls_last(), F.col("total_sales").desc_nulls_first())


def top_categories_ranked(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue categories with their rank (ties cut by name)."""
    f = wh.fact_order_items.join(wh.dim_product.select("product_key", "product_category_name"), "product_key")
    revenue = f.groupBy("product_category_name").agg(F.sum("total_price").cast(REVENUE).alias("total_revenue"))
    top = top_k(revenue, "total_revenue", k, tiebreak=["product_category_name"])
    # Every category with more revenue than a top-k row is itself in the top k,
    # so ranking the k rows alone gives the global rank.
    ranked = rank_by(top, "total_revenue", name="revenue_rank")
    return ranked.select("product_category_name", "total_revenue",
                         F.col("revenue_rank").cast("int")).orderBy("revenue_rank", "product_category_name")


def high_value_well_reviewed(wh: Warehouse, min_score: int = 4) -> DataFrame:
    """Item rows of well-reviewed delivered orders priced above the average item."""
    items = wh.fact_order_items.select("order_id", "product_key", "total_price")
    pricey = above_average(items, "total_price", items)
    good = wh.fact_delivery.filter(F.col("review_score") >= min_score).select("order_id", "customer_key", "review_score")
    out = (good.join(pricey, "order_id")
           .join(wh.dim_customer.select("customer_key", "customer_state"), "customer_key")
           .join(wh.dim_product.select("product_key", "product_category_name"), "product_key"))
    return (out.select("order_id", "customer_state", "product_category_name", "review_score", "total_price")
            .orderBy(F.col("total_price").desc()))


def avg_order_value_by_state(wh: Warehouse) -> DataFrame:
    """Revenue divided by distinct orders per customer state."""
    f = wh.fact_order_items.join(wh.dim_customer.select("customer_key", "customer_state"), "customer_key")
    out = sum_per_distinct(f, ["customer_state"], "total_price", "order_id", "avg_order_value")
    return out.orderBy(F.col("avg_order_value").desc_nulls_first())


def seller_revenue_ranking(wh: Warehouse) -> DataFrame:
    """Every seller's revenue, orders, share of all revenue and rank.

    Sellers grow with the data, so the rank is computed with a distributed
    range-partitioned rank, not a single-task window.
    """
    sums = wh.fact_order_items.groupBy("seller_key").agg(
        F.sum("total_price").cast(REVENUE).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    per = materialize(sums.join(wh.dim_seller.select("seller_key", "seller_id"), "seller_key"), "sellers")
    total = per.agg(F.sum("revenue").cast("double")).scalar()
    per = per.select("seller_id", "revenue", "orders", (
        F.col("revenue").cast("double") / F.when(total != 0, total) * 100).alias("share"))
    return global_rank(per, "revenue", "revenue_rank", descending=True, nulls_first=True)


def seller_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, item rows and distinct orders per seller and month."""
    f = (wh.fact_order_items.join(wh.dim_seller.select("seller_key", "seller_id"), "seller_key")
         .join(_calendar(wh), "date_key"))
    return f.groupBy("seller_id", "year", "month").agg(
        F.sum("total_price").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"))


def freight_share_by_category(wh: Warehouse) -> DataFrame:
    """Item value, freight and freight's percentage of the total per product category.

    Lines with a missing price or freight count in neither sum, so the share
    compares like with like. Categories where shipping dominates stand out.
    """
    f = (wh.fact_order_items.filter(F.col("item_price").isNotNull() & F.col("freight_price").isNotNull())
         .join(wh.dim_product.select("product_key", "product_category_name"), "product_key"))
    out = f.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("item_price").cast(REVENUE).alias("item_value"),
        F.sum("freight_price").cast(REVENUE).alias("freight_value"))
    share = F.try_divide(F.col("freight_value").cast("double"),
                         F.when((F.col("item_value") + F.col("freight_value")) != 0,
                                (F.col("item_value") + F.col("freight_value")).cast("double"))) * 100
    return out.withColumn("freight_share", share).orderBy(F.col("freight_share").desc_nulls_last(),
                                                          "product_category_name")


# --------------------------------------------------------------------------- delivery fact queries

def _deliveries_by_state(wh: Warehouse) -> DataFrame:
    return wh.fact_delivery.join(wh.dim_customer.select("customer_key", "customer_state"), "customer_key")


def on_time_rate_by_state(wh: Warehouse) -> DataFrame:
    """Delivered orders, on-time deliveries and the on-time percentage per state."""
    out = conditional_rate(_deliveries_by_state(wh), ["customer_state"], ~F.col("is_late"),
                           "total_deliveries", "on_time_deliveries", "on_time_rate")
    return out.orderBy(F.col("on_time_rate").desc_nulls_first(), "customer_state")


def late_rate_by_month(wh: Warehouse) -> DataFrame:
    """Delivered orders, late deliveries and the late percentage per purchase month."""
    cal = wh.dim_date.select(F.col("date_key").alias("date_key_purchase"), "year", "month")
    f = wh.fact_delivery.join(F.broadcast(cal), "date_key_purchase")
    out = conditional_rate(f, ["year", "month"], F.col("is_late"), "deliveries", "late_deliveries", "late_rate")
    return out.orderBy("year", "month")


def delivery_time_by_state(wh: Warehouse) -> DataFrame:
    """Deliveries, timed deliveries, average and maximum delivery days per state."""
    return _deliveries_by_state(wh).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("delivery_time_days").alias("timed"),
        F.avg("delivery_time_days").alias("avg_days"),
        F.max("delivery_time_days").alias("max_days"))


def late_delivery_review_impact(wh: Warehouse) -> DataFrame:
    """Review scores of late against on-time deliveries."""
    reviewed = F.col("review_score").isNotNull()
    out = wh.fact_delivery.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("review_score").alias("reviewed"),
        F.avg("review_score").alias("avg_score"),
        F.count_if(reviewed & (F.col("review_score") <= 2)).alias("_low"))
    return out.select("is_late", "deliveries", "reviewed", "avg_score",
                      F.try_divide(F.col("_low").cast("double"), F.col("reviewed")).alias("low_score_share"))


def category_review_scores(wh: Warehouse) -> DataFrame:
    """Average review score per product category over delivery-item pairs."""
    pairs = (wh.fact_delivery.select("order_id", "review_score")
             .join(wh.fact_order_items.select("order_id", "product_key"), "order_id")
             .join(wh.dim_product.select("product_key", "product_category_name"), "product_key"))
    return pairs.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("review_score").alias("avg_score"))


def _credited(wh: Warehouse, order_lines: DataFrame, order: str) -> DataFrame:
    """Deliveries with the known seller of their order's last line."""
    lines = order_lines.select(F.col(order), normalize_id("order_id").alias("order_id"),
                               normalize_id("seller_id").alias("seller_id"))
    last_seller = latest_by(lines.filter(F.col("order_id").isNotNull()), "order_id", ["seller_id"], order)
    return (wh.fact_delivery.select("order_id", "is_late", "review_score").join(last_seller, "order_id")
            .join(wh.dim_seller.select("seller_id", "seller_key"), "seller_id"))


def seller_review_scores(wh: Warehouse, order_lines: DataFrame, order: str = "src_line") -> DataFrame:
    """Average review score per seller, each delivery credited to the seller of its last order line."""
    return _credited(wh, order_lines, order).groupBy("seller_id").agg(
        F.count("*").alias("deliveries"), F.count("review_score").alias("reviewed"),
        F.avg("review_score").alias("avg_score"))


def review_terms_by_score(wh: Warehouse) -> DataFrame:
    """How often each word occurs in review messages, and the scores that go with it.

    A word is a letter with the letters and marks that follow it, in lower case, and counts
    once per order.
    """
    said = wh.fact_delivery.where("review_score is not null and review_comment_message is not null")
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0))
    return said.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("review_score") <= 2).alias("low_reviews"),
        F.avg("review_score").alias("avg_score"))


def seller_on_time_rate(wh: Warehouse, order_lines: DataFrame, order: str = "src_line") -> DataFrame:
    """On-time rate per seller, each delivery credited to the seller of its last order line."""
    out = conditional_rate(_credited(wh, order_lines, order), ["seller_id", "seller_key"], ~F.col("is_late"),
                           "total_deliveries", "on_time_deliveries", "on_time_rate")
    return out.select("seller_id", "seller_key", "total_deliveries", "on_time_deliveries", "on_time_rate")


def late_delivery_causes(wh: Warehouse, shop_orders: DataFrame, order_lines: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """Late deliveries per seller, by whether the parcel was handed over late or got late on the way.

    Every seller of an order counts, with the latest of their shipping limits in it. Only dates
    are compared.
    """
    carried = shop_orders.select(F.col(order), normalize_id("order_id").alias("order_id"),
                                 clean_date("order_delivered_carrier_date").alias("handed_over"))
    carried = latest_by(carried.where("order_id IS NOT NULL"), "order_id", ["handed_over"], order)
    parts = (order_lines.select(normalize_id("order_id").alias("order_id"), normalize_id("seller_id").alias("seller_id"),
                                clean_date("shipping_limit_date").alias("limit"))
             .groupBy("order_id", "seller_id").agg(F.max("limit").alias("deadline")))
    sent = (parts.join(wh.fact_delivery.select("order_id", "is_late"), "order_id").join(carried, "order_id")
            .join(wh.dim_seller.select("seller_id"), "seller_id"))
    late = F.col("is_late")
    return sent.groupBy("seller_id").agg(
        F.count("*").alias("deliveries"), F.count_if(late).alias("late_deliveries"),
        F.count_if(late & (F.col("handed_over") > F.col("deadline"))).alias("sent_late"),
        F.count_if(late & (F.col("handed_over") <= F.col("deadline"))).alias("sent_on_time"),
        F.count_if(late & (F.col("handed_over").isNull() | F.col("deadline").isNull())).alias("unknown"))
