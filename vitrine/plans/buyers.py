"""What buyers buy: loyalty, value scores, baskets, and where order lines end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.cleaning import clean_date, line_total, normalize_id, parse_amount
from vitrine.operators.keys import global_rank
from vitrine.operators.lookups import latest_by
from vitrine.plans.analytics import REVENUE, percentage
from vitrine.plans.warehouse import Warehouse, clean_customers
from vitrine.sources.raw import ORDER_COLUMN
from vitrine.sources.storage import materialize


def repeat_buyer_rate_by_state(wh: Warehouse) -> DataFrame:
    """Buyers per state and the percentage of them with more than one order."""
    buyers = wh.fact_order_items.groupBy("customer_key").agg(
        (F.min("order_id") < F.max("order_id")).alias("repeats"))
    out = (buyers.join(wh.dim_customer.select("customer_key", "customer_state"), "customer_key")
           .groupBy("customer_state").agg(F.count("*").alias("buyers"), F.count_if("repeats").alias("repeat_buyers")))
    return out.withColumn("repeat_rate", percentage("repeat_buyers", "buyers"))


def customer_rfm_scores(wh: Warehouse) -> DataFrame:
    """Recency, frequency and money of every buyer, each scored from 1 to 5 by rank among all.

    Ranks of revenue are found by range partitions, as persons grow with the data. Days and
    numbers of orders have few values, so their ranks come from counts per value.
    """
    per = (wh.fact_order_items.groupBy("customer_key", "date_key", "order_id").agg(F.sum("total_price").alias("paid"))
           .join(F.broadcast(wh.dim_date.select("date_key", "full_date")), "date_key")
           .groupBy("customer_key").agg(
               F.max("full_date").alias("last_purchase"), F.count_distinct("order_id").alias("orders"),
               F.coalesce(F.sum("paid"), F.lit(0)).cast(REVENUE).alias("revenue"))
           .join(wh.dim_customer.select("customer_key", "customer_unique_id"), "customer_key").drop("customer_key"))
    per = materialize(per, "buyers")
    ranked = global_rank(per, "revenue", "poorer", descending=False)
    worse = {"poorer": F.col("poorer") - 1}
    for value, name in (("last_purchase", "earlier"), ("orders", "fewer")):
        below = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        counts = per.groupBy(value).agg(F.count("*").alias("n"))
        ranked = ranked.join(counts.select(value, F.coalesce(F.sum("n").over(below), F.lit(0)).alias(name)), value)
        worse[name] = F.col(name)
    whole = per.agg(F.count("*").alias("persons"), F.max("last_purchase").alias("latest"))
    score = {name: (1 + F.floor(5 * place / F.col("persons"))).cast("int") for name, place in worse.items()}
    return ranked.crossJoin(F.broadcast(whole)).select(  # one row
        "customer_unique_id", "last_purchase", F.date_diff("latest", "last_purchase").alias("recency_days"),
        "orders", "revenue", score["earlier"].alias("recency_score"), score["fewer"].alias("frequency_score"),
        score["poorer"].alias("monetary_score"))


def categories_bought_together(extract: DataFrame) -> DataFrame:
    """Pairs of categories in one order, with the lift over what chance would give."""
    baskets = materialize(extract.groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_category_name")).alias("names")), "baskets")
    single = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    later = F.expr("transform(slice(names, i + 2, size(names)), b -> struct(names[i] as a, b as b))")
    pairs = (baskets.where("size(names) > 1").select("names", F.posexplode("names").alias("i", "_"))
             .select(F.explode(later).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("orders_together")))
    total = baskets.agg(F.count("*")).scalar()
    return (pairs.join(single.select(F.col("name").alias("a"), F.col("n").alias("orders_a")), "a")
            .join(single.select(F.col("name").alias("b"), F.col("n").alias("orders_b")), "b")
            .select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "orders_together", "orders_a",
                    "orders_b", (F.col("orders_together").cast("double") * total
                                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def sales_reconciliation(wh: Warehouse) -> DataFrame:
    """Order lines and money by what becomes of them on the way to the sales reports."""
    outcome = (F.when(F.col("customer_key").isNull(), "no_customer").when(F.col("product_key").isNull(), "no_product")
               .when(F.col("date_key").isNull(), "no_date").when(F.col("total_price").isNull(), "no_amount")
               .otherwise("reported"))
    lost = wh.rejects["fact_order_items"]["missing_id"].select(
        parse_amount("price").alias("price"), parse_amount("freight_value").alias("freight")).select(
        F.lit("rejected").alias("outcome"), line_total("price", "freight").alias("total_price"))
    lines = wh.fact_order_items.select(outcome.alias("outcome"), "total_price").unionByName(lost)
    return lines.groupBy("outcome").agg(F.count("*").alias("lines"),
                                        F.coalesce(F.sum("total_price"), F.lit(0)).cast(REVENUE).alias("amount"))


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Buyers by the month of their first purchase: who came back how many months later, and what they spent.

    Purchases are first added up per person and month, so that all that follows has at most one
    row for each month of the calendar and person.
    """
    days = wh.dim_date.select("date_key", (F.col("year") * 12 + F.col("month") - 1).alias("month"))
    monthly = (wh.fact_order_items.join(wh.dim_customer.select("customer_key"), "customer_key")
               .join(F.broadcast(days), "date_key").groupBy("customer_key", "month")
               .agg(F.coalesce(F.sum("total_price"), F.lit(0)).alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    cohorts = (monthly.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
               .agg(F.count("*").alias("buyers"), F.sum("spent").cast(REVENUE).alias("revenue")))
    # All of a cohort buys in its first month.
    cohorts = cohorts.withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("first")))
    return cohorts.select(
        F.format_string("%d-%02d", F.expr("first div 12"), F.col("first") % 12 + 1).alias("cohort"),
        F.col("months_since").cast("int").alias("months_since"), "cohort_size", "buyers",
        percentage("buyers", "cohort_size").alias("retention_pct"), "revenue")


def customer_history(shop_orders: DataFrame, customers: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """Where each person lived when buying: one row per unbroken run of purchase days with one address.

    A period lasts until the next one begins; the last has no end. Orders without a person or a
    purchase date are left out. The last order of a day tells that day's address.
    """
    accounts = latest_by(clean_customers(customers, order).where("customer_id IS NOT NULL"), "customer_id",
                         ["customer_unique_id", "customer_city", "customer_state"], order)
    orders = shop_orders.select(F.col(order).alias("place"), F.col(order), normalize_id("order_id").alias("order_id"),
                                normalize_id("customer_id").alias("customer_id"), clean_date("order_purchase_timestamp").alias("day"))
    orders = latest_by(orders.where("order_id IS NOT NULL"), "order_id", ["customer_id", "day", "place"], order)
    days = (orders.join(accounts, "customer_id").where("customer_unique_id IS NOT NULL AND day IS NOT NULL")
            .groupBy("customer_unique_id", "day")
            .agg(F.max_by(F.struct("customer_city", "customer_state"), "place").alias("address"), F.count("*").alias("orders")))
    person = Window.partitionBy("customer_unique_id")
    moved = F.coalesce(F.col("address") != F.lag("address").over(person.orderBy("day")), F.lit(True))
    periods = (days.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(person.orderBy("day")))
               .groupBy("customer_unique_id", "period")
               .agg(F.min("day").alias("valid_from"), F.first("address").alias("address"), F.sum("orders").alias("orders")))
    until = F.date_sub(F.lead("valid_from").over(person.orderBy("valid_from")), 1)
    return periods.select("customer_unique_id", "valid_from", until.alias("valid_to"), "address.*", "orders")
