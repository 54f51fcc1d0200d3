"""Warehouse load plans: raw files to a star schema of four dimensions and two facts.

Each builder takes raw DataFrames and returns its table plus the rows it set
aside. Identifiers are normalised (trimmed, lower-cased, empty as missing) on
both sides of every lookup; "first seen" and "last wins" follow the file
order column ``src_line``.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType)

from vitrine.functions.cleaning import (MONEY, UNKNOWN_CATEGORY, UNKNOWN_CITY, UNKNOWN_STATE,
                                        clean_date, clean_label, compact_id, date_names, date_parts,
                                        delivery_days, full_id, late_flag, line_total, normalize_id,
                                        parse_amount, parse_int, strip_ws)
from vitrine.operators.dimensions import dedupe_first, dedupe_with_rejects, detect_changes, upsert_dimension
from vitrine.operators.keys import assign_surrogate_keys
from vitrine.operators.lookups import latest_by, lookup_dimension, resolve_date_keys
from vitrine.operators.routing import require_keys, route_rows
from vitrine.sources.calendar import date_series
from vitrine.sources.raw import ORDER_COLUMN, RawFiles

# Calendar range of the warehouse: every day of 2016 to 2018 (1,096 days).
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"

SCHEMAS: dict[str, StructType] = {
    "dim_customer": StructType([
        StructField("customer_key", LongType()), StructField("customer_id", StringType()),
        StructField("customer_unique_id", StringType()), StructField("customer_city", StringType()),
        StructField("customer_state", StringType())]),
    "dim_seller": StructType([
        StructField("seller_key", LongType()), StructField("seller_id", StringType()),
        StructField("seller_city", StringType()), StructField("seller_state", StringType())]),
    "dim_product": StructType([
        StructField("product_key", LongType()), StructField("product_id", StringType()),
        StructField("product_category_name", StringType())]),
    "dim_date": StructType([
        StructField("date_key", LongType()), StructField("full_date", DateType()),
        StructField("year", IntegerType()), StructField("month", IntegerType()),
        StructField("day", IntegerType()), StructField("month_name", StringType()),
        StructField("weekday", StringType())]),
    "fact_order_items": StructType([
        StructField("order_id", StringType()), StructField("customer_key", LongType()),
        StructField("seller_key", LongType()), StructField("product_key", LongType()),
        StructField("date_key", LongType()), StructField("order_item_id", IntegerType()),
        StructField("item_price", MONEY), StructField("freight_price", MONEY),
        StructField("total_price", MONEY)]),
    "fact_delivery": StructType([
        StructField("order_id", StringType()), StructField("customer_key", LongType()),
        StructField("date_key_purchase", LongType()), StructField("date_key_estimated", LongType()),
        StructField("date_key_delivered", LongType()), StructField("delivery_time_days", IntegerType()),
        StructField("is_late", BooleanType()), StructField("review_score", IntegerType()),
        StructField("review_comment_message", StringType())]),
}


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


@dataclass
class Load:
    """A loaded table with the rows each rule set aside, by reason."""

    table: DataFrame
    rejects: dict[str, DataFrame] = field(default_factory=dict)


# --------------------------------------------------------------------------- calendar

def build_dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed 1, 2, ... in date order."""
    d0 = dt.date.fromisoformat(start)
    days = date_series(spark, start, end)
    parts, names = date_parts("full_date"), date_names("full_date")
    return days.select(
        (F.datediff("full_date", F.lit(d0)) + 1).cast("bigint").alias("date_key"),
        "full_date",
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        names["month_name"].alias("month_name"), names["weekday"].alias("weekday"))


# --------------------------------------------------------------------------- customers

def clean_customers(raw: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """Normalised customer rows: ids trimmed and lower-cased, city upper, state lower, blanks filled."""
    return raw.select(
        F.col(order),
        normalize_id("customer_id").alias("customer_id"),
        normalize_id("customer_unique_id").alias("customer_unique_id"),
        clean_label("customer_city", "upper", UNKNOWN_CITY).alias("customer_city"),
        clean_label("customer_state", "lower", UNKNOWN_STATE).alias("customer_state"),
    )


def reduce_customers(raw: DataFrame, order: str = ORDER_COLUMN) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(one cleaned row per person, raw rows missing the person id, repeated rows dropped)."""
    cleaned = clean_customers(raw, order)
    people, repeats = dedupe_with_rejects(cleaned.where("customer_unique_id IS NOT NULL"), "customer_unique_id", order)
    return people, raw.where(normalize_id("customer_unique_id").isNull()), repeats


def build_dim_customer(customers: DataFrame, order: str = ORDER_COLUMN) -> Load:
    """Customer dimension: one row per person (first seen), keyed in person-id order."""
    _, rejects, repeats = reduce_customers(customers, order)
    ids = ["customer_id", "customer_unique_id"]
    cleaned = clean_customers(customers, order).where("customer_unique_id IS NOT NULL")
    people = dedupe_first(cleaned.withColumns({c: compact_id(c) for c in ids}), "customer_unique_id", order)
    dim = assign_surrogate_keys(people.drop(order), "customer_key", full_id("customer_unique_id"))
    return Load(dim.withColumns({c: full_id(c) for c in ids}).select(_columns("dim_customer")),
                {"missing_unique_id": rejects, "repeated_person": repeats})


def customer_changes(dim: DataFrame, delivery: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """Label each person of a new delivery insert, update or unchanged against ``dim``."""
    people, _, _ = reduce_customers(delivery, order)
    labelled = detect_changes(people, dim, "customer_unique_id", ["customer_city", "customer_state"],
                              "customer_key")
    return labelled.select("customer_unique_id", "change", "customer_key")


def upsert_dim_customer(dim: DataFrame, delivery: DataFrame, order: str = ORDER_COLUMN,
                        max_key: int | None = None) -> Load:
    """Apply a customer delivery to ``dim`` as a type-1 update (keys kept, nothing deleted)."""
    people, rejects, repeats = reduce_customers(delivery, order)
    new_dim = upsert_dimension(dim.select(_columns("dim_customer")), people, "customer_unique_id",
                               ["customer_city", "customer_state"], "customer_key",
                               keep=["customer_id"], max_key=max_key)
    return Load(new_dim, {"missing_unique_id": rejects, "repeated_person": repeats})


# --------------------------------------------------------------------------- sellers

def clean_sellers(raw: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    return raw.select(
        F.col(order),
        normalize_id("seller_id").alias("seller_id"),
        clean_label("seller_city", "upper", UNKNOWN_CITY).alias("seller_city"),
        clean_label("seller_state", "lower", UNKNOWN_STATE).alias("seller_state"),
    )


def build_dim_seller(sellers: DataFrame, order: str = ORDER_COLUMN) -> Load:
    """Seller dimension: first row per seller id, duplicates and null ids logged."""
    cleaned = clean_sellers(sellers, order)
    good, missing = route_rows(cleaned, F.col("seller_id").isNotNull())
    kept, dups = dedupe_with_rejects(good, "seller_id", order)
    dim = assign_surrogate_keys(kept.drop(order), "seller_key", "seller_id")
    return Load(dim.select(_columns("dim_seller")), {
        "missing_id": sellers.join(missing.select(order), order, "left_semi"),
        "duplicate_id": sellers.join(dups.select(order), order, "left_semi"),
    })


# --------------------------------------------------------------------------- products

def build_dim_product(products: DataFrame, order: str = ORDER_COLUMN) -> Load:
    """Product dimension: every usable row (no dedupe), keyed in file order.

    A row is rejected when its id is missing or is the two-character text
    ``""``. Categories are trimmed and lower-cased, ``unknown`` when blank.
    """
    cleaned = products.select(
        F.col(order),
        normalize_id("product_id").alias("product_id"),
        clean_label("product_category_name", "lower", UNKNOWN_CATEGORY).alias("product_category_name"),
    )
    good, bad = route_rows(cleaned, F.col("product_id").isNotNull() & (F.col("product_id") != F.lit('""')))
    dim = assign_surrogate_keys(good, "product_key", order)
    return Load(dim.select(_columns("dim_product")),
                {"bad_id": products.join(bad.select(order), order, "left_semi")})


# --------------------------------------------------------------------------- order context

def short_id(column: str) -> Column:
    """The normalised identifier in the form of :func:`compact_id`."""
    return compact_id(normalize_id(column))


def latest_orders(shop_orders: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """The last row of each order (missing ids dropped), with compact ids, raw status and cleaned dates."""
    rows = shop_orders.select(
        F.col(order), short_id("order_id").alias("order_id"), short_id("customer_id").alias("customer_id"), "order_status",
        clean_date("order_purchase_timestamp").alias("purchase_date"),
        clean_date("order_estimated_delivery_date").alias("estimated_date"),
        clean_date("order_delivered_customer_date").alias("delivered_date"),
    ).filter(F.col("order_id").isNotNull())
    return latest_by(rows, "order_id", ["customer_id", "order_status", "purchase_date", "estimated_date", "delivered_date"], order)


def latest_accounts(customers: DataFrame, order: str = ORDER_COLUMN, as_id=normalize_id) -> DataFrame:
    """customer_id -> customer_unique_id from the last row of each account."""
    rows = customers.select(F.col(order), as_id("customer_id").alias("customer_id"),
                            as_id("customer_unique_id").alias("customer_unique_id"))
    return latest_by(rows.filter(F.col("customer_id").isNotNull()), "customer_id",
                     ["customer_unique_id"], order)


def order_context(shop_orders: DataFrame, customers: DataFrame, dim_customer: DataFrame,
                  order: str = ORDER_COLUMN, later_customers: DataFrame | None = None) -> DataFrame:
    """Per order: status, person, customer key and cleaned dates, resolved at order grain.

    An account without a person in ``customers`` takes the one of ``later_customers``, if given.
    Orders are shuffled by each of the three ids in turn, so the ids are compact until the end.
    """
    orders = latest_orders(shop_orders, order).join(latest_accounts(customers, order, short_id), "customer_id", "left")
    if later_customers is not None:
        later = latest_accounts(later_customers, order, short_id).withColumnRenamed("customer_unique_id", "_later")
        orders = orders.join(later, "customer_id", "left").withColumn(
            "customer_unique_id", F.coalesce("customer_unique_id", "_later")).drop("_later")
    people = dim_customer.select(compact_id("customer_unique_id").alias("customer_unique_id"), "customer_key")
    orders = lookup_dimension(orders.drop("customer_id"), people, "customer_unique_id", ["customer_key"], "customer_key")
    return orders.select(full_id("order_id").alias("order_id"), full_id("customer_unique_id").alias("customer_unique_id"),
                         "customer_key", "order_status", "purchase_date", "estimated_date", "delivered_date")


# --------------------------------------------------------------------------- facts

def build_fact_order_items(order_lines: DataFrame, context: DataFrame, dim_seller: DataFrame,
                           dim_product: DataFrame, dim_date: DataFrame, order: str = ORDER_COLUMN,
                           seller_rows: int | None = None, product_rows: int | None = None,
                           with_order: bool = False) -> Load:
    """One fact row per order line (repeats and every status included).

    Lines missing the order, product, seller or person id are quarantined with
    their raw values, which are shuffled with compact ids. Amounts are parsed from text; the total is price plus
    freight. The product key is the largest key of that product id. With
    ``with_order`` each row also carries the file position of its line.
    """
    raw_cols = [c for c in order_lines.columns]
    lines = order_lines.select(
        *raw_cols,
        normalize_id("order_id").alias("_order_id"),
        normalize_id("product_id").alias("_product_id"),
        normalize_id("seller_id").alias("_seller_id"),
    )
    ctx = context.select(F.col("order_id").alias("_order_id"), "customer_unique_id", "customer_key",
                         "purchase_date")
    ctx = resolve_date_keys(ctx, dim_date, {"purchase_date": "date_key"})
    complete, incomplete = require_keys(lines, ["_order_id", "_product_id", "_seller_id"])
    ids = {"order_id", "product_id", "seller_id"}
    bought = context.where("customer_unique_id IS NOT NULL").select(compact_id("order_id").alias("_order_id"))
    lost = (complete.select(*[compact_id(c).alias(c) if c in ids else c for c in raw_cols], compact_id("_order_id").alias("_order_id"))
            .join(bought, "_order_id", "left_anti").select(*[full_id(c).alias(c) if c in ids else c for c in raw_cols]))
    # Lines are typed and keyed before they are shuffled to their orders: two ids and the texts stay behind.
    carried = [order] if with_order else []
    typed = type_order_lines(complete, dim_seller, dim_product, carried, seller_rows, product_rows)
    known = ctx.where("customer_unique_id IS NOT NULL").select(F.col("_order_id").alias("order_id"), "customer_key", "date_key")
    table = typed.join(known, "order_id").select(*carried, *_columns("fact_order_items"))
    return Load(table, {"missing_id": incomplete.select(*raw_cols).unionByName(lost)})


def type_order_lines(lines: DataFrame, dim_seller: DataFrame, dim_product: DataFrame, carried: list[str],
                     seller_rows: int | None = None, product_rows: int | None = None) -> DataFrame:
    """Raw lines with parsed amounts and the keys of seller and product, beside the ``carried`` columns.

    Identifiers are compact until the end, as many sellers or products are looked up by a shuffle.
    """
    dim_seller, dim_product = [dim.select(compact_id(c).alias(c), key) for dim, c, key in (
        (dim_seller, "seller_id", "seller_key"), (dim_product, "product_id", "product_key"))]
    typed = lines.select(
        *carried, *[compact_id(f"_{c}").alias(c) for c in ("order_id", "seller_id", "product_id")],
        parse_int("order_item_id").alias("order_item_id"),
        parse_amount("price").alias("item_price"),
        parse_amount("freight_value").alias("freight_price"),
    ).withColumn("total_price", line_total("item_price", "freight_price"))
    typed = lookup_dimension(typed, dim_seller, "seller_id", ["seller_key"], "seller_key", dim_rows=seller_rows)
    typed = lookup_dimension(typed, dim_product, "product_id", ["product_key"], "product_key",
                             pick="highest", dim_rows=product_rows)
    return typed.drop("seller_id", "product_id").withColumn("order_id", full_id("order_id"))


def latest_reviews(reviews: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """Per normalised order id, the review row with the greatest file position."""
    rows = reviews.select(
        F.col(order), normalize_id("order_id").alias("order_id"),
        normalize_id("review_id").alias("review_id"),
        parse_int("review_score").alias("review_score"), "review_comment_message",
        clean_date("review_creation_date").alias("review_creation_date"),
    ).filter(F.col("order_id").isNotNull())
    counts = rows.groupBy("order_id").agg(
        F.max_by(F.struct("review_id", "review_score", "review_comment_message", "review_creation_date"),
                 F.col(order)).alias("_vt_last"),
        F.count(F.lit(1)).alias("reviews_seen"))
    return counts.select("order_id", "_vt_last.*", "reviews_seen")


def build_fact_delivery(context: DataFrame, reviews: DataFrame, dim_date: DataFrame,
                        order: str = ORDER_COLUMN, status: str = "delivered", with_seller: bool = False,
                        order_lines: DataFrame | None = None, dim_seller: DataFrame | None = None) -> Load:
    """One row per delivered order: customer, three date keys, days, late flag, latest review.

    Only orders whose last row has exactly the status ``delivered`` are kept;
    the others are dropped silently (counted as ``not_delivered``). With
    ``with_seller`` (which needs ``order_lines`` and ``dim_seller``) a tenth
    column, ``seller_key``, credits each order to the seller of its last line.
    """
    delivered, other = route_rows(context, F.col("order_status") == F.lit(status))
    keyed = resolve_date_keys(delivered, dim_date, {
        "purchase_date": "date_key_purchase",
        "estimated_date": "date_key_estimated",
        "delivered_date": "date_key_delivered",
    })
    keyed = keyed.withColumns({
        "delivery_time_days": delivery_days("delivered_date", "purchase_date"),
        "is_late": late_flag("delivered_date", "estimated_date"),
    })
    scores = reviews.select(F.col(order), normalize_id("order_id").alias("order_id"),
                            parse_int("review_score").alias("review_score"), "review_comment_message")
    review = latest_by(scores.filter(F.col("order_id").isNotNull()), "order_id", ["review_score", "review_comment_message"], order)
    fact = keyed.join(review, "order_id", "left")
    columns = _columns("fact_delivery")
    if with_seller:
        if order_lines is None or dim_seller is None:
            raise ValueError("with_seller needs order_lines and dim_seller")
        lines = order_lines.select(F.col(order), normalize_id("order_id").alias("order_id"),
                                   normalize_id("seller_id").alias("seller_id"))
        last = latest_by(lines.filter(F.col("order_id").isNotNull()), "order_id", ["seller_id"], order)
        last = lookup_dimension(last, dim_seller, "seller_id", ["seller_key"], "seller_key")
        fact = fact.join(last.select("order_id", "seller_key"), "order_id", "left")
        columns = columns + ["seller_key"]
    return Load(fact.select(columns), {"not_delivered": other.select("order_id")})


# --------------------------------------------------------------------------- whole warehouse

def run_concurrently(tasks: list) -> list:
    """Run independent driver-side steps in threads and return their results in order.

    Each step submits its own Spark jobs; Spark schedules jobs from several
    threads side by side, which helps most when the jobs are small.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


@dataclass
class Warehouse:
    """The six warehouse tables plus every load's set-aside rows."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    fact_order_items: DataFrame
    fact_delivery: DataFrame
    rejects: dict[str, dict[str, DataFrame]]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}


#: Orders whose lines share a bucket of the stored facts, about 100 MB of them, and the most buckets that Spark takes.
BUCKET_ORDERS, MOST_BUCKETS = 2_000_000, 100_000
#: From so many orders on there are at least as many buckets as shuffle partitions: joins by order then leave their
#: rows where the buckets want them, which saves a shuffle but makes more files than a small table needs.
ALIGNED_ORDERS = 1_000_000


class DeliveredWarehouse(Warehouse):
    """The warehouse of a raw delivery, whose order context and facts are loaded when they are first read.

    So a query pays only for the tables that it reads, and every table is loaded once.
    """

    def __init__(self, sources: dict[str, DataFrame], dim_date: DataFrame, dimensions: dict[str, Load], store, store_fact):
        self.dim_date = dim_date
        for name, load in dimensions.items():
            setattr(self, name, load.table)
        self._sources, self._dimensions, self._store, self._store_fact = sources, dimensions, store, store_fact
        self._made: dict[str, object] = {}
        self._lock = threading.RLock()

    def _once(self, name: str, make):
        with self._lock:
            if name not in self._made:
                self._made[name] = make()
            return self._made[name]

    @property
    def context(self) -> DataFrame:
        """What is known of every order, see :func:`order_context`."""
        return self._once("context", lambda: self._store(
            order_context(self._sources["shop_orders"], self._sources["shoppers"], self.dim_customer), "order-context"))

    @property
    def _items(self) -> Load:
        return self._once("items", lambda: build_fact_order_items(
            self._sources["order_lines"], self.context, self.dim_seller, self.dim_product, self.dim_date,
            seller_rows=self.dim_seller.count(), product_rows=self.dim_product.count()))

    @property
    def _delivery(self) -> Load:
        return self._once("delivery", lambda: build_fact_delivery(self.context, self._sources["reviews"], self.dim_date))

    @property
    def fact_order_items(self) -> DataFrame:
        return self._once("fact_order_items", lambda: self._store_fact(self._items.table, "fact_order_items"))

    @property
    def fact_delivery(self) -> DataFrame:
        return self._once("fact_delivery", lambda: self._store_fact(self._delivery.table, "fact_delivery"))

    @property
    def rejects(self) -> dict[str, dict[str, DataFrame]]:
        return {**{name: load.rejects for name, load in self._dimensions.items()},
                "fact_order_items": self._items.rejects, "fact_delivery": self._delivery.rejects}


def build_warehouse(raw: RawFiles, materialize_tables=None, materialize_facts=None) -> DeliveredWarehouse:
    """Load calendar and dimensions from raw tables, then the facts as they are needed.

    ``materialize_tables`` (a function of DataFrame and name returning a
    DataFrame) stores the order context before the facts read it, so their
    joins do not compute it again; dimensions are stored as they get their keys. ``materialize_facts``
    also takes a key and a number of buckets: both facts are stored in buckets of
    orders, which joins them by order without a shuffle.
    """
    store = materialize_tables or (lambda df, name: df)
    spark = raw.spark
    sources = {name: raw[name] for name in ("shoppers", "sellers", "products", "shop_orders",
                                            "order_lines", "reviews")}
    # The dimensions are independent: their (small, latency-bound) jobs run side by side.
    customers, sellers, products = run_concurrently([
        lambda: build_dim_customer(sources["shoppers"]),
        lambda: build_dim_seller(sources["sellers"]),
        lambda: build_dim_product(sources["products"]),
    ])
    store_fact = store
    if materialize_facts:
        def store_fact(df, name):
            return materialize_facts(df, name, "order_id", fact_buckets(spark, sources["shop_orders"].count()))
    return DeliveredWarehouse(sources, build_dim_date(spark), {
        "dim_customer": customers, "dim_seller": sellers, "dim_product": products}, store, store_fact)


def fact_buckets(spark: SparkSession, orders: int) -> int:
    """How many buckets the facts of so many orders are stored in."""
    least = spark.sparkContext.defaultParallelism
    if orders >= ALIGNED_ORDERS:
        least = max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(max(orders // BUCKET_ORDERS, least), MOST_BUCKETS)
