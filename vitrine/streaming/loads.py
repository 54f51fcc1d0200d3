"""Structured Streaming versions of the warehouse loads.

Every job reads raw files as they arrive in a folder and keeps its progress
in a checkpoint location, so a restart resumes where it stopped. Sinks are
written per micro-batch under ``batch_id=<n>`` with overwrite semantics: a
batch replayed after a failure rewrites its own folder and nothing else, so
no row is lost or doubled. Readers combine the batch folders (``read_*``
functions below).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.cleaning import clean_date, compact_id, full_id, normalize_id, parse_int
from vitrine.plans import warehouse as wh_plans
from vitrine.sources import storage
from vitrine.sources.raw import ORDER_COLUMN, raw_schema
from vitrine.sources.storage import ID_CODEC, materialize

BATCH = "batch_id"
# What announces a delivery: the folder that holds its files, however many.
NOTICE = "folder string"


def raw_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw files of table ``name`` arriving in ``folder`` (Parquet), all columns as text.

    The loads give the same tables however the rows are spread over files and batches.
    """
    return (spark.readStream.schema(raw_schema(name)).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def announce_delivery(spark: SparkSession, folder: str, notices: str) -> None:
    """Tell the streams that watch ``notices`` that the delivery in ``folder`` is complete."""
    spark.createDataFrame([(folder,)], NOTICE).coalesce(1).write.mode("append").json(notices)


def delivery_stream(spark: SparkSession, notices: str) -> DataFrame:
    """Announced deliveries, one per micro-batch in order of their announcement."""
    return spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", 1).json(notices)


def _run(writer, trigger_available_now: bool) -> StreamingQuery:
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{BATCH}={batch_id}"


# --------------------------------------------------------------------------- order lines to fact

def start_fact_order_items(lines: DataFrame, warehouse: wh_plans.Warehouse, context: DataFrame,
                           sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Turn arriving order lines into fact rows and quarantined lines.

    ``warehouse`` supplies the dimensions and ``context`` the per-order
    lookups (both static, as they stand). Output folders: ``<sink>/fact``
    and ``<sink>/rejects``.
    """
    seller_rows = warehouse.dim_seller.count()
    product_rows = warehouse.dim_product.count()
    # Resolved once, not in every micro-batch: the context aggregates every order.
    context = materialize(context, "order-context")

    def write(batch: DataFrame, batch_id: int) -> None:
        load = wh_plans.build_fact_order_items(batch, context, warehouse.dim_seller, warehouse.dim_product,
                                               warehouse.dim_date, seller_rows=seller_rows,
                                               product_rows=product_rows)
        load.table.write.mode("overwrite").parquet(_batch_path(f"{sink}/fact", batch_id))
        load.rejects["missing_id"].write.mode("overwrite").parquet(_batch_path(f"{sink}/rejects", batch_id))

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_fact_order_items(spark: SparkSession, sink: str) -> DataFrame:
    """All fact rows written by :func:`start_fact_order_items`."""
    return spark.read.parquet(f"{sink}/fact").drop(BATCH).select(wh_plans._columns("fact_order_items"))


# --------------------------------------------------------------------------- order lines and orders

#: Order position of a line that has met no order yet.
NO_ORDER = -1 << 62
LINE_IDS = ["order_id", "product_id", "seller_id"]


def start_orders_and_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, warehouse: wh_plans.Warehouse,
                           sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load order lines while their orders arrive in a stream of their own, before or after them.

    Both streams are joined on the order id and both sides stay in the join's state without a
    time limit, so that a line waits for its order however long. A later row of an order meets
    its lines again and replaces what was loaded. ``customers`` and the dimensions are read as
    they stand at the start. Each batch writes fact rows to ``<sink>/fact_order_items`` and
    waiting and rejected lines to ``<sink>/set_aside``; ``read_line_outcomes`` tells which row
    of a line holds. The number of state partitions is fixed at the first start. Identifiers are
    compact in the state and in every shuffle.
    """
    raw_columns = [f.name for f in raw_schema("order_lines")]
    complete = F.concat(*[normalize_id(c) for c in LINE_IDS]).isNotNull()
    lines = lines.select(*[compact_id(c).alias(c) if c in LINE_IDS else c for c in raw_columns],
                         F.when(complete, wh_plans.short_id("order_id")).alias("_order_id"))
    orders = orders.select(F.col(ORDER_COLUMN).alias("order_seen"), wh_plans.short_id("order_id").alias("_order_id"),
                           wh_plans.short_id("customer_id").alias("customer_id"),
                           clean_date("order_purchase_timestamp").alias("purchase_date")).where("_order_id IS NOT NULL")
    # Lines without an order get an account of their own that no customer has: with a null, one task would join them all.
    nobody = F.concat(F.lit("no account of line "), F.col(ORDER_COLUMN).cast("string")).cast("binary")
    arrived = lines.select(*raw_columns, F.lit(NO_ORDER).alias("order_seen"), nobody.alias("customer_id"),
                           F.lit(None).cast("date").alias("purchase_date"), F.col("_order_id").isNotNull().alias("complete"))
    met = (lines.where("_order_id IS NOT NULL").join(orders, "_order_id").withColumn("complete", F.lit(True))
           .select(arrived.columns))

    # The key of every account with a person, resolved once rather than in every micro-batch.
    people = warehouse.dim_customer.select(compact_id("customer_unique_id").alias("customer_unique_id"), "customer_key")
    accounts = wh_plans.latest_accounts(customers, as_id=wh_plans.short_id).where("customer_unique_id IS NOT NULL")
    accounts = wh_plans.lookup_dimension(accounts, people, "customer_unique_id", ["customer_key"], "customer_key")
    accounts = materialize(accounts.select("customer_id", "customer_key", F.lit(True).alias("has_person")), "accounts", ID_CODEC)
    seller_rows, product_rows = warehouse.dim_seller.count(), warehouse.dim_product.count()

    def write(batch: DataFrame, batch_id: int) -> None:
        known = wh_plans.resolve_date_keys(batch.join(accounts, "customer_id", "left"), warehouse.dim_date,
                                           {"purchase_date": "date_key"}).drop("customer_id", "purchase_date")
        # One pass over the batch's state decides for both outputs.
        known = materialize(known, "met-lines", ID_CODEC).withColumns({c: full_id(c) for c in LINE_IDS})
        facts = wh_plans.type_order_lines(known.where("has_person").withColumns({f"_{c}": normalize_id(c) for c in LINE_IDS}),
                                          warehouse.dim_seller, warehouse.dim_product,
                                          [ORDER_COLUMN, "order_seen", "customer_key", "date_key"], seller_rows, product_rows)
        facts = facts.select(ORDER_COLUMN, "order_seen", *wh_plans._columns("fact_order_items"))
        waits = F.col("complete") & (F.col("order_seen") == NO_ORDER)
        aside = known.where("has_person IS NULL").select(
            *raw_columns, "order_seen", F.when(waits, "waiting").otherwise("rejected").alias("outcome"))
        for rows, name in ((facts, "fact_order_items"), (aside, "set_aside")):
            rows.write.mode("overwrite").parquet(_batch_path(f"{sink}/{name}", batch_id), compression=ID_CODEC)

    writer = (arrived.unionByName(met).writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_line_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """Every line that arrived, with its ``outcome`` (loaded, waiting or rejected) and ``fact`` row.

    What a line became with the latest row of its order holds.
    """
    facts = spark.read.parquet(f"{sink}/fact_order_items")
    columns = wh_plans._columns("fact_order_items")
    fact = F.struct(*[c for c in columns if c != "order_id"])
    loaded = facts.select(ORDER_COLUMN, "order_seen", F.struct(
        compact_id("order_id").alias("order_id"), F.lit("loaded").alias("outcome"), fact.alias("fact")).alias("line"))
    aside = spark.read.parquet(f"{sink}/set_aside").select(ORDER_COLUMN, "order_seen", F.struct(
        wh_plans.short_id("order_id").alias("order_id"), "outcome",
        F.lit(None).cast(facts.select(fact).schema[0].dataType).alias("fact")).alias("line"))
    latest = loaded.unionByName(aside).groupBy(ORDER_COLUMN).agg(F.max_by("line", "order_seen").alias("line"))
    latest = latest.select(ORDER_COLUMN, full_id("line.order_id").alias("order_id"), "line.outcome", "line.fact")
    whole = F.struct(*[c if c == "order_id" else f"fact.{c}" for c in columns])
    return latest.withColumn("fact", F.when(F.col("fact").isNotNull(), whole))


# --------------------------------------------------------------------------- monthly sales

class QueryGroup:
    """Several streaming queries over one source, awaited and stopped together."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_monthly_sales(lines: DataFrame, warehouse: wh_plans.Warehouse, context: DataFrame,
                        sink: str, checkpoint: str, available_now: bool = True) -> QueryGroup:
    """Keep monthly revenue and exact distinct order counts current as lines arrive.

    Two incremental queries over the same arriving lines, each with its own
    checkpoint, so every micro-batch costs in proportion to its own rows:

    * revenue: each batch writes the revenue it adds per month
      (``<sink>/sales``);
    * orders: a stateful ``dropDuplicates`` on (month, order) lets through
      only orders never seen before in that month, and each batch writes how
      many new orders it adds per month (``<sink>/orders``).

    There is no watermark, so late lines for old months still count. The
    de-duplication state holds one key per (month, order) and is spread over
    the shuffle partitions fixed at the first start; large states want
    ``spark.sql.shuffle.partitions`` set accordingly before that start.
    :func:`read_monthly_sales` adds up the per-batch updates, a table of
    batches times months.
    """
    context = materialize(context, "order-context")
    load = wh_plans.build_fact_order_items(lines, context, warehouse.dim_seller, warehouse.dim_product,
                                           warehouse.dim_date)
    calendar = F.broadcast(warehouse.dim_date.select("date_key", "year", "month", "month_name"))
    dated = load.table.join(calendar, "date_key").select("year", "month", "month_name", "order_id", "total_price")

    def write_sales(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("year", "month", "month_name").agg(F.sum("total_price").alias("sales"))
         .write.mode("overwrite").parquet(_batch_path(f"{sink}/sales", batch_id)))

    def write_orders(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("year", "month", "month_name").agg(F.count(F.lit(1)).alias("new_orders"))
         .write.mode("overwrite").parquet(_batch_path(f"{sink}/orders", batch_id)))

    new_orders = dated.select("year", "month", "month_name", "order_id").dropDuplicates(["year", "month", "order_id"])
    sales = dated.writeStream.foreachBatch(write_sales).option("checkpointLocation", f"{checkpoint}/sales")
    orders = (new_orders.writeStream.outputMode("append").foreachBatch(write_orders)
              .option("checkpointLocation", f"{checkpoint}/orders"))
    return QueryGroup([_run(sales, available_now), _run(orders, available_now)])


def read_monthly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The current monthly table: every month's updates added up."""
    sales = spark.read.parquet(f"{sink}/sales").groupBy("year", "month", "month_name").agg(
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"))
    orders = spark.read.parquet(f"{sink}/orders").groupBy("year", "month").agg(
        F.sum("new_orders").cast("bigint").alias("total_orders"))
    return (sales.join(orders, ["year", "month"], "left")
            .select("year", "month", "month_name", "total_sales",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"))
            .orderBy("year", "month"))


# --------------------------------------------------------------------------- latest review per order

def start_latest_review(reviews: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                        order: str = ORDER_COLUMN) -> StreamingQuery:
    """Maintain each order's current review (greatest file position) and its review count.

    The state store keeps one row per order; every micro-batch writes the
    orders it changed, which upserts them in the per-order table.
    """
    rows = reviews.select(
        F.col(order), normalize_id("order_id").alias("order_id"), normalize_id("review_id").alias("review_id"),
        parse_int("review_score").alias("review_score"), "review_comment_message",
        clean_date("review_creation_date").alias("review_creation_date"),
    ).filter(F.col("order_id").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.max_by(F.struct("review_id", "review_score", "review_comment_message", "review_creation_date"),
                 F.col(order)).alias("last"),
        F.count(F.lit(1)).alias("reviews_seen"))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    writer = (per_order.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_latest_review(spark: SparkSession, sink: str) -> DataFrame:
    """The per-order review table: each order's row from its latest batch."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("order_id").agg(F.max_by(F.struct("last", "reviews_seen"), BATCH).alias("r"))
    return latest.select("order_id", "r.last.review_id", "r.last.review_score", "r.last.review_comment_message",
                         "r.last.review_creation_date", "r.reviews_seen")


# --------------------------------------------------------------------------- customer deliveries

def start_customer_upserts(deliveries: DataFrame, location: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Apply each announced customer delivery to dim_customer as a type-1 upsert.

    ``deliveries`` comes from :func:`delivery_stream`. A delivery is read as a
    whole and in parallel, so the number of its files changes nothing. Batch
    ``n`` starts from the snapshot written by batch ``n - 1`` and writes snapshot
    ``batch-n``, so a replayed batch recomputes the same snapshot; keys once
    issued never change.
    """
    spark = deliveries.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = f"{storage.table_path(location, 'dim_customer')}/batch-{batch_id - 1}"
        if batch_id > 0:
            current = spark.read.parquet(previous)
        else:
            current = spark.createDataFrame([], wh_plans.SCHEMAS["dim_customer"])
        folders = [notice.folder for notice in batch.collect()]  # one small row per delivery
        delivery = spark.read.schema(raw_schema("shoppers")).parquet(*folders)
        load = wh_plans.upsert_dim_customer(current, delivery)
        storage.publish_table(load.table, location, "dim_customer", snapshot=f"batch-{batch_id}")
        load.rejects["missing_unique_id"].write.mode("overwrite").parquet(
            _batch_path(f"{location}/_rejects/dim_customer", batch_id))

    writer = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)
