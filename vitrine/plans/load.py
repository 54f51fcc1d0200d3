"""The warehouse load as one restartable job.

Order: write the calendar and the three dimensions, then build both facts from
the *written* dimensions, write the reject files and audit the constraints. Only
then do all six tables become current, in one step. A run stopped part-way, or
one that breaks a constraint, leaves the previous warehouse in place, and a
rerun replaces, never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.functions.cleaning import normalize_id
from vitrine.plans import warehouse as wh_plans
from vitrine.sources import storage
from vitrine.sources.raw import ORDER_COLUMN, RawFiles

REPORT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType()),
                            StructField("rejected_rows", LongType())])

# Outputs whose rows count as rejected for each table (reject and duplicate logs), with their encoding.
REJECT_OUTPUTS = {
    "dim_customer": {"missing_unique_id": "UTF-8"},
    "dim_seller": {"missing_id": "UTF-8", "duplicate_id": "UTF-8"},
    "dim_product": {"bad_id": "windows-1252"},
    "fact_order_items": {"missing_id": "windows-1252"},
}

# Rejected order lines are also kept as a table, from which a later run can recover them.
QUARANTINE = "quarantined_order_lines"


def run_load(spark: SparkSession, source: str | RawFiles, location: str, reject_dir: str | None = None,
             audit: bool = True) -> DataFrame:
    """Load every table from the raw files of ``source`` (a folder or its reader) into ``location``.

    Returns ``table_name, row_count, rejected_rows`` for the six tables. When
    ``audit`` is set, a constraint violation raises an error and nothing is published.
    """
    reject_dir = reject_dir or f"{location.rstrip('/')}/_rejects"
    raw = source if isinstance(source, RawFiles) else RawFiles(spark, source)
    report: dict[str, int] = {}
    snapshots: dict[str, str] = {}

    def write(table: str, load: wh_plans.Load) -> DataFrame:
        snapshots[table] = storage.write_snapshot(load.table, location, table)
        rejected = 0
        for name, encoding in REJECT_OUTPUTS.get(table, {}).items():
            rows = load.rejects[name]
            if table == "fact_order_items":
                snapshots[QUARANTINE] = storage.write_snapshot(rows, location, QUARANTINE)
                rows = spark.read.parquet(f"{storage.table_path(location, QUARANTINE)}/{snapshots[QUARANTINE]}")
            rejected += storage.write_rejects(rows, f"{reject_dir}/{table}/{name}", encoding=encoding)
        report[table] = rejected
        return spark.read.parquet(f"{storage.table_path(location, table)}/{snapshots[table]}")

    sources = {name: raw[name] for name in ("shoppers", "sellers", "products", "order_lines")}
    sources |= {name: raw.once(name) for name in ("shop_orders", "reviews")}
    # Calendar and dimensions first (side by side), then both facts from the written dimensions.
    dim_date, dim_customer, dim_seller, dim_product = wh_plans.run_concurrently([
        lambda: write("dim_date", wh_plans.Load(wh_plans.build_dim_date(spark))),
        lambda: write("dim_customer", wh_plans.build_dim_customer(sources["shoppers"])),
        lambda: write("dim_seller", wh_plans.build_dim_seller(sources["sellers"])),
        lambda: write("dim_product", wh_plans.build_dim_product(sources["products"])),
    ])
    # Stored, as the item fact, its rejects and the delivery fact all read it.
    context = storage.materialize(
        wh_plans.order_context(sources["shop_orders"], sources["shoppers"], dim_customer), "order-context", storage.ID_CODEC)
    items = wh_plans.build_fact_order_items(sources["order_lines"], context, dim_seller, dim_product, dim_date,
                                            seller_rows=dim_seller.count(), product_rows=dim_product.count())
    delivery = wh_plans.build_fact_delivery(context, sources["reviews"], dim_date)
    fact_items, fact_delivery = wh_plans.run_concurrently([
        lambda: write("fact_order_items", items),
        lambda: write("fact_delivery", delivery),
    ])

    tables = {"dim_date": dim_date, "dim_customer": dim_customer, "dim_seller": dim_seller,
              "dim_product": dim_product, "fact_order_items": fact_items, "fact_delivery": fact_delivery}
    if audit:
        from vitrine.jobs import audit as audit_constraints
        loaded = wh_plans.Warehouse(rejects={}, **tables)
        bad = audit_constraints(loaded).filter("violations > 0").collect()
        if bad:
            raise RuntimeError(f"constraint violations, nothing published: {[(r[0], r[1]) for r in bad]}")
    storage.publish_snapshots(spark, location, snapshots)
    rows = [(name, df.count(), report.get(name, 0)) for name, df in tables.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def describe_load(spark: SparkSession, location: str, report: DataFrame) -> DataFrame:
    """The load report of the tables made from files, with how much each holds.

    ``filled_values`` counts the values that are not null, ``text_length`` the characters of all
    text columns: two figures that change when a delivery is read in another way.
    """
    described = None
    for table in [t for t in wh_plans.SCHEMAS if t != "dim_date"]:
        df = storage.read_table(spark, location, table)
        filled = sum((F.count(c) for c in df.columns), F.lit(0))
        texts = [F.coalesce(F.sum(F.length(f.name).cast("long")), F.lit(0)) for f in df.schema if f.dataType == StringType()]
        one = df.agg(filled.cast("long").alias("filled_values"), sum(texts, F.lit(0)).cast("long").alias("text_length"))
        one = one.select(F.lit(table).alias("table_name"), "*")
        described = one if described is None else described.unionByName(one)
    return report.join(described, "table_name").select("table_name", "row_count", "rejected_rows", "filled_values", "text_length")


def recover_lines(spark: SparkSession, location: str, raw: RawFiles) -> DataFrame:
    """Load the quarantined order lines whose buyer a later customer delivery names.

    The recovered lines join the item fact and leave the quarantine in one step. A run that stops
    before that step changes nothing, and a second run finds none of them in the quarantine.
    Returns every line retried: ``src_line, order_id, recovered, customer_key, total_price``.
    """
    dims = {name: storage.read_table(spark, location, name) for name in ("dim_customer", "dim_seller", "dim_product", "dim_date")}
    waiting = storage.read_table(spark, location, QUARANTINE)
    context = wh_plans.order_context(raw["shop_orders"], raw["shoppers"], dims["dim_customer"],
                                     later_customers=raw["shopper_updates"])
    facts = wh_plans.build_fact_order_items(waiting, context, dims["dim_seller"], dims["dim_product"], dims["dim_date"],
                                            with_order=True).table
    facts = facts.select(ORDER_COLUMN, F.struct(*[c for c in facts.columns if c != ORDER_COLUMN]).alias("fact"))
    tried = storage.materialize(waiting.join(facts, ORDER_COLUMN, "left"), "retried-lines")

    loaded = tried.where("fact IS NOT NULL").select("fact.*")
    left = tried.where("fact IS NULL").drop("fact")
    storage.publish_snapshots(spark, location, {QUARANTINE: storage.write_snapshot(left, location, QUARANTINE)},
                              {"fact_order_items": storage.write_snapshot(loaded, location, "fact_order_items")})
    return tried.select(ORDER_COLUMN, normalize_id("order_id").alias("order_id"), F.col("fact").isNotNull().alias("recovered"),
                        F.col("fact.customer_key").alias("customer_key"), F.col("fact.total_price").alias("total_price"))
