"""Readers for the raw marketplace files.

Every raw column is read as text, so malformed values reach the cleaning
functions instead of being lost in the reader. A raw table carries a file
order column: ``src_line`` where the delivery numbers its lines, or ``src_seq``,
which :func:`read_csv` makes for CSV files without such numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.sources.storage import ID_CODEC, materialize

# Column names of each raw source file, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "shoppers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                 "customer_city", "customer_state"],
    "shopper_updates": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                        "customer_city", "customer_state"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "products": ["product_id", "product_category_name", "product_name_lenght",
                 "product_description_lenght", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"],
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"],
    "reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                "review_comment_message", "review_creation_date", "review_answer_timestamp"],
}

ORDER_COLUMN = "src_line"


def raw_schema(name: str, with_line: bool = True) -> StructType:
    """All-text schema of a raw file, optionally led by its ``src_line`` order column."""
    fields = [StructField(c, StringType(), True) for c in RAW_COLUMNS[name]]
    if with_line:
        fields.insert(0, StructField(ORDER_COLUMN, LongType(), False))
    return StructType(fields)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract (``<source_dir>/<name>.parquet``), columns as text."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in raw_schema(name).fields])


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read headered, comma-separated, double-quoted CSV with declared fields.

    An empty field is null. Unless the fields have ``src_line``, adds ``src_seq``, a
    sortable file-order key built before any shuffle from the file path, the split
    offset and the row position within the split. ``multiline`` keeps quoted line breaks inside a field (review messages);
    it makes each file a single split, so leave it off for other files.
    """
    df = (spark.read.schema(schema)
          .options(header=True, sep=",", quote='"', escape='"', multiLine=multiline)
          .csv(path))
    if ORDER_COLUMN in schema.fieldNames():
        return df
    return df.withColumn(
        "src_seq",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a raw table as new CSV files of the format that :func:`read_csv` reads.

    Values keep their white space and line breaks; a null and an empty text both become an empty field.
    """
    df.write.options(header=True, sep=",", quote='"', escape='"', lineSep="\n", nullValue="", emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


class RawFiles:
    """Lazy access to the raw tables of one delivery folder.

    ``<source_dir>/<name>.parquet`` by default. With ``fmt="csv"`` each table is one or more
    CSV files under ``<source_dir>/<name>.csv``, parsed once and then read from Parquet. ``once``
    gives a table to a job that reads it a single time, which needs no such copy.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def once(self, name: str) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        if self.fmt == "csv":
            return read_csv(self.spark, f"{self.source_dir.rstrip('/')}/{name}.csv", raw_schema(name), multiline=True)
        return read_raw(self.spark, self.source_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            table = self.once(name)
            self._cache[name] = materialize(table, name, ID_CODEC) if self.fmt == "csv" else table
        return self._cache[name]
