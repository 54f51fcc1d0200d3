"""Dimensions stored in hash buckets, so that a delivery rewrites only the buckets that it changes.

Every bucket is a folder of its own, and a version of the table is the list of its buckets' folders.
Versions share the buckets that did not change between them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dimensions import detect_changes, upsert_dimension
from vitrine.sources import storage
from vitrine.sources.storage import current_folders, materialize, publish_snapshots, table_path, write_snapshot

BUCKET = "bucket"
BUCKETS = 64  # a bucket should hold about 100 MB: more of them for larger tables


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)


def _write_buckets(df: DataFrame, location: str, table: str, key: str, buckets: int) -> list[str]:
    name = write_snapshot(df.withColumn(BUCKET, _bucket(key, buckets)).repartition(BUCKET), location, table, by=BUCKET)
    written = storage.folder_names(df.sparkSession, f"{table_path(location, table)}/{name}")
    return [f"{name}/{folder}" for folder in written if folder.startswith(f"{BUCKET}=")]


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def create_buckets(df: DataFrame, location: str, table: str, key: str, buckets: int = BUCKETS) -> int:
    """Publish ``df`` as a bucketed table; the number of the new version."""
    return publish_snapshots(df.sparkSession, location, {table: _write_buckets(df, location, table, key, buckets)})


def upsert_buckets(source: DataFrame, location: str, table: str, key: str, tracked: list[str], surrogate_key: str,
                   keep: Iterable[str] = (), buckets: int = BUCKETS) -> int:
    """Apply a delivery (one row per ``key``) as a type-1 update and publish the new version; its number.

    Rows with other ``tracked`` values are overwritten, new ones get keys after the largest, as with
    ``upsert_dimension``. Only buckets of changed or new rows are written again. A delivery that
    changes nothing makes a version that shares all its data with the one before. ``buckets`` must
    be that of ``create_buckets``.
    """
    spark: SparkSession = source.sparkSession
    folders = current_folders(spark, location, table)
    whole = storage.read_table(spark, location, table)
    source = materialize(source.withColumn(BUCKET, _bucket(key, buckets)), f"{table}-delivery")
    met = {row[BUCKET] for row in source.select(BUCKET).distinct().collect()}

    def rows(numbers: set[int]) -> DataFrame:
        paths = [f"{table_path(location, table)}/{f}" for f in folders if _number(f) in numbers]
        return spark.read.schema(whole.schema).parquet(*paths) if paths else whole.limit(0)

    changes = materialize(detect_changes(source, rows(met), key, tracked, surrogate_key)
                          .where("change != 'unchanged'").select(source.columns), f"{table}-changes")
    changed = {row[BUCKET] for row in changes.select(BUCKET).distinct().collect()}
    if not changed:
        return publish_snapshots(spark, location, {table: folders})
    largest = whole.agg(F.max(surrogate_key)).first()[0] or 0
    rewritten = upsert_dimension(rows(changed), changes, key, tracked, surrogate_key, list(keep), max_key=largest)
    written = _write_buckets(rewritten, location, table, key, buckets)
    return publish_snapshots(spark, location, {table: [f for f in folders if _number(f) not in changed] + written})
