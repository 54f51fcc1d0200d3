"""Profiles of raw files, to see missing or odd values before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cleaning import strip_ws
from vitrine.sources.raw import ORDER_COLUMN


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing and blank values, exact distinct values, longest and most frequent value of every column.

    All columns of all tables are counted in one pass: equal values are added up before they are
    sent on, so that a value that fills a column costs one row per task. Values are taken as they
    are. The most frequent value is the first in code point order of those found equally often. A
    column of an empty table has a row too.
    """
    cells = []
    for name, df in tables.items():
        columns = [c for c in df.columns if c != ORDER_COLUMN]
        cell = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        cells.append(df.select(F.lit(name).alias("table_name"), cell.alias("cell"), F.lit(1).alias("n")))
        every = df.sparkSession.createDataFrame([(name, (c, None), 0) for c in columns], cells[-1].schema)
        cells.append(every)
    key = ["table_name", "column_name"]
    values = (reduce(DataFrame.unionAll, cells).select("table_name", "cell.*", "n")
              .groupBy(*key, "value").agg(F.sum("n").alias("n")))
    value, n = F.col("value"), F.col("n")
    filled = value.isNotNull()
    return values.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum(F.when(~filled, n).otherwise(0)).alias("nulls"),
        F.sum(F.when(strip_ws("value") == "", n).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"), F.max(F.length("value")).alias("longest"),
        F.min_by("value", F.when(filled, F.struct(-n, value))).alias("top_value"),
        F.coalesce(F.max(F.when(filled, n)), F.lit(0)).alias("top_count"))
