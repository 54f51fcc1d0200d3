"""Projections, filters and two-way routing of rows (good rows versus rejects)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cleaning import strip_ws


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep, reorder and rename columns (source name -> output name)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def cast_columns(df: DataFrame, types: dict[str, str], masks: dict[str, str] | None = None) -> DataFrame:
    """Retype columns with ``try_cast`` (dates with an optional mask); others pass through."""
    masks = masks or {}
    out = {}
    for name, dtype in types.items():
        if dtype == "date":
            mask = masks.get(name, "yyyy-MM-dd")
            out[name] = F.try_to_date(strip_ws(name), mask)
        else:
            out[name] = F.col(name).try_cast(dtype)
    return df.withColumns(out)


def route_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Send each row to exactly one output: (condition true, everything else).

    A null condition routes to the second output, so no row is lost or doubled.
    """
    c = F.coalesce(condition, F.lit(False))
    return df.filter(c), df.filter(~c)


def require_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (all keys present, some key null)."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return route_rows(df, cond)


def reject_placeholder(df: DataFrame, key: str, pattern: str) -> tuple[DataFrame, DataFrame]:
    """Keep rows whose key is present and not LIKE ``pattern``; reject the rest."""
    return route_rows(df, F.col(key).isNotNull() & ~F.col(key).like(pattern))


def filter_status(df: DataFrame, status: str = "delivered", column: str = "order_status") -> DataFrame:
    """Keep rows whose status equals ``status`` exactly; drop the others silently."""
    return df.filter(F.col(column) == F.lit(status))


def above_average(df: DataFrame, value: str, population: DataFrame) -> DataFrame:
    """Rows whose ``value`` is strictly above the average over ``population``.

    The average is an uncorrelated scalar subquery, evaluated once; the
    comparison ``value * n > sum`` stays exact on decimals.
    """
    stats = population.agg(F.struct(F.sum(value).alias("s"), F.count(value).alias("n"))).scalar()
    return df.filter(F.col(value) * stats["n"] > stats["s"])
