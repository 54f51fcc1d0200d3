"""Sales extract, monthly series, time-series statistics and the insights report.

Item rows stay distributed: the extract is a lazy star join and every
statistic is an aggregate or a window over the (already aggregated) monthly
series. Functions accept ``by``, a list of series keys: empty gives one
series, ``["customer_state"]`` runs the same logic for every state at once,
with windows partitioned by the series key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.cleaning import year_month_label
from vitrine.operators.windows import period_index, series_window, top_k
from vitrine.plans.analytics import REVENUE
from vitrine.plans.warehouse import Warehouse
from vitrine.sources.storage import materialize

BINS = 15


def series_keys(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by or [])


def join_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row (or empty) aggregate to every row of ``df``."""
    return df.withColumn("_vt_one", F.lit(1)).join(
        F.broadcast(single.withColumn("_vt_one", F.lit(1))), "_vt_one").drop("_vt_one")


def _window(by, order: str = "month_index") -> Window:
    return series_window(order, by)


# --------------------------------------------------------------------------- extract

def sales_extract(wh: Warehouse) -> DataFrame:
    """Item rows with state, category and purchase-day attributes (inner star join)."""
    f = (wh.fact_order_items.select("order_id", "total_price", "customer_key", "product_key", "date_key")
         .join(wh.dim_customer.select("customer_key", "customer_state"), "customer_key")
         .join(wh.dim_product.select("product_key", "product_category_name"), "product_key")
         .join(F.broadcast(wh.dim_date.select("date_key", "full_date", "year", "month", "month_name")), "date_key"))
    return f.select("order_id", "total_price", "customer_state", "product_category_name",
                    "full_date", "year", "month", "month_name")


def profile_extract(extract: DataFrame, date: str = "full_date") -> DataFrame:
    """Row count and first and last date."""
    return extract.agg(F.count(F.lit(1)).alias("row_count"), F.min(date).alias("first_date"),
                       F.max(date).alias("last_date"))


def monthly_series(extract: DataFrame, by=()) -> DataFrame:
    """Per month with sales: sales (nulls as 0), distinct orders and a ``YYYY-MM`` label."""
    keys = series_keys(by)
    out = extract.groupBy(*keys, "year", "month", "month_name").agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(REVENUE).alias("sales"),
        F.count_distinct("order_id").alias("orders"))
    out = out.withColumn("year_month", year_month_label("year", "month"))
    return out.select(*keys, "year", "month", "month_name", "sales", "orders", "year_month")


def indexed(series: DataFrame, by=()) -> DataFrame:
    """Adds ``month_index``, the 0-based position of each month within its series."""
    return period_index(series, ("year", "month"), by)


# --------------------------------------------------------------------------- statistics

def summary_stats(series: DataFrame, value: str = "sales", by=()) -> DataFrame:
    """Total, month count, mean, median, sample deviation, minimum and maximum."""
    v = F.col(value).cast("double")
    return series.groupBy(*series_keys(by)).agg(
        F.sum(v).alias("total_sales"), F.count(F.lit(1)).alias("months"), F.avg(v).alias("mean_sales"),
        F.median(v).alias("median_sales"), F.stddev_samp(v).alias("std_sales"),
        F.min(v).alias("min_sales"), F.max(v).alias("max_sales"))


def overall_growth(series: DataFrame, value: str = "sales", by=()) -> DataFrame:
    """First and last month of each series and the growth between them, in percent."""
    s = indexed(series, by)
    first = F.min_by(F.struct(F.col("year_month"), F.col(value).cast("double").alias("v")), F.col("month_index"))
    last = F.max_by(F.struct(F.col("year_month"), F.col(value).cast("double").alias("v")), F.col("month_index"))
    out = s.groupBy(*series_keys(by)).agg(first.alias("_f"), last.alias("_l")).where("_f is not null")
    return out.select(*series_keys(by), F.col("_f.year_month").alias("first_month"), F.col("_l.year_month").alias("last_month"),
                      F.col("_f.v").alias("first_sales"), F.col("_l.v").alias("last_sales"),
                      (F.try_divide(F.col("_l.v") - F.col("_f.v"), F.when(F.col("_f.v") != 0, F.col("_f.v"))) * 100)
                      .alias("growth_pct"))


def histogram(series: DataFrame, value: str = "sales", bins: int = BINS, by=()) -> DataFrame:
    """Counts of values in ``bins`` equal-width bins over [min, max], empty bins kept.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)`` and the last bin also holds
    the maximum. A constant series is widened by 0.5 on both sides.
    """
    keys = series_keys(by)
    v = F.col(value).cast("double")
    data = series.select(*keys, v.alias("_v"))
    rng = data.groupBy(*keys).agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).where("_lo0 is not null")
    rng = rng.select(*keys,
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = data.join(rng, keys, "inner") if keys else join_single_row(data, rng)
    # Bin = 1 + number of inner edges at or below the value, compared against
    # the edges themselves so values on an edge land as the bins define.
    position: Column = F.lit(1)
    for b in range(1, bins):
        position = position + F.when(F.col("_v") >= F.col("_lo") + F.col("_w") * b, 1).otherwise(0)
    counts = binned.groupBy(*keys, position.alias("bin")).agg(F.count(F.lit(1)).alias("months"))
    grid = rng.select(*keys, "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.withColumns({
        "bin_start": F.col("_lo") + F.col("_w") * (F.col("bin") - 1),
        "bin_end": F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("_w") * F.col("bin")),
    })
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, F.col("bin").cast("int"), "bin_start", "bin_end",
                      F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months"))


def linear_trend(series: DataFrame, value: str = "sales", by=()) -> DataFrame:
    """Least-squares line over the month index: per-month fitted values."""
    keys = series_keys(by)
    s = indexed(series, by).withColumn("_y", F.col(value).cast("double"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    s = s.withColumns({
        "slope": F.regr_slope("_y", F.col("month_index").cast("double")).over(w),
        "intercept": F.regr_intercept("_y", F.col("month_index").cast("double")).over(w),
    })
    return s.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("month_index"))


def trend_lines(series: DataFrame, value: str = "sales", by=()) -> DataFrame:
    """One least-squares line per series: months, slope and intercept."""
    s = indexed(series, by)
    y, x = F.col(value).cast("double"), F.col("month_index").cast("double")
    return s.groupBy(*series_keys(by)).agg(F.count(F.lit(1)).alias("months"), F.regr_slope(y, x).alias("slope"),
                                   F.regr_intercept(y, x).alias("intercept"))


def moving_average(series: DataFrame, value: str = "sales", size: int = 3, by=()) -> DataFrame:
    """Trailing mean of the current and up to ``size - 1`` earlier rows."""
    s = indexed(series, by)
    w = _window(by).rowsBetween(-(size - 1), 0)
    return s.withColumn(f"{value}_ma_{size}", F.avg(F.col(value).cast("double")).over(w))


def period_growth(series: DataFrame, value: str = "sales", by=()) -> DataFrame:
    """``value / previous - 1``; null on the first row and after a zero."""
    s = indexed(series, by)
    prev = F.lag(F.col(value).cast("double"), 1).over(_window(by))
    return s.withColumn(f"{value}_growth", F.try_divide(F.col(value).cast("double"), F.when(prev != 0, prev)) - 1)


# --------------------------------------------------------------------------- revenue shares

def share_of_total(extract: DataFrame, key: str, value: str = "total_price") -> DataFrame:
    """Revenue per group (nulls as 0) and its percentage of the whole extract.

    The total adds up all groups, before any top-k cut, so the extract is read once. The groups
    are states or categories, few enough for one window.
    """
    per = extract.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy()).cast("double")
    share = F.col("revenue").cast("double") / F.when(total != 0, total) * 100
    return per.withColumn("share", share)


def revenue_leaders(extract: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` largest groups by revenue with position and share (ties by name)."""
    shares = share_of_total(extract, key)
    top = top_k(shares, "revenue", k, tiebreak=[key])
    w = Window.orderBy(F.col("revenue").desc(), F.col(key).asc())
    return (top.withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", key, "revenue", "share").orderBy("position"))


def top_contributor(extract: DataFrame, key: str, label: str) -> DataFrame:
    """The largest group by revenue (ties to the smallest name) with its share."""
    leaders = revenue_leaders(extract, key, k=1)
    return leaders.select(F.lit(label).alias("dimension"), F.col(key).alias("name"), "revenue", "share")


def top_contributors(extract: DataFrame) -> DataFrame:
    return (top_contributor(extract, "product_category_name", "category")
            .unionByName(top_contributor(extract, "customer_state", "state")))


def business_insights(extract: DataFrame, series: DataFrame, currency: str = "R$") -> DataFrame:
    """Three numbered lines: total revenue and months, best category, key state."""
    total = extract.agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast(REVENUE).alias("total"),
                        F.count(F.lit(1)).alias("rows"))
    months = series.agg(F.count(F.lit(1)).alias("months"))
    cat = top_contributor(extract, "product_category_name", "category").select(
        F.col("name").alias("cat"), F.col("share").alias("cat_share"))
    state = top_contributor(extract, "customer_state", "state").select(
        F.col("name").alias("state"), F.col("share").alias("state_share"))
    row = join_single_row(join_single_row(join_single_row(total.filter(F.col("rows") > 0), months), cat), state)
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.format_string(
            "1. Total Revenue: %s %s across %d months", F.lit(currency), F.format_number("total", 2),
            F.col("months")).alias("text")),
        F.struct(F.lit(2).alias("line_no"), F.format_string(
            "2. Best Category: '%s' accounts for %s%% of revenue", F.col("cat"),
            F.format_number("cat_share", 1)).alias("text")),
        F.struct(F.lit(3).alias("line_no"), F.format_string(
            "3. Key Market: State '%s' generates %s%% of sales", F.col("state"),
            F.format_number("state_share", 1)).alias("text")),
    )
    return row.select(F.explode(lines).alias("l")).select(F.col("l.line_no").cast("int").alias("line_no"),
                                                          F.col("l.text").alias("text"))


def sales_chart_data(extract: DataFrame, k: int = 10) -> DataFrame:
    """Every plotted value of the sales charts: trend, distribution, and the ``k`` top categories and states.

    The extract is read once and kept at the grain of month, state and category.
    """
    series = materialize(monthly_series(extract), "monthly-series")
    trend, stats = linear_trend(series), summary_stats(series).where("months > 0")
    none = F.lit(None).cast("string")

    def plotted(df: DataFrame, name: str, position, label, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("series"), position.cast("int").alias("position"), label.alias("label"),
                         F.col(value).cast("double").alias("value"))

    parts = [
        plotted(trend, "sales", F.col("month_index"), F.col("year_month"), "sales"),
        plotted(trend, "trend", F.col("month_index"), F.col("year_month"), "fitted"),
        plotted(histogram(series), "distribution", F.col("bin"), none, "months"),
        plotted(stats, "mean", F.lit(0), none, "mean_sales"),
        plotted(stats, "median", F.lit(0), none, "median_sales"),
    ]
    groups = materialize(extract.groupBy("product_category_name", "customer_state").agg(
        F.sum("total_price").alias("total_price")), "revenue-groups")
    for name, key in (("top_categories", "product_category_name"), ("top_states", "customer_state")):
        parts.append(plotted(revenue_leaders(groups, key, k), name, F.col("position"), F.col(key), "revenue"))
    return reduce(DataFrame.unionByName, parts)


def sales_cube(extract: DataFrame) -> DataFrame:
    """Revenue and exact order counts for every combination of month, state and category; null means all.

    An order has one buyer and one purchase day, so orders add up over months and states. Over
    categories they don't, as one order may hold several: they are counted once with and once
    without the category. All combinations then come from these two small tables.
    """
    places, category = ["year_month", "customer_state"], "product_category_name"
    lines = extract.withColumn("year_month", F.format_string("%d-%02d", "year", "month"))
    per_order = lines.groupBy(*places, category, "order_id").agg(F.coalesce(F.sum("total_price"), F.lit(0)).alias("revenue"))
    detailed = per_order.groupBy(*places, category).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
    plain = (per_order.groupBy(*places, "order_id").agg(F.sum("revenue").alias("revenue"))
             .groupBy(*places).agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
             .withColumn(category, F.lit(None).cast("string")))
    both = detailed.unionByName(plain)
    sets = [[category], ["year_month", category], ["customer_state", category], [*places, category]]
    return (both.groupingSets(sets, *places, category)
            .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("orders").alias("orders"))
            .select(*places, category, "revenue", "orders"))
