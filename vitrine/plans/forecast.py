"""Next-month revenue forecast with MLlib gradient-boosted trees.

Features come from windows over the monthly series (positions, not calendar
months). With ``by`` set, every series (say, every state) gets its features
in parallel and one pooled model trains on all of them.

Note on skill: the moving average, the growth and the order count all use the
month being predicted, so holdout scores overstate what the model can do on a
truly unseen month, where those features are stale copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.windows import add_lags, series_window
from vitrine.plans.reports import indexed, join_single_row, series_keys

FEATURES = ["month_index", "month_of_year", "sales_lag_1", "sales_lag_2", "sales_lag_3",
            "sales_ma_3", "sales_growth", "orders"]
LAGS = (1, 2, 3)
HOLDOUT = 3
RECENT = 6
Z = 1.96
MIN_MONTHS = 7


class SeriesTooShort(ValueError):
    """Raised when a series has too few months to fit and evaluate a forecaster."""


def forecast_features(series: DataFrame, by=()) -> DataFrame:
    """Lags, moving average, growth, orders and the label; incomplete rows dropped."""
    keys = series_keys(by)
    s = indexed(series, by).withColumn("_s", F.col("sales").cast("double"))
    s = add_lags(s, "_s", "month_index", LAGS, by, prefix="sales_lag_")
    w = series_window("month_index", by)
    cols = {
        "month_of_year": F.col("month").cast("int"),
        "sales_ma_3": F.avg("_s").over(w.rowsBetween(-2, 0)),
        "sales_growth": F.try_divide(F.col("_s"), F.when(F.lag("_s", 1).over(w) != 0, F.lag("_s", 1).over(w))) - 1,
    }
    s = s.withColumns(cols)
    out = s.select(*keys, "year_month", "month_index", "month_of_year",
                   *[f"sales_lag_{k}" for k in LAGS], "sales_ma_3", "sales_growth",
                   F.col("orders").cast("bigint"), F.col("_s").alias("sales"))
    return out.dropna(subset=[c for c in out.columns if c not in keys])


def _latest_rank(features: DataFrame, by) -> DataFrame:
    keys = series_keys(by)
    w = series_window([F.col("month_index").desc()], keys)
    return features.withColumn("_recent", F.row_number().over(w))


def holdout_split(features: DataFrame, n: int = HOLDOUT, by=()) -> DataFrame:
    """Adds ``split``: ``test`` for the ``n`` latest rows of each series, else ``train``."""
    r = _latest_rank(features, by)
    return r.withColumn("split", F.when(F.col("_recent") <= n, "test").otherwise("train")).drop("_recent")


def recent_stats(features: DataFrame, n: int = RECENT, by=()) -> DataFrame:
    """Mean and sample deviation of the label over the ``n`` latest rows of each series."""
    r = _latest_rank(features, by).filter(F.col("_recent") <= n)
    return r.groupBy(*series_keys(by)).agg(F.count(F.lit(1)).alias("months"), F.avg("sales").alias("recent_mean"),
                                   F.stddev_samp("sales").alias("recent_std"))


def next_period_features(features: DataFrame, by=()) -> DataFrame:
    """The feature row after each series' last: lags shift, stale features are copied."""
    keys = series_keys(by)
    last = features.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in features.columns if c not in keys]),
                                                F.col("month_index")).alias("l")).where("l is not null")
    return last.select(
        *keys, (F.col("l.month_index") + 1).cast("int").alias("month_index"),
        ((F.col("l.month_of_year") % 12) + 1).cast("int").alias("month_of_year"),
        F.col("l.sales").alias("sales_lag_1"), F.col("l.sales_lag_1").alias("sales_lag_2"),
        F.col("l.sales_lag_2").alias("sales_lag_3"), F.col("l.sales_ma_3").alias("sales_ma_3"),
        F.col("l.sales_growth").alias("sales_growth"), F.col("l.orders").alias("orders"))


@dataclass
class Forecaster:
    """A fitted model with the parameters it was fitted with."""

    model: PipelineModel
    trees: int
    depth: int
    rate: float
    seed: int

    def predict(self, features: DataFrame) -> DataFrame:
        return self.model.transform(features).withColumnRenamed("prediction", "predicted").drop("features")


def fit_forecaster(train: DataFrame, trees: int = 100, depth: int = 5, rate: float = 0.1,
                   seed: int = 42) -> Forecaster:
    """Fit gradient-boosted regression trees (squared error) on training rows only."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="sales", maxIter=trees, maxDepth=depth,
                       stepSize=rate, seed=seed, lossType="squared")
    rows = train.select(*FEATURES, "sales").withColumn("orders", F.col("orders").cast("double"))
    # The training set has one row per series month: a bounded table, kept in
    # one partition so that each boosting round is one small task.
    rows = rows.coalesce(1).cache()
    model = Pipeline(stages=[assembler, gbt]).fit(rows)
    rows.unpersist()
    return Forecaster(model, trees, depth, rate, seed)


def require_months(features: DataFrame, by=()) -> None:
    """Fail clearly when no series has enough feature rows to train and test."""
    needed = MIN_MONTHS - len(LAGS)
    longest = features.groupBy(*series_keys(by)).count().agg(F.max("count")).first()[0] or 0
    if longest < needed:
        raise SeriesTooShort(
            f"forecasting needs at least {MIN_MONTHS} months ({needed} feature rows) in a series; "
            f"the longest series has {longest} feature rows")


def predict_sales(features: DataFrame, forecaster: Forecaster, by=()) -> DataFrame:
    """Actual versus predicted label for every feature row, with its split."""
    keys = series_keys(by)
    split = holdout_split(features, by=by)
    scored = forecaster.predict(split.withColumn("orders", F.col("orders").cast("double")))
    return scored.select(*keys, "month_index", "year_month", "split", F.col("sales").alias("actual"),
                         F.col("predicted").cast("double"))


def regression_metrics(scored: DataFrame, by=("split",)) -> DataFrame:
    """Months, RMSE and R-squared per group; R-squared is null for constant actuals."""
    keys = series_keys(by)
    w = Window.partitionBy(*keys)
    e = scored.withColumns({"_e2": (F.col("actual") - F.col("predicted")) ** 2,
                            "_mean": F.avg("actual").over(w)})
    agg = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"), F.sqrt(F.avg("_e2")).alias("rmse"),
        F.sum("_e2").alias("_sse"), F.sum((F.col("actual") - F.col("_mean")) ** 2).alias("_sst"))
    return agg.select(*keys, "months", "rmse",
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def forecast_band(predicted: DataFrame, features: DataFrame, z: float = Z, n: int = RECENT, by=()) -> DataFrame:
    """Prediction with a band of ``z`` recent deviations (lower bound floored at 0)
    and the change from the current month in percent."""
    keys = series_keys(by)
    last = features.groupBy(*keys).agg(F.max_by(F.struct("year_month", "sales", "sales_ma_3"),
                                                F.col("month_index")).alias("c"))
    stats = recent_stats(features, n, by).select(*keys, "recent_std")
    if keys:
        base = predicted.join(last, keys).join(stats, keys)
    else:
        base = join_single_row(join_single_row(predicted, last), stats)
    spread = F.lit(z) * F.col("recent_std")
    lower = F.when(F.col("predicted").isNotNull() & spread.isNotNull(),
                   F.greatest(F.lit(0.0), F.col("predicted") - spread))
    return base.select(
        *keys, F.col("c.year_month").alias("current_month"), F.col("c.sales").alias("current_sales"),
        F.col("c.sales_ma_3").alias("current_ma_3"), "predicted", lower.alias("lower_bound"),
        (F.col("predicted") + spread).alias("upper_bound"),
        (F.try_divide(F.col("predicted") - F.col("c.sales"), F.when(F.col("c.sales") != 0, F.col("c.sales"))) * 100)
        .alias("change_pct"))


def next_month_forecast(features: DataFrame, forecaster: Forecaster, by=()) -> DataFrame:
    """Score the next-period features and wrap the prediction in its band."""
    nxt = next_period_features(features, by).withColumn("orders", F.col("orders").cast("double"))
    predicted = forecaster.predict(nxt).select(*series_keys(by), F.col("predicted").cast("double"))
    return forecast_band(predicted, features, by=by)
