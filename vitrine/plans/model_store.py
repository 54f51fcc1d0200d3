"""Fitted forecasters kept between runs, each found only by the data that it was fitted for.

A store is a folder. A forecaster is saved in full and then published by the store's manifest,
under a key made of the feature table and the fitting parameters. Other data has another key, so
a forecaster is never applied to a series that it was not fitted for; half-saved ones are never
found.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.forecast import Forecaster
from vitrine.sources.storage import current_folders, publish_snapshots, table_path


@dataclass
class Fit:
    """What a forecaster was fitted on, and what it forecast at once."""

    trained_months: int
    trained_through: str
    predicted_at_fit: float | None  # none for a model of several series


_SAVED = ("trained_months long, trained_through string, predicted_at_fit double, "
          "trees int, depth int, rate double, seed long")


def data_key(features: DataFrame, **parameters) -> str:
    """A key of the rows of ``features``, in any order, and of the fitting parameters."""
    columns = sorted(features.columns)
    lanes = [F.sum(F.xxhash64(F.lit(lane), *columns).cast("decimal(20,0)")) for lane in (1, 2)]
    found = features.agg(F.count("*"), *lanes).first()
    return hashlib.sha256(repr((columns, [str(v) for v in found], sorted(parameters.items()))).encode()).hexdigest()


def save_forecaster(spark: SparkSession, store: str, key: str, forecaster: Forecaster, fit: Fit) -> None:
    name = f"fit-{uuid.uuid4().hex}"
    folder = f"{table_path(store, key)}/{name}"
    forecaster.model.save(f"{folder}/model")
    parameters = {k: v for k, v in vars(forecaster).items() if k != "model"}
    spark.createDataFrame([asdict(fit) | parameters], _SAVED).coalesce(1).write.parquet(f"{folder}/fit")
    publish_snapshots(spark, store, {key: name})


def load_forecaster(spark: SparkSession, store: str, key: str) -> tuple[Forecaster, Fit] | None:
    """The forecaster saved under ``key`` with what is known of its fit, or None."""
    names = current_folders(spark, store, key)
    if not names:
        return None
    folder = f"{table_path(store, key)}/{names[0]}"
    saved = spark.read.parquet(f"{folder}/fit").first().asDict()
    fit = Fit(**{name: saved.pop(name) for name in Fit.__dataclass_fields__})
    return Forecaster(PipelineModel.load(f"{folder}/model"), **saved), fit
