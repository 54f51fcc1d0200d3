"""The warehouse of a raw delivery folder, loaded once per Spark application.

Analytical queries all read the same six tables. Loading them once per
application and source folder, into the shared checkpoint area, is what a
warehouse does: later queries scan stored Parquet (with column pruning and
filter pushdown) instead of re-running the load.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import SparkSession

from vitrine.plans.warehouse import Warehouse, build_warehouse
from vitrine.sources.raw import RAW_COLUMNS, RawFiles
from vitrine.sources.storage import folder_state, materialize, materialize_bucketed

_LOADED: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from ``source_dir``, loaded on first use in this application.

    It is loaded again once the folder holds other files than before.
    """
    state = tuple(folder_state(spark, f"{source_dir.rstrip('/')}/{name}.parquet") for name in RAW_COLUMNS)
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir), state)
    with _LOCK:
        if key not in _LOADED:
            _LOADED[key] = build_warehouse(RawFiles(spark, source_dir), materialize, materialize_bucketed)
        return _LOADED[key]
