"""Spark session setup and recommended configuration for tillbook jobs."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by a large store, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # All jobs share the generated validation code. The default cache size of 100 entries would
    # evict it and discard its JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, as it does in tests."""
    return spark.sparkContext.master.split("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode, so it need not be installed."""
    root = str(Path(__file__).resolve().parents[1])
    worker_env = spark.sparkContext.environment
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local_session(spark) and root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
