"""Helpers for configuring a Spark session and running independent jobs in it concurrently."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Input size bounds per task: smaller tasks aren't worth the scheduling overhead, and larger ones are costly to retry.
_MIN_TASK_BYTES = 512 * 1024
_MOST_TASK_BYTES = 128 * 1024 * 1024

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Validating a megabyte of rows takes far longer than opening a file, so split small inputs into more partitions.
    "spark.sql.files.openCostInBytes": "1MB",
    # The jobs run many short queries with similar plans, which can reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("sparkintake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as '10MB' or '-1', in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def compute_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of tasks to use for ``n_bytes`` of input."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _MIN_TASK_BYTES)
    )
    return max(1, parallelism, math.ceil(n_bytes / _MOST_TASK_BYTES))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    """Clone the session with config overrides, so jobs running in other threads are unaffected."""
    overrides = {key: value for key, value in settings.items() if value is not None}
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), overrides
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``, so downstream queries run with that session's config."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
