"""Distinguish errors in stored SQL from infrastructure failures, and isolate the uploads whose data causes them."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.session import run_concurrently
from sparkintake.storage import materialize

T = TypeVar("T")

_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    r"SQLSTATE: (08|42K03|53|57|KD)|IOException|FileNotFoundException|OutOfMemoryError|ExecutorLostFailure|FetchFailed"
    r"|Job \d+ cancelled|stopped SparkContext"
)
# Errors caused by a single value, such as a failed cast, a raise_error call, or a date Spark rejects as ambiguous.
_DATA_ERROR_PATTERN = re.compile(
    r"SQLSTATE: (2[123]|P0001)|PARSE_DATETIME_BY_NEW_PARSER|WRITE_ANCIENT_DATETIME"
    r"|SQL(Data|IntegrityConstraintViolation)Exception"
)


@dataclass(frozen=True)
class SqlFailure:
    """A SQL error. If ``depends_on_values`` is true, the error is data-dependent and other rows may succeed."""

    reason: str
    depends_on_values: bool = False


def try_sql(action: Callable[[], T]) -> T | SqlFailure:
    """Return the result of ``action``, or a ``SqlFailure`` on a SQL error. Infrastructure errors are re-raised."""
    try:
        return action()
    except (PySparkException, Py4JJavaError) as error:
        if _INFRASTRUCTURE_ERROR_PATTERN.search(message := str(error).strip()):
            raise
        causes = (
            re.findall(r"(?m)\[[A-Z_.]+\] .*|^(?:Caused by)?: \S+: .*", message)
            or message.splitlines()[:1]
        )
        return SqlFailure(
            causes[-1].lstrip(": "), bool(_DATA_ERROR_PATTERN.search(message))
        )


def find_failing_uploads(
    rows: DataFrame, action: Callable[[DataFrame], object], in_turn: bool = False
) -> DataFrame:
    """Return the ``upload_id`` and ``reason`` of each upload for which ``action`` returns a ``SqlFailure``.

    Call this after ``action`` has failed on all of ``rows``. Spark does not report which row raised an error, so
    failing id ranges are bisected down to single uploads. Every other upload is in exactly one successful range.
    Ranges run concurrently, or sequentially if ``in_turn`` is set.
    """

    def filter_id_range(min_id: int, max_id: int) -> DataFrame:
        return rows.where(F.col("upload_id").between(min_id, max_id))

    def bisect_id_range(df: DataFrame) -> list[tuple[int, int]]:
        min_id, max_id = df.agg(F.min("upload_id"), F.max("upload_id")).first()
        if min_id is None or min_id == max_id:
            return [] if min_id is None else [(min_id, max_id)]
        mid_id = (min_id + max_id) // 2
        bound_exprs = (
            f"max(IF(upload_id <= {mid_id}, upload_id, NULL))",
            f"min(IF(upload_id > {mid_id}, upload_id, NULL))",
        )
        left_max, right_min = df.selectExpr(*bound_exprs).first()
        return [(min_id, left_max), (right_min, max_id)]

    spark, failures, id_ranges = (
        rows.sparkSession,
        {"upload_id": [], "reason": []},
        bisect_id_range(rows),
    )
    while id_ranges:
        tasks = [partial(action, filter_id_range(*id_range)) for id_range in id_ranges]
        results = zip(
            id_ranges,
            [task() for task in tasks] if in_turn else run_concurrently(spark, *tasks),
        )
        id_ranges = []
        for (min_id, max_id), result in results:
            if isinstance(result, SqlFailure) and min_id < max_id:
                id_ranges += bisect_id_range(filter_id_range(min_id, max_id))
            elif isinstance(result, SqlFailure):
                failures["upload_id"].append(min_id)
                failures["reason"].append(result.reason)
    table = pa.table(
        failures, pa.schema({"upload_id": pa.int64(), "reason": pa.string()})
    )
    return materialize(spark.createDataFrame(table), "failing-uploads")
