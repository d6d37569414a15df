from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from sparkintake.operators.skew import SLICE_SETTING
from sparkintake.session import build_session
from sparkintake.sources.text_files import BLOCK_SIZE_CONFIG_KEY
from tests.support.awkward import write_edge_case_export
from tests.support.helpers import settings

Query = Callable[[SparkSession, str], DataFrame]

EDGE_CASE_EXPORT = "awkward"
MAX_CONCURRENT_QUERIES = 6

# Disable automatic broadcast joins, split every upload into many slices and blocks, and use a time zone far from UTC.
STRESS_TEST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    SLICE_SETTING: "3",
    BLOCK_SIZE_CONFIG_KEY: "100",
    "spark.sql.files.maxPartitionNum": "8",
}


def pytest_addoption(parser):
    parser.addoption(
        "--exports",
        default=f"sf0.01,{EDGE_CASE_EXPORT}",
        help="folders in TEST_DATA_DIR to run whole queries on",
    )


def pytest_generate_tests(metafunc):
    if "export" in metafunc.fixturenames:
        metafunc.parametrize(
            "export", metafunc.config.getoption("exports").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On inputs this small, the JVM's optimising compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


def _get_export_path(export: str, awkward_export: str) -> str:
    return (
        awkward_export
        if export == EDGE_CASE_EXPORT
        else os.path.join(os.environ["TEST_DATA_DIR"], export)
    )


@pytest.fixture
def export(request, awkward_export) -> str:
    """Return the path of an export: either a directory in ``TEST_DATA_DIR`` or the generated edge-case export."""
    return _get_export_path(request.param, awkward_export)


@pytest.fixture(scope="session")
def query_runs(
    request, spark, awkward_export
) -> dict[tuple[Query, str], Future[pa.Table]]:
    """Run the selected tests' end-to-end queries concurrently, using the stress config for the edge-case export."""

    def run_query(query: Query, export: str) -> pa.Table:
        session = spark.newSession()
        with settings(
            session, STRESS_TEST_CONFIG if export == EDGE_CASE_EXPORT else {}
        ):
            return query(session, _get_export_path(export, awkward_export)).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            case: pool.submit(run_query, *case)
            for case in dict.fromkeys(map(itemgetter("result", "export"), test_params))
        }


@pytest.fixture
def result(request, export, query_runs) -> pa.Table:
    """Return the result of running the query given to ``parametrize_query`` on ``export``."""
    return query_runs[request.param, request.node.callspec.params["export"]].result()
