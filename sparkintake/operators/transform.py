"""Run each feed's stored SQL transform over all of its uploads in one batch.

A transform is a query against a view of a single file, using the feed's own column names. Most are row-wise
projections and filters that need no shuffle. Queries that aggregate, rank or deduplicate run as a subquery correlated
on the upload, so that Spark processes each file separately. Feeds with the same load settings and column names share a
*branch*. Rows are partitioned by branch in one pass, then each branch is run and written in isolation from the others.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkintake.catalog.model import FEED_FIELDS, Feed, LoadSettings, broadcast_table
from sparkintake.functions.text import quote_identifier
from sparkintake.operators.failures import SqlFailure, try_sql, find_failing_uploads
from sparkintake.operators.skew import skew_safe_join, slice_id
from sparkintake.operators.slots import (
    SlotAccess,
    slot_columns_sql,
    slot_name,
    cell_count,
)
from sparkintake.schemas import merge_schemas, conform_to_schema, create_empty_df
from sparkintake.session import bind_to_session, run_concurrently, clone_session
from sparkintake.storage import materialize, split_by_column, save, new_scratch_path
from sparkintake.vocabulary import (
    FEED_KEY,
    TRANSFORM_HELPER_COLUMNS,
    TRANSFORM_LINE_COLUMN,
    TRANSFORM_VIEW_NAME,
)

logger = logging.getLogger(__name__)

T = TypeVar("T")

# Row-level lineage. These columns bypass the stored query and replace any output columns with the same names.
LINEAGE_COLUMNS = ("upload_id", "source_line", "client", "source_file")
LINEAGE_SCHEMA = (
    "upload_id bigint, source_line bigint, client string, source_file string"
)
_LINEAGE_EXPRS = (
    "upload_id",
    "line_no AS source_line",
    "client",
    "stored_name AS source_file",
)

# Logical plan operators that process each row independently. A query with any other operator needs the whole file.
_ROW_WISE_OPERATORS = {
    "Project",
    "Filter",
    "Generate",
    "Union",
    "Sort",
    "SubqueryAlias",
    "View",
    "LocalRelation",
}
_ROW_WISE_OPERATORS |= {"WithCTE", "CTERelationDef", "CTERelationRef", "OneRowRelation"}
_SUBQUERY = "subquery expression"

_LEADING_SELECT = re.compile(r"\s*SELECT\b", re.IGNORECASE)
_SELECT_STAR = re.compile(r"(SELECT|[,(.])\s*\*", re.IGNORECASE)


@dataclass(frozen=True)
class Transform:
    """A stored query that has passed Spark's analyzer. ``needed`` lists the slots it requires to run."""

    sql: str
    view: tuple[tuple[int, str], ...]
    needed: tuple[int, ...]
    schema: StructType
    steps: frozenset[str]

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def apply(self, df: DataFrame) -> DataFrame:
        """Run the transform on ``df``, which must have the ``LINEAGE_COLUMNS`` and one column per slot in the view."""
        aliases_sql = "".join(
            f"given.{slot_name(slot)} AS {quote_identifier(name)}, "
            for slot, name in self.view
        )
        view_sql = f"SELECT {aliases_sql}given.source_line AS {TRANSFORM_LINE_COLUMN}"
        df = df.withColumn("_origin", F.struct(*LINEAGE_COLUMNS))
        if self.steps <= _ROW_WISE_OPERATORS:
            result_df = self._select_origin(df, view_sql) or self._join_origin(
                df, view_sql
            )
        else:
            result_df = self._per_upload(df, view_sql) or self._upload_by_upload(
                df, view_sql
            )
        return result_df.selectExpr(
            "_origin.*",
            *(
                quote_identifier(name)
                for name in self.columns
                if name.lower() not in LINEAGE_COLUMNS
            ),
        )

    def _select_origin(self, df: DataFrame, view_sql: str) -> DataFrame | None:
        """Prepend the lineage struct to the select list. A fast path for simple queries; returns None otherwise."""
        select_match = _LEADING_SELECT.match(self.sql)
        if not select_match or _SELECT_STAR.search(self.sql):
            return None
        query = f"SELECT _origin, {self.sql[select_match.end() :]}"
        try:
            return _run_sql_on_rows(
                df,
                f"WITH {TRANSFORM_VIEW_NAME} AS ({view_sql}, _origin FROM",
                f"given) {_as_subquery(query)}",
            )
        except AnalysisException:
            return None

    def _join_origin(self, df: DataFrame, view_sql: str) -> DataFrame:
        """Run any other row-wise query as a per-row lateral subquery, which Spark optimizes into a projection."""
        per_row_sql = (
            f"WITH {TRANSFORM_VIEW_NAME} AS ({view_sql}) {_as_subquery(self.sql)}"
        )
        return _run_sql_on_rows(
            df,
            "SELECT given._origin, made.* FROM",
            f"given, LATERAL ({per_row_sql}) made",
        )

    def _per_upload(self, df: DataFrame, view_sql: str) -> DataFrame | None:
        """Run the query as a per-upload lateral subquery. Spark adds the upload id to the grouping and window keys."""
        if _SUBQUERY in self.steps:
            return None
        lineage_sql = (
            "struct(upload_id, 0L AS source_line, client, source_file) AS _origin"
        )
        correlated_sql = f"given WHERE given.upload_id = _file._upload) {_as_subquery(self.sql)}) made"
        outer_sql = f"SELECT _file._origin, made.* FROM (SELECT DISTINCT upload_id AS _upload, {lineage_sql} FROM"
        try:
            return _run_sql_on_rows(
                df,
                outer_sql,
                f") _file, LATERAL (WITH {TRANSFORM_VIEW_NAME} AS ({view_sql} FROM",
                correlated_sql,
            )
        except AnalysisException:
            return None

    def _upload_by_upload(self, df: DataFrame, view_sql: str) -> DataFrame:
        """Fall back to one job per upload, since Spark cannot correlate a subquery expression on the view."""
        spark = df.sparkSession
        scratch_path = new_scratch_path(df.sparkSession, "by-upload")
        df.write.partitionBy("upload_id").parquet(f"{scratch_path}/in")
        partitioned_df = spark.read.schema(df.schema).parquet(f"{scratch_path}/in")
        lineage_sql = "SELECT (SELECT first(struct(upload_id, 0L AS source_line, client, source_file)) FROM"
        fragments = (
            f"WITH {TRANSFORM_VIEW_NAME} AS ({view_sql} FROM",
            f"given) {lineage_sql}",
            f") _origin, * FROM (\n{self.sql}\n)",
        )
        schema = save(
            _run_sql_on_rows(partitioned_df, *fragments).limit(0),
            f"{scratch_path}/out/none",
        ).schema
        for (upload_id,) in (
            partitioned_df.select("upload_id").distinct().toLocalIterator()
        ):
            save(
                _run_sql_on_rows(
                    partitioned_df.where(f"upload_id = {upload_id}"), *fragments
                ),
                f"{scratch_path}/out/{upload_id}",
            )
        return spark.read.schema(schema).parquet(
            f"{scratch_path}/out", recursiveFileLookup=True
        )


@dataclass(frozen=True, eq=False)
class Branch:
    number: int
    transform: Transform
    load: LoadSettings
    feeds: tuple[Feed, ...]


class TransformError(ValueError):
    """Raised when a stored query is missing or invalid."""


def analyse_transform(
    spark: SparkSession,
    sql: str | None,
    layout: Mapping[int, str],
    types: Mapping[str, str] | None = None,
) -> Transform:
    """Validate a stored query against a layout without reading data. Columns not listed in ``types`` are strings."""
    if not sql:
        raise TransformError("the feed has no transform")
    sql, types = sql.strip().rstrip(";"), types or {}

    def analyse_with_slots(slots: Collection[int]) -> DataFrame | SqlFailure:
        names = [layout[slot] for slot in sorted(slots)]
        columns_sql = "".join(
            f"CAST(NULL AS {types.get(name, 'string')}) AS {quote_identifier(name)}, "
            for name in names
        )
        query = f"WITH {TRANSFORM_VIEW_NAME} AS (SELECT {columns_sql}0L AS {TRANSFORM_LINE_COLUMN}) {_as_subquery(sql)}"
        return try_sql(partial(spark.sql, query))

    if isinstance(result := analyse_with_slots(layout), SqlFailure):
        raise TransformError(result.reason)
    helper_cols = {name.lower() for name in TRANSFORM_HELPER_COLUMNS}
    schema = StructType(
        [field for field in result.schema if field.name.lower() not in helper_cols]
    )
    if len({name.lower() for name in schema.names}) < len(schema):
        raise TransformError("the transform gives two columns of one name")
    if isinstance(
        parquet_check := try_sql(
            spark.read.schema(merge_schemas([], [schema])).parquet
        ),
        SqlFailure,
    ):
        raise TransformError(parquet_check.reason)

    def is_required(slot: int, name: str) -> bool:
        """Return whether the query requires a column. Columns selected only through ``*`` are optional."""
        is_referenced = quote_identifier(name)[1:-1].lower() in sql.lower()
        return is_referenced and (
            "*" not in sql
            or isinstance(analyse_with_slots(layout.keys() - {slot}), SqlFailure)
        )

    referenced_cols, operators = _inspect_plan(result)
    view = tuple(
        (slot, name) for slot, name in sorted(layout.items()) if name in referenced_cols
    )
    return Transform(
        sql,
        view,
        tuple(entry[0] for entry in view if is_required(*entry)),
        schema,
        frozenset(operators),
    )


def plan_branches(
    spark: SparkSession, feeds: Sequence[Feed]
) -> tuple[list[Branch], DataFrame]:
    """Group feeds with a valid transform into branches, and return a DataFrame of rejected feeds with a ``reason``."""

    def try_analyse(
        sql: str | None, is_lenient: bool, layout: tuple[tuple[int, str], ...]
    ) -> Transform | TransformError:
        try:
            return analyse_transform(
                _get_transform_session(spark, is_lenient), sql, dict(layout)
            )
        except TransformError as error:
            return error

    feeds_by_query = defaultdict(list)
    for feed in feeds:
        feeds_by_query[
            feed.load.transform_sql,
            feed.load.lenient,
            tuple(sorted(feed.layout.items())),
        ].append(feed)
    results = run_concurrently(
        spark, *(partial(try_analyse, *query) for query in feeds_by_query)
    )

    feeds_by_branch = defaultdict(list)
    rejected_feeds = []
    for result, query_feeds in zip(results, feeds_by_query.values()):
        for feed in query_feeds:
            if isinstance(result, Transform):
                feeds_by_branch[result, feed.load].append(feed)
            else:
                logger.warning(
                    "the transform of %s cannot run: %s", feed.identity, result
                )
                rejected_feeds.append({**feed.identity, "reason": str(result)})
    branches = [
        Branch(number, *key, tuple(feeds_by_branch[key]))
        for number, key in enumerate(feeds_by_branch)
    ]
    return branches, broadcast_table(
        spark, rejected_feeds, {**FEED_FIELDS, "reason": pa.string()}
    )


def with_branch(df: DataFrame, branches: Sequence[Branch]) -> DataFrame:
    """Filter to files or feed rows that have every column their transform requires, and add the ``branch`` number."""
    records = [
        {
            **feed.identity,
            "branch": branch.number,
            "needed_slots": branch.transform.needed,
        }
        for branch in branches
        for feed in branch.feeds
    ]
    fields = {**FEED_FIELDS, "branch": pa.int32(), "needed_slots": pa.list_(pa.int32())}
    return (
        df.join(broadcast_table(df.sparkSession, records, fields), FEED_KEY)
        .where(SlotAccess.of(df).sends_all("needed_slots", cell_count(df)))
        .drop("needed_slots")
    )


def split_rows_by_branch(
    df: DataFrame, branches: Sequence[Branch]
) -> dict[Branch, DataFrame]:
    """Split feed rows into one input DataFrame per branch. The rows must include their upload's ``stored_name``."""
    slots = sorted({slot for branch in branches for slot, _ in branch.transform.view})
    input_df = with_branch(df, branches).selectExpr(
        *_LINEAGE_EXPRS, *slot_columns_sql(df, slots), "branch"
    )
    branch_dfs = split_by_column(
        input_df, "branch", (branch.number for branch in branches)
    )
    return {branch: branch_dfs[branch.number] for branch in branches}


def run_with_failure_isolation(
    df: DataFrame, write: Callable[[DataFrame], T]
) -> tuple[list[T], list[DataFrame]]:
    """Call ``write`` to transform and save the rows, excluding the uploads that make it fail.

    Returns the write result, if any, and DataFrames with the ``upload_id`` and ``reason`` of the excluded uploads. An
    error that is not data-dependent fails all uploads at once; tracing any other error to its uploads takes extra jobs.
    """

    def try_write(subset_df: DataFrame) -> T | SqlFailure:
        return try_sql(partial(write, subset_df))

    result, failure_dfs = try_write(df), []
    if isinstance(result, SqlFailure) and result.depends_on_values:
        failure_dfs.append(find_failing_uploads(df, try_write))
        df = skew_safe_join(
            df,
            failure_dfs[0],
            "left_anti",
            slices=slice_id(df.sparkSession, "source_line"),
        )
        result = try_write(df)
    if isinstance(result, SqlFailure):
        return [], [
            *failure_dfs,
            df.select("upload_id", F.lit(result.reason).alias("reason")).distinct(),
        ]
    return [result], failure_dfs


def run_branches(
    spark: SparkSession,
    inputs: Mapping[Branch, DataFrame],
    write: Callable[[DataFrame], T],
) -> tuple[list[T], DataFrame]:
    """Run all branches concurrently via ``run_with_failure_isolation``. ``write`` must use a new location each call."""

    def run_branch(branch: Branch, df: DataFrame) -> tuple[list[T], list[DataFrame]]:
        if branch.load.lenient:
            df = bind_to_session(_get_transform_session(spark, is_lenient=True), df)
        return run_with_failure_isolation(
            df, lambda subset_df: write(branch.transform.apply(subset_df))
        )

    branch_results = run_concurrently(
        spark, *(partial(run_branch, *item) for item in inputs.items())
    )
    empty_df = spark.sql("SELECT 0L AS upload_id, '' AS reason WHERE false")
    failures_df = reduce(
        DataFrame.union,
        (df for _, failure_dfs in branch_results for df in failure_dfs),
        empty_df,
    )
    return [result for results, _ in branch_results for result in results], failures_df


def transform_all(
    df: DataFrame, branches: Sequence[Branch], target_schema: StructType | None = None
) -> tuple[DataFrame, DataFrame]:
    """Transform and save all branches, returning the output rows and the failed uploads with their ``reason``.

    Columns in ``target_schema`` are cast to its types; the rest are widened to a common type across all branches.
    """
    spark = df.sparkSession
    schema = merge_schemas(
        [StructType.fromDDL(LINEAGE_SCHEMA), target_schema],
        (branch.transform.schema for branch in branches),
    )

    def save_branch(transformed_df: DataFrame) -> str:
        save(
            conform_to_schema(transformed_df, schema),
            path := new_scratch_path(spark, "transformed"),
        )
        return path

    paths, failures_df = run_branches(
        spark, split_rows_by_branch(df, branches), save_branch
    )
    return spark.read.schema(schema).parquet(*paths), failures_df


def transform_each_file(
    df: DataFrame, sql: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Run a single-file query independently on each upload's ``columns``, which may be of any type.

    ``df`` must also have ``upload_id``, ``line_no``, ``client`` and ``stored_name``. Returns the output rows and the
    failed uploads, like ``transform_all``.
    """
    spark = df.sparkSession
    transform = analyse_transform(spark, sql, dict(enumerate(columns)), dict(df.dtypes))
    slot_exprs = (
        f"{quote_identifier(name)} AS {slot_name(slot)}"
        for slot, name in transform.view
    )
    inputs = {
        Branch(0, transform, LoadSettings(sql), ()): df.selectExpr(
            *_LINEAGE_EXPRS, *slot_exprs
        )
    }
    schema = merge_schemas([StructType.fromDDL(LINEAGE_SCHEMA)], [transform.schema])
    saved_dfs, failures_df = run_branches(
        spark,
        inputs,
        lambda result_df: materialize(
            conform_to_schema(result_df, schema), "transformed"
        ),
    )
    return saved_dfs[0] if saved_dfs else create_empty_df(spark, schema), failures_df


def _get_transform_session(spark: SparkSession, is_lenient: bool) -> SparkSession:
    return (
        clone_session(spark, {"spark.sql.ansi.enabled": "false"})
        if is_lenient
        else spark
    )


def _as_subquery(query: str) -> str:
    """Wrap stored SQL in a subquery, so that DDL, DML and other commands fail to parse instead of running."""
    return f"SELECT * FROM (\n{query}\n)"


def _run_sql_on_rows(df: DataFrame, *fragments: str) -> DataFrame:
    """Join the SQL fragments with a table reference to ``df`` between each pair, and run the resulting query."""
    escaped = (fragment.replace("{", "{{").replace("}", "}}") for fragment in fragments)
    return df.sparkSession.sql(" {rows} ".join(escaped), rows=df)


def _inspect_plan(df: DataFrame) -> tuple[set[str], set[str]]:
    """Return the names of the source columns referenced by the analyzed plan, and the operator types it contains."""

    def to_attribute_set(scala_seq) -> set[str]:
        return set(scala_seq.mkString("\0").split("\0"))

    source_attrs, referenced_attrs, operators = set(), set(), set()
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [
            plans.apply(index)
            for plans in (children, node.subqueries())
            for index in range(plans.size())
        ]
        operators.add(node.nodeName() if node.subqueries().isEmpty() else _SUBQUERY)
        referenced_attrs |= to_attribute_set(node.references())
        if children.isEmpty():
            source_attrs |= to_attribute_set(node.output())
    return {
        attribute.rpartition("#")[0] for attribute in source_attrs & referenced_attrs
    }, operators
