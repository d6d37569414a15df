from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from sparkintake.catalog.model import Feed, LoadSettings
from sparkintake.operators import transform
from sparkintake.operators.slots import slot_name
from sparkintake.queries.preparation import INVOICE_TOTALS
from tests.support.helpers import assert_same_rows, create_df, collect_rows

SPECIAL_CHAR_LAYOUT = {0: "Nº `1`", 1: "Qtd. {x}", 2: "total"}
SIMPLE_LAYOUT = {0: "a", 1: "b"}
SCHEMA = "upload_id bigint, line_no bigint, client string, file_type string, stored_name string, _c0 string, _c1 string"


def feed(
    sql: str | None,
    client: str = "Acme",
    layout: dict = SPECIAL_CHAR_LAYOUT,
    lenient: bool = False,
) -> Feed:
    return Feed(
        client, "billing", layout, load=LoadSettings(sql, "target", lenient=lenient)
    )


def run(spark, feeds, rows):
    input_df = create_df(
        spark,
        [
            (upload_id, 2, client, "billing", "a.csv", *cells)
            for upload_id, client, *cells in rows
        ],
        SCHEMA,
    )
    return transform.transform_all(input_df, transform.plan_branches(spark, feeds)[0])


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT Linha, `Nº ``1``` AS total, 1 AS LINHA_ FROM viewdelta WHERE `Qtd. {x}` RLIKE '^[0-9]{1}$';",
        "-- a comment\r\nselect v.`Nº ``1``` total from VIEWDELTA v where v.`Qtd. {x}` <> 'x' -- another",
        "WITH kept AS (SELECT * FROM viewdelta WHERE `Qtd. {x}` <> 'x') SELECT `Nº ``1``` AS n FROM kept",
        "SELECT n FROM (SELECT `Nº ``1``` AS n, `Qtd. {x}` AS q FROM viewdelta) WHERE q <> 'x'",
        """SELECT `Nº ``1``` FROM viewdelta WHERE `Qtd. {x}` = '1'
           UNION ALL SELECT NULL FROM viewdelta WHERE `Qtd. {x}` = '2'""",
    ],
)
def test_upload_lineage_is_preserved_across_query_forms(spark, sql):
    rows = [
        (1, "Acme", "a", "1"),
        (2, "Acme", "a", "1"),
        (3, "Acme", "b", "x"),
        (4, "Acme", None, "2"),
    ]
    result_df, _ = run(spark, [feed(sql)], rows)
    assert_same_rows(
        result_df.drop("source_line", "client", "source_file"),
        [(1, "a"), (2, "a"), (4, None)],
    )


@pytest.mark.parametrize(
    ("sql", "reason"),
    [
        (None, "no transform"),
        ("SELECT absent FROM viewdelta", "UNRESOLVED_COLUMN"),
        ("DROP VIEW bystander", "PARSE_SYNTAX_ERROR"),
        ("SELECT total, 1 AS TOTAL FROM viewdelta", "two columns"),
        ("SELECT make_interval(1) FROM viewdelta", "UNSUPPORTED_DATA_TYPE"),
    ],
)
def test_invalid_query_is_reported_without_blocking_other_feeds(spark, sql, reason):
    spark.range(1).createOrReplaceTempView("bystander")
    branches, rejected_df = transform.plan_branches(
        spark, [feed(sql), feed("SELECT total FROM viewdelta", "Other")]
    )
    assert [
        branch_feed.client for branch in branches for branch_feed in branch.feeds
    ] == ["Other"]
    ((client, _, message),) = collect_rows(rejected_df)
    assert client == "Acme" and reason in message
    assert spark.catalog.tableExists("bystander")


def test_invalid_value_fails_only_its_upload(spark):
    rows = [
        (upload_id, "Acme", "oops" if upload_id in (2, 40) else "5", "")
        for upload_id in (1, 2, 3, 40)
    ]
    feeds = [
        feed("SELECT CAST(`Nº ``1``` AS INT) AS n FROM viewdelta"),
        feed("SELECT 7L AS n FROM viewdelta", "Other"),
    ]
    result_df, failures_df = run(spark, feeds, [*rows, (5, "Other", "oops", "")])
    assert_same_rows(
        failures_df.selectExpr("upload_id", "reason LIKE '%oops%'"),
        [(2, True), (40, True)],
    )
    assert_same_rows(result_df.select("upload_id", "n"), [(1, 5), (3, 5), (5, 7)])


def test_conflicting_column_types_are_widened_without_data_loss(spark):
    feeds = [
        feed("SELECT 1 AS n FROM viewdelta"),
        feed("SELECT 'one' AS N FROM viewdelta", "Other"),
    ]
    result_df, _ = run(spark, feeds, [(1, "Acme", "", ""), (2, "Other", "", "")])
    assert_same_rows(result_df.select("n"), [("1",), ("one",)])


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("SELECT max(a) FROM viewdelta", "1y 2x"),
        ("SELECT a FROM viewdelta ORDER BY b DESC LIMIT 1", "1y 2x"),
        ("SELECT DISTINCT a FROM viewdelta", "1x 1y 2x"),
        ("SELECT row_number() OVER (ORDER BY b) FROM viewdelta", "11 12 13 21"),
        (
            "SELECT n FROM viewdelta, (SELECT count(*) AS n FROM viewdelta) WHERE b = '1'",
            "13 21",
        ),
        ("SELECT a FROM viewdelta WHERE b = (SELECT max(b) FROM viewdelta)", "1y 2x"),
    ],
)
def test_whole_file_query_is_evaluated_per_upload(spark, sql, expected):
    rows = [
        (1, "Acme", "x", "1"),
        (1, "Acme", "x", "2"),
        (1, "Acme", "y", "3"),
        (2, "Acme", "x", "1"),
    ]
    result_df, failures_df = run(spark, [feed(sql, layout=SIMPLE_LAYOUT)], rows)
    assert collect_rows(failures_df) == []
    assert (
        sorted(f"{row[0]}{row[-1]}" for row in collect_rows(result_df))
        == expected.split()
    )


def test_invoices_are_ranked_without_window_over_invoice_rows(spark):
    column_types = {
        "invoice_no": "string",
        "item_no": "string",
        "product_code": "string",
        "amount": "decimal(18,2)",
    }
    amounts = [
        "2500",
        "2500",
        "1000",
        "999.99",
        "5",
        "5",
        "0",
        "-0.01",
        "-1000.01",
        None,
        None,
    ]
    rows = [
        (1, n, "Acme", "a.csv", str(n), "1", "p", amount and Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    rows += [(2, n, "Acme", "a.csv", None, "1", "p", Decimal(5)) for n in (1, 2)]
    slots_ddl = ", ".join(
        f"{slot_name(slot)} {data_type}"
        for slot, data_type in enumerate(column_types.values())
    )
    input_df = create_df(spark, rows, f"{transform.LINEAGE_SCHEMA}, {slots_ddl}")
    ranked_df = transform.analyse_transform(
        spark, INVOICE_TOTALS, dict(enumerate(column_types)), column_types
    ).apply(input_df)
    expected = [
        (1, str(n), rank, 11)
        for n, rank in enumerate([1, 1, 3, 4, 5, 5, 7, 8, 9, 10, 10])
    ]
    actual_df = ranked_df.select(
        "upload_id", "invoice_no", "amount_rank", "n_file_rows"
    )
    assert_same_rows(actual_df, [*expected, (2, None, 1, 2)])

    plan_nodes = [ranked_df._jdf.queryExecution().optimizedPlan()]
    window_columns = []
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Window":
            window_columns += node.schema().fieldNames()
    assert window_columns and "invoice_no" not in window_columns


@pytest.mark.parametrize("broken", ["to_date(a, 'dd/MM/YYYY')", "1 / 0", "a RLIKE '('"])
def test_runtime_error_fails_only_its_feed(spark, broken):
    feeds = [
        feed(f"SELECT {broken} AS n FROM viewdelta", "A", SIMPLE_LAYOUT),
        feed("SELECT a FROM viewdelta", "B", SIMPLE_LAYOUT),
    ]
    result_df, failures_df = run(
        spark,
        feeds,
        [(n, client, "05/03/2024", "1") for n, client in enumerate("ABAB")],
    )
    assert_same_rows(result_df.select("upload_id"), [(1,), (3,)])
    assert_same_rows(failures_df.select("upload_id"), [(0,), (2,)])


def test_failure_isolation_propagates_storage_errors(spark, tmp_path):
    spark.range(1).toDF("upload_id").coalesce(1).write.parquet(str(tmp_path / "rows"))
    input_df = spark.read.parquet(str(tmp_path / "rows"))
    next(tmp_path.glob("rows/part-*")).unlink()
    with pytest.raises((PySparkException, Py4JJavaError)):
        transform.run_with_failure_isolation(input_df, lambda df: df.collect())


def test_type_coercion_across_feeds_preserves_values(spark):
    feeds = [
        feed(
            "SELECT int(a) AS no, CAST(b AS DECIMAL(18, 2)) AS amount FROM viewdelta",
            layout=SIMPLE_LAYOUT,
        ),
        feed(
            "SELECT CAST(a AS DECIMAL(5, 2)) AS no, double(b) AS amount FROM viewdelta",
            "Other",
            SIMPLE_LAYOUT,
        ),
    ]
    rows = [
        (1, 2, "Acme", "billing", "", "7", "1234567890123456.78"),
        (2, 2, "Other", "billing", "", "1.5", "0.1"),
    ]
    target_schema = StructType.fromDDL("no string, amount decimal(18,2)")
    branches = transform.plan_branches(spark, feeds)[0]
    typed_df, _ = transform.transform_all(
        create_df(spark, rows, SCHEMA), branches, target_schema
    )
    assert_same_rows(
        typed_df.select("no", "amount"),
        [("7", Decimal(rows[0][-1])), ("1.50", Decimal("0.1"))],
    )
    untyped_df, _ = transform.transform_all(create_df(spark, rows, SCHEMA), branches)
    assert_same_rows(untyped_df.select("amount"), [(row[-1],) for row in rows])


def test_unused_column_may_be_missing_when_its_name_is_substring_of_used_column(spark):
    sql = "WITH k AS (SELECT * FROM viewdelta) SELECT valor_total FROM k"
    result_df, _ = run(
        spark,
        [feed(sql, layout={0: "valor_total", 5: "valor"})],
        [(1, "Acme", "9", "")],
    )
    assert collect_rows(result_df.select("valor_total")) == [("9",)]


def test_lenient_feed_returns_null_for_failed_cast(spark):
    sql = "SELECT CAST(a AS INT) AS n FROM viewdelta"
    feeds = [
        feed(sql, layout=SIMPLE_LAYOUT, lenient=True),
        feed(sql, "Other", SIMPLE_LAYOUT),
    ]
    result_df, failures_df = run(
        spark, feeds, [(1, "Acme", "oops", ""), (2, "Other", "oops", "")]
    )
    assert collect_rows(result_df.select("upload_id", "n")) == [
        (1, None)
    ] and collect_rows(failures_df.select("upload_id")) == [(2,)]
