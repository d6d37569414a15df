from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkintake.functions import values
from sparkintake.functions.tax_ids import has_valid_check_digits
from sparkintake.functions.text import extension, split_cells
from sparkintake.queries.preparation import normalize_load_time
from sparkintake.run import Run
from tests.support import plain_values
from tests.support.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    write_export,
)

EXTREME_NUMBERS = [
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "2.147.483.647,99",
        "0" * 60 + "7",
        "9" * 60,
    ),
    *(
        "9999999999999999,994",
        "9999999999999999,995",
        "0," + "4" * 70,
        "-0,005",
        "1,005",
        "0e999",
        "1e15",
        "1e16",
    ),
    *(
        "1e-999999999",
        "1e999999999",
        "5e-3",
        "49999e-7",
        "12\n",
        "\x0012\x1f",
        "12\x7f",
        "1 200",
        "١٢",
    ),
    *("NaN", "Infinity", "1_000", "0x10", "1d", "1f", "R$ 1"),
]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def evaluate_column_function(spark, function, cells, data_type="string") -> dict:
    df = create_df(spark, [(cell,) for cell in cells], f"cell {data_type}")
    return dict(collect_rows(df.select("cell", function(F.col("cell")))))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield spark


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (values.integer_value, plain_values.integer_of),
        (values.decimal_value, plain_values.decimal_of),
    ],
)
def test_number_parsing_matches_reference_implementation(either_mode, function, plain):
    cells = generate_all_strings("05.,-+e ", 5) + EXTREME_NUMBERS
    assert_same_rows(
        evaluate_column_function(either_mode, function, cells).items(),
        {cell: plain(cell) for cell in cells}.items(),
    )


def test_number_parsing_ignores_dots_in_any_position(spark):
    expected = {"12.50": 1250, "12,7": 12, "1e3": None, None: None}
    assert evaluate_column_function(spark, values.integer_value, expected) == expected
    assert evaluate_column_function(
        spark, values.decimal_value, ["12.50", "1,005"]
    ) == {"12.50": 1250, "1,005": Decimal("1.01")}


def test_decimal_places_detects_precision_loss_at_scale_two(spark):
    cells = [
        cell
        for cell in generate_all_strings("031,-e", 6)
        if plain_values.decimal_of(cell) is not None
    ]
    exceeds_scale = evaluate_column_function(
        spark, lambda cell: values.decimal_places(cell) > 2, cells
    )
    assert exceeds_scale == {
        cell: plain_values.decimal_of(cell) != plain_values.parse_decimal(cell)
        for cell in cells
    }


def test_date_parsing_requires_valid_date_and_exact_format(either_mode):
    years = [
        "",
        "0",
        "24",
        "1582",
        "1900",
        "2000",
        "2023",
        "99999",
        "100000",
        "2024 ",
        "2024\n",
        "-202",
    ]
    cells = [
        f"{day:02}/{month:02}/{year}"
        for day in range(33)
        for month in range(14)
        for year in years
    ] + ["5/3/2024"]

    def extract_date_parts(cell):
        parsed_date = values.date_value(cell)
        return F.when(
            parsed_date.isNotNull(),
            F.array(F.year(parsed_date), F.month(parsed_date), F.day(parsed_date)),
        )

    assert_same_rows(
        evaluate_column_function(either_mode, extract_date_parts, cells).items(),
        [(c, plain_values.day_of_date(c)) for c in cells],
    )


def test_timestamp_parsing_ignores_session_time_zone(either_mode):
    new_york_dst_gap_time = "2024-03-10 02:30:00"
    invalid_timestamps = [
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2023-02-29 00:00:00",
        "2024-03-10 02:30:00.1",
    ]
    expected = {
        new_york_dst_gap_time: datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid_timestamps),
    }
    assert (
        evaluate_column_function(either_mode, values.timestamp_value, expected)
        == expected
    )


def test_normalize_load_time_truncates_to_seconds_and_nulls_invalid_values(
    either_mode, tmp_path
):
    posted_at_cases = {
        "2024-03-10 02:30:00.999": datetime(2024, 3, 10, 2, 30),
        "2024-03-10": datetime(2024, 3, 10),
    }
    posted_at_cases |= {"soon": None, None: None}
    rows = [
        {"upload_id": 1, "line_no": line_no, "posted_at": text}
        for line_no, text in enumerate(posted_at_cases)
    ]
    expected = [
        (1, line_no, timestamp, datetime(2025, 3, 6, 9))
        for line_no, timestamp in enumerate(posted_at_cases.values())
    ]
    assert_same_rows(
        normalize_load_time(either_mode, write_export(tmp_path, billing_rows=rows)),
        expected,
    )


def test_run_stamp_and_load_time_are_independent_of_input_time_zone():
    run = Run(datetime(2025, 3, 6, 3, 0, 0, 750_000, timezone(timedelta(hours=1))))
    assert (run.stamp, run.local_time, run.day.day) == (
        "20250306_020000",
        datetime(2025, 3, 5, 23),
        5,
    )


def test_split_cells_matches_reference_implementation(spark):
    lines = (
        generate_all_strings('a;"', 8)
        + generate_all_strings('ç;"', 7)
        + ['\\";"\\"', '"a"\u0085', '"' + 'x""' * 100_000 + '";b']
    )
    expected = {line: plain_values.parse_records(line)[0] for line in lines}
    assert_same_rows(
        evaluate_column_function(spark, split_cells, expected).items(), expected.items()
    )


def test_extension_returns_suffix_after_last_dot(spark):
    expected = {"a.b.CSV": "CSV", "csv": "", "a.": "", ".csv": "csv", "": ""}
    assert evaluate_column_function(spark, extension, expected) == expected


def test_validates_tax_id_check_digits(spark):
    # Synthetic tax IDs that do not belong to any real person or company.
    expected = {
        "11144477735": True,
        "11144477745": False,
        "11222333000181": True,
        "11222333000180": False,
    }
    assert evaluate_column_function(spark, has_valid_check_digits, expected) == expected
