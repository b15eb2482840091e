"""Tests for date parsing, layout inference and date repair. The malformed dates are synthetic."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from roadtoll.errors import MissingColumnError
from roadtoll.functions.date_layouts import DATE_PARSERS
from roadtoll.operators.date_inference import infer_layouts
from roadtoll.plans.repair import repair_dates, repair_day_books
from roadtoll.warehouse.store import Warehouse
from tests.helpers import assert_same_rows, collect_column, frame, rows

DATE_STRINGS_BY_FILE = {
    "days first": ["07/03/2015", " 25/3/2015\t", "31/02/2015", None],
    "months first": ["03/07/2015", "03/25/2015", "03/25/2015", "25/03/2015"],
    "named": ["7-MAR-2015", "29-feb-2016", "2015-03-07"],
    "undecided": ["01/03/2015", "01/04/2015", "2015-05-01"],
    "wordy": ["yesterday", "", None],
    None: ["2015-3-7 00:00:00"],
}
DATE_ROWS = [
    (name, text) for name, texts in DATE_STRINGS_BY_FILE.items() for text in texts
]
DATE_ROWS_SCHEMA = "file_name string, date_text string"


def parse_date_strict(text, pattern, date_format):
    try:
        return datetime.strptime(
            re.fullmatch(rf"\s*({pattern})\s*", text, re.ASCII)[1], date_format
        ).date()
    except (TypeError, ValueError):
        return None


def test_date_parsers_match_strptime(spark):
    numbers = [
        "",
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "007",
        "-1",
        "\N{FULLWIDTH DIGIT THREE}",
    ]
    months = [*numbers, "Feb", "mAR", "Sept", "xyz"]
    years = ["2015", "2016", "1900", "0000", "0001", "15", "20150"]
    texts = [
        separator.join(parts)
        for separator in "/-"
        for parts in product(numbers, months, years)
    ]
    texts += [
        " 7/3/2015\n",
        "7/3/2015 9:30",
        "7/3/2015/",
        "7 /3/2015",
        "10/10/1582",
        None,
    ]
    parsed_cols = [
        DATE_PARSERS[name](F.col("text")) for name in ("dmy", "mdy", "d-mon-y")
    ]
    formats = [
        (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
        (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
        (r"\d\d?-\w+-\d{4}", "%d-%b-%Y"),
    ]
    expected = [
        (text, *[parse_date_strict(text, *fmt) for fmt in formats]) for text in texts
    ]
    assert (
        rows(frame(spark, "text string", texts).select("text", *parsed_cols))
        == expected
    )


def test_infers_layout_that_parses_most_rows_and_reports_ties(spark):
    assert_same_rows(
        rows(
            infer_layouts(
                frame(spark, DATE_ROWS_SCHEMA, DATE_ROWS).repartition(5),
                "date_text",
                ["file_name"],
            )
        ),
        [
            ("days first", "dmy", (), 3, 1),
            ("months first", "mdy", (), 4, 1),
            ("named", "d-mon-y", (), 3, 1),
            ("undecided", "ambiguous", ("dmy", "mdy"), 3, 1),
            ("wordy", "none", (), 2, 2),
            (None, "ymd", (), 1, 0),
        ],
    )
    assert rows(infer_layouts(frame(spark, DATE_ROWS_SCHEMA, []), "date_text")) == [
        ("none", (), 0, 0)
    ]


def test_repair_day_books_backs_up_table_and_infers_layout_per_file(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.write("day_books", frame(spark, DATE_ROWS_SCHEMA, DATE_ROWS))
    expected_dates = [
        "2015-03-07",
        "2015-03-25",
        None,
        None,
        "2015-03-07",
        "2015-03-25",
        "2015-03-25",
        None,
    ]
    expected_dates += ["2015-03-07", "2016-02-29", *[None] * 7, "2015-03-07"]
    for run_id in ("first", "first", "second"):
        repaired_df = repair_day_books(warehouse, run_id)
        assert repaired_df.columns == [
            "file_name",
            "date_text",
            "layout",
            "repaired_date",
        ]
        assert_same_rows(
            rows(repaired_df.drop("layout")),
            [(*row, day) for row, day in zip(DATE_ROWS, expected_dates, strict=True)],
        )
    assert_same_rows(rows(warehouse.backups("first").untyped("day_books")), DATE_ROWS)
    ambiguous_df = spark.read.parquet(
        warehouse.path("reports", "date_repair", "day_books", "ambiguous")
    )
    assert rows(ambiguous_df) == [("undecided", ("dmy", "mdy"))]


def test_repair_dates_updates_in_place_and_requires_explicit_layout_when_ambiguous(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, "csv")
    warehouse.write(
        "dim_time",
        frame(
            spark, "Date string, layout string", [("25/03/2015", "a"), ("soon", "b")]
        ),
    )
    assert repair_dates(warehouse, "first", "dim_time").rows_changed == 1
    assert warehouse.untyped("dim_time").columns == ["Date", "layout"]
    assert sorted(rows(warehouse.untyped("dim_time"))) == [
        ("2015-03-25", "a"),
        ("soon", "b"),
    ]

    warehouse.write("fact_monthly", frame(spark, "date string", ["01/03/2015"]))
    result = repair_dates(warehouse, "first")
    assert (result.rows_changed, rows(result.reports["ambiguous"])) == (
        0,
        [(("dmy", "mdy"),)],
    )
    assert rows(warehouse.untyped("fact_monthly")) == [("01/03/2015",)]
    assert repair_dates(warehouse, "second", layouts=["dmy"]).rows_changed == 1
    assert collect_column(warehouse.stored("fact_monthly"), "date") == [
        date(2015, 3, 1)
    ]
    with pytest.raises(MissingColumnError, match="crash_date"):
        repair_dates(warehouse, "third", column="crash_date")
