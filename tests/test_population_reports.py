"""Tests for parsing population reports and matching area names to them. The figures are synthetic."""

from roadtoll.domain import LGA, REMOTENESS
from roadtoll.ingest.population_reports import (
    lga_populations,
    extract_remoteness_populations,
)
from roadtoll.warehouse import dimensions
from tests.helpers import to_line_records, assert_same_rows, frame, create_raw_df, rows

LGA_REPORT = """Population estimates,,
LGA Code,LGA Name,Population
101,North Alder,1200
102,Alder,800.5
103,Birch (NSW),300
104,Cedar,-5
,Total,2300"""

REMOTENESS_REPORT = "NSW Australia,\nMajor Cities,5000\nRemote,30\nVery Remote,6"


def create_report_df(spark, text):
    return create_raw_df(
        spark, "lga_report_lines", to_line_records({"report.csv": text})
    )


def test_lga_matches_first_report_name_containing_it(spark):
    crashes_df = frame(
        spark,
        f"{LGA} string",
        ["Cedar", "Alder", "Alder", "Birch (NSW)", "Unknown", None],
    )
    areas_df = dimensions.lga(
        dimensions.lga_populations(
            crashes_df, lga_populations(create_report_df(spark, LGA_REPORT))
        )
    )
    assert sorted(rows(areas_df)) == [
        (1, "Alder", 1200.0, "Reference Data"),
        (2, "Birch (NSW)", 300.0, "Reference Data"),
        (3, "Cedar", None, "Derived"),
    ]


def test_full_name_match_uses_first_line_and_partial_match_uses_last(spark):
    expected = [
        ("Major Cities Australia (NSW)", "NSW", 5000.0, "Reference Data"),
        ("Very Remote Australia (NSW)", "NSW", 30.0, "Reference Data"),
        ("NSW Very Remote", "NSW", 6.0, "Reference Data"),
        ("Remote Australia", "Unknown", None, "Derived"),
    ]
    crashes_df = frame(spark, f"{REMOTENESS} string", [area for area, *_ in expected])
    populations_df = extract_remoteness_populations(
        create_report_df(spark, REMOTENESS_REPORT)
    )
    assert_same_rows(rows(dimensions.population(crashes_df, populations_df)), expected)


def test_heading_and_value_field_are_configurable(spark):
    lines_df = create_report_df(
        spark, "WA Australia\n51,Remote,300" + "\n" * 10 + "WA Australia\n52,Remote,400"
    )

    def collect_populations(**options):
        return rows(
            extract_remoteness_populations(lines_df, **options).select("population")
        )

    assert collect_populations() == [(52.0,)]
    assert collect_populations(first_heading=True, value_field=2) == [(300.0,)]
