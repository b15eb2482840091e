"""Edge-case tests for column expressions. Malformed values are synthetic."""

import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadtoll.functions import calendar, crash, ratios, text
from tests.helpers import collect_column, frame, rows, settings


def evaluate(spark, function, data_type, cases):
    df = frame(spark, f"x {data_type}", cases)
    return dict(zip(cases, collect_column(df, function(F.col("x")))))


def test_sql_identifiers_and_literals_are_escaped(spark):
    raw_text = "it's a `name` \\ with.dots"
    selected_df = spark.range(1).selectExpr(
        f"{text.literal(raw_text)} AS {text.quoted(raw_text)}"
    )
    assert selected_df.first().asDict() == {raw_text: raw_text}


def test_calendar_attributes(spark):
    year, month = F.lit(2020), F.col("month")
    attributes_df = frame(spark, "month int", [1, 3, 7, 11, 0, 13, None]).select(
        calendar.season_of(month),
        calendar.quarter_of(month),
        calendar.is_holiday_season(month),
        calendar.is_school_holiday(month),
        calendar.tourism_season(month),
        calendar.season_id(year, month),
        calendar.time_id(year, month),
        calendar.year_month(year, month),
        calendar.month_start(year, month),
    )
    assert rows(attributes_df) == [
        ("Summer", 1, 1, 1, "Peak", "2020_1", 202001, "2020-01", date(2020, 1, 1)),
        ("Autumn", 1, 0, 0, "Off Peak", "2020_1", 202003, "2020-03", date(2020, 3, 1)),
        (
            "Winter",
            3,
            0,
            1,
            "Secondary Peak",
            "2020_3",
            202007,
            "2020-07",
            date(2020, 7, 1),
        ),
        ("Spring", 4, 1, 0, "Off Peak", "2020_4", 202011, "2020-11", date(2020, 11, 1)),
        *[(None,) * 9] * 3,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    expected_dates = {
        datetime(2025, 1, 1, 23, 30, tzinfo=UTC): date(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC): date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Australia/Sydney"}):
        assert (
            evaluate(spark, calendar.utc_date, "timestamp", expected_dates)
            == expected_dates
        )


def test_crash_ids_are_decoded(spark):
    ids_df = frame(
        spark, "id bigint", [20152001, 20159001, 20150001, 10008, 9999, -20152, None]
    )
    decoded_df = ids_df.select(
        crash.year_from_crash_id(F.col("id")), crash.state_from_crash_id(F.col("id"))
    )
    assert rows(decoded_df) == [
        (2015, "VIC"),
        (2015, None),
        (2015, None),
        (1000, "ACT"),
        *[(None, None)] * 3,
    ]


def test_vehicle_type_follows_priority(spark):
    flags_df = frame(
        spark,
        "bus_involvement string, heavy_rigid_truck_involvement string, articulated_truck_involvement string",
        [
            ("Yes", "Yes", "Yes"),
            ("Yes", "1", "No"),
            ("1", None, "yes"),
            (None, "-9", "0"),
        ],
    )
    labels = collect_column(flags_df, crash.vehicle_type())
    assert labels == ["Articulated Truck", "Heavy Rigid Truck", "Bus", "Other"]


def test_rounding_is_exact(spark):
    rng = random.Random(1)
    pairs = [
        (33, 32),
        (1, 32),
        (3, 32),
        (201, 20_000),
        (1, 20_000),
        (0, 5),
        (9 * 10**18, 8 * 10**18),
    ]
    pairs += [
        (rng.randrange(5000), rng.choice([800, 1600, 4000, 777])) for _ in range(300)
    ]
    part, whole = F.col("part"), F.col("whole")
    rounded_df = frame(
        spark, "part bigint, whole bigint", [*pairs, (0, 0), (None, 4)]
    ).select(
        ratios.percentage(part, whole),
        ratios.rate_per_100(part, whole),
        ratios.rate_per_100(-part, whole),
    )

    def expected_row(hundredths):
        half_up = int(hundredths + Fraction(1, 2))
        return round(hundredths) / 100, half_up / 100, -half_up / 100

    assert (
        rows(rounded_df)
        == [expected_row(10_000 * Fraction(*pair)) for pair in pairs]
        + [(None,) * 3] * 2
    )


def test_ratio_threshold_is_inclusive(spark):
    counts_df = frame(spark, "held bigint", [6, 7])
    assert collect_column(
        counts_df, ratios.ratio_at_least(F.col("held"), F.lit(100), 0.07)
    ) == [False, True]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large = 10**17
    pairs = [(large, large + 1), (1, 3), (large - 1, large), (2, 6), (7, 2), (0, 1)]
    df = frame(spark, "above bigint, below bigint", pairs)
    sort_keys = dict(
        zip(
            pairs,
            collect_column(
                df, ratios.fraction_sort_key(F.col("above"), F.col("below"))
            ),
        )
    )
    assert sorted(pairs, key=sort_keys.get) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )
    assert sort_keys[1, 3] == sort_keys[2, 6]
