"""OLAP operations on crash and death totals, with any crash column or calendar attribute as a dimension."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import DEATHS, LGA, SA4, UNKNOWN
from roadtoll.functions import calendar
from roadtoll.operators import olap
from roadtoll.operators.lineage import measure
from roadtoll.reports.measures import (
    FATALITIES,
    TOTALS,
    summed,
    aggregate_totals,
    with_fatality_rate,
)
from roadtoll.reports.summaries import Summaries
from roadtoll.warehouse.places import with_clean_places
from roadtoll.warehouse.star import Star

CALENDAR = ("year", "quarter", "month")
GEOGRAPHY = ("state", SA4, LGA)
CLEAN_GEOGRAPHY = ("clean_state", "clean_sa4_name", "clean_lga_name")

CubeSource = Star | Summaries
"""Where the totals come from: from the crashes, or from the smallest stored summary that fits."""

# Maps each derived dimension to its source column and the transform that computes it.
_DERIVED_DIMENSIONS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "month": ("month", lambda month: F.when(calendar.is_valid_month(month), month)),
    "quarter": ("month", calendar.quarter_of),
    "season": ("month", calendar.season_of),
    "tourism_season": ("month", calendar.tourism_season),
    "is_holiday_season": ("month", calendar.is_holiday_season),
    "is_school_holiday": ("month", calendar.is_school_holiday),
    SA4: (SA4, lambda name: F.coalesce(name, F.lit(UNKNOWN))),
    LGA: (LGA, lambda name: F.coalesce(name, F.lit(UNKNOWN))),
}


def aggregate_cells(source: CubeSource, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate crashes and deaths for each combination of dimension values.

    Filters on the result's dimensions are pushed down to the scan of the crash or summary table.
    """
    source_columns, group_keys = [], []
    for dimension in dimensions:
        source_column, transform = _DERIVED_DIMENSIONS.get(
            dimension, (dimension, lambda value: value)
        )
        source_columns.append(source_column)
        group_keys.append(transform(F.col(source_column)).alias(dimension))
    if isinstance(source, Summaries):
        return summed(source.smallest_with(source_columns), *group_keys)
    return aggregate_totals(
        source.crashes(*dict.fromkeys([*source_columns, DEATHS])), *group_keys
    )


def query_cube(
    source: CubeSource,
    by: Sequence[str],
    filters: Mapping[str, Collection[object]] | None = None,
) -> DataFrame:
    """Return totals grouped by ``by``. ``filters`` can restrict any dimension, grouped or not, to given members."""
    filters = filters or {}
    return with_fatality_rate(
        summed(
            olap.dice(
                aggregate_cells(source, list(dict.fromkeys([*by, *filters]))), filters
            ),
            *by
        )
    )


def slice_at(
    source: CubeSource, dimension: str, member: object, by: Sequence[str]
) -> DataFrame:
    """Filter one dimension to a single member and group by the ``by`` dimensions."""
    return with_fatality_rate(
        olap.slice_at(aggregate_cells(source, [dimension, *by]), dimension, member)
    )


def dice(
    source: CubeSource,
    filters: Mapping[str, Collection[object]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter several dimensions to the given members, and group by those and the ``by`` dimensions."""
    return with_fatality_rate(
        olap.dice(aggregate_cells(source, [*filters, *by]), filters)
    )


def roll_up(source: CubeSource, hierarchy: Sequence[str]) -> DataFrame:
    """Return subtotals at every level of a hierarchy, including the grand total."""
    return with_fatality_rate(
        olap.roll_up(aggregate_cells(source, hierarchy), hierarchy, TOTALS)
    )


def roll_up_clean_places(source: CubeSource, spellings_df: DataFrame) -> DataFrame:
    """Roll up the geography hierarchy using the canonical place names from ``place_spellings``."""
    return with_fatality_rate(
        olap.roll_up(
            with_clean_places(aggregate_cells(source, GEOGRAPHY), spellings_df),
            CLEAN_GEOGRAPHY,
            TOTALS,
        )
    )


def drill_down(
    source: CubeSource, hierarchy: Sequence[str], path: Sequence[object]
) -> DataFrame:
    """Return totals for the children of the member at ``path``, e.g. ``[2015, 3]`` for the months of Q3 2015."""
    return with_fatality_rate(
        olap.drill_down(aggregate_cells(source, hierarchy), hierarchy, path, TOTALS)
    )


def drill_into_deadliest(source: CubeSource, hierarchy: Sequence[str]) -> DataFrame:
    """Return all non-null top-level members, then drill down into the member with the most deaths at each level."""
    cells_df = measure(
        aggregate_cells(source, hierarchy).filter(F.isnotnull(hierarchy[0]))
    ).frame
    return with_fatality_rate(
        olap.drill_into_largest(cells_df, hierarchy, TOTALS, FATALITIES)
    )


def full_cube(source: CubeSource, dimensions: Sequence[str]) -> DataFrame:
    """Return totals for every subset of the dimensions."""
    return with_fatality_rate(
        olap.cube(aggregate_cells(source, dimensions), dimensions, TOTALS)
    )
