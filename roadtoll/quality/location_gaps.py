"""Profile missing values in the location table before area names are filled."""

from pyspark.sql import DataFrame

from roadtoll.domain import LGA, REMOTENESS, SA4
from roadtoll.operators import profiling

_MISSING_FLAGS = {
    "crash_id": "crash_id_missing",
    "state": "state_missing",
    REMOTENESS: "remoteness_missing",
    SA4: "sa4_missing",
    LGA: "lga_missing",
}


def count_location_null_patterns(locations: DataFrame) -> DataFrame:
    """Count rows for each combination of missing fields."""
    return profiling.missing_patterns(locations, _MISSING_FLAGS)


def count_missing_both_areas(locations: DataFrame) -> DataFrame:
    """Count rows missing both the statistical area (SA4) and the local government area (LGA)."""
    return profiling.count_all_null_rows(locations, [SA4, LGA])


def count_missing_sa4_by_group(locations: DataFrame) -> DataFrame:
    """Count rows missing the statistical area (SA4), by state and by remoteness area."""
    return profiling.count_missing_by_group(locations, SA4, LGA, ["state", REMOTENESS])
