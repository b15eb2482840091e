"""Schemas of the raw and warehouse tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Select the named fields from a schema, in the order given."""
    return {name: schema[name] for name in names}


CRASHES = {
    "crash_id": "bigint",
    "state": "string",
    "year": "string",
    "month": "int",
    "dayweek": "string",
    "day_of_week": "string",
    "time": "string",
    "time_of_day": "string",
    "christmas_period": "string",
    "easter_period": "string",
    "crash_type": "string",
    "number_fatalities": "bigint",
    "bus_involvement": "string",
    "heavy_rigid_truck_involvement": "string",
    "articulated_truck_involvement": "string",
    "speed_limit": "int",
    "national_road_type": "string",
    "national_remoteness_areas": "string",
    "sa4_name_2021": "string",
    "national_lga_name_2021": "string",
}

VICTIMS = {
    "crash_id": "bigint",
    "year": "string",
    "road_user": "string",
    "gender": "string",
    "age": "double",
    "age_group": "string",
}

FATALITIES = VICTIMS | select_fields(CRASHES, "state", "national_lga_name_2021")

NOTICE = {"update_id": "bigint", "change_type": "string", "issued_at": "timestamp"}

CRASH_UPDATES = NOTICE | {"received_at": "timestamp"} | CRASHES

LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

RAW_TABLES = {
    "crashes": CRASHES,
    "fatalities": FATALITIES,
    "crash_updates": CRASH_UPDATES,
    "crash_file_lines": LINES,
    "fatality_file_lines": LINES,
    "count_file_lines": LINES,
    "lga_report_lines": LINES,
    "remoteness_report_lines": LINES,
    "state_populations": {
        "population_id": "bigint",
        "state": "string",
        "year": "int",
        "population": "double",
    },
    "season_labels": {"season": "string"},
}

# Columns that may be missing from a raw table. Missing columns are read as null.
OPTIONAL_COLUMNS = {
    "crashes": (
        "bus_involvement",
        "heavy_rigid_truck_involvement",
        "articulated_truck_involvement",
    ),
    "fatalities": ("state", "national_lga_name_2021"),
}

CLEAN_CRASHES = CRASHES | {"year": "int"}

STAGED_CRASHES = CLEAN_CRASHES | {"date": "date"}

STAR_TABLES = {
    "dim_location": select_fields(
        STAGED_CRASHES,
        "crash_id",
        "state",
        "national_remoteness_areas",
        "sa4_name_2021",
        "national_lga_name_2021",
    ),
    "dim_vehicle": select_fields(
        STAGED_CRASHES,
        "crash_id",
        "bus_involvement",
        "heavy_rigid_truck_involvement",
        "articulated_truck_involvement",
    ),
    "dim_road_condition": select_fields(
        STAGED_CRASHES, "crash_id", "speed_limit", "national_road_type"
    ),
    "dim_driver": {
        "driver_id": "bigint",
        **select_fields(VICTIMS, "crash_id", "road_user", "gender", "age", "age_group"),
    },
    "dim_time": select_fields(
        STAGED_CRASHES,
        "crash_id",
        "month",
        "year",
        "dayweek",
        "time",
        "day_of_week",
        "time_of_day",
        "christmas_period",
        "easter_period",
        "date",
    ),
    "dim_population": {
        "remoteness_area": "string",
        "state": "string",
        "population": "double",
        "data_source": "string",
    },
    "dim_lga": {
        "lga_id": "bigint",
        "lga_name": "string",
        "population": "double",
        "data_source": "string",
    },
    "dim_crash_type": select_fields(
        STAGED_CRASHES, "crash_id", "crash_type", "number_fatalities"
    ),
    "dim_season": {
        "year": "int",
        "month": "int",
        "season": "string",
        "quarter": "int",
        "is_holiday_season": "int",
        "is_school_holiday": "int",
        "tourism_season": "string",
        "date": "date",
        "season_id": "string",
        "time_id": "int",
    },
    "fact_monthly": {
        **select_fields(
            STAGED_CRASHES,
            "crash_id",
            "state",
            "number_fatalities",
            "year",
            "month",
            "date",
        ),
        "monthly_crash_count": "bigint",
        "monthly_fatality_count": "bigint",
        "season": "string",
        "season_id": "string",
    },
}

# Dimensions whose rows each depend on a single crash. The other tables share ids, medians or totals across crashes.
PER_CRASH_TABLES = (
    "dim_location",
    "dim_vehicle",
    "dim_road_condition",
    "dim_time",
    "dim_crash_type",
)

REBUILT_CRASHES = {
    **STAR_TABLES["dim_crash_type"],
    **STAR_TABLES["dim_location"],
    **select_fields(STAGED_CRASHES, "year", "month", "date", "dayweek", "day_of_week"),
    **STAR_TABLES["dim_time"],
    **STAR_TABLES["dim_vehicle"],
    **STAR_TABLES["dim_road_condition"],
    "disputed_columns": "array<string>",
    "is_ambiguous": "boolean",
}

FACT_KEYED = {
    "fact_id": "bigint",
    "crash_id": "bigint",
    "time_id": "int",
    "location_id": "bigint",
    "road_condition_id": "bigint",
    "season_id": "string",
    "vehicle_id": "bigint",
    "driver_count": "bigint",
    "population_id": "bigint",
    "lga_id": "bigint",
    "fatalities": "bigint",
    "yearly_crash_count": "bigint",
    "yearly_fatality_count": "bigint",
    "crash_date": "date",
}

DECLARED_FACT = {
    "fact_id": "bigint",
    "time_id": "int",
    "season_id": "string",
    "location_id": "bigint",
    "crash_type_id": "bigint",
    "road_condition_id": "bigint",
    "vehicle_id": "bigint",
    "driver_id": "bigint",
    "population_id": "bigint",
    "lga_id": "bigint",
    "fatalities": "bigint",
}

PLACE_SPELLINGS = {
    "clean_state": "string",
    "spelling": "string",
    "row_count": "bigint",
    "clean_lga_name": "string",
    "usual_sa4_name": "string",
}

CLEAN_PLACE = dict.fromkeys(
    ["clean_state", "clean_sa4_name", "clean_lga_name"], "string"
)

WAREHOUSE_TABLES = STAR_TABLES | {
    "crash_records": CLEAN_CRASHES | {"copies": "bigint", "record_hash": "bigint"},
    "fact_keyed": FACT_KEYED,
    "place_spellings": PLACE_SPELLINGS,
    "dim_location_conformed": STAR_TABLES["dim_location"] | CLEAN_PLACE,
    "day_books": {
        "file_name": "string",
        "date_text": "string",
        "reported_count": "bigint",
    },
    "applied_notices": {
        "crash_id": "bigint",
        "issued_micros": "bigint",
        "update_id": "bigint",
    },
    "ambiguous_crashes": {
        "crash_id": "bigint",
        "disputed_columns": "string",
        "crashes": "bigint",
    },
}

# Flag columns that the repair and rebuild steps add to a stored table to mark modified or ambiguous rows.
REPAIR_FLAGS = dict.fromkeys(
    ["age_was_null", "sa4_filled", "lga_filled", "time_was_bad", "is_ambiguous"],
    "boolean",
)
