"""Crash register codes and conventions shared by all jobs."""

# The reporting period, inclusive of both years.
FIRST_YEAR = 2001
LAST_YEAR = 2023
YEARS_COVERED = LAST_YEAR - FIRST_YEAR + 1

# Models and rules are trained on data up to this year and evaluated on later years.
LAST_TRAINING_YEAR = 2018

# The register's sentinel for unknown values, and the placeholder label for missing names.
MISSING_CODE = -9
UNKNOWN = "Unknown"

# A crash with at least this many deaths is severe.
SEVERE_CRASH_MIN_DEATHS = 2

# States and territories, ordered by their digit (1 to 8) in the crash id.
STATES = ("NSW", "Vic", "Qld", "SA", "WA", "Tas", "NT", "ACT")

# National remoteness categories, from most to least accessible.
REMOTENESS_CATEGORIES = (
    "Major Cities",
    "Inner Regional",
    "Outer Regional",
    "Remote",
    "Very Remote",
)

# Maps each heavy vehicle label to its flag column, in descending order of priority.
VEHICLE_FLAGS = {
    "Articulated Truck": "articulated_truck_involvement",
    "Heavy Rigid Truck": "heavy_rigid_truck_involvement",
    "Bus": "bus_involvement",
}

# Short aliases for long column names.
DEATHS = "number_fatalities"
REMOTENESS = "national_remoteness_areas"
SA4 = "sa4_name_2021"
LGA = "national_lga_name_2021"
