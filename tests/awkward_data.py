"""A small edge-case dataset for tests. All values are synthetic and deliberately corrupted."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from roadtoll.schemas import CRASHES, FATALITIES
from tests.helpers import to_line_records

HOT_ID = 20151001
IDS = [None, -9, -20151, 0, 9999, 10000, 20150001, 20159001, 2**63 - 1]
IDS += [
    int(f"{year}{state}00{n}")
    for year in (2001, 2015, 2021)
    for state in (1, 2, 8)
    for n in range(9)
]

YEARS = ["2001", "2015", "2016", "2018", "2019", "2021", "2022", "2023"] * 5
YEARS += [
    " 2015\t",
    "2015.0",
    "+2015",
    "2015.",
    "2.015e3",
    "2015.5",
    "2000",
    "2024",
    "17",
    "1e03",
]
YEARS += [
    None,
    "",
    "-9",
    "-9.0",
    "2O14",
    "2015d",
    "NaN",
    "inf",
    "2009/10",
    "99999999999",
    "２０１５",
]
FLAGS = ["No"] * 6 + ["Yes", "1", "yes", "-9", None]

CRASH_VALUES = {
    "state": ["NSW"] * 8 + ["Vic", "Qld", "VIC", "nsw", " NSW\n", "", "nan", None],
    "year": YEARS,
    "month": [*range(1, 13), 1, 1, 12, 0, 13, 101, -9, None],
    "dayweek": ["Monday", "Saturday", "-9", None],
    "day_of_week": ["Weekday", "Weekend", None],
    "time": [
        "09:30",
        "9:30",
        "930",
        "9:30:00",
        "12:30:45",
        "5",
        ":",
        "123456",
        "99:99",
        "-9",
        "",
        None,
    ]
    + ["09:30\n", " 08:10", "０９:３０", "dusk", "1:2:3"],
    "time_of_day": ["Day", "Night", None],
    "christmas_period": ["No", "No", "Yes", "YES", None],
    "easter_period": ["No", "No", "Yes", "Yes ", None],
    "crash_type": ["Single", "Multiple", "-9", None],
    "number_fatalities": [1] * 8 + [2, 2, 3, 30, 0, -1, -9, None],
    "bus_involvement": FLAGS,
    "heavy_rigid_truck_involvement": FLAGS,
    "articulated_truck_involvement": FLAGS,
    "speed_limit": [60, 80, 100, 100, 110, -9, None],
    "national_road_type": ["Highway"] * 6
    + [
        "",
        " padded ",
        None,
        'a, "b"\\\n\nc',
        "ends in \\",
        '"',
        "#1",
        "it's",
        "null",
        "x" * 5000,
    ],
    "national_remoteness_areas": [
        "Major Cities Australia (NSW)",
        "Very Remote Australia (NSW)",
        "",
        None,
    ]
    + [
        "NSW Very Remote",
        "Remote Australia",
        "WA Remote",
        "Vic and NSW Remote",
        "remote australia (wa)",
    ],
    "sa4_name_2021": ["Basin", "Coast", "Unknown", "", None],
    "national_lga_name_2021": ["Alder"] * 4
    + [
        "North Alder",
        "Birch (NSW)",
        "B.rch",
        "Cedar",
        "Côte",
        "Co\N{COMBINING CIRCUMFLEX ACCENT}te",
    ]
    + ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{KANGAROO}"]
    + ["Zero", "ALDER", "Alder ", "Unknown", "", None],
}

VICTIM_VALUES = {
    "year": YEARS,
    "road_user": ["Driver", "Driver", "Passenger", "-9", None],
    "gender": ["Male"] * 4 + ["Female", "male", None],
    "age": [18.0, 22.0, 40.0, 41.0, 64.0, 80.0, 0.0, 0.5, -9.0, float("nan"), None],
    "age_group": ["40_to_64"] * 5
    + ["17_to_25", "Not stated", "Unknown", "-9", "", None],
    "state": CRASH_VALUES["state"],
    "national_lga_name_2021": CRASH_VALUES["national_lga_name_2021"],
}

DATES = [
    "2015-03-07",
    "2015-3-7",
    "2021-03-07 00:00:00",
    "2016-02-29T10",
    " 2001-01-01 ",
    "2015-02-29",
]
DATES += [
    "",
    " ",
    "2015-03",
    "2015",
    "15-03-07",
    "2015-03-07x",
    "0000-01-01",
    "1999-12-31",
    "spring",
]
COUNTS = ["1", "2", " +3 ", "-9", "-2", "1.0", "", "two", "99999999999999999999"]

TITLE_LINES = 'Register,,\n"An unclosed quote in a title\n\n\n'

LGA_REPORTS = {
    "a.csv": """Population by LGA,,
100,Before the header,1
LGA Code,LGA Name,Population
0101,North Alder,1200,77
102, Alder ,\t800.5
103,Birch (NSW),300.
104,Cedar,-5
105,"Comma, Town",9
106,Côte \N{KANGAROO},.5
107,Zero,0
108,Dots,1.2.3
109,Exponent,1e3
,Total,2300
110,Short""",
    "b.csv": "Name,Code,LGA\n1,Cedar Shire,40\n2,Alder,7",
    "notes.csv": "lga code,lga name,moved\n1,ALDER,5",
}

REMOTENESS_REPORTS = {
    "a.csv": """NSW Australia,sheet 1
Major Cities,1
NSW Australia,
Major Cities,5000
Inner Regional,n/a
Remote,x, 30 ,31
Very Remote,6
WA and SA Australia
Very Remote,8
Inner Regional,70


Outer Regional,9
Australia,Total""",
    "b.csv": "Vic Australia\nRemote,44\nNSW Australia\nVery Remote,2",
}


def _records(rng, column_values, count):
    """Generate random records, about a third of which share one crash id, then append 10% duplicates."""
    records = [
        {"crash_id": HOT_ID if rng.random() < 1 / 3 else rng.choice(IDS)}
        | {name: rng.choice(options) for name, options in column_values.items()}
        for _ in range(count)
    ]
    for record in records:
        if record.get("age_group") == "Not stated":
            record["age"] = None
    return records + rng.sample(records, count // 10)


def _generate_updates(rng, count):
    start = datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
    updates = []
    for update_id, crash in enumerate(_records(rng, CRASH_VALUES, count)):
        issued_at = start + timedelta(hours=rng.choice([0, 0, 1, 30]))
        delay = rng.choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        change_type = rng.choice(
            ["new", "revise", "revise", "withdraw", "Withdraw", None]
        )
        payload = (
            {"crash_id": crash["crash_id"]} if change_type == "withdraw" else crash
        )
        metadata = {
            "update_id": update_id - 9,
            "change_type": change_type,
            "issued_at": None if rng.random() < 0.2 else issued_at,
            "received_at": issued_at + delay,
        }
        updates.append(metadata | payload)
    updates += rng.sample(updates, count // 5)
    rng.shuffle(updates)
    return updates


def _generate_csv_file(rng, columns, records, line_terminator="\n"):
    """Generate CSV text with shuffled, unnormalized headers and a mix of short, long and empty records."""
    columns = rng.sample(columns, len(columns))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    headers = [
        rng.choice([" ", " \n", "  "]).join(name.title().split("_")) + " "
        for name in columns
    ]
    writer.writerow([*headers, "YEAR", "Remarks"])
    for record in records:
        fields = [*[record[name] for name in columns], "1999", "seen"]
        writer.writerow(
            rng.choice(
                [fields] * 8 + [fields[:3], [*fields, "extra"], [], [" <40"] * 20]
            )
        )
    return TITLE_LINES + buffer.getvalue() + "End of export"


def _generate_csv_files(rng, dataset, columns, column_values):
    columns_without_bus_flag = [name for name in columns if name != "bus_involvement"]
    return {
        f"d1_{dataset}.csv": _generate_csv_file(
            rng, columns, _records(rng, column_values, 60)
        ),
        f"d2 é+%20_{dataset}.csv": _generate_csv_file(
            rng, columns_without_bus_flag, _records(rng, column_values, 30), "\r\n"
        ),
        f"_d3/{dataset}": _generate_csv_file(
            rng, columns, _records(rng, column_values, 10)
        ),
        f"d4_{dataset}.csv": _generate_csv_file(
            rng, columns[1:], _records(rng, column_values, 10)
        ),
        f"d5_{dataset}.csv": TITLE_LINES + ",".join(columns),
        "007": "Only a title",
    }


def _generate_daily_count_files(rng):
    def generate_count_file():
        lines = [f"{rng.choice(DATES)},{rng.choice(COUNTS)}" for _ in range(30)]
        lines += ["", "2015-01-01", '"2015-01-02","4",x']
        return TITLE_LINES + "\n".join(["", 'Date,"Number', 'of"', *lines])

    files = {
        name: generate_count_file()
        for name in ("d1_crash_counts.csv", "d1_fatality_counts.csv", "loose.csv")
    }
    return files | {"d9_crash_counts.csv": TITLE_LINES + "Date,Count\n2015-01-01,0\n,3"}


def generate_edge_case_tables(seed=7):
    """Generate the records for every raw table, keyed by table name. Line numbers have gaps."""
    rng = random.Random(seed)
    populations = [
        ("NSW", 2015, 7e6),
        ("nsw", 2015, 8e6),
        ("VIC", 2015, None),
        (" Vic ", 2021, 6e6),
    ]
    populations += [
        ("NSW", 2016, 7.1e6),
        ("NSW", 2021, 0.0),
        ("NSW", 2022, float("inf")),
        (None, None, 1.0),
    ]
    return {
        "crashes": _records(rng, CRASH_VALUES, 150),
        "fatalities": _records(rng, VICTIM_VALUES, 200),
        "crash_updates": _generate_updates(rng, 80),
        "crash_file_lines": to_line_records(
            _generate_csv_files(rng, "crashes", list(CRASHES), CRASH_VALUES), step=3
        ),
        "fatality_file_lines": to_line_records(
            _generate_csv_files(rng, "victims", list(FATALITIES), VICTIM_VALUES)
        ),
        "count_file_lines": to_line_records(_generate_daily_count_files(rng), step=2),
        "lga_report_lines": to_line_records(LGA_REPORTS, step=2),
        "remoteness_report_lines": to_line_records(REMOTENESS_REPORTS, step=2),
        "state_populations": [
            {
                "population_id": 100 - index,
                "state": state,
                "year": year,
                "population": population,
            }
            for index, (state, year, population) in enumerate(populations)
        ],
        "season_labels": [
            {"season": label}
            for label in (
                "SUMMER",
                "Summer",
                "autumn",
                "autumn",
                "Winter",
                "Spring ",
                "Wet",
                None,
            )
        ],
    }
