"""Tests for how materialized summaries are selected and that their results match the underlying crash records."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest

from roadtoll.domain import DEATHS, LGA
from roadtoll.errors import MissingInputError
from roadtoll.operators.lattice import Lattice, find_cheapest_source
from roadtoll.operators.lineage import measure
from roadtoll.plans.load import build_scratch_warehouse
from roadtoll.reports import cube, queries, summaries
from roadtoll.reports.summaries import (
    LATTICE,
    Summaries,
    refresh_summaries,
    materialize_summaries,
)
from roadtoll.sources.buckets import Buckets
from roadtoll.warehouse.staging import clean_rows
from roadtoll.warehouse.star import crash_records
from roadtoll.warehouse.store import Warehouse
from tests.helpers import assert_same_rows, frame, create_raw_df, rows

SMALL_LATTICE = Lattice([("a", "b"), ("c",), ("d",)])

CUBE_QUERIES = [
    "slice",
    "dice",
    "rollup_calendar",
    "rollup_geography",
    "drill_down",
    "cube",
]


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    scratch_warehouse = build_scratch_warehouse(spark, small_dir, ["crash_records"])
    materialize_summaries(scratch_warehouse)
    return scratch_warehouse


def generate_cells(seed):
    rng = random.Random(seed)
    cardinalities = [rng.randint(1, 9) for _ in "abcd"]
    return Counter(
        tuple(rng.randrange(cardinality) or None for cardinality in cardinalities)
        for _ in range(150)
    )


def grouped(cells, code):
    group_cols = SMALL_LATTICE.columns(code)
    return Counter(
        tuple(
            value if name in group_cols else None for name, value in zip("abcd", cell)
        )
        for cell in cells.elements()
    )


def test_rollup_per_hierarchy_produces_all_grouping_sets(spark):
    cells = generate_cells(1)
    base_df = frame(
        spark,
        "a int, b int, c int, d int, n bigint",
        [(*cell, n) for cell, n in cells.items()],
    )
    expected = [
        (code, *cell, n)
        for code in SMALL_LATTICE.codes
        for cell, n in grouped(cells, code).items()
    ]
    assert_same_rows(rows(SMALL_LATTICE.all_cells(base_df, ["n"])), expected)


@pytest.mark.parametrize("seed", range(10))
def test_greedy_selection_is_optimal_for_one_pick_and_within_approximation_bound_for_three(
    seed,
):
    *candidates, base_code = SMALL_LATTICE.codes
    sizes = {
        code: len(grouped(generate_cells(seed), code)) for code in SMALL_LATTICE.codes
    }

    def compute_benefit(stored_codes):
        return sum(
            sizes[base_code]
            - sizes[find_cheapest_source(code, [base_code, *stored_codes], sizes)]
            for code in sizes
        )

    selected = SMALL_LATTICE.choose(sizes, 3)
    assert compute_benefit(selected[:2]) == max(
        compute_benefit([code]) for code in candidates
    )
    assert compute_benefit(selected) >= 0.63 * max(
        map(compute_benefit, combinations(candidates, 3))
    )
    assert sorted(SMALL_LATTICE.choose(sizes, 100)) == SMALL_LATTICE.codes


@pytest.mark.parametrize(
    ("by", "members"),
    [
        ([], {}),
        (["year"], {"state": ["WA", "NT"]}),
        (["month", "speed_limit"], {"speed_limit": [60, 100]}),
        (["national_lga_name_2021"], {"time_of_day": ["Night"]}),
        ([], {"state": ["Atlantis"]}),
    ],
)
def test_query_reads_source_summary_listed_in_groupings(warehouse, by, members):
    summary_store = Summaries(warehouse)
    result_df = cube.query_cube(summary_store, by, members)
    assert_same_rows(rows(result_df), rows(cube.query_cube(warehouse, by, members)))
    sources = dict(rows(summary_store.groupings.select("grouping_code", "source_code")))
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        sources[LATTICE.code_for([*by, *members])]
    }


def test_rejects_column_missing_from_all_summaries(warehouse):
    with pytest.raises(ValueError, match="dayweek"):
        cube.query_cube(Summaries(warehouse), ["dayweek"])


def test_missing_stale_or_incomplete_summaries_raise(spark, awkward_dir, monkeypatch):
    warehouse = build_scratch_warehouse(spark, awkward_dir, ["crash_records"])
    with pytest.raises(MissingInputError):
        Summaries(warehouse)
    materialize_summaries(warehouse, picks=1)
    warehouse.write(
        "crash_records",
        spark.createDataFrame(warehouse.table("crash_records").limit(3).toArrow()),
    )
    with pytest.raises(MissingInputError):
        Summaries(warehouse)
    assert (
        cube.query_cube(materialize_summaries(warehouse, picks=1), [])
        .first()
        .total_crashes
        == 3
    )
    monkeypatch.setattr(summaries, "summed", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        materialize_summaries(warehouse, picks=1)
    with pytest.raises(MissingInputError):
        Summaries(warehouse)


def create_crash_records_df(spark, crashes):
    """Build a crash records DataFrame from synthetic (crash_id, LGA, deaths) tuples."""
    raw_rows = [
        {"crash_id": crash_id, "year": "2015", LGA: lga, DEATHS: deaths}
        for crash_id, lga, deaths in crashes
    ]
    return crash_records(clean_rows(create_raw_df(spark, "crashes", raw_rows)))


def amend_crash_records(warehouse, crash_ids, crashes):
    previous = warehouse.as_of(warehouse.edition)
    keys = measure(frame(warehouse.spark, "crash_id bigint", crash_ids))
    with warehouse.new_edition() as edition:
        edition.exchange(
            "crash_records",
            previous,
            keys,
            create_crash_records_df(warehouse.spark, crashes),
        )


def collect_cells_by_lga(source):
    return rows(cube.aggregate_cells(source, [LGA]))


def test_summaries_refresh_incrementally_across_multiple_amendments(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    initial_crashes = [
        (1, "Ash", 2),
        (2, "Ash", None),
        (3, "Birch", 1),
        (4, None, 1),
        (4, None, 3),
        (None, "Cedar", 0),
    ]
    warehouse.write(
        "crash_records",
        create_crash_records_df(spark, initial_crashes),
        Buckets("crash_id", 2, (4,)),
    )
    refresh_summaries(warehouse, picks=1)
    amend_crash_records(warehouse, [1, 3, 9], [(3, "Cedar", None), (9, "Elm", 1)])
    amend_crash_records(warehouse, [4, 9], [(4, "Unknown", 5)])

    with monkeypatch.context() as patch:
        patch.setattr(
            Warehouse, "crashes", lambda *_: pytest.fail("All crashes were counted")
        )
        refreshed = refresh_summaries(warehouse, picks=1)
    assert_same_rows(
        collect_cells_by_lga(refreshed),
        [("Ash", 1, None), ("Cedar", 2, 0), ("Unknown", 1, 5)],
    )
    assert_same_rows(
        rows(refreshed.groupings),
        rows(materialize_summaries(warehouse, picks=1).groupings),
    )
    assert_same_rows(
        collect_cells_by_lga(Summaries(warehouse.as_of(0))),
        collect_cells_by_lga(warehouse.as_of(0)),
    )

    with warehouse.new_edition() as edition:
        edition.write("crash_records", create_crash_records_df(spark, [(7, "Fir", 1)]))
    assert collect_cells_by_lga(refresh_summaries(warehouse, picks=1)) == [
        ("Fir", 1, 1)
    ]
