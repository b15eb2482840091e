"""Tests for merging spelling variants of place names. The names are synthetic."""

import random

from roadtoll.operators.spellings import merge_variants
from roadtoll.plans.places import conform_places
from roadtoll.schemas import STAR_TABLES
from roadtoll.session import create_small_df
from roadtoll.warehouse.store import Warehouse
from tests.helpers import assert_same_rows, frame, rows

COMPOSED = "Ch\N{LATIN SMALL LETTER E WITH ACUTE}ne"
DECOMPOSED = "Che\N{COMBINING ACUTE ACCENT}ne"


def test_merge_variants_matches_brute_force(spark):
    rng = random.Random(7)
    keys = [
        "".join(rng.choices("ab\N{KANGAROO}", k=rng.randint(1, 4))) for _ in range(400)
    ]
    row_counts = {(rng.randrange(40), key): 3 ** rng.randrange(9) for key in keys}
    row_counts |= {(99, key): 10**power for power, key in enumerate(["ab", "a", "acd"])}

    def find_canonical_key(scope, key):
        prefix_matches = [
            other
            for other_scope, other in row_counts
            if other_scope == scope and (other.startswith(key) or key.startswith(other))
        ]
        candidates = [
            other
            for other in prefix_matches
            if row_counts[scope, other] >= 10 * row_counts[scope, key]
        ]
        return find_canonical_key(scope, candidates[0]) if len(candidates) == 1 else key

    groups_df = frame(
        spark,
        "scope int, key string, row_count bigint",
        [(*group, n) for group, n in row_counts.items()],
    )
    assert find_canonical_key(99, "ab") == "acd"
    assert_same_rows(
        rows(merge_variants(groups_df, ["scope"])),
        [(*group, n, find_canonical_key(*group)) for group, n in row_counts.items()],
    )


def test_conform_places_canonicalizes_names_and_infers_missing_sa4(spark, tmp_path):
    # Each case is (state, SA4 name, LGA name, row count, expected SA4 name, expected LGA name).
    cases = [
        ("Vic", "North", COMPOSED, 12, "North", COMPOSED),
        ("VIC ", "South", f" {DECOMPOSED.upper()}", 8, "South", COMPOSED),
        ("vic", "Unknown", "Ch", 2, "North", COMPOSED),
        ("Vic", None, f"{COMPOSED} Shire", 1, "North", COMPOSED),
        ("Vic", " ", f"{COMPOSED} East", 3, " ", f"{COMPOSED} East"),
        ("WA", "West", "Alder Bay", 10, "West", "Alder Bay"),
        ("WA", "West", "Alder Hill", 10, "West", "Alder Hill"),
        ("WA", "Unknown", "Alder", 1, "Unknown", "Alder"),
        ("NT", "b", "birch", 1, "b", "Birch"),
        ("NT", "a", "Birch", 1, "a", "Birch"),
        ("NT", "", "birch ", 1, "a", "Birch"),
        ("NT", "Top", "UNKNOWN", 5, "Top", "UNKNOWN"),
        ("NT", "Unknown", "", 1, "Unknown", ""),
        (None, "Unknown", "Ch", 1, "Unknown", "Ch"),
    ]
    places = [
        (state, None, sa4, lga)
        for state, sa4, lga, count, *_ in cases
        for _ in range(count)
    ]
    warehouse = Warehouse(spark, tmp_path)
    location_rows = [(crash_id, *place) for crash_id, place in enumerate(places)]
    warehouse.write(
        "dim_location",
        create_small_df(spark, location_rows, STAR_TABLES["dim_location"]),
    )
    raw_cols = ["state", "sa4_name_2021", "national_lga_name_2021"]
    clean_cols = ["clean_sa4_name", "clean_lga_name"]
    for _ in range(2):
        counts_df = conform_places(warehouse).groupBy(*raw_cols, *clean_cols).count()
        assert_same_rows(rows(counts_df.select(*raw_cols, "count", *clean_cols)), cases)
    assert_same_rows(rows(warehouse.table("dim_location")), location_rows)
    spellings = rows(warehouse.table("place_spellings"))
    assert (
        len(spellings) == len(cases)
        and ("VIC", "Ch", 2, COMPOSED, "North") in spellings
    )
