"""Tests for matching names as regexes using a trigram index, checked against brute force."""

import random

from pyspark.sql import functions as F

from roadtoll.functions.patterns import regex_search, is_valid_regex, required_literals
from roadtoll.operators import matching
from roadtoll.operators.matching import join_first_containing_match
from roadtoll.quality.area_matches import compare_match_rules
from tests.helpers import (
    assert_same_rows,
    collect_column,
    frame,
    get_physical_plan,
    rows,
)

ENTRIES_SCHEMA = "line int, text string, figure int"

REGEX_TOKENS = [
    *"(())|.*+?^$[]{}\\-",
    "{0}",
    "{2}",
    "{0,2}",
    "[ab]",
    "[^a]",
    "[]a]",
    "[a&&[bc]]",
    "[(]",
    "[|]",
    "(?:",
]
REGEX_TOKENS += [
    "(?i)",
    r"\.",
    r"\(",
    r"\\",
    r"\w",
    r"\b",
    r"\1",
    r"\x61",
    r"\Q",
    r"\E",
    "(ab|c)",
    "(abc)",
    "(a(b(c(a))))",
]


def test_required_literals_extracts_mandatory_substrings_per_branch(spark):
    expected = {
        "Sellowbank (NSW)": [["Sellowbank NSW"]],
        "St. Ives|^Alder$": [["St", " Ives"], ["Alder"]],
        "Mou?nt (Isa|Eliza) Shire": [["Mo", "nt ", " Shire"]],
        r"[Pp]ort\s+(North )?Bay": [["ort", "Bay"]],
        "(?i)alder": [[]],
    }
    actual = collect_column(
        frame(spark, "name string", list(expected)), required_literals(F.col("name"))
    )
    assert [
        [list(filter(None, literals)) for literals in branches] for branches in actual
    ] == list(expected.values())


def test_trigram_index_matches_brute_force(spark):
    rng = random.Random(9)
    tokens = [*REGEX_TOKENS, *["a", "b", "c", "ab", "abc", "ca", "\N{KANGAROO}"] * 6]
    names = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(20_000)}
    texts = [
        "".join(rng.choices("aaabbbcccA.(|]\n\N{KANGAROO}", k=rng.randrange(9)))
        for _ in range(200)
    ]
    patterns_df = frame(spark, "name string", [*names, None])
    entries_df = frame(
        spark,
        ENTRIES_SCHEMA,
        [*[(line, text, line) for line, text in enumerate(texts, 1)], (0, None, 0)],
    )
    matched_df = join_first_containing_match(
        patterns_df, "name", entries_df, "text", ["line"], regex=True
    )

    match_flags = F.transform(
        F.lit(texts), lambda text: regex_search(F.col("name"), text)
    )
    first_match_line = F.when(
        is_valid_regex(F.col("name")), F.array_position(match_flags, True)
    )
    expected = [
        (name, line or None)
        for name, line in rows(patterns_df.select("name", first_match_line))
    ]
    assert 1000 < sum(line is not None for _, line in expected) < len(expected) - 1000
    assert_same_rows(rows(matched_df), expected)
    assert "Cartesian" not in get_physical_plan(
        matched_df
    ) and "NestedLoop" not in get_physical_plan(matched_df)


def test_candidates_are_limited_to_entries_with_rarest_pattern_trigram(
    spark, monkeypatch
):
    original_join = matching.salted_join
    candidate_dfs = []
    monkeypatch.setattr(
        matching,
        "salted_join",
        lambda *args, **kwargs: candidate_dfs.append(original_join(*args, **kwargs))
        or candidate_dfs[0],
    )
    entries_df = frame(
        spark, ENTRIES_SCHEMA, [(n, f"Shire of {n:03d}", n) for n in range(1000)]
    )
    names_df = frame(spark, "name string", [f"Shire.of ({n:03d})" for n in range(1000)])
    matched_df = join_first_containing_match(
        names_df, "name", entries_df, "text", ["line"], regex=True
    )
    assert sorted(collect_column(matched_df, "figure")) == list(range(1000))
    assert candidate_dfs[0].count() == 1000


def test_compare_match_rules_classifies_each_outcome(spark):
    report_names = ["Alder (WA)", "Birch WA", "Sto Ives", "St. Ives", "Cedar"]
    schema = "file_name string, line_no bigint, lga_name string, lga_population double"
    report_df = frame(
        spark,
        schema,
        [("one", line, name, 10.0 * line) for line, name in enumerate(report_names, 1)],
    )
    names_df = frame(
        spark,
        "lga_name string",
        ["Alder (W", "Dogwood", "Alder (WA)", "Birch (WA)", "St. Ives", "Ced", ""],
    )
    assert_same_rows(
        rows(compare_match_rules(names_df, report_df)),
        [
            ("Alder (W", 10.0, None, None, "invalid"),
            ("Dogwood", None, None, None, "unmatched"),
            ("Alder (WA)", 10.0, None, None, "literal_only"),
            ("Birch (WA)", None, "Birch WA", 20.0, "pattern_only"),
            ("St. Ives", 40.0, "Sto Ives", 30.0, "different"),
            ("Ced", 50.0, "Cedar", 50.0, "same"),
            ("", 10.0, "Alder (WA)", 10.0, "same"),
        ],
    )
