"""Test text metrics against pure Python and the risk guarantee of calibrated cutoffs. Low-quality text is synthetic."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadtoll.llm.quality_rules import (
    RiskLimit,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.helpers import assert_same_rows, frame, get_physical_plan, rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_text_metrics_match_reference_without_python_udf_or_shuffle(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b\n", "\r", "é#\t"], k=n))
        for n in range(120)
    ]
    texts += [" ".join(["w"] * n) for n in (7, 8, 9)] + [
        "ab c d e f g h i a bc d e f g h i"
    ]
    docs = [*enumerate(texts), *make_edge_case_rows()]
    metrics_df = compute_text_metrics(create_documents_df(spark, docs))
    assert_same_rows(
        rows(metrics_df.select("doc_id", *COUNT_COLUMNS)),
        [(n, *compute_quality_counts(text or "")) for n, text in docs],
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_physical_plan(metrics_df))


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 86), (3, 200), (40, 40), (1400, 30_000)]
)
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    numerator = sum(
        math.comb(trials, count) * 19 ** (trials - count)
        for count in range(successes + 1)
    )
    (cdf,) = (
        spark.range(1)
        .select(binomial_cdf(F.lit(successes), F.lit(trials), 0.05))
        .first()
    )
    assert cdf == pytest.approx(float(Fraction(numerator, 20**trials)), rel=1e-9)


def test_false_rejection_rate_is_within_risk_limit_in_every_stratum(spark):
    # In each of 40 strata, good documents have a signal uniform on [0, 1]. Bad ones overlap it, favoring a low cutoff.
    docs_df = spark.range(80_000).selectExpr(
        "id AS doc_id",
        "string(id % 40) AS stratum",
        "xxhash64(id) AS text_hash",
        "false AS base_failed",
        "int(id div 40 % 2) AS quality",
        "pmod(xxhash64(id, 1), 1000000) / 1000000 AS draw",
    )
    signal = F.expr("if(quality = 1, draw, 0.8 + 0.4 * draw)")
    calibration = calibrate(
        docs_df,
        docs_df.select("doc_id", "quality"),
        RiskLimit(0.15),
        {"signal": signal},
    )
    false_rejection_rates = [
        1 - cutoff for (cutoff,) in rows(calibration.table.select("cutoffs.signal"))
    ]
    assert len(false_rejection_rates) == 40
    assert 0.05 < max(false_rejection_rates) <= 0.15
    assert rows(calibration.table.select("level").distinct()) == [
        (pytest.approx(0.05 / 40),)
    ]


def test_calibrated_cutoffs_apply_only_to_strata_with_enough_labels(spark):
    def make_text(n):
        return [
            generate_text(n, 60),
            generate_text(n, 60).upper(),
            generate_text(n, 60).replace(" ", " | "),
        ][max(0, n % 10 - 7)]

    languages = ["en"] * 300 + [None] * 300 + ["rare"] * 30
    base_docs = [(n, make_text(n), language) for n, language in enumerate(languages)]
    duplicates = [(n, make_text(0), "rare") for n in range(1000, 1300)]
    labels = [(n, int(n % 10 < 8)) for n in range(630) if n % 7] + [
        (n, 1) for n, _, _ in duplicates
    ]
    docs_df = create_documents_df(
        spark, [*base_docs, *duplicates, (2000, None, "en"), (None, make_text(1), "en")]
    )
    labels_df = frame(
        spark, LABELS_SCHEMA, [*labels, *labels[:50], (None, 1), (7, None), (14, 5)]
    )

    expected = [
        n for n, _, language in base_docs if n % 10 < 8 or language == "rare"
    ] + [*range(1000, 1300), None]
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(rows(filtered_df.select("doc_id")), [(n,) for n in expected])
    failed_rules = dict(
        rows(evaluate_quality(docs_df, labels_df).select("doc_id", "failed_rules"))
    )
    assert (
        "capitals" in failed_rules[28]
        and "symbols" in failed_rules[49]
        and failed_rules[0] == ()
    )


def test_only_base_rules_apply_without_labels(spark):
    empty_labels_df = frame(spark, LABELS_SCHEMA, [])
    result_df = evaluate_quality(
        create_documents_df(
            spark, [(1, generate_text(1, 20).upper()), (2, generate_text(2, 19))]
        ),
        empty_labels_df,
    )
    assert sorted(rows(result_df.select("doc_id", "kept", "is_calibrated"))) == [
        (1, True, False),
        (2, False, False),
    ]
    assert rows(evaluate_quality(create_documents_df(spark, []), empty_labels_df)) == []
