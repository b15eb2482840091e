"""Tests for frequent phrases and collocations, checked against brute-force phrase counts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from roadtoll.llm import bloom, phrase_tallies
from roadtoll.llm.collocations import mine_collocations, score_collocations
from roadtoll.llm.frequent_phrases import find_frequent_phrases
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows

FREQUENT_PHRASES_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def generate_skewed_documents(num_documents):
    """Generate documents with Zipfian word frequencies: a few words are common and many are near any threshold."""
    rng = random.Random(5)
    words = [f"{letter}{n}" for n in range(40) for letter in "wWÉ"]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    separators = [" "] * 30 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        "\xa0",
    ]

    def generate_text():
        return "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=60)
        )

    return [
        (n, generate_text(), rng.choice(["en", "en", "d e\n", "und", None]))
        for n in range(num_documents)
    ]


def count_all_phrases(docs, max_words):
    counts = Counter()
    for _, text, lang in [(*doc, None)[:3] for doc in docs]:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, lang_key = re.findall(r"[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang_key, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang_key, tuple(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    return counts


def brute_force_frequent_phrases(docs, min_count, max_words):
    counts = count_all_phrases(docs, max_words).items()
    return [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= min_count or not words
    ]


@pytest.mark.parametrize(
    ("sample_fraction", "passes"), [(0.0, {4}), (0.2, {2, 3, 4}), (1.0, {1})]
)
def test_counts_are_exact_and_smaller_samples_need_more_passes(
    spark, sample_fraction, passes
):
    docs = [*generate_skewed_documents(400), *make_edge_case_rows(long_words=5000)]
    actual = rows(
        find_frequent_phrases(create_documents_df(spark, docs), 4, 4, sample_fraction)
    )
    assert_same_rows(
        [row[:4] for row in actual], brute_force_frequent_phrases(docs, 4, 4)
    )
    assert max(row[4] for row in actual) in passes


def test_saturated_bloom_filter_does_not_change_counts(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 16)
    docs = generate_skewed_documents(300)
    actual_df = find_frequent_phrases(create_documents_df(spark, docs), 3, 3, 0.2).drop(
        "found_in_pass"
    )
    assert_same_rows(rows(actual_df), brute_force_frequent_phrases(docs, 3, 3))


def test_partial_counts_are_summed_across_batches_and_merges(monkeypatch):
    monkeypatch.setattr(phrase_tallies, "_PENDING_PHRASES", 1)
    partial_counts = [
        (0, "de", "a\nb", [1, 2]),
        (0, "en", "a", [2**31 - 1]),
        (0, "en", "b\na", [1, 2**31 - 1]),
    ]
    partial_counts += [(0, "en", "c\nb\nd", [1, 1, 1]), (1, "en", "", [7])]
    batch = pa.record_batch(
        [list(column) for column in zip(*partial_counts)],
        ["bucket", "lang", "phrases", "counts"],
    )
    totals = phrase_tallies.merge_bucket_counts(
        iter([batch[:2], batch[2:3], batch[3:]])
    )
    assert [
        (lang, dict(zip(phrases.to_pylist(), counts)))
        for lang, phrases, counts in totals
    ] == [
        ("de", {"a": 1, "b": 2}),
        ("en", {"a": 2**32 - 2, "b": 2, "c": 1, "d": 1}),
        ("en", {"": 7}),
    ]


def test_ranking_matches_brute_force_scoring(spark):
    docs = [*generate_skewed_documents(500), *make_edge_case_rows(long_words=5000)]
    top = 12
    counts = count_all_phrases(docs, 3)
    candidates = {
        key: count for key, count in counts.items() if count >= 3 and len(key[1]) > 1
    }
    trigrams = [
        (lang, words, count)
        for (lang, words), count in candidates.items()
        if len(words) == 3
    ]
    subsumed_bigrams = {
        (lang, bigram)
        for lang, words, count in trigrams
        for bigram in (words[:2], words[1:])
        if 2 * count >= counts[lang, bigram]
    }
    scored_by_lang = {lang: [] for lang, _ in candidates}
    for lang, words in candidates.keys() - subsumed_bigrams:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored_by_lang[lang].append((-score, -count, " ".join(words), left, right))
    expected = [
        (lang, rank, phrase, -neg_count, left, right, counts[lang, ()], -neg_score)
        for lang, phrases in scored_by_lang.items()
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(phrases)[:top], start=1
        )
    ]
    ranked_df = mine_collocations(
        create_documents_df(spark, docs), min_count=3, top=top
    )
    columns = [
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "language_words",
        "score",
    ]
    assert_same_rows(rows(ranked_df.select(columns)), expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base_count = 10**15
    counts = {
        "a": 9 * base_count,
        "b": 9 * base_count,
        "c": 3 * base_count,
        "a b": 9 * base_count,
        "b c": 3 * base_count,
        "a b c": base_count,
    }
    counts |= {"x": base_count + 1, "y": base_count, "x y": base_count}
    frequent_df = frame(
        spark,
        FREQUENT_PHRASES_SCHEMA,
        [("en", phrase, phrase.count(" ") + 1, n) for phrase, n in counts.items()],
    )
    actual = rows(score_collocations(frequent_df).select("phrase", "score", "cut"))
    assert_same_rows(
        actual,
        [
            ("a b", 10**6, 1),
            ("b c", 333_333, 1),
            ("a b c", 37_037, 1),
            ("x y", 999_999, 1),
        ],
    )


def test_empty_input_returns_no_collocations(spark):
    assert rows(mine_collocations(create_documents_df(spark, []))) == []
