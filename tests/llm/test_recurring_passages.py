"""Test recurring passage removal against a brute-force comparison of all windows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtoll.llm.phrase_automaton import PhraseAutomaton
from roadtoll.llm.recurring_passages import RecurringPassages, remove_recurring_passages
from roadtoll.llm.word_windows import verify_passages
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from tests import helpers
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

WORD_AND_SPACE = re.compile(r"([^ \t-\r]+)([ \t-\r]*)")


def word_lists(min_size):
    return st.lists(
        st.lists(st.sampled_from(["a", "b", "ab"]), min_size=min_size, max_size=12),
        min_size=1,
        max_size=5,
    )


def get_sliding_windows(words, window):
    return [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]


def brute_force_recurring_passages(docs, window):
    tokenized = [WORD_AND_SPACE.findall(text or "") for _, text in docs]
    doc_ngrams = [
        get_sliding_windows([word for word, _ in words], window) for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = []
    for (doc_id, text), words, ngrams in zip(docs, tokenized, doc_ngrams):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_text = "".join(
            word + space
            for pos, (word, space) in enumerate(words)
            if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                re.match(r"[ \t-\r]*", text or "")[0] + kept_text,
            )
        )
    return expected


def assert_matches_brute_force(spark, docs, window, **sharding_options):
    cleaned_df = remove_recurring_passages(
        create_documents_df(spark, docs), window, **sharding_options
    )
    actual = rows(cleaned_df.select("doc_id", "n_words", "n_removed", "kept_text"))
    assert_same_rows(actual, brute_force_recurring_passages(docs, window))


@settings(deadline=None, database=None)
@given(word_lists(1), word_lists(0))
def test_automaton_finds_all_matches_within_text_boundaries(phrases, texts):
    automaton = PhraseAutomaton(pa.array(map(" ".join, phrases)))
    *matches, phrase_ids = automaton.find(pa.array(map("\n ".join, texts)))
    assert [texts[text_idx][start:stop] for text_idx, start, stop in zip(*matches)] == [
        phrases[i] for i in phrase_ids
    ]
    assert sorted(zip(*matches)) == [
        (text_idx, start, stop)
        for text_idx, words in enumerate(texts)
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
        if words[start:stop] in phrases
    ]


@settings(deadline=None, database=None)
@given(word_lists(3), st.randoms())
def test_each_recurring_window_belongs_to_one_passage_with_same_count(texts, rng):
    copy_counts = np.array([rng.choice([1, 1, 3]) for _ in texts])

    def count_occurrences(ngram):
        return sum(
            n * get_sliding_windows(words, len(ngram)).count(tuple(ngram))
            for words, n in zip(texts, copy_counts)
        )

    _, passages, counts = verify_passages(
        pa.array(map(" ".join, texts)), copy_counts, 3
    )
    verified = [
        (passage.split(), count) for passage, count in zip(passages.to_pylist(), counts)
    ]
    assert all(count_occurrences(words) == count for words, count in verified)
    recurring = {
        (ngram, count_occurrences(ngram))
        for words in texts
        for ngram in get_sliding_windows(words, 3)
        if count_occurrences(ngram) > 1
    }
    assert sorted(
        (ngram, count)
        for words, count in verified
        for ngram in get_sliding_windows(words, 3)
    ) == sorted(recurring)


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    shared_words = generate_text("shared", 60).split()
    text = generate_text("original", 400)
    docs = [
        (1, f"{generate_text(1, 50)} {' '.join(shared_words)} {generate_text(-1, 50)}"),
        (2, "\n\t" + "\r\n".join(shared_words[:35]) + "  " + generate_text(2, 40)),
        (3, f"{generate_text(3, 40)} {' '.join(shared_words[26:])}"),
        (4, " ".join(shared_words).upper()),
        (5, f"{generate_text(5, 40)} between {generate_text(5, 40)}"),
        (6, text),
        (7, replace_random_words(text, 7, 6)),
        (8, generate_text(8, 300)),
    ]
    assert_matches_brute_force(spark, [*docs, *make_edge_case_rows()], 35)


@pytest.mark.parametrize(
    ("window", "crowd_bits", "broadcast_limit"),
    [(1, 11, "1000000"), (9, 0, "0"), (9, 2, "0")],
)
def test_result_is_independent_of_sharding_and_broadcast_settings(
    spark, window, crowd_bits, broadcast_limit
):
    rng = random.Random(window)
    docs = [
        (n, " ".join(rng.choices(["a", "b", "c", f"w{n}"], k=rng.randrange(80))))
        for n in range(150)
    ]
    with helpers.settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert_matches_brute_force(
            spark, docs, window, shard_words=100, crowd_bits=crowd_bits
        )


def remove_repeated_passages(docs, window):
    seen, kept_text_by_id = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: doc[0] or 0):
        words, removed = (text or "").split(), set()
        for start, ngram in enumerate(get_sliding_windows(words, window)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text_by_id[doc_id] = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
    return [(doc_id, kept_text_by_id[doc_id]) for doc_id, _ in docs]


@pytest.mark.parametrize("crowd_bits", [11, 2])
def test_keep_first_matches_sequential_deduplication(spark, crowd_bits):
    rng = random.Random(4)
    duplicate_text = generate_text("a third of the rows", 40)
    docs = [
        (
            n,
            (
                " ".join(rng.choices("abc", k=rng.randrange(60)))
                if n % 3
                else duplicate_text
            ),
        )
        for n in range(1, 120)
    ]
    docs += [
        (None, docs[0][1]),
        (-1, None),
        (-2, ""),
        (-3, "a " * 30),
        *[(500, generate_text("delivered twice", 20))] * 2,
    ]
    cleaned_df = remove_recurring_passages(
        create_documents_df(spark, docs),
        7,
        keep_first=True,
        shard_words=100,
        crowd_bits=crowd_bits,
    )
    actual = [
        (doc_id, " ".join(text.split()))
        for doc_id, text in rows(cleaned_df.select("doc_id", "kept_text"))
    ]
    assert_same_rows(actual, remove_repeated_passages(docs, 7))
    assert [
        doc_id for doc_id, text in actual if text.split() == duplicate_text.split()
    ] == [3]


def test_boilerplate_causes_no_shard_skew_and_locations_match_counts(spark):
    boilerplate = generate_text("line", 8)
    pages = [
        f"{generate_text(n, 5)} {boilerplate} {generate_text(-n, 5)}"
        for n in range(1, 1501)
    ]
    recurring = RecurringPassages(
        create_documents_df(spark, list(enumerate(pages * 2))),
        window=9,
        shard_words=1000,
        crowd_bits=5,
    )
    shard_sizes = [
        count for _, count in rows(recurring.passages.groupBy("shard").count())
    ]
    assert max(shard_sizes) < len(pages) / 5
    assert (
        recurring.locate().count()
        == recurring.passages.agg(F.sum("occurrences")).first()[0]
    )


def test_preserves_other_columns_and_overwrites_output_columns(spark):
    docs_df = create_documents_df(spark, [(1, "a b c x"), (2, "y a b c")]).withColumn(
        "N_WORDS", F.lit("stale")
    )
    cleaned_df = remove_recurring_passages(docs_df, 2)
    output_columns = ["n_words", "n_removed", "removed_spans", "kept_text"]
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
        *output_columns,
    ]
    assert sorted(map(tuple, cleaned_df.select(output_columns).collect())) == [
        (4, 3, [(0, 3)], "x"),
        (4, 3, [(1, 4)], "y "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_recurring_passages(create_documents_df(spark, []))) == []
