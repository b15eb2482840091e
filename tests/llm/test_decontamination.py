"""Test alignment against a reference Smith-Waterman implementation and contamination search against brute force."""

import random
import re
from collections import Counter
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtoll.llm import decontamination
from roadtoll.llm.alignment import align
from roadtoll.llm.decontamination import (
    SensitivityConfig,
    drop_contaminated,
    find_contamination,
)
from roadtoll.llm.plain_words import UNSPACED_CHARACTER, plain_word_hashes
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark items. Items 20-34 share a prefix to mimic questions generated from one template.
COMMON_PREFIX = "which of the following is"
BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 15 + 3 * n)) for n in range(20)]
BENCHMARK_ITEMS += [
    (n, f"{COMMON_PREFIX} {generate_text(f'item {n}', 20)}") for n in range(20, 35)
]
BENCHMARK_ITEMS += [
    (40, "a rather short item"),
    (41, "two words"),
    (42, None),
    (43, ""),
    (None, BENCHMARK_ITEMS[3][1]),
    BENCHMARK_ITEMS[4],
]


def compute_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_token in item:
        row = [0]
        for j, passage_token in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_token == passage_token else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def build_corpus():
    def pad_passage(n, passage):
        return f"{generate_text(n, n % 90)} {passage} {generate_text(-n, 40)}"

    texts = [text for _, text in BENCHMARK_ITEMS]
    passages = [
        *texts[:8],
        texts[21],
        texts[35],
        texts[35][:-5],
        f"{texts[8]} and {texts[9]}",
    ]
    passages += [
        replace_random_words(texts[n], n, len(texts[n].split()) // 6)
        for n in range(10, 20)
    ]
    passages += [
        texts[10].upper().replace(" ", ", "),
        texts[12].replace(" th", " well th"),
        texts[19][:120],
    ]
    passages += (
        [texts[0]] * 80
        + [COMMON_PREFIX] * 40
        + [" ".join(reversed(texts[15].split()))]
        + [""] * 60
    )
    docs = [(n, pad_passage(n, passage)) for n, passage in enumerate(passages)]
    return [*docs, (None, texts[5]), *make_edge_case_rows(long_words=5000)]


def brute_force_contamination(docs, benchmark):
    def hash_words(text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
        )

    items = [
        (item_id, hash_words(text))
        for item_id, text in benchmark
        if len(hash_words(text))
    ]
    for doc_id, text in docs:
        words = hash_words(text)
        for item_id, item in items:
            min_score = 2 * min(max(len(item) / 2, min(len(item), 8)), 13)
            if (
                2 * np.isin(item, words).sum() >= min_score
                and (alignment := align(item, words)).score >= min_score
            ):
                yield doc_id, item_id, alignment.score, alignment.score / (
                    2 * len(item)
                ), alignment.start, alignment.stop


def test_alignment_matches_reference_implementation():
    rng = random.Random(8)
    for _ in range(300):
        item, passage = (
            rng.choices(range(4), k=rng.randrange(size)) for size in (15, 40)
        )
        score, start, stop = align(np.array(item), np.array(passage))
        assert (
            score
            == compute_alignment_score(item, passage)
            == compute_alignment_score(item, passage[start:stop])
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text(
            "aaaaAb9 ,éÉ\N{KELVIN SIGN}k\N{EM DASH}\N{KANGAROO}\u0301\0山の",
            max_size=90,
        )
    )
)
def test_word_hashes_are_equal_iff_normalized_words_are_equal(texts):
    text_array = pa.array(texts, pa.string())
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(text_array), UNSPACED_CHARACTER, r" \0 "
    )
    cleaned = pc.replace_substring_regex(spaced, r"[^\p{L}\p{M}\p{N}]+", " ")
    words_by_text = [text.split() for text in cleaned.to_pylist()]
    words = [word for text_words in words_by_text for word in text_words]
    hashes, offsets = plain_word_hashes(text_array)
    assert np.diff(offsets).tolist() == [
        len(text_words) for text_words in words_by_text
    ]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_chunk_content_and_order():
    a, b, c = (letter * 8 for letter in "abc")
    words = [
        a,
        a + "a",
        a + a,
        a + b,
        b + a,
        a + b + c,
        a + c + b,
        a * 500,
        a * 499 + b,
    ]
    assert len(set(plain_word_hashes(pa.array(words))[0])) == len(words)


def test_seeded_search_matches_brute_force(spark):
    expected = list(brute_force_contamination(build_corpus(), BENCHMARK_ITEMS))
    assert {doc_id for doc_id, *_ in expected} == {
        *range(10),
        *range(11, 105),
        9006,
        None,
    }
    assert_same_rows(
        rows(
            find_contamination(
                create_documents_df(spark, build_corpus()),
                frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
            )
        ),
        expected,
    )


@pytest.mark.parametrize("n_items", [9, 40])
def test_shared_passage_matches_every_item_containing_it(spark, n_items):
    # A synthetic reading passage with its questions, plus full, partial, edited and too-short copies of it.
    passage = generate_text("reading", 59)
    items = [
        (n, f"{passage} {generate_text(f'question {n}', 15)}") for n in range(n_items)
    ]
    words = passage.split()
    snippets = [
        passage,
        " ".join(words[20:33]),
        replace_random_words(passage, 0, 12),
        items[0][1],
        " ".join(words[:6]),
    ]
    # Also add each question's words to the corpus, reversed so that they do not align.
    snippets += [" ".join(reversed(text.split()[59:])) for _, text in items]
    docs = [
        (
            n,
            f"{generate_text(f'head {n}', 300)} {snippet} {generate_text(f'tail {n}', 300)}",
        )
        for n, snippet in enumerate(snippets)
    ]
    expected = list(brute_force_contamination(docs, items))
    assert {match[:2] for match in expected} == {
        (doc_id, n) for doc_id in range(4) for n in range(n_items)
    }
    docs_df = create_documents_df(spark, docs)
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, items)
    actual = rows(find_contamination(docs_df, benchmark_df))
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected)
    assert_same_rows(
        rows(drop_contaminated(docs_df, benchmark_df).select("doc_id", "text")),
        docs[4:],
    )


def test_finds_all_minimum_length_exact_matches_of_frequently_leaked_items(spark):
    # Synthetic items, leaked so often that none of their words is rare. Maps item length to minimum match length.
    min_match_words = {5: 5, 15: 8, 21: 11, 59: 13}
    items = [
        (length, generate_text(f"leaked {length}", length))
        for length in min_match_words
    ]
    leaked_texts = [text for _, text in items] * 10
    for length, text in items:
        words, window_size = text.split(), min_match_words[length]
        leaked_texts += [
            " ".join(words[start : start + window_size])
            for start in range(length - window_size + 1)
        ]
    docs = list(enumerate(leaked_texts))
    actual = rows(
        find_contamination(
            create_documents_df(spark, docs), frame(spark, BENCHMARK_SCHEMA, items)
        )
    )
    assert len(actual) == len(docs)
    assert_same_rows(actual, list(brute_force_contamination(docs, items)))


def test_finds_short_items_and_items_without_spaces(spark):
    sentence = "下列哪一项是水在标准大气压下的沸点"
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(1, f"{sentence}？"), (2, "Zygote cleavage"), (3, "Quixotry!")],
    )
    texts = [
        sentence,
        f"老师问道{sentence[:9]}个{sentence[10:]}然后等待",
        f"我们知道{sentence[:5]}对的",
    ]
    texts += [
        "zygote cleavage",
        f"{generate_text(1, 50)} zygote, cleavage and quixotry",
        "cleavage zygote",
        "cleavage",
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    actual = rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "item_id", "score")
    )
    assert sorted(actual) == [(0, 1, 34), (1, 1, 31), (3, 2, 4), (4, 2, 4), (4, 3, 2)]
    assert (
        find_contamination(
            docs_df, benchmark_df, SensitivityConfig(min_item_words=3)
        ).count()
        == 2
    )


# Maps each edit type to a function that returns the replacement for the word at a given index.
EDITS = {
    "every third changed": lambda i, word: "other" if i % 3 == 2 else word,
    "every second changed": lambda i, word: "other" if i % 2 else word,
    "one added after every second": lambda i, word: f"{word} other" if i % 2 else word,
    "one added after each": lambda i, word: f"{word} other",
    "every third left out": lambda i, word: "" if i % 3 == 2 else word,
    "two in five changed at random": lambda i, word: (
        "other" if random.Random(word).random() < 0.4 else word
    ),
}


def test_recall_is_at_least_90_percent_for_each_edit_type(spark):
    items = [(n, generate_text(f"item {n}", 25 + n)) for n in range(40)]
    copies = [
        (edit_type, " ".join(starmap(EDITS[edit_type], enumerate(text.split()))))
        for edit_type in EDITS
        for _, text in items
    ]
    docs = [
        (n, f"{generate_text(n, 60)} {copy} {generate_text(-n, 60)}")
        for n, (_, copy) in enumerate(copies)
    ]
    expected = set(brute_force_contamination(docs, items))
    actual = set(
        rows(
            find_contamination(
                create_documents_df(spark, docs), frame(spark, BENCHMARK_SCHEMA, items)
            )
        )
    )
    assert actual <= expected
    expected_counts, actual_counts = (
        Counter(copies[match[0]][0] for match in matches)
        for matches in (expected, actual)
    )
    assert all(
        actual_counts[edit_type] >= 0.9 * expected_counts[edit_type] > 9
        for edit_type in EDITS
    ), (actual_counts, expected_counts)


def test_alignment_with_many_gaps_is_not_truncated(spark):
    words = generate_text("item", 40).split()
    gapped_parts = [
        *words[:3],
        *(
            f"{first} {second} {generate_text(first, 3)}"
            for first, second in zip(words[3::2], words[4::2])
        ),
    ]
    docs = [
        (1, f"{generate_text(1, 200)} {' '.join(gapped_parts)} {generate_text(2, 200)}")
    ]
    items = [(1, " ".join(words))]
    (match,) = rows(
        find_contamination(
            create_documents_df(spark, docs), frame(spark, BENCHMARK_SCHEMA, items)
        )
    )
    assert [match] == list(brute_force_contamination(docs, items)) and match[5] - match[
        4
    ] > 2 * len(words)


@pytest.mark.parametrize(
    "template",
    [COMMON_PREFIX, f"{generate_text('instruction', 20)} {COMMON_PREFIX}"],
    ids=["short", "long"],
)
def test_candidate_passages_for_template_phrase_are_linear_in_document_count(
    spark, monkeypatch, template
):
    original_passages = decontamination._passages
    passage_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda *args: passage_dfs.append(original_passages(*args)) or passage_dfs[-1],
    )
    items = [(n, f"{template} {generate_text(f'item {n}', 20)}") for n in range(300)]
    docs = [
        (n, f"{generate_text(n, 30)} {COMMON_PREFIX} {generate_text(-n, 30)}")
        for n in range(500)
    ]
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, docs), frame(spark, BENCHMARK_SCHEMA, items)
            )
        )
        == []
    )
    assert sum(df.count() for df in passage_dfs) < 2 * len(docs)


def test_drop_contaminated_keeps_clean_rows_with_same_doc_id(spark):
    clean_docs = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (2, None),
        (None, ""),
    ]
    docs_df = create_documents_df(
        spark, [*clean_docs, (1, BENCHMARK_ITEMS[0][1]), (None, BENCHMARK_ITEMS[1][1])]
    )
    decontaminated_df = drop_contaminated(
        docs_df, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_same_rows(rows(decontaminated_df.select("doc_id", "text")), clean_docs)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, []),
                frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
            )
        )
        == []
    )
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, BENCHMARK_ITEMS),
                frame(spark, BENCHMARK_SCHEMA, []),
            )
        )
        == []
    )
