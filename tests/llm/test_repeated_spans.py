"""Test suffix sorting against Python's sort, and repeated span removal against brute-force window counts."""

import random
import re
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from roadtoll.llm.minimizers import iter_anchored_runs
from roadtoll.llm.repeated_spans import remove_repeated_spans
from roadtoll.llm.suffix_sort import random_hash_bases, sort_suffixes
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def brute_force_repeated_spans(docs, window):
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        data[pos : pos + window]
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(docs, texts):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        spans = tuple(
            bound
            for match in re.finditer(b"\1+", removal_mask)
            for bound in match.span()
        )
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def build_corpus(window):
    """Build a corpus of passages in varied contexts, repeats near the window size, near-duplicates and periodic text."""
    rng = random.Random(3)
    passage = generate_text("passage", 90)
    base_text = generate_text("popular", 300)
    random_chars = "".join(rng.choices("abcdefgh", k=3 * window))
    texts = [
        f"{generate_text(n, n % 50)} {passage[n % 7 :]} {generate_text(-n, n % 45)}"
        for n in range(1, 70)
    ]
    texts += [replace_random_words(base_text, n, n % 5) for n in range(20)]
    for start, length in (
        (0, window - 1),
        (window, window),
        (2 * window - 1, window + 1),
    ):
        texts += [
            f"{delimiter}{random_chars[start : start + length]}{delimiter}"
            for delimiter in "12"
        ]
    texts += [
        "q" * window,
        "r" * (window + 1),
        "\N{KANGAROO}é" * window,
        generate_text("twice", 70) * 2,
    ]
    texts += ["".join(rng.choices("ab", k=1500)) for _ in range(5)]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(("window", "max_pieces"), [(200, 2048), (200, 6), (18, 40)])
def test_removes_exactly_the_repeated_bytes_regardless_of_skewed_anchor_splitting(
    spark, window, max_pieces
):
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, build_corpus(window)), window, max_pieces
    )
    spans_expr = (
        "flatten(transform(removed_spans, span -> array(span.start, span.stop)))"
    )
    actual = rows(cleaned_df.selectExpr("doc_id", "n_bytes", spans_expr, "kept_bytes"))
    assert_same_rows(
        actual, list(brute_force_repeated_spans(build_corpus(window), window))
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_spans(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("colliding_bases", [[], [1]])
def test_suffix_sort_recovers_from_hash_collision(colliding_bases):
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    text = bytes(random.Random(4).choices(b"\0ab", k=400))
    starts = np.arange(400)
    group_sizes = np.array([1, 2, 97, 300])
    lengths = np.minimum(400 - starts, 30)
    bases = chain(colliding_bases, [next(random_hash_bases())])
    suffix_array = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, lengths, group_sizes, bases
    )
    group_ids = np.repeat(range(4), group_sizes)
    assert suffix_array.order.tolist() == sorted(
        starts, key=lambda pos: (group_ids[pos], text[pos : pos + 30])
    )
    assert next(bases, None) is None
    assert len(set(suffix_array.classes(4))) == len(
        {(group_ids[pos], text[pos : pos + 4]) for pos in starts}
    )


def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor():
    text = (generate_text("once", 12_000) + generate_text("twice", 100) * 2).encode()
    n_windows = len(text) - 199
    anchors = {}
    covered = []
    for runs in iter_anchored_runs(
        np.frombuffer(text, np.uint8), np.array([0]), np.array([n_windows]), 200, 50
    ):
        for _, start, run_length, offset, fingerprint in zip(
            *(column.tolist() for column in runs)
        ):
            covered += range(start, start + run_length)
            for step in range(run_length):
                anchor = offset - step, fingerprint
                assert (
                    anchors.setdefault(text[start + step : start + step + 200], anchor)
                    == anchor
                )
    assert covered == list(range(n_windows))
    assert len({fingerprint for _, fingerprint in anchors.values()}) < n_windows / 60
