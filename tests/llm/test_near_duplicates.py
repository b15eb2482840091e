"""Test near-duplicate detection and connected components against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm import components, near_duplicates
from roadtoll.llm.components import connected_components
from roadtoll.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from roadtoll.llm.odd_sketch import OddSketcher
from roadtoll.llm.words import mix64
from roadtoll.operators.lineage import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_same_rows, frame, rows, settings
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def extract_shingles(text, n):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_near_duplicates(docs, n, threshold):
    shingle_sets = [extract_shingles(text, n) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(docs, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def build_corpus():
    """Build a corpus with many near-threshold copies, an edit chain, a shared passage and a pair at the threshold."""
    base_text = generate_text("popular", 100)
    passage = generate_text("passage", 90)
    edit_chain = [generate_text("chain", 120)]
    for step in range(20):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    boundary_words = [f"w{n}" for n in range(23)]
    texts = [base_text] * 30 + [base_text.upper(), *edit_chain]
    texts += [replace_random_words(base_text, n, n % 6) for n in range(120)]
    texts += [f"{passage} {generate_text(n, 12 + n % 20)}" for n in range(60)]
    texts += [
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[:22]),
        " ".join(boundary_words[4:]),
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), (None, base_text), *make_edge_case_rows()]


@pytest.mark.parametrize(
    ("n", "threshold", "block_rows"), [(3, 0.85, 16), (5, 0.8, 256)]
)
def test_components_match_brute_force_regardless_of_block_size(
    spark, n, threshold, block_rows
):
    result_df = find_near_duplicates(
        create_documents_df(spark, build_corpus()), n, threshold, block_rows
    )
    assert_same_rows(
        rows(result_df), list(brute_force_near_duplicates(build_corpus(), n, threshold))
    )


def test_prefix_filtering_of_large_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_SKETCH_BLOCKS", 1)
    template = generate_text("template", 100)
    texts = [
        f"{template} {generate_text(n, 7 if n % 50 == 0 else 10 + n % 40)}"
        for n in range(300)
    ]
    texts += [
        replace_random_words(text, n, 1 + n % 4) for n, text in enumerate(texts[:40])
    ]
    docs = list(enumerate(texts))
    expected = list(brute_force_near_duplicates(docs, 3, 0.85))
    assert 30 < sum(not is_kept for *_, is_kept in expected) < 100
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        assert_same_rows(
            rows(
                find_near_duplicates(
                    create_documents_df(spark, docs), 3, 0.85, block_rows=16
                )
            ),
            expected,
        )


def test_compared_text_count_scales_linearly_with_templated_pages(spark, monkeypatch):
    original_compare_tiles = components._compare_tiles
    template = generate_text("template", 300)
    compared_counts = {}

    def spy_compare_tiles(assignments_df, payloads_df, matcher):
        compared_counts[n_pages] += assignments_df.count() * (
            ("payload", "string") in payloads_df.dtypes
        )
        return original_compare_tiles(assignments_df, payloads_df, matcher)

    monkeypatch.setattr(components, "_compare_tiles", spy_compare_tiles)
    for n_pages in (1000, 2000):
        compared_counts[n_pages] = 0
        docs_df = create_documents_df(
            spark, [(n, f"{template} {generate_text(n, 45)}") for n in range(n_pages)]
        )
        assert find_near_duplicates(docs_df, 3, 0.85).filter("kept").count() == n_pages
    assert all(
        n_pages <= count < 1.2 * n_pages for n_pages, count in compared_counts.items()
    ), compared_counts


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_schema(spark):
    text = generate_text("copied", 200)
    other_text = generate_text("other", 50)
    duplicates = [
        (2, replace_random_words(text, 0, 1)),
        (2, replace_random_words(text, 0, 1)),
        (3, text),
        (None, text),
        (None, other_text),
        (None, other_text),
    ]
    docs_df = create_documents_df(
        spark, [*duplicates, (7, None), (8, None), (9, generate_text("alone", 30))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        duplicates[0],
        (None, other_text),
        (7, None),
        (8, None),
        (9, generate_text("alone", 30)),
    ]
    assert_same_rows(rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_labels_chains_and_stars_with_min_node_id(
    spark, links_per_task
):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 200)],
        (500, 500),
    ]
    expected = (
        dict.fromkeys(range(60), 0)
        | dict.fromkeys([*range(100, 200), 999], 100)
        | {500: 500}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            frame(spark, "a bigint, b bigint", edges).repartition(8),
            160,
            links_per_task,
        )
    assert sorted(rows(components_df)) == sorted(expected.items())


def sketch_pairs(sketcher, overlap, n_pairs=300):
    """Return sketcher samples for pairs of sets with a union of 200 elements and `overlap` elements in common."""
    n_exclusive = (200 - overlap) // 2
    element_sets = [
        np.arange(200 - n_exclusive) + 1000 * pair + shift
        for pair in range(n_pairs)
        for shift in (0, n_exclusive)
    ]
    hashes = mix64(np.concatenate(element_sets).astype(np.uint64) + 1)
    return sketcher.sample(hashes, np.arange(2 * n_pairs + 1) * (200 - n_exclusive))[1]


@pytest.mark.parametrize("shared", [170, 190])
def test_odd_sketch_accurately_estimates_high_jaccard_similarity(shared):
    sketcher = OddSketcher(0.85)
    sketches = [
        int.from_bytes(sketch)
        for sketch in sketcher.fold(sketch_pairs(sketcher, shared))
    ]
    estimates = [
        sketcher.similarity((a ^ b).bit_count())
        for a, b in zip(sketches[::2], sketches[1::2])
    ]
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.005)
    assert np.std(estimates) < 0.03


@pytest.mark.parametrize(("shared", "passes"), [(170, True), (80, False)])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(
    shared, passes
):
    sketcher = OddSketcher(0.85)
    samples = sketch_pairs(sketcher, shared)
    is_similar = sketcher.matcher(pa.array(sketcher.fold(samples)))
    assert {
        bool(is_similar(i, np.array([i + 1]))[0]) for i in range(0, len(samples), 2)
    } == {passes}
    band_keys = sketcher.band_keys(samples)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all() == passes
