"""Test token chunks against the reference tokenizer and sequence packing against bin-packing bounds."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadtoll.llm.bin_evolution import Island
from roadtoll.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from roadtoll.llm.tokenizing import (
    Encoder,
    tokenize_into_chunks,
    resolve_tokenizer_path,
)
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

WORDWISE = "word_bpe_49k.json"
BYTEWISE = "byte_bpe_50k.json"


def generate_edge_case_texts():
    """Generate strings from fragments that could make a word's token IDs depend on adjacent words."""
    fragments = [
        *"aAJΣİ1'sé\u0301\u030c.# \t\n\x0b\x0c\r\x1c\x85\xa0\u2003",
        "'ll",
        "<|endoftext|>",
        "한",
        "\u1161",
    ]
    rng = random.Random(5)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(599)
    ] + ["a ^ b^ <|ENDOFTEXT|> J\u030c"]


def generate_triplet_sizes(n_bins, capacity=1000):
    """Generate item sizes that exactly fill `n_bins` bins with three items each, a hard case for best-fit packing."""
    rng, sizes = random.Random(6), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (capacity - first) // 2)
        sizes += [first, second, capacity - first - second]
    return sizes


def collect_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df.selectExpr("sequence_id", "offset", "nvl(length, 0)"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("name", [WORDWISE, BYTEWISE])
def test_word_cache_does_not_change_token_ids(name):
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), memo_words=300
    )
    assert encoder.is_wordwise == (name == WORDWISE)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts()
    for start in range(0, len(texts), 100):
        token_ids, offsets = encoder.encode(pa.array(texts)[start : start + 100])
        expected = tokenizer.encode_batch(
            texts[start : start + 100], add_special_tokens=False
        )
        assert [
            text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
        ] == [encoding.ids for encoding in expected]


def test_assembled_sequences_contain_every_token_at_its_offset(spark):
    docs = [
        *[(n, generate_text(n, 3 * n)) for n in range(60)],
        (60, "a " * 255),
        (61, "a " * 256),
        *make_edge_case_rows(long_words=5000),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORDWISE))
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(token_ids, range(256, len(token_ids), 256))
        expected += [
            (doc_id, i, 256 * i, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]

    chunks_df = tokenize_into_chunks(
        create_documents_df(spark, docs),
        resolve_tokenizer_path(WORDWISE),
        end_id=1,
        max_tokens=256,
    )
    packed_df = pack_pieces(chunks_df, 256, EvolutionConfig(pool_size=40))
    assert_same_rows(rows(packed_df.select(chunks_df.columns)), expected)
    sequence_lengths = collect_sequences(packed_df, 256)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 256 + 3

    assembled = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    assert {
        sequence_id: len(token_ids) // 4 for sequence_id, token_ids in assembled.items()
    } == sequence_lengths
    for sequence_id, offset, token_ids in rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert assembled[sequence_id][4 * offset :].startswith(token_ids)


def test_genetic_algorithm_beats_best_fit_and_is_deterministic(spark):
    sizes = generate_triplet_sizes(40)
    chunks_df = frame(
        spark,
        "length int, offset string, item int",
        [(size, "clash", 0) for size in [*sizes, None]],
    )
    packed_df = pack_pieces(chunks_df, 1000)
    island = Island(np.array(sizes), 1000, np.random.default_rng(0))
    assert (
        len(collect_sequences(packed_df, 1000))
        <= 41
        < 45
        <= island.cost(island.founder(noise=0))[0]
    )
    assert packed_df.columns == ["length", "item", "sequence_id", "offset"]
    assert_same_rows(rows(pack_pieces(chunks_df, 1000)), rows(packed_df))


def fewest_bins(sizes, capacity, loads=()):
    """Return the optimal bin count by trying each item in every existing bin and in a new bin."""
    if not sizes:
        return len(loads)
    size, remaining = sizes[0], sizes[1:]
    candidate_loads = [
        (*loads[:i], load + size, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + size <= capacity
    ]
    return min(
        fewest_bins(remaining, capacity, next_loads)
        for next_loads in [*candidate_loads, (*loads, size)]
    )


def test_genetic_algorithm_matches_exhaustive_search_optimum():
    rng, n_improved = random.Random(3), 0
    for seed in range(60):
        sizes = sorted((rng.randint(15, 60) for _ in range(9)), reverse=True)
        island = Island(np.array(sizes), 100, np.random.default_rng(seed))
        initial_population = [island.founder(noise=step / 4) for step in range(5)]
        best_packing = island.evolve(initial_population, size=5, births=100)[0]
        assert np.bincount(best_packing, island.sizes).max() <= 100 and len(
            set(best_packing)
        ) == fewest_bins(sizes, 100)
        n_improved += len(set(best_packing)) < len(set(initial_population[0]))
    assert n_improved


def test_crossover_assigns_every_item_once_and_inherits_whole_bins():
    island = Island(
        np.array(generate_triplet_sizes(60)), 1000, np.random.default_rng(1)
    )
    base_parent = island.founder(noise=0)
    donor_parent = island.founder(noise=1)

    def get_bins(packing):
        return {tuple(np.flatnonzero(packing == bin_id)) for bin_id in set(packing)}

    children = [island.child(base_parent, donor_parent) for _ in range(20)]
    assert all(
        child.min() == 0 and np.bincount(child, island.sizes).max() <= 1000
        for child in children
    )
    assert (
        sum(
            bool(get_bins(child) & get_bins(donor_parent) - get_bins(base_parent))
            for child in children
        )
        > 10
    )


@pytest.mark.parametrize(
    ("sizes", "bound"), [([6, 6, 6], 3), ([7, 7, 4, 4, 4], 4), ([5, 5, 1], 2), ([0], 1)]
)
def test_lower_bound_accounts_for_items_that_cannot_share_a_bin(sizes, bound):
    assert Island(np.array(sizes), 10, np.random.default_rng(0)).fewest_bins == bound


def test_empty_input_returns_no_chunks(spark):
    assert (
        rows(
            pack_pieces(
                tokenize_into_chunks(
                    create_documents_df(spark, []),
                    resolve_tokenizer_path(WORDWISE),
                    1,
                    8,
                ),
                8,
            )
        )
        == []
    )


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(frame(spark, "length int", [9]), 8)
