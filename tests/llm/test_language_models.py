"""Test the PPM and unigram language models against pure-Python reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm import ppm
from roadtoll.llm.ppm import PpmModel
from roadtoll.llm.unigram import UnigramModel
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

TRAINING_DOCS = [
    *[(n, generate_text(n, 150).title()) for n in range(30)],
    (30, None),
    (31, "aaaa"),
    (31, "aaaa"),
]
SCORING_DOCS = [
    *TRAINING_DOCS[:5],
    *[(n, generate_text(n, 150).title()) for n in range(50, 55)],
    *make_edge_case_rows(long_words=3000),
]


def extract_ngrams(text, order):
    symbols = ["start"] * order + list((text or "").encode()) + ["end"]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def build_trie(docs, order):
    trie = defaultdict(Counter)
    for _, text in docs:
        for context, symbol in extract_ngrams(text, order):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1
    return trie


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        if counts := trie.get(context[backoff:]):
            denominator = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator
            excluded |= counts.keys()
    return escape_prob / (257 - len(excluded))


@pytest.mark.parametrize(
    ("order", "head_size", "training"),
    [(4, 200, TRAINING_DOCS), (0, 10**6, TRAINING_DOCS), (6, 0, [])],
)
def test_ppm_scores_match_reference_regardless_of_broadcast_size(
    spark, order, head_size, training
):
    trie = build_trie(training, order)
    expected = [
        (
            doc_id,
            len(extract_ngrams(text, order)),
            math.fsum(
                math.log10(probability(trie, *ngram))
                for ngram in extract_ngrams(text, order)
            ),
        )
        for doc_id, text in SCORING_DOCS
    ]
    scores_df = PpmModel.train(create_documents_df(spark, training), order).score(
        create_documents_df(spark, SCORING_DOCS), head_size
    )
    assert_same_rows(rows(scores_df.select("doc_id", "n_symbols", "score")), expected)


def test_adaptive_code_lengths_match_incrementally_updated_trie(spark):
    def compute_code_length(text):
        trie, total_bits = defaultdict(Counter), 0.0
        for context, symbol in extract_ngrams(text, 3):
            total_bits -= math.log2(probability(trie, context, symbol))
            for backoff in range(4):
                trie[context[backoff:]][symbol] += 1
        return total_bits

    expected = [
        (doc_id, len(extract_ngrams(text, 3)), compute_code_length(text))
        for doc_id, text in SCORING_DOCS
    ]
    assert_same_rows(
        rows(ppm.adaptive_code_lengths(create_documents_df(spark, SCORING_DOCS))),
        expected,
    )


def test_reference_probabilities_sum_to_one():
    trie = build_trie(TRAINING_DOCS, 3)
    for context in (b"Ing", b"xng", b"xyz"):
        assert sum(
            probability(trie, tuple(context), symbol) for symbol in [*range(256), "end"]
        ) == pytest.approx(1)


def test_unseen_text_has_shorter_code_length_than_reversed_text(spark):
    model = PpmModel.train(create_documents_df(spark, TRAINING_DOCS), fold_case=True)
    text = generate_text("unseen", 300)
    scores_df = model.score(
        create_documents_df(
            spark, [(1, text), (2, text.replace("th", "TH")), (3, text[::-1])]
        )
    )
    bits_per_symbol = dict(
        rows(scores_df.selectExpr("doc_id", "code_bits / n_symbols"))
    )
    assert bits_per_symbol[1] == pytest.approx(bits_per_symbol[2])
    assert bits_per_symbol[1] < 3 < 5 < bits_per_symbol[3]
    assert rows(model.score(create_documents_df(spark, []))) == []


def test_trie_edges_are_independent_of_chunk_size(monkeypatch):
    def collect_edges():
        chunks = ppm._read_edges(
            pa.array(["", "a long text", "", "b"]), order=3, fold_case=False
        )
        edges_by_chunk = [
            zip(keys.to_pylist(), np.repeat(range(4), np.diff(offsets)), strict=True)
            for keys, offsets in chunks
        ]
        return list(chain(*edges_by_chunk))

    expected = collect_edges()
    monkeypatch.setattr(ppm, "_SYMBOLS_PER_STEP", 2)
    assert collect_edges() == expected


@pytest.mark.parametrize(("head_size", "training"), [(50, TRAINING_DOCS), (50, [])])
def test_unigram_scores_match_additive_smoothing_formula(spark, head_size, training):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in training for token in tokenize(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            math.fsum(
                math.log10((counts[token] + 0.1) / denominator)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in SCORING_DOCS
    ]
    scores_df = UnigramModel.train(create_documents_df(spark, training)).score(
        create_documents_df(spark, SCORING_DOCS), head_size
    )
    assert_same_rows(
        rows(scores_df.select("doc_id", "n_tokens", "n_known", "score")), expected
    )
