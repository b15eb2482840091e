"""Test that transfer plans are optimal and that resharding preserves the data."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from roadtoll.errors import UnsafeOverwriteError, MissingInputError
from roadtoll.llm.shards import ShardedCorpus, assign_rows_to_shards, plan_blocks
from roadtoll.llm.transfers import Transfer, allocate_capacities, plan_transfers
from tests.helpers import assert_same_rows, frame, rows, settings
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text


def compute_overflow(sizes, capacities, group_key):
    balance = Counter()
    for shard in {*sizes, *capacities}:
        balance[group_key(shard)] += sizes.get(shard, 0) - capacities.get(shard, 0)
    return (+balance).total()


def test_transfer_plan_minimizes_total_and_cross_zone_bytes():
    rng = random.Random(9)
    for _ in range(300):
        sizes = {shard: rng.randrange(100) for shard in rng.sample(range(12), 7)}
        weights = {shard: rng.random() + 0.01 for shard in rng.sample(range(12), 8)}
        capacities = allocate_capacities(
            sum(sizes.values()) + rng.choice([0, 0, 60]), weights
        )
        zones = {shard: rng.choice("abc") for shard in range(12)}
        plan, final_sizes = plan_transfers(sizes, capacities, zones), Counter(sizes)
        for source, target, size in plan:
            final_sizes[source] -= size
            final_sizes[target] += size
        assert all(
            0 <= size <= capacities.get(shard, 0) for shard, size in final_sizes.items()
        )
        assert sum(transfer.size for transfer in plan) == compute_overflow(
            sizes, capacities, int
        )
        cross_zone_sizes = [
            transfer.size
            for transfer in plan
            if zones[transfer.source] != zones[transfer.target]
        ]
        assert sum(cross_zone_sizes) == compute_overflow(sizes, capacities, zones.get)


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold 5 bytes"):
        plan_transfers({0: 5}, {0: 2, 1: 2})


def test_splits_at_most_one_file_per_transfer(spark):
    file_rows = [
        ("a", 0, 50, 1, 2),
        ("b", 0, 30, 2, 3),
        ("c", 0, 20, 4, 5),
        ("d", 0, 10, 6, 7),
        ("e", 3, 9, 7, 8),
    ]
    files_df = frame(
        spark,
        "path string, shard int, size bigint, first_hash bigint, last_hash bigint",
        file_rows,
    )
    plans_df = plan_blocks(
        files_df,
        {0: 110, 3: 9},
        {0: 65, 1: 35, 2: 10, 3: 9},
        [Transfer(0, 1, 35), Transfer(0, 2, 10)],
    )
    assert sorted(
        rows(
            plans_df.select(
                "path", "quotas.target", "quotas.size", "joins_before", "joins_after"
            )
        )
    ) == [
        ("b", (0, 1), (15, 15), 2, None),
        ("c", (1,), (20,), None, None),
        ("d", (2,), (10,), None, None),
    ]


def test_assignment_colocates_groups_and_is_within_one_group_of_optimal():
    rng = random.Random(2)
    for _ in range(100):
        groups = [(rng.randint(1, 30), rng.randint(1, 3)) for _ in range(6)]
        texts = [
            (size, text_hash)
            for text_hash, (size, n_copies) in enumerate(groups)
            for _ in range(n_copies)
        ]
        target_sizes = allocate_capacities(
            sum(size for size, _ in texts),
            {shard: rng.random() + 0.1 for shard in range(3)},
        )

        def max_overflow(shards):
            assigned_sizes = [
                sum(
                    size * n
                    for (size, n), target in zip(groups, shards)
                    if target == shard
                )
                for shard in target_sizes
            ]
            return max(
                assigned_sizes[shard] - size for shard, size in target_sizes.items()
            )

        quotas = [
            {"target": shard, "capacity": 1000, "size": size}
            for shard, size in target_sizes.items()
        ]
        shard_by_row = assign_rows_to_shards(
            [(i, *text) for i, text in enumerate(texts)], quotas, None, None
        )
        group_shards = sorted(
            {(text_hash, shard_by_row[i]) for i, (_, text_hash) in enumerate(texts)}
        )
        assert len(group_shards) == len(groups)
        optimal_overflow = min(
            map(max_overflow, product(target_sizes, repeat=len(groups)))
        )
        assert (
            max_overflow([shard for _, shard in group_shards])
            <= optimal_overflow + sorted(size * n for size, n in groups)[-2]
        )


def test_group_is_colocated_with_adjacent_file_and_split_only_if_oversized():
    quotas = [
        {"target": 0, "capacity": 100, "size": 2},
        {"target": 1, "capacity": 100, "size": 8},
    ]
    assert assign_rows_to_shards([(0, 3, 7), (1, 6, 8), (2, 1, 9)], quotas, 7, 9) == {
        0: 0,
        1: 1,
        2: 1,
    }
    equal_quotas = [{"target": shard, "capacity": 100, "size": 60} for shard in (0, 1)]
    assert sorted(
        assign_rows_to_shards(
            [(i, 30, 7) for i in range(4)], equal_quotas, None, None
        ).values()
    ) == [0, 0, 1, 1]


def assert_corpus_contains(corpus, docs_df):
    assert_same_rows(rows(corpus.read().select("row.*")), rows(docs_df))
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size, text in rows(
        corpus.read().select("shard", "slot", "size", "row.text")
    ):
        assert size == len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sizes == corpus.sizes()


def test_reshard_preserves_rows_balances_sizes_and_reuses_unaffected_files(
    spark, tmp_path
):
    duplicates = [(7, generate_text("a third of the rows", 60))] * 200
    docs_df = create_documents_df(
        spark,
        [
            *[(n, generate_text(n, n % 90)) for n in range(400)],
            *duplicates,
            *make_edge_case_rows(long_words=1000),
        ],
    )
    corpus_dir = str(tmp_path / "a corpus")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        original = ShardedCorpus.create(
            docs_df,
            corpus_dir,
            F.expr("CASE doc_id % 20 WHEN 0 THEN 1 WHEN 1 THEN 9 END"),
        )
    capacities = allocate_capacities(
        sum(original.sizes().values()), dict.fromkeys(range(6), 1)
    )
    resharded = original.reshard(capacities)

    assert resharded.sizes() == {
        shard: pytest.approx(size, rel=0.05) for shard, size in capacities.items()
    }
    assert set(rows(original.files.intersect(resharded.files).select("shard"))) == {
        (0,),
        (1,),
    }
    assert ShardedCorpus.open(spark, corpus_dir) == resharded
    assert resharded.reshard(resharded.sizes()) is resharded
    assert_corpus_contains(resharded, docs_df)
    assert_corpus_contains(original, docs_df)


def test_failure_before_manifest_commit_preserves_original_shards(
    spark, tmp_path, monkeypatch
):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n % 20, 30)) for n in range(40)]
    )
    corpus_dir = str(tmp_path / "corpus")
    original = ShardedCorpus.create(docs_df, corpus_dir, F.lit(0))
    capacities = allocate_capacities(original.sizes()[0], {0: 1, 1: 2})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ShardedCorpus, "_followed_by", lambda *_: 1 / 0)
        original.reshard(capacities)
    assert ShardedCorpus.open(spark, corpus_dir) == original
    resharded = original.reshard(capacities)
    assert_corpus_contains(resharded, docs_df)
    assert resharded.read().select("row.text", "shard").distinct().count() == 20


def test_text_larger_than_shard_stays_intact_across_repeated_resharding(
    spark, tmp_path
):
    docs_df = create_documents_df(
        spark,
        [
            (0, generate_text(0, 5000)),
            *[(n, generate_text(n, 10)) for n in range(1, 60)],
        ],
    )
    corpus = ShardedCorpus.create(docs_df, str(tmp_path / "corpus"), F.lit(0))
    for shards in (range(4), range(3, 5)):
        corpus = corpus.reshard(
            allocate_capacities(sum(corpus.sizes().values()), dict.fromkeys(shards, 1))
        )
        assert corpus.sizes().keys() <= set(shards)
    assert_corpus_contains(corpus, docs_df)


def test_resharding_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus = ShardedCorpus.create(
        create_documents_df(spark, []), str(tmp_path / "corpus"), F.lit(0)
    )
    assert rows(corpus.reshard({0: 0, 1: 0}).read()) == []


def test_create_and_open_reject_existing_non_corpus_directory(spark, tmp_path):
    with pytest.raises(UnsafeOverwriteError):
        ShardedCorpus.create(create_documents_df(spark, []), str(tmp_path), F.lit(0))
    with pytest.raises(MissingInputError):
        ShardedCorpus.open(spark, str(tmp_path))
