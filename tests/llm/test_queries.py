"""Test the text queries against their reference SQL and the pipeline end to end. The secret key used here is fake."""

import zlib
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadtoll.llm import queries
from roadtoll.llm.secret_examples import starter_findings
from roadtoll.llm.shards import ShardedCorpus
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def assert_matches_reference_sql(result_df, query_name, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        reference = conn.sql(queries.get_reference_sql(query_name))
        columns = reference.columns
        expected = reference.fetchall()
    assert expected and result_df.columns[: len(columns)] == columns
    assert_same_rows(rows(result_df.select(columns)), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.near_duplicate_components,
        queries.recurring_passage_removal,
        queries.top_collocations,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_reference_sql(query(spark, small_dir), query.__name__, small_dir)


def test_training_triples_match_reference_sql(spark, small_dir):
    triples_df = queries.training_triples(
        queries.read_table(spark, small_dir, "embeddings")
    )
    assert_matches_reference_sql(triples_df, "training_triples", small_dir)


def write_corpus_dir(spark, output_dir, docs, labels, items):
    tables = {
        "documents": create_documents_df(spark, docs).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": frame(spark, "doc_id bigint, quality int", labels),
        "benchmark": frame(spark, "item_id bigint, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_pipeline_stage_drops_or_modifies_only_targeted_rows(
    spark, tmp_path, monkeypatch
):
    benchmark_item = generate_text("item", 40)
    secret = "0123456789abcdef" + "f3a9c1e07b5d2864" + "7c41e9b0"
    clean_docs = [(n, generate_text(n, 100), "en") for n in range(200)]
    uppercase_docs = [(n, generate_text(n, 100).upper(), "en") for n in range(200, 220)]
    duplicate_docs = [
        (300, clean_docs[0][1], "en"),
        (301, replace_random_words(clean_docs[1][1], 1, 1), "en"),
    ]
    docs_with_leaks = [
        (400, f"{generate_text(400, 60)} {benchmark_item}", "en"),
        (500, f'{generate_text(500, 100)} token = "{secret}"', "en"),
    ]
    docs = [
        *clean_docs,
        *uppercase_docs,
        *duplicate_docs,
        *docs_with_leaks,
        *make_edge_case_rows(long_words=5000),
    ]
    data_dir = write_corpus_dir(
        spark,
        tmp_path,
        docs,
        [(n, int(n < 200)) for n in range(220)],
        [(1, benchmark_item)],
    )

    stage_outputs = []
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_outputs.append(original_store(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    edge_case_ids = [9008, 9100, 9101, 9101, None, None]
    retained_ids = [*range(200), 500, *edge_case_ids]
    expected_ids_by_stage = [
        [*retained_ids, 300, 301, 400, 9100],
        [*retained_ids, 400],
        retained_ids,
        retained_ids,
    ]
    for stage_df, expected_ids in zip(
        stage_outputs[:-1], expected_ids_by_stage, strict=True
    ):
        assert (
            stage_df.dtypes == queries.read_table(spark, data_dir, "documents").dtypes
        )
        assert_same_rows(
            rows(stage_df.select("doc_id")), [(doc_id,) for doc_id in expected_ids]
        )
    redacted_text = docs_with_leaks[1][1].replace(secret, "[SECRET]")
    assert rows(
        stage_outputs[3].exceptAll(stage_outputs[2]).select("text", "n_chars")
    ) == [(redacted_text, len(redacted_text))]
    assert_same_rows(
        rows(packed_df.filter("piece = 0").select("doc_id")),
        [(doc_id,) for doc_id in retained_ids],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [], [], [])))
        == []
    )


def test_stages_require_only_doc_id_and_text_and_preserve_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "starter_findings", partial(starter_findings, rows=0)
    )
    data_dir = write_corpus_dir(spark, tmp_path, [], [(1, 1)], [])
    text = generate_text(1, 100)
    docs_df = frame(
        spark, "doc_id int, text string, n_chars int", [(1, text, len(text))]
    )
    for input_df in (docs_df, docs_df.drop("n_chars")):
        for stage in (corpus_pipeline.quality_rules, corpus_pipeline.secret_scan):
            result_df = stage(spark, input_df, data_dir)
            assert (result_df.dtypes, rows(result_df)) == (
                input_df.dtypes,
                rows(input_df),
            )


def test_rebalancing_assigns_every_document_to_one_of_eight_balanced_shards(
    spark, medium_dir, tmp_path
):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    skewed_corpus = ShardedCorpus.create(
        docs_df, str(tmp_path / "corpus"), F.greatest(F.hash("text") % 3, F.lit(0))
    )
    assignments_df = queries.even_shards(skewed_corpus)
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in rows(docs_df.select("doc_id", "text"))
    ]
    assert_same_rows(
        [row[:3] for row in rows(assignments_df)],
        [(n, len(text) + 1, zlib.crc32(text)) for n, text in encoded_docs],
    )
    shard_sizes = dict(rows(assignments_df.groupBy("shard").sum("size")))
    assert shard_sizes == dict.fromkeys(
        range(8), pytest.approx(sum(shard_sizes.values()) / 8, rel=0.01)
    )
    assert assignments_df.select("text_crc32", "shard").distinct().count() == len(
        {text for _, text in encoded_docs}
    )
