"""Queries that run the text operators with standard settings on the tables in a data folder."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.llm import warc
from roadtoll.llm.collocations import mine_collocations
from roadtoll.llm.decontamination import find_contamination
from roadtoll.llm.expressions import or_empty
from roadtoll.llm.hard_negatives import mine_hard_negatives
from roadtoll.llm.near_duplicates import find_near_duplicates
from roadtoll.llm.packing import pack_pieces
from roadtoll.llm.ppm import PpmModel
from roadtoll.llm.quality_rules import evaluate_quality
from roadtoll.llm.recurring_passages import remove_recurring_passages
from roadtoll.llm.repeated_spans import remove_repeated_spans
from roadtoll.llm.secret_examples import starter_findings
from roadtoll.llm.secret_scan import SecretModel, scan_secrets
from roadtoll.llm.shards import ShardedCorpus
from roadtoll.llm.storage import store
from roadtoll.llm.tokenizing import tokenize_into_chunks, resolve_tokenizer_path
from roadtoll.llm.transfers import allocate_capacities
from roadtoll.llm.unigram import UnigramModel
from roadtoll.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from roadtoll.operators.joins import skew_safe_join
from roadtoll.sources.raw import raw_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096
ANCHOR_STRIDE = 50
NUM_SHARDS = 8

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(raw_path(data_dir, name))


def get_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which covers the output columns that can be expressed in SQL."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to segmented WARC archives, read them back, and return each page's record metadata."""
    folder = folders.child(folders.new_work_folder(spark, "archives"), "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(store(records.drop("payload")), payload_cols)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "problem"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules calibrated for its language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, "is_calibrated"
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_into_chunks(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline.

    Both models ignore ASCII case. Training excludes a 10% holdout selected by id hash, as well as
    documents with a null id, for which ``held_out`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    train_docs = docs.filter(~is_held_out)
    unigram_model = UnigramModel.train(train_docs)
    baseline_scores = (
        unigram_model.score(docs)
        .withColumnRenamed("score", "base_score")
        .drop("doc_id")
    )
    baseline_scores = store(baseline_scores.dropDuplicates(["owner", "version"]))
    ppm_scores = PpmModel.train(train_docs, fold_case=True).score(docs)
    return skew_safe_join(ppm_scores, baseline_scores, ["owner", "version"]).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (F.col("code_bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def even_shards(corpus: ShardedCorpus) -> DataFrame:
    """Reshard a stored corpus into eight shards of equal byte size and return each document's shard and slot."""
    resharded = corpus.reshard(
        allocate_capacities(
            sum(corpus.sizes().values()), dict.fromkeys(range(NUM_SHARDS), 1)
        )
    )
    return resharded.read().select(
        "row.doc_id",
        "size",
        F.crc32(or_empty("row.text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and return each document's removal counts and output digest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document with the starter model and return its secrets' locations and redacted text digest."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        SecretModel.train(starter_findings(spark)),
    )
    return scanned.selectExpr(
        "doc_id",
        "n_candidates",
        "n_secrets",
        "secrets.start AS secret_starts",
        "secrets.length AS secret_lengths",
        "sha2(redacted_text, 256) AS redacted_sha256",
    )


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document contaminated by a benchmark item, with the matching item and the alignment."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree model trained on the labelled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"), UrlModel.train(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def recurring_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every recurring 35-word passage and return each document's word counts and output digest."""
    cleaned = remove_recurring_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the
    language's total word count.
    """
    return mine_collocations(read_table(spark, data_dir, "documents")).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "language_words AS n",
        "score",
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of five positives, using every 50th row as an anchor and searching all rows."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_STRIDE == 0)
