"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. Every stage except the last preserves its input schema, regardless of
column names; only ``doc_id`` and ``text`` are required. The first stage drops null and empty texts,
the second drops duplicate rows, and all five accept an empty DataFrame. No stage truncates long texts.

When run as a script, each stage's output is saved to an output directory so that an interrupted run can resume.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm.decontamination import drop_contaminated
from roadtoll.llm.near_duplicates import drop_near_duplicates
from roadtoll.llm.quality_rules import drop_low_quality
from roadtoll.llm.queries import packing_plan, read_table
from roadtoll.llm.secret_examples import starter_findings
from roadtoll.llm.secret_scan import SecretModel, redact_secrets
from roadtoll.llm.stages import run_stages
from roadtoll.llm.storage import store
from roadtoll.session import build_session

INPUT_TABLES = ("documents", "labels", "benchmark")


def _column_if_present(column: str, docs: DataFrame) -> str | None:
    return column if column in docs.columns else None


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the certified thresholds for their language.

    Null and empty texts fail. Thresholds are inclusive. Without a ``lang`` column, one set applies to all documents.
    """
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), _column_if_present("lang", docs)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, as a single row even if that id is repeated."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a benchmark item anywhere in their text. The score threshold is inclusive."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No documents are dropped; ``source`` is optional."""
    redacted_df = redact_secrets(
        docs,
        SecretModel.train(starter_findings(spark)),
        _column_if_present("source", docs),
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Only texts longer than a sequence are split."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages that have no saved output yet, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack documents."
    )
    parser.add_argument(
        "data_dir", help=f"a folder with the Parquet tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output_dir", help="where the stages' results are kept")
    args = parser.parse_args(argv)
    spark = build_session()
    for stage_name, stage_path in run_stages(
        spark, STAGES, args.data_dir, INPUT_TABLES, args.output_dir
    ).items():
        print(stage_name, spark.read.parquet(stage_path).count(), stage_path, sep="\t")


if __name__ == "__main__":
    main()
