"""Quality rules with cutoffs calibrated to bound the false-rejection rate on good documents.

This follows Learn then Test (Angelopoulos et al., 2021). The labelled texts are split in two:

- The *design* split estimates the mean and standard deviation of each rule's signal in good texts.
  These define a grid of candidate cutoffs: at each grid point (``rung``), every rule allows the same
  number of standard deviations above its mean.
- The *holdout* split tests each stratum's grid points with an exact binomial test, which is equivalent to
  requiring that the Clopper-Pearson upper bound of the false-rejection rate be within the limit.

The significance level is divided among the strata (Bonferroni correction). Within a stratum, grid points
are tested from lenient to strict until one fails (fixed-sequence testing), which needs no further
correction. Any certified grid point is therefore valid, and the one with the fewest holdout errors is used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.expressions import or_empty, unpack_row, safe_ratio, pack_row
from roadtoll.llm.quality_signals import text_counts
from roadtoll.llm.storage import store, materialize_with_total
from roadtoll.operators.joins import lookup_join, skew_safe_join

# Thresholds for the base rules, which need no labels.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Candidate cutoffs, in standard deviations above the mean of good texts: 1 to 256, four steps per doubling.
CUTOFF_GRID = tuple(2 ** (step / 4) for step in range(33))

# Floor on the standard deviation, for signals that are constant across the good texts.
MIN_SPREAD = 0.005


def default_rules() -> dict[str, Column]:
    """Return the default signals over ``text_counts``. A text is rejected if any signal exceeds its cutoff."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    return {
        "symbols": safe_ratio(F.col("n_symbols"), n_chars),
        "capitals": safe_ratio(F.col("n_capitals"), n_chars),
        "non_letters": safe_ratio(F.col("n_non_letters"), n_chars),
        "duplicate_lines": safe_ratio(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_words": safe_ratio(F.col("n_repeat_words"), n_words),
        "long_words": safe_ratio(n_chars, n_words),
        "short_words": safe_ratio(n_words, n_chars),
    }


@dataclass(frozen=True)
class RiskLimit:
    """Risk target: with probability ``confidence``, no stratum's false-rejection rate exceeds ``false_rejection``.

    The guarantee covers distinct texts that pass the base rules, and assumes a representative labelled sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    design_percent: int = 25

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")


@dataclass(frozen=True)
class Calibration:
    """The rule signals and a table with one row per stratum that has certified cutoffs.

    The table has ``stratum``, ``cutoffs`` (by rule) and the test results: the grid point (``rung``), the
    holdout counts ``n_good`` and ``n_bad``, how many of each were rejected, the ``p_value`` and the
    significance ``level``.
    """

    rules: Mapping[str, Column]
    table: DataFrame


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial probability of at most ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.term + F.log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        log_total = F.greatest(acc.total, log_term) + F.log1p(
            F.exp(-F.abs(acc.total - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-rate)
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(
            counts,
            F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        ).total
    )


def compute_text_metrics(
    docs: DataFrame, stratum: str | None = "lang", *passthrough_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, the ``text_counts`` and ``base_failed`` for every row."""
    metrics = docs.select(
        *passthrough_cols,
        "doc_id",
        F.to_json(F.struct(stratum or F.lit("all"))).alias("stratum"),
        F.xxhash64(or_empty("text")).alias("text_hash"),
        F.inline(text_counts(F.col("text"))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _deduplicate_labelled_texts(
    metrics: DataFrame, labels: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per distinct labelled text in each stratum, since duplicates are not independent samples."""
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    signals = F.array(*[signal.cast("double") for signal in rules.values()]).alias(
        "signals"
    )
    eligible = metrics.filter("NOT base_failed").select(
        "doc_id", "stratum", "text_hash", signals
    )
    typed_labels = doc_labels.withColumn(
        "doc_id", F.col("doc_id").cast(eligible.schema["doc_id"].dataType)
    )
    grouped = skew_safe_join(eligible, typed_labels, ["doc_id"], "inner").groupBy(
        "stratum", "text_hash", "signals"
    )
    return store(grouped.agg((F.max("quality") == 1).alias("is_good")))


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    rules: Mapping[str, Column] | None = None,
) -> Calibration:
    """Calibrate cutoffs from the output of ``compute_text_metrics`` and ``labels`` (``doc_id``, ``quality``).

    Quality 1 is good and 0 is bad. Other labels are ignored, and a text with both labels counts as good.
    """
    rules = rules or default_rules()
    texts = _deduplicate_labelled_texts(metrics, labels, rules)
    is_design = F.pmod("text_hash", F.lit(100)) < limit.design_percent
    signals = [F.col("signals")[i] for i in range(len(rules))]
    # Round so that the floating-point summation order across tasks cannot change a cutoff.
    moments = [
        F.array(F.round(F.avg(signal), 6), F.round(F.stddev_pop(signal), 6))
        for signal in signals
    ]
    design_stats = texts.filter(is_design & F.col("is_good")).agg(*moments).first()
    scales = [
        (mean or 0.0, max(stddev or 0.0, MIN_SPREAD)) for mean, stddev in design_stats
    ]

    cutoffs = F.array(*[mean + F.col("rung") * stddev for mean, stddev in scales])
    is_rejected = F.exists(
        F.zip_with("signals", cutoffs, lambda signal, cutoff: signal > cutoff),
        lambda x: x,
    )
    is_good = F.col("is_good")
    grid = (
        texts.filter(~is_design)
        .withColumn("rung", F.explode(F.lit(list(CUTOFF_GRID))))
        .groupBy("stratum", "rung")
    )
    outcomes = grid.agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good).alias("n_bad"),
        F.count_if(~is_good & is_rejected).alias("bad_rejected"),
    )
    outcomes, n_strata = materialize_with_total(
        outcomes, F.count_if(F.col("rung") == CUTOFF_GRID[0])
    )

    # Stricter cutoffs never reject fewer good texts, so the passing grid points form a prefix of the test sequence.
    p_value = binomial_cdf(
        F.col("good_rejected"), F.col("n_good"), limit.false_rejection
    )
    tested = outcomes.withColumns(
        {"p_value": p_value, "level": F.lit((1 - limit.confidence) / max(n_strata, 1))}
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        F.col("good_rejected") - F.col("bad_rejected"), F.desc("rung")
    )
    best = (
        tested.filter("p_value <= level")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
    cutoffs_by_rule = F.map_from_arrays(F.lit(list(rules)), cutoffs)
    return Calibration(rules, best.drop("place").withColumn("cutoffs", cutoffs_by_rule))


def apply_cutoffs(metrics: DataFrame, calibration: Calibration) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and ``is_calibrated`` (whether the row's stratum has certified cutoffs)."""
    joined = lookup_join(
        metrics, calibration.table.select("stratum", "cutoffs"), ["stratum"]
    )
    failures = [
        F.when(signal > F.col("cutoffs")[name], name)
        for name, signal in calibration.rules.items()
    ]
    failed_rules = F.array_compact(F.array(*failures))
    result_cols = {
        "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
        "is_calibrated": F.col("cutoffs").isNotNull(),
    }
    return joined.withColumns(result_cols).drop("cutoffs", "text_hash")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the text metrics and pass/fail result for every row, using cutoffs calibrated on the labelled rows.

    Null, empty and short texts fail the base rules. A stratum with too few good labels to certify any
    cutoff is checked against the base rules only. Null is a valid stratum, a null id matches no label,
    and a signal equal to its cutoff passes. Duplicate rows each get a result but count once in
    calibration. Other columns are ignored, empty input gives empty output, and texts are never
    truncated. If ``stratum`` is None, all documents form a single stratum.
    """
    metrics = store(compute_text_metrics(docs, stratum))
    return apply_cutoffs(metrics, calibrate(metrics, labels, limit))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns. The texts are never shuffled."""
    metrics = store(compute_text_metrics(docs, stratum, pack_row(docs)))
    return (
        apply_cutoffs(metrics, calibrate(metrics, labels, limit))
        .filter("kept")
        .select(unpack_row(docs))
    )
