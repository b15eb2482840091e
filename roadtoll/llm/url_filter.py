"""Classify URLs as allowed or blocked using rules, falling back to gradient-boosted trees if no rule matches.

The model uses only lexical URL features and the block rates of labelled hosts that share the URL's suffixes and words.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm.expressions import (
    count_characters,
    entropy,
    or_empty,
    unpack_row,
    safe_ratio,
    pack_row,
)
from roadtoll.llm.saved_models import load_model, save_model
from roadtoll.llm.storage import store
from roadtoll.llm.trees import (
    MAX_TRAINING_ROWS,
    Ensemble,
    fit_boosted_trees,
    sample_training_rows,
)
from roadtoll.operators.joins import broadcast_if_small, skew_safe_join

ALLOW, BLOCK = "allow", "block"

# Suffix statistics are computed for the last one and the last two DNS labels of a host.
SUFFIX_LABELS = (1, 2)

# Out-of-fold target encoding: hosts are hashed into folds, and each host's statistics come from the
# other folds. Otherwise its own label would leak into its features.
NUM_FOLDS = 5

# Prior weight, in hosts, for smoothing a suffix's block rate towards the global rate.
PRIOR_HOSTS = 5

# An indicator word must occur for at least this many hosts, with at least this fraction of them blocked.
MIN_WORD_HOSTS = 10
MIN_BLOCKED_SHARE = 0.9
MAX_INDICATOR_WORDS = 1000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = or_empty("url")
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"url": url, "host": lowercase_host, "path": path})


def _lexical_features() -> dict[str, Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": safe_ratio(count_characters(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": safe_ratio(count_characters(host, "[0-9]"), F.length(host)),
        "host_hyphens": count_characters(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "query_length": F.length(query),
        "extension_length": F.length(F.regexp_extract(path, r"\.(\w{1,8})\z", 1)),
    }


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(text), F.lit("(?<![a-z])[a-z]{3,24}(?![a-z])"), 0
    )


def _find_indicator_words(labelled: DataFrame, max_words: int) -> tuple[str, ...]:
    """Return the most frequent host and path words, over all labelled URLs, that occur almost only on blocked hosts."""
    words = labelled.withColumn(
        "word", F.explode(F.array_distinct(_extract_words(F.concat("host", "path"))))
    )
    hosts = words.groupBy("word", "host").agg(
        F.avg(F.col("label").cast("int")).alias("blocked")
    )
    word_stats = hosts.groupBy("word").agg(
        F.count("*").alias("hosts"), F.round(F.avg("blocked"), 6).alias("blocked")
    )
    indicators = word_stats.filter(
        f"hosts >= {MIN_WORD_HOSTS} AND blocked >= {MIN_BLOCKED_SHARE}"
    )
    return tuple(
        row.word for row in indicators.orderBy(F.desc("hosts"), "word").take(max_words)
    )


def _host_suffix(labels: int) -> Column:
    return F.concat(F.lit(f"{labels}:"), F.substring_index("host", ".", -labels))


def _fold_id() -> Column:
    return F.pmod(F.hash("host"), F.lit(NUM_FOLDS))


@dataclass(frozen=True)
class SuffixRates:
    """The global host block rate, and a table of out-of-fold block ``rates`` per ``suffix``."""

    overall: float
    table: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame) -> "SuffixRates":
        """Compute block rates over all labelled URLs. Hosts are weighted equally, regardless of URL count."""
        hosts = store(
            labelled.groupBy("host").agg(
                F.avg(F.col("label").cast("int")).alias("blocked")
            )
        )
        overall = round(hosts.agg(F.avg("blocked")).first()[0] or 0.0, 6)

        def oof_rate(fold: int) -> Column:
            out_of_fold = F.when(_fold_id() != fold, F.col("blocked"))
            blocked = F.coalesce(F.sum(out_of_fold), F.lit(0.0)) + PRIOR_HOSTS * overall
            return F.round(blocked / (F.count(out_of_fold) + PRIOR_HOSTS), 6)

        suffixes = hosts.withColumn(
            "suffix", F.explode(F.array(*map(_host_suffix, SUFFIX_LABELS)))
        ).groupBy("suffix")
        return cls(
            overall,
            broadcast_if_small(
                suffixes.agg(F.array(*map(oof_rate, range(NUM_FOLDS))).alias("rates"))
            ),
        )

    def with_features(
        self, urls: DataFrame, indicator_words: Sequence[str]
    ) -> DataFrame:
        """Add a ``features`` array column. The input must have ``url``, ``host`` and ``path`` columns."""
        features = list(_lexical_features().values())
        for part in ("host", "path"):
            features.append(
                F.size(
                    F.filter(
                        _extract_words(F.col(part)),
                        lambda word: word.isin(*indicator_words),
                    )
                )
            )
        for labels in SUFFIX_LABELS:
            suffix = f"suffix_{labels}"
            rates = f"rates_{labels}"
            urls = skew_safe_join(
                urls.withColumn(suffix, _host_suffix(labels)),
                self.table.toDF(suffix, rates),
                [suffix],
            )
            features.append(F.coalesce(F.col(rates)[_fold_id()], F.lit(self.overall)))
        return urls.withColumn(
            "features", F.array(*[feature.cast("double") for feature in features])
        )


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees, with the suffix statistics and indicator words used to train them."""

    suffixes: SuffixRates
    telling_words: Sequence[str]
    trees: Ensemble

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_words: int = MAX_INDICATOR_WORDS,
    ) -> "UrlModel":
        """Train on the ``url`` and Boolean ``blocked`` columns, ignoring rows where either is null.

        The statistics are computed over all rows, and the trees are fitted on at most ``max_training_rows``
        distinct rows. The model keeps at most ``max_words`` indicator words. A model trained on empty
        input allows every URL.
        """
        valid = labelled.select(
            "url", F.col("blocked").cast("boolean").alias("label")
        ).dropna()
        suffixes = SuffixRates.of(_with_url_parts(valid))
        words = _find_indicator_words(_with_url_parts(valid), max_words)
        sample = _with_url_parts(sample_training_rows(valid, max_training_rows))
        return cls(
            suffixes, words, fit_boosted_trees(suffixes.with_features(sample, words))
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder. An unsaved model is lost when the Spark application ends."""
        parts = {
            "overall": self.suffixes.overall,
            "suffixes": self.suffixes.table,
            "trees": self.trees.template,
        }
        save_model(
            self.suffixes.table.sparkSession,
            folder,
            "urls",
            parts | {"words": list(self.telling_words)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlModel":
        """Load a saved model. Its trees are executed as SQL, so only load from a trusted folder."""
        parts = load_model(spark, folder, "urls")
        suffixes = SuffixRates(parts["overall"], broadcast_if_small(parts["suffixes"]))
        return cls(suffixes, tuple(parts["words"]), Ensemble(parts["trees"]))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rule_array = F.lit(
        [[rule.host.lower(), rule.path, rule.verdict] for rule in ranked]
    ).cast("array<array<string>>")

    def matches_url(rule: Column) -> Column:
        dot = F.lit(".")
        return F.concat(dot, "host").endswith(F.concat(dot, rule[0])) & F.col(
            "path"
        ).startswith(rule[1])

    return F.get(F.filter(rule_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns.

    Existing columns with those names are replaced. The longest matching rule takes precedence; ties go
    to the longer host, then to a block rule. If no rule matches, a URL is blocked when its probability
    exceeds the threshold. A null URL is treated as empty, and a URL without ``://`` has an empty host
    and path. Rows are classified independently and URLs are never truncated, so duplicate rows get the
    same result and empty input produces empty output.
    """
    featurized = model.suffixes.with_features(
        _with_url_parts(pages.select(pack_row(pages), "url")), model.telling_words
    )
    scored = featurized.withColumns(
        {
            "block_probability": F.expr(model.trees.probability("features")),
            "fitting": _longest_matching_rule(rules),
        }
    )
    rule = F.col("fitting")
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": F.concat(rule[0], rule[1]), "verdict": F.coalesce(rule[2], prediction)}
    )
    added_columns = ["host", "path", "rule", "verdict", "block_probability"]
    return classified.select(*unpack_row(pages, replaced=added_columns), *added_columns)
