"""Detect and redact credentials. A broad regex finds candidates, and a random forest filters out false positives.

All logic is expressed as per-row column expressions, so a scan needs no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm.expressions import (
    count_characters,
    entropy,
    let,
    or_empty,
    unpack_row,
    safe_ratio,
    pack_row,
)
from roadtoll.llm.saved_models import load_model, save_model
from roadtoll.llm.secret_candidates import (
    CREDENTIAL_WORDS,
    PASSWORD_WORDS,
    find_candidates,
)
from roadtoll.llm.trees import (
    MAX_TRAINING_ROWS,
    Ensemble,
    fit_forest,
    sample_training_rows,
)

# Keywords that indicate a random-looking value is not a secret.
NON_SECRET_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "sha",
    "uuid",
    "version",
)

# Words that are common in identifiers and placeholders but not in random keys.
DICTIONARY = tuple("""
    access account admin api app application build cache change client config connection content
    count create data database default delete dummy enter environment error event example factory
    false file get handler here index insert item key list load local manager message model name none notes
    null number object page password path placeholder read release replace report request response
    sample secret server service session set source string table test token true type update user value
    window write your
    """.split())

# Classify a file by its path: configuration, examples and tests, or generated checksum lists.
PATH_CATEGORY_PATTERNS = (
    r"\.env|config|settings|credentials|secrets|deploy",
    r"test|example|sample|fixture|docs?/|readme",
    r"lock|checksums|\.sum\b|manifest",
)

# Matches non-literal values: a variable, template placeholder, function call, lookup or mask of asterisks.
VARIABLE_REFERENCE_PATTERN = (
    r"\A(?:\$[{(]|\$[A-Z_]+\z|\{|%[(s]|<.*>\z|[a-z_.]{3,}[(\[]|\*+\z)"
)

_URL_USERINFO_PATTERN = r"://[^\s/:@]*:\z"
_NAME_SUFFIX_PATTERN = r"(?:[_.-][\w.-]*)?[^a-z]{0,8}\z"


def _extract_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build the feature vector for a struct of a ``candidate`` and the context ``before`` and ``after`` it."""
    candidate = finding.candidate
    length = F.length(finding.candidate)
    before = F.lower(F.regexp_replace(finding.before, r"(?<=[a-z])(?=[A-Z])", "_"))
    context = F.concat(before, F.lit(" "), F.lower(finding.after))
    char_class_runs = F.regexp_count(
        candidate, F.lit(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
    )
    dictionary_pattern = "|".join(
        re.escape(word) for word in sorted(dictionary, key=len, reverse=True)
    )
    features = [
        length,
        safe_ratio(char_class_runs - 1, length),
        safe_ratio(F.regexp_count(candidate, F.lit(r"(.)(?=\1)")), length),
        *[
            safe_ratio(count_characters(candidate, char_class), length)
            for char_class in ("[0-9]", "[A-Z]", "[0-9a-fA-F]", r"[\W_]")
        ],
        entropy(candidate),
        safe_ratio(count_characters(F.lower(candidate), dictionary_pattern), length),
        sum(
            candidate.rlike(char_class).cast("int")
            for char_class in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s./-]")
        ),
        candidate.rlike(VARIABLE_REFERENCE_PATTERN),
        before.rlike(r"""[=:]\s*["']?\z"""),
        before.rlike(r"""(?:["']|> ?)\z"""),
        before.rlike(_URL_USERINFO_PATTERN),
        before.rlike(
            rf"{_URL_USERINFO_PATTERN}|(?:{'|'.join(PASSWORD_WORDS)}){_NAME_SUFFIX_PATTERN}"
        ),
        *[F.lower(path).rlike(pattern) for pattern in PATH_CATEGORY_PATTERNS],
    ]
    for keywords in (CREDENTIAL_WORDS, NON_SECRET_WORDS):
        keyword_pattern = rf"(?<![a-z])(?:api)?(?:{'|'.join(keywords)})s?(?![a-z])"
        features += [
            before.rlike(keyword_pattern + _NAME_SUFFIX_PATTERN),
            context.rlike(keyword_pattern),
        ]
    return F.array(*[feature.cast("double") for feature in features])


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier over a candidate's character features, file path and context keywords."""

    forest: Ensemble
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "SecretModel":
        """Train on at most ``max_training_rows`` distinct labelled findings.

        ``findings`` needs ``candidate``, ``before``, ``after`` and ``path``, as returned by
        ``list_candidates``, plus the Boolean label ``is_secret``. Unlabelled rows are ignored, and
        null strings are treated as empty. A model trained on no rows detects nothing.
        """
        text_cols = [
            or_empty(name).alias(name)
            for name in ("candidate", "before", "after", "path")
        ]
        labelled = findings.select(
            *text_cols, F.col("is_secret").cast("boolean").alias("label")
        ).dropna()
        features = let(
            F.struct("candidate", "before", "after"),
            lambda finding: _extract_features(finding, F.col("path"), dictionary),
        )
        return cls(
            fit_forest(
                sample_training_rows(labelled, max_training_rows).withColumn(
                    "features", features
                )
            ),
            dictionary,
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder. The training findings are not stored."""
        components = {
            "forest": self.forest.template,
            "dictionary": list(self.dictionary),
        }
        save_model(SparkSession.active(), folder, "secrets", components)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretModel":
        """Load a saved model. Its trees are executed as SQL, so only load from a trusted folder."""
        components = load_model(spark, folder, "secrets")
        return cls(Ensemble(components["forest"]), tuple(components["dictionary"]))


def _with_candidates(docs: DataFrame, path: str | None) -> DataFrame:
    """Return each row with its candidates and their context (``found``), and the text around them (``gaps``)."""
    path_col = or_empty(F.col(path).cast("string")) if path else F.lit("")
    candidates = F.inline(F.array(find_candidates(or_empty("text"))))
    return docs.select(pack_row(docs), "text", path_col.alias("path"), candidates)


def list_candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """Return ``doc_id``, ``path``, ``candidate``, ``before`` and ``after`` per candidate, for manual labelling."""
    return _with_candidates(docs, path).select("row.doc_id", "path", F.inline("found"))


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array by adding shifted copies at doubling offsets (Hillis-Steele scan)."""

    def add_shifted(totals: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - offset), F.lit(0)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(arr)))), arr, add_shifted
        ),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = "source",
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and ``redacted_text`` for every row.

    ``secrets`` lists the ``start`` (zero-based character offset), ``length`` and ``probability`` of each
    candidate that scores above the threshold; the secret value itself is not included. ``path`` names
    the optional column holding each document's source path.

    Null text has no candidates and stays null, and a null path is treated as empty. Each row is scanned
    independently and in full, regardless of length, so duplicate rows get identical results and empty
    input produces empty output. Other columns are ignored.
    """
    scanned = _score_documents(docs, model, path, threshold, mask)
    return scanned.select(
        "row.doc_id", "n_candidates", "n_secrets", "secrets", "redacted_text"
    )


def _score_documents(
    docs: DataFrame, model: SecretModel, path: str | None, threshold: float, mask: str
) -> DataFrame:
    features = F.transform(
        "found",
        lambda finding: _extract_features(finding, F.col("path"), model.dictionary),
    )
    featurized = _with_candidates(docs, path).withColumn("features", features)
    probabilities_expr = F.expr(
        f"transform(features, one -> {model.forest.probability('one')})"
    )
    # Exploding a single-element array prevents downstream filters from re-evaluating the forest.
    scored = featurized.withColumn("chances", F.explode(F.array(probabilities_expr)))

    gaps = F.col("gaps")
    probabilities = F.col("chances")
    n_candidates = F.size("found")
    n_secrets = F.size(
        F.filter(probabilities, lambda probability: probability > threshold)
    )

    def to_scored_span(end: Column, index: Column) -> Column:
        length = F.length(F.col("found")[index].candidate)
        return F.struct(
            (end - length).alias("start"),
            length.alias("length"),
            probabilities[index].alias("probability"),
        )

    def redact_finding(finding: Column, index: Column) -> Column:
        return F.concat(
            F.when(probabilities[index] > threshold, mask).otherwise(finding.candidate),
            gaps[index + 1],
        )

    end_offsets = _prefix_sums(
        F.transform(
            "found",
            lambda finding, index: F.length(gaps[index]) + F.length(finding.candidate),
        )
    )
    secrets = F.filter(
        F.transform(end_offsets, to_scored_span),
        lambda secret: secret.probability > threshold,
    )
    redacted_text = F.concat(
        gaps[0], F.array_join(F.transform("found", redact_finding), "")
    )
    return scored.select(
        "row",
        n_candidates.alias("n_candidates"),
        n_secrets.alias("n_secrets"),
        F.when(n_secrets > 0, secrets).otherwise(F.array()).alias("secrets"),
        F.when(n_secrets > 0, redacted_text)
        .otherwise(F.col("text"))
        .alias("redacted_text"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = "source",
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each secret that ``scan_secrets`` detects replaced by ``mask``."""
    scanned = _score_documents(docs, model, path, threshold, mask)
    return scanned.select(
        F.col("row").withField("text", F.col("redacted_text")).alias("row")
    ).select(unpack_row(docs))
