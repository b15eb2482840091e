"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, used as a compact key in shuffles."""
    return F.unhex(F.sha2(or_empty(text), 256))


def document_key() -> list[Column]:
    """Return the composite key ``(owner, version)``, which distinguishes documents with null or duplicate ids."""
    version = F.conv(F.substring(F.sha2(or_empty("text"), 256), 1, 15), 16, 10).cast(
        "bigint"
    )
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("owner"),
        version.alias("version"),
    ]


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. Neither cast validates the bytes, so they need not be valid UTF-8."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in the text that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, character_class, ""))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide one count by another, returning 0 if both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - F.length(F.replace(value, character)) / F.length(value)
            return acc - let(probability, lambda p: p * F.log2(p))

        bits = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)
        return F.when(value != "", bits).otherwise(0.0)

    return let(text, compute_entropy)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, replaced: Iterable[str] = ()) -> list[Column]:
    """Extract the columns of ``df`` from the ``pack_row`` struct, excluding those listed in ``replaced``."""
    excluded = {name.lower() for name in replaced}
    return [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in excluded
    ]
