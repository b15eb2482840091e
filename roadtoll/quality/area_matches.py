"""Compare literal matching of area names with the regex matching used by the legacy load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.patterns import is_valid_regex
from roadtoll.operators.joins import shuffle_join
from roadtoll.operators.lineage import measure
from roadtoll.operators.matching import join_first_containing_match
from roadtoll.session import map_concurrently

_LINE_KEY = ["file_name", "line_no"]


def compare_match_rules(names: DataFrame, report: DataFrame) -> DataFrame:
    """Match each distinct ``lga_name`` against the population report both literally and as a regex.

    ``finding`` is ``invalid`` if the name is not a valid regex. Otherwise it shows which rules matched a
    line: ``unmatched``, ``literal_only``, ``pattern_only``, or ``same`` or ``different`` if both matched.
    """
    lines = report.select(
        *_LINE_KEY,
        "lga_name",
        F.struct(*_LINE_KEY, "lga_name", "lga_population").alias("line")
    )
    names, lines = (
        measured.frame
        for measured in map_concurrently(names.sparkSession, measure, [names, lines])
    )
    literal_matches, pattern_matches = (
        join_first_containing_match(
            names,
            "lga_name",
            lines.withColumnRenamed("line", rule),
            "lga_name",
            _LINE_KEY,
            regex=regex,
        )
        for rule, regex in (("literal", False), ("pattern", True))
    )
    literal = F.col("literal")
    pattern = F.col("pattern")
    finding = (
        F.when(~is_valid_regex(F.col("lga_name")), "invalid")
        .when(literal.isNull() & pattern.isNull(), "unmatched")
        .when(pattern.isNull(), "literal_only")
        .when(literal.isNull(), "pattern_only")
        .when(literal == pattern, "same")
        .otherwise("different")
    )
    return shuffle_join(literal_matches, pattern_matches, ["lga_name"]).select(
        "lga_name",
        literal["lga_population"].alias("literal_population"),
        pattern["lga_name"].alias("matched_name"),
        pattern["lga_population"].alias("pattern_population"),
        finding.alias("finding"),
    )
