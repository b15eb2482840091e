"""Extraction of population counts from semi-structured, human-readable reports.

Both functions take a DataFrame of lines: ``file_name``, ``line_no`` and ``line_text``. The reports
are not valid CSV, so lines are split on every comma with no quote handling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import REMOTENESS_CATEGORIES, STATES
from roadtoll.functions.text import (
    find_contained_words,
    first_contained_word,
    trim_whitespace,
    parse_unsigned_number,
)
from roadtoll.operators.joins import skew_safe_join
from roadtoll.operators.ordering import first_row_per_key, top_k_per_group

# Keywords that identify the header line of a local government area (LGA) report.
LGA_HEADER_WORDS = ("LGA", "Code", "Name")

# The keyword that, with a state name, marks a remoteness report's section heading, and the lines per section.
SECTION_WORD = "Australia"
SECTION_LINES = 10


def lga_populations(
    lines_df: DataFrame, header_words: Sequence[str] = LGA_HEADER_WORDS
) -> DataFrame:
    """Extract the code, name and population of each area listed below a report's header.

    Titles, subtotals, lines without a parseable population and files without a header
    are skipped.
    """
    text = F.col("line_text")
    headers_df = (
        lines_df.filter(
            F.size(find_contained_words(text, header_words)) == len(header_words)
        )
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"))
    )
    body_df = skew_safe_join(lines_df, headers_df, ["file_name"], "inner").filter(
        "line_no > header_no"
    )
    fields = F.split(text, ",", 4)
    return body_df.select(
        "file_name",
        "line_no",
        trim_whitespace(F.get(fields, 0)).alias("lga_code"),
        trim_whitespace(F.get(fields, 1)).alias("lga_name"),
        parse_unsigned_number(F.get(fields, 2)).alias("lga_population"),
    ).filter("lga_code != '' AND lga_name != '' AND lga_population IS NOT NULL")


def extract_remoteness_populations(
    lines_df: DataFrame, *, first_heading: bool = False, value_field: int | None = None
) -> DataFrame:
    """Extract the population of each remoteness category from each state's section of a report.

    A table of contents also lists the states, so a section starts at the state's last heading unless
    ``first_heading`` is set. The population is the first number on the section's first line that mentions
    the category. If area codes precede it, set ``value_field`` to its zero-based field index.
    """
    text = F.col("line_text")
    section_keys = ["file_name", "state"]
    headings_df = (
        lines_df.filter(text.contains(SECTION_WORD))
        .groupBy("file_name", first_contained_word(text, STATES).alias("state"))
        .agg((F.min if first_heading else F.max)("line_no").alias("heading_no"))
        .filter("state IS NOT NULL")
    )
    candidate_lines_df = skew_safe_join(
        lines_df, headings_df, ["file_name"], "inner"
    ).filter("line_no >= heading_no")
    category_lines_df = top_k_per_group(
        candidate_lines_df, section_keys, [F.asc("line_no")], SECTION_LINES, "place"
    ).select(
        *section_keys,
        F.explode(find_contained_words(text, REMOTENESS_CATEGORIES)).alias(
            "remoteness_category"
        ),
        "line_no",
        F.split(text, ",").alias("fields"),
    )
    numbers = F.transform("fields", lambda field: parse_unsigned_number(field))
    population = (
        F.get(F.array_compact(numbers), 0)
        if value_field is None
        else F.get(numbers, value_field)
    )
    area_name = F.format_string(
        f"%s {SECTION_WORD} (%s)", "remoteness_category", "state"
    )
    return (
        first_row_per_key(
            category_lines_df, [*section_keys, "remoteness_category"], ["line_no"]
        )
        .withColumns({"remoteness_area": area_name, "population": population})
        .drop("fields")
        .filter("population IS NOT NULL")
    )
