"""Infer the layout (date format) of a column from all of its values.

``03/07/2015`` is ambiguous on its own, but a file uses one layout, so a single ``25/03/2015`` in it
resolves the ambiguity. Each layout is tried on every value, and the one that parses the most values is
applied to all of them. The result is independent of row order, and ties are reported rather than guessed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.date_layouts import DATE_PARSERS, parse_date_with_layout
from roadtoll.functions.text import quoted
from roadtoll.operators.joins import lookup_join

AMBIGUOUS = "ambiguous"
NO_LAYOUT = "none"


def infer_layouts(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    layouts: Collection[str] = DATE_PARSERS,
) -> DataFrame:
    """Infer the column's ``layout`` per group, or for the whole table if ``by`` is empty.

    The layout is ``none`` if no value can be parsed, and ``ambiguous`` if several layouts tie for the
    most parsed values; those are listed in ``tied_layouts``. ``dates`` counts the non-null values,
    including duplicates, and ``unreadable_dates`` counts those that the best layout fails to parse.
    """
    value_counts_df = rows.groupBy(*by, F.col(quoted(column)).alias("_text")).agg(
        F.count(quoted(column)).alias("_rows")
    )

    def count_non_null(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(value.isNotNull(), F.col("_rows"))), F.lit(0))

    parse_counts = F.array(
        *[count_non_null(DATE_PARSERS[name](F.col("_text"))) for name in layouts]
    )
    parse_counts_df = value_counts_df.groupBy(*by).agg(
        count_non_null(F.col("_text")).alias("dates"), parse_counts.alias("_readings")
    )
    max_parsed = F.array_max("_readings")
    best_layouts = F.filter(
        F.lit(list(layouts)),
        lambda _, i: (F.col("_readings")[i] == max_parsed) & (max_parsed > 0),
    )
    return parse_counts_df.select(
        *by,
        F.when(F.size(best_layouts) > 1, AMBIGUOUS)
        .otherwise(F.coalesce(F.get(best_layouts, 0), F.lit(NO_LAYOUT)))
        .alias("layout"),
        F.when(F.size(best_layouts) > 1, best_layouts)
        .otherwise(F.array())
        .alias("tied_layouts"),
        "dates",
        (F.col("dates") - max_parsed).alias("unreadable_dates"),
    )


def with_repaired_dates(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    layouts: Collection[str] = DATE_PARSERS,
) -> DataFrame:
    """Add the inferred ``layout`` of each row's group, and the date parsed with it as ``repaired_date``.

    ``repaired_date`` is a YYYY-MM-DD string, or null if the layout is none, is ambiguous or fails to
    parse the value. Null keys in ``by`` are grouped like any other value.
    """
    layouts_df = infer_layouts(rows, column, by, layouts)
    if by:
        group_key = F.struct(*by).alias("_group")
        rows = lookup_join(
            rows.drop("layout").select("*", group_key),
            layouts_df.select(group_key, "layout"),
            ["_group"],
        )
    else:
        rows = rows.withColumn("layout", F.lit(layouts_df.first().layout))
    parsed_date = parse_date_with_layout(
        F.col(quoted(column)), F.col("layout"), layouts
    )
    return rows.drop("_group", "repaired_date").withColumn(
        "repaired_date", parsed_date.cast("string")
    )


def standardise_column(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    layouts: Collection[str] = DATE_PARSERS,
) -> DataFrame:
    """Reformat the column as YYYY-MM-DD. Values without a ``repaired_date`` are left unchanged."""
    packed_df = rows.select(
        *by, quoted(column), F.struct(*map(quoted, rows.columns)).alias("_row")
    )
    standardised_value = F.coalesce(
        "repaired_date", F.col(quoted(column)).cast("string")
    )
    repaired_df = with_repaired_dates(packed_df, column, by, layouts)
    return repaired_df.select(
        F.col("_row").withField(quoted(column), standardised_value).alias("_row")
    ).select("_row.*")
