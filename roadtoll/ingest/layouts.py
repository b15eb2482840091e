"""Schema inference for source files, used to detect schema drift before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.errors import MissingColumnError
from roadtoll.functions.csv_text import clean_header, column_name, split_fields
from roadtoll.functions.text import parse_finite_number, parse_integer
from roadtoll.sources.csv_records import TITLE_LINES, read_records
from roadtoll.sources.text_files import TextFiles

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
CANDIDATE_TYPES = ["bigint", "double", "string"]


def describe_columns(files: TextFiles, title_lines: int = TITLE_LINES) -> DataFrame:
    """Profile each column of each file: raw and cleaned names, non-empty value count and inferred type.

    Records that a load would quarantine are excluded.
    """
    is_header = F.col("is_header")
    value = F.col("value")
    fields = F.when(F.isnull("record"), F.col("layout")).otherwise(
        split_fields(F.col("record"))
    )
    cells_df = (
        read_records(files, lambda header: header, title_lines)
        .filter("NOT is_unclosed")
        .withColumn("fields", fields)
        .selectExpr(
            "file_name",
            "record IS NULL AS is_header",
            "posexplode(if(size(fields) <= size(layout), fields, NULL)) AS (place, value)",
        )
    )
    type_index = (
        F.when(is_header | (value == ""), None)
        .when(parse_integer(value).isNotNull(), CANDIDATE_TYPES.index("bigint"))
        .when(parse_finite_number(value).isNotNull(), CANDIDATE_TYPES.index("double"))
        .otherwise(CANDIDATE_TYPES.index("string"))
    )

    # Aggregating a string forces a sort-based aggregation, so keep the header name in the
    # grouping key until the cells have been counted.
    counts_df = cells_df.groupBy(
        "file_name",
        "place",
        F.when(is_header, value).alias("name"),
        type_index.alias("type_no"),
    ).count()
    header_name = F.max("name")
    return counts_df.groupBy("file_name", F.expr("place + 1 AS field_no")).agg(
        header_name.alias("raw_name"),
        clean_header(header_name).alias("clean_name"),
        column_name(header_name).alias("column_name"),
        F.expr("sum(nvl2(type_no, count, 0)) AS filled_count"),
        F.get(F.lit(CANDIDATE_TYPES), F.max("type_no")).alias("inferred_type"),
    )


def read_csv_with_inferred_schema(files: TextFiles) -> DataFrame:
    """Read CSV files that start with the same header, inferring column types from the values.

    Unlike Spark's built-in reader, this splits a large file with quoted line breaks across tasks.
    Records that ingestion would quarantine raise an error here.
    """
    widest_type = F.max_by(
        "inferred_type",
        F.array_position(F.lit(CANDIDATE_TYPES), F.col("inferred_type")),
    )
    column_types_df = (
        describe_columns(files, title_lines=0)
        .groupBy("field_no", "clean_name")
        .agg(widest_type)
    )
    columns = sorted(column_types_df.collect())
    if not columns or columns[-1].field_no != len(columns):
        raise MissingColumnError("The files don't all start with the same header")

    def parse_field(field_no: int, data_type: str | None) -> Column:
        text = F.nullif(F.get("fields", field_no - 1), F.lit(""))
        return {"bigint": parse_integer(text), "double": parse_finite_number(text)}.get(
            data_type, text
        )

    records_df = read_records(files, F.size, title_lines=0).filter("record IS NOT NULL")
    split_df = records_df.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record"))))
    )
    error_message = F.format_string(
        "%s has a broken record: %s", "file_name", F.left("record", F.lit(200))
    )
    validated_df = split_df.filter(
        F.isnull(
            F.assert_true(
                F.expr("NOT is_unclosed AND size(fields) <= layout"), error_message
            )
        )
    )
    return validated_df.select(
        [
            parse_field(field_no, data_type).alias(name)
            for field_no, name, data_type in columns
        ]
    )
