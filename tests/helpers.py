"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from roadtoll.schemas import RAW_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN[]": "array<boolean>",
}


def _to_arrow_table(records, schema):
    fields = [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(records), pa.schema(fields))


def frame(spark, schema_ddl, values):
    """Create a DataFrame from a ``"name type, ..."`` schema and tuples, or plain values for a single column."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    tuples = [value if isinstance(value, tuple) else (value,) for value in values]
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(schema, row)) for row in tuples], schema)
    )


def create_raw_df(spark, table_name, records):
    """Create a raw table DataFrame from dictionaries. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(records, RAW_TABLES[table_name]))


def write_raw_file(path, table_name, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, RAW_TABLES[table_name]), path)


def write_data_dir(folder, **tables):
    """Write the given raw tables to a directory and return its path. All other raw tables are written empty."""
    for name in RAW_TABLES:
        write_raw_file(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def to_line_records(files, step=1):
    """Convert a mapping of file names to contents into one record per line."""
    return [
        {"file_name": file_name, "line_no": line_number * step, "line_text": line}
        for file_name, text in files.items()
        for line_number, line in enumerate(text.removesuffix("\n").split("\n"), start=1)
    ]


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _to_tuples(table):
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def rows(result):
    """Collect a DataFrame's rows as tuples, preserving order. Arrays are also converted to tuples."""
    return _to_tuples(result.toArrow())


def collect_column(result, expression):
    return [value for (value,) in rows(result.select(expression))]


def sort_rows(tuples):
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(tuples, key=sort_key)


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_physical_plan(result):
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sum_plan_metric(result, node_prefix, metric):
    def sum_subtree(step):
        if step.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(step.executedPlan())
        if step.nodeName().endswith("QueryStage"):
            return sum_subtree(step.plan())
        metric_value = (
            step.metrics().apply(metric).value()
            if step.nodeName().startswith(node_prefix)
            else 0
        )
        return metric_value + sum(
            sum_subtree(step.children().apply(index))
            for index in range(step.children().size())
        )

    return sum_subtree(result._jdf.queryExecution().executedPlan())


def shuffled_rows(result):
    """Return the number of shuffle records written when the DataFrame was collected or checkpointed."""
    return _sum_plan_metric(result, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(result):
    """Return the number of rows read from Parquet files when the DataFrame was collected."""
    return _sum_plan_metric(result, "Scan parquet", "numOutputRows")


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    previous_conf = {name: spark.conf.getAll.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
