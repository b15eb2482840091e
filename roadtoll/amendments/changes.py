"""Row-level change feed between two warehouse editions, so that a replica can sync without a full reload."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.schemas import PER_CRASH_TABLES
from roadtoll.session import map_concurrently
from roadtoll.sources.tables import write_table
from roadtoll.warehouse.store import Warehouse


def diff_table_rows(
    before: Warehouse,
    after: Warehouse,
    table_name: str,
    ignored_columns: Collection[str] = (),
) -> DataFrame:
    """Return each distinct added or removed row with its net ``row_change``: +1 per insert, -1 per delete.

    If the editions differ only by patches, only the patched crashes are compared, using lookups in the
    shared files for a few crashes or a single scan for many. Otherwise all rows are compared. In both cases,
    rows replaced by an identical row, or inserted and then deleted between the editions, are not reported.
    The comparison is null-safe and excludes repair flags and ``ignored_columns``.
    """
    # toDF strips the table qualifiers from the columns, which would otherwise make the union lose its bucketing.
    old_df, new_df = (
        df.toDF(*df.columns).drop(*ignored_columns)
        for df in after.unshared_rows(before, table_name)
    )
    signed_df = old_df.withColumn("row_change", F.lit(-1)).unionByName(
        new_df.withColumn("row_change", F.lit(1))
    )
    return (
        signed_df.groupBy(new_df.columns)
        .agg(F.sum("row_change").alias("row_change"))
        .filter("row_change != 0")
    )


def export_changes(
    before: Warehouse,
    after: Warehouse,
    output_dir: str,
    table_names: Collection[str] = PER_CRASH_TABLES,
) -> dict[str, DataFrame]:
    """Write each table's diff to a subdirectory named after it, overwriting any earlier export, and read it back."""

    def export_table(table_name: str) -> DataFrame:
        return write_table(
            diff_table_rows(before, after, table_name),
            folders.child(output_dir, table_name),
        )

    return dict(
        zip(table_names, map_concurrently(after.spark, export_table, table_names))
    )
