"""Reading and safely overwriting Parquet and CSV tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from roadtoll import folders
from roadtoll.errors import UnsafeOverwriteError
from roadtoll.session import map_concurrently

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so cap the number of records per exported file.
CSV_RECORDS_PER_FILE = 1_000_000

# Spark reads its null token as null even when quoted, so use two Unicode noncharacters that never occur in the data.
_UNUSED_NULL_TOKEN = chr(0xFFFE) + chr(0xFFFF)

# Metadata file stored in a table's folder alongside or instead of data files. Spark's readers ignore it.
MANIFEST = "_manifest.json"

# Matches the manifest and everything Spark writes: data files, partition folders, markers and checksums.
_TABLE_FILES_GLOB = (
    f"{{{MANIFEST}*,part-*,*=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}}"
)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than table files, so that a mistyped path cannot cause data loss."""
    if folders.exists(spark, path) and not folders.all_entries_match(
        spark, path, _TABLE_FILES_GLOB
    ):
        raise UnsafeOverwriteError(f"{path} holds something other than a table")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites the table at ``path`` and writes a success marker on completion."""
    check_replaceable(df.sparkSession, path)
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing table, and return a DataFrame over the written files.

    A sorted DataFrame keeps its order across the output files when they are read in file name order.
    """
    create_overwrite_writer(df, path).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(dfs: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write DataFrames concurrently to subfolders named by their keys, and return the written tables by name."""
    spark = next(iter(dfs.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(dfs[name], folders.child(folder, name)), dfs
    )
    return dict(zip(dfs, written_dfs))


def write_csv(df: DataFrame, path: str) -> None:
    """Export a DataFrame as CSV with a header, overwriting any existing export."""
    writer = create_overwrite_writer(df, path).option(
        "maxRecordsPerFile", CSV_RECORDS_PER_FILE
    )
    writer.csv(path, lineSep="\n", **CSV_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files written by ``write_csv``, one task per file. Without a schema, all columns are strings.

    Empty fields are read as null. With ``keep_empty_text``, quoted empty fields are read as empty strings.
    """
    null_token = _UNUSED_NULL_TOKEN if keep_empty_text else ""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        lineSep="\n",
        nullValue=null_token,
        **CSV_DIALECT,
    )
