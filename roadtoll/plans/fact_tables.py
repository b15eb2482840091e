"""Build the keyed fact table and register it in the catalog for SQL users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.text import literal, quoted
from roadtoll.operators.integrity import count_key_violations
from roadtoll.schemas import DECLARED_FACT, to_ddl
from roadtoll.sources.tables import check_replaceable
from roadtoll.warehouse import facts
from roadtoll.warehouse.star import Star, keyed_facts
from roadtoll.warehouse.store import Warehouse

FACT_TABLE_NAME = "fact_table"

# Warehouse tables that the keyed fact table is built from.
KEYED_FACT_INPUTS = ("crash_records", "dim_driver", "dim_lga", "dim_season")

# Maps each foreign key of the catalog table to the dimension table and key expression it references.
FOREIGN_KEYS = {
    "time_id": ("dim_time", "year * 100L + month"),
    "season_id": ("dim_season", "season_id"),
    "location_id": ("dim_location", "crash_id"),
    "crash_type_id": ("dim_crash_type", "crash_id"),
    "road_condition_id": ("dim_road_condition", "crash_id"),
    "vehicle_id": ("dim_vehicle", "crash_id"),
    "driver_id": ("dim_driver", "driver_id"),
    "lga_id": ("dim_lga", "lga_id"),
}


def build_keyed_fact(
    warehouse: Warehouse, state_populations_df: DataFrame
) -> DataFrame:
    """Write ``fact_keyed`` alongside ``fact_monthly``, overwriting any existing version, and return it."""
    with warehouse.writing():
        warehouse.write("fact_keyed", keyed_facts(warehouse, state_populations_df))
    return warehouse.table("fact_keyed")


def recreate_fact_table(
    star: Star, state_populations_df: DataFrame, location: str
) -> DataFrame:
    """Drop, recreate and populate ``fact_table`` in the current database, then validate its keys.

    Spark doesn't enforce key constraints, so the result reports violations of the primary key and each foreign key.
    """
    spark = star.spark
    check_replaceable(spark, location)
    dimensions = star.tables(table_name for table_name, _ in FOREIGN_KEYS.values())
    fact_df = facts.to_declared_schema(
        star.table("fact_keyed"), dimensions["dim_driver"]
    )

    qualified_name = f"{quoted(spark.catalog.currentDatabase())}.{FACT_TABLE_NAME}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({to_ddl(DECLARED_FACT)}) USING parquet LOCATION {literal(location)}"
    )
    fact_df.write.insertInto(qualified_name, overwrite=True)

    written_df = spark.table(qualified_name)
    referenced_keys = {
        "fact_id": written_df.select("fact_id"),
        "population_id": state_populations_df.select("population_id"),
        **{
            key: dimensions[parent].select(F.expr(key_expr))
            for key, (parent, key_expr) in FOREIGN_KEYS.items()
        },
    }
    return count_key_violations(written_df, referenced_keys)
