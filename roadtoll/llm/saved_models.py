"""Save and load trained models so that later applications can score with them.

A model consists of a few settings and of tables that may grow with its training data. The settings
are written last, so a partially written folder is never mistaken for a complete model.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders
from roadtoll.errors import UnsafeOverwriteError, MissingInputError
from roadtoll.session import create_small_df


def save_model(
    spark: SparkSession, folder: str, model_type: str, components: Mapping[str, Any]
) -> None:
    """Write a model's components (DataFrames or JSON-serializable values) to a folder that must not exist yet."""
    if folders.exists(spark, folder):
        raise UnsafeOverwriteError(f"{folder} exists already")
    table_names = [
        name
        for name, component in components.items()
        if isinstance(component, DataFrame)
    ]
    for name in table_names:
        components[name].write.parquet(folders.child(folder, "tables", name))
    values = {
        name: component
        for name, component in components.items()
        if name not in table_names
    }
    settings = json.dumps({"values": values, "tables": table_names})
    create_small_df(spark, [[settings]], {"settings": "string"}).write.text(
        folders.child(folder, model_type)
    )


def load_model(spark: SparkSession, folder: str, model_type: str) -> dict[str, Any]:
    """Load the components that ``save_model`` wrote for a model of the given type."""
    if not folders.is_complete(spark, folders.child(folder, model_type)):
        raise MissingInputError(f"There is no complete {model_type} model in {folder}")
    settings = json.loads(spark.read.text(folders.child(folder, model_type)).first()[0])
    tables = {
        name: spark.read.parquet(folders.child(folder, "tables", name))
        for name in settings["tables"]
    }
    return settings["values"] | tables
