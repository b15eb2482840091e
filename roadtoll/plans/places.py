"""Write conformed place names alongside the location dimension."""

from pyspark.sql import DataFrame

from roadtoll.warehouse.places import place_spellings, with_clean_places
from roadtoll.warehouse.store import Warehouse


def conform_places(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``place_spellings`` and ``dim_location_conformed``, and return the latter.

    ``dim_location`` keeps the source spellings. Both output tables belong to the current warehouse
    version, so they must be rebuilt after a load or an amendment.
    """
    locations_df = warehouse.table("dim_location")
    with warehouse.writing():
        warehouse.write("place_spellings", place_spellings(locations_df))
        conformed_df = with_clean_places(
            locations_df, warehouse.table("place_spellings")
        )
        warehouse.write(
            "dim_location_conformed", conformed_df, warehouse.buckets("dim_location")
        )
    return warehouse.table("dim_location_conformed")
