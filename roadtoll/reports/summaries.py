"""Materialized crash and fatality aggregates that answer cube queries without scanning crash records."""

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.domain import DEATHS, LGA, SA4
from roadtoll.errors import MissingInputError
from roadtoll.operators.lattice import Lattice, find_cheapest_source
from roadtoll.operators.unions import union_all
from roadtoll.reports.measures import CRASHES, FATALITIES, summed
from roadtoll.session import map_concurrently, create_small_df
from roadtoll.sources.tables import write_table
from roadtoll.warehouse.dimensions import fill_place_names
from roadtoll.warehouse.store import Warehouse

LATTICE = Lattice(
    [
        ("year", "month"),
        ("state", SA4, LGA),
        ("speed_limit", "national_road_type"),
        ("crash_type", "time_of_day"),
    ]
)

# Number of summaries to materialize in addition to the finest-grained one.
DEFAULT_NUM_SUMMARIES = 5

_FINEST_GROUPING = LATTICE.codes[-1]

# Crashes with a non-null death count in each finest-grained cell. When this drops to 0, deaths become null, not 0.
_STATED_CRASHES = "stated_crashes"

_GROUPINGS_SCHEMA = {
    "grouping_code": "string",
    "cell_count": "bigint",
    "largest_cell": "bigint",
    "pick_no": "int",
    "source_code": "string",
    "source_cells": "bigint",
}


def _path(warehouse: Warehouse, name: str) -> str:
    return folders.child(warehouse.table_path("summaries"), name)


class Summaries:
    """A warehouse's materialized summaries, accepted by the ``cube`` functions in place of a star schema.

    ``groupings`` lists every grouping with its size, its ``pick_no`` if it is materialized, and the summary
    that serves it. Summaries that were not built from the current crash records are rejected as stale.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        spark = warehouse.spark
        index_path = _path(warehouse, "groupings")
        if not folders.is_complete(spark, index_path):
            raise MissingInputError(
                f"{warehouse.root} has no summaries of its present edition"
            )
        current = spark.read.parquet(index_path).filter(
            F.col("records_id") == warehouse.write_id("crash_records")
        )
        self.groupings = current.drop("records_id")
        self._sizes = dict(
            current.filter("pick_no IS NOT NULL")
            .select("grouping_code", "cell_count")
            .collect()
        )
        if not self._sizes:
            raise MissingInputError(
                f"The summaries of {warehouse.root} are unfinished, or older than its crashes"
            )

    def smallest_with(self, columns: Collection[str]) -> DataFrame:
        """Read the smallest summary that contains all the given columns."""
        code = find_cheapest_source(LATTICE.code_for(columns), self._sizes, self._sizes)
        return self.warehouse.spark.read.parquet(_path(self.warehouse, code))


def _to_cell_deltas(crashes: DataFrame, sign: int) -> DataFrame:
    """Return each crash's delta to its finest-grained cell. A sign of 1 adds the crash and -1 retracts it."""
    return fill_place_names(crashes).selectExpr(
        *LATTICE.columns(_FINEST_GROUPING),
        f"bigint({sign}) AS {CRASHES}",
        f"{sign} * {DEATHS} AS {FATALITIES}",
        f"{sign} * bigint({DEATHS} IS NOT NULL) AS {_STATED_CRASHES}",
    )


def _sum_cells(cells: DataFrame) -> DataFrame:
    deaths = F.when(F.sum(_STATED_CRASHES) > 0, F.sum(FATALITIES))
    sums = [
        F.sum(CRASHES).alias(CRASHES),
        deaths.alias(FATALITIES),
        F.sum(_STATED_CRASHES).alias(_STATED_CRASHES),
    ]
    return (
        cells.groupBy(LATTICE.columns(_FINEST_GROUPING))
        .agg(*sums)
        .filter(F.col(CRASHES) > 0)
    )


def materialize_summaries(
    warehouse: Warehouse, picks: int = DEFAULT_NUM_SUMMARIES
) -> Summaries:
    """Materialize the finest-grained summary and the ``picks`` summaries that reduce scan cost the most.

    Existing summaries are overwritten and the crashes are scanned once. Exact sizes of all groupings are
    computed from the finest-grained summary, and only those sizes are collected to the driver. The groupings
    index is cleared first and populated last, so an interrupted build is never queried.
    """
    return _store(
        warehouse,
        _to_cell_deltas(
            warehouse.crashes(*LATTICE.columns(_FINEST_GROUPING), DEATHS), 1
        ),
        picks,
    )


def refresh_summaries(
    warehouse: Warehouse, picks: int = DEFAULT_NUM_SUMMARIES
) -> Summaries:
    """Incrementally refresh the summaries from the most recent earlier edition that has them.

    The result matches ``materialize_summaries``. For crashes amended since that edition, the old rows are
    subtracted from its finest-grained cells and the new rows are added. No other crash is re-aggregated.
    Falls back to a full rebuild if there are no earlier summaries or the crash records were fully rewritten.
    """
    previous = _find_previous_summaries(warehouse)
    if not (previous and warehouse.shares_files(previous.warehouse, "crash_records")):
        return materialize_summaries(warehouse, picks)
    old, new = warehouse.unshared_rows(previous.warehouse, "crash_records")
    previous_cells = previous.smallest_with(LATTICE.columns(_FINEST_GROUPING))
    return _store(
        warehouse,
        union_all([previous_cells, _to_cell_deltas(old, -1), _to_cell_deltas(new, 1)]),
        picks,
    )


def _find_previous_summaries(warehouse: Warehouse) -> Summaries | None:
    for edition in reversed(
        [number for number in warehouse.editions() if number < warehouse.edition]
    ):
        with suppress(MissingInputError):
            return Summaries(warehouse.as_of(edition))
    return None


def _store(warehouse: Warehouse, cell_deltas: DataFrame, picks: int) -> Summaries:
    """Aggregate cell deltas into the finest-grained summary, then select and materialize its rollups."""
    spark = warehouse.spark

    def write_groupings(rows: list[tuple]) -> None:
        groupings_df = create_small_df(spark, rows, _GROUPINGS_SCHEMA)
        versioned_df = groupings_df.withColumn(
            "records_id", F.lit(warehouse.write_id("crash_records"))
        )
        write_table(versioned_df, _path(warehouse, "groupings"))

    def write_summary(code: str) -> None:
        write_table(summed(cells, *LATTICE.columns(code)), _path(warehouse, code))

    def build_grouping_row(code: str) -> tuple:
        source = find_cheapest_source(code, chosen, sizes)
        pick_no = chosen.index(code) if code in chosen else None
        return (
            code,
            sizes[code],
            max_crashes.get(code, 0),
            pick_no,
            source,
            sizes[source],
        )

    with warehouse.writing():
        write_groupings([])
        cells = write_table(_sum_cells(cell_deltas), _path(warehouse, _FINEST_GROUPING))
        stats = (
            LATTICE.all_cells(cells, [CRASHES])
            .groupBy("grouping_code")
            .agg(F.count("*"), F.max(CRASHES))
            .collect()
        )
        sizes = dict.fromkeys(LATTICE.codes, 0) | {
            code: count for code, count, _ in stats
        }
        max_crashes = {code: maximum for code, _, maximum in stats}
        chosen = LATTICE.choose(sizes, picks)
        map_concurrently(spark, write_summary, chosen[1:])
        warehouse.check_writable()
        write_groupings([build_grouping_row(code) for code in LATTICE.codes])
    return Summaries(warehouse)
