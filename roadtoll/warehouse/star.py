"""The star schema interface used by analyses, and the derivation of its tables from raw tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.ingest import population_reports
from roadtoll.operators.cleaning import row_hash
from roadtoll.operators.joins import JoinFunction, skew_safe_join
from roadtoll.operators.lineage import measure
from roadtoll.schemas import CLEAN_CRASHES
from roadtoll.session import map_concurrently, run_concurrently
from roadtoll.sources.buckets import Buckets
from roadtoll.sources.raw import RawTables, raw_tables_from_folder
from roadtoll.warehouse import dimensions, facts, staging

VICTIM_GROUP = ("age_group", "gender")


class Star(ABC):
    """Read interface to the star schema for reporting, audit and mining jobs."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a dimension or fact table with its declared schema."""

    @abstractmethod
    def crashes(self, *columns: str) -> DataFrame:
        """Select columns from the cleaned crashes, which are deduplicated by full row rather than by crash id."""

    @abstractmethod
    def people(self) -> DataFrame:
        """Return the rows of ``dim_driver`` without the surrogate key."""

    @abstractmethod
    def lga_populations(self) -> DataFrame:
        """Return the rows of ``dim_lga`` without the surrogate key."""

    @abstractmethod
    def victim_groups(self) -> DataFrame:
        """Return the distinct victim age group and gender pairs per crash id, for joining to crashes."""

    @abstractmethod
    def aligned(self, *names: str) -> list[tuple[DataFrame, ...]]:
        """Split tables identically by crash id so that matching splits can be joined. Victim ids may be omitted.

        A stored warehouse separates the hot keys so that the remaining keys join without a shuffle.
        """

    def joins(self, *names: str) -> list[JoinFunction]:
        """Return the strategy for joining each ``aligned`` split to a lookup table on crash id."""
        return [skew_safe_join]

    def id_join(self, *names: str) -> JoinFunction:
        """Return the strategy for joining the full tables on crash id."""
        return skew_safe_join

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables concurrently and return them keyed by name."""
        names = list(names)
        return dict(zip(names, map_concurrently(self.spark, self.table, names)))


class DerivedStar(Star):
    """A star schema derived from raw tables. Tables are read and built on demand.

    If stored ``crash_records`` are given, the other tables are built from them instead of the raw crashes.
    If they are stored in ``buckets``, victims are repartitioned to match, which avoids shuffling the crashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        crash_records: DataFrame | None = None,
        buckets: Buckets | None = None,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self._records = crash_records
        self._buckets = buckets
        self._tables = {} if crash_records is None else {"crash_records": crash_records}

    @cached_property
    def cleaned_crashes(self) -> DataFrame:
        """Cleaned crash rows in the reporting period, including duplicates."""
        return staging.clean_rows(self.raw("crashes"))

    @cached_property
    def counted_crashes(self) -> DataFrame:
        """Cleaned crash rows, with the number of source rows each represents in ``copies``."""
        return (
            self.cleaned_crashes.withColumn("copies", F.lit(1))
            if self._records is None
            else self._records
        )

    @cached_property
    def staged_crashes(self) -> DataFrame:
        """Cleaned crash rows with a standardized time and date."""
        return staging.stage_crashes(self.cleaned_crashes)

    @cached_property
    def cleaned_fatalities(self) -> DataFrame:
        """Cleaned victim rows in the reporting period, including duplicates."""
        return staging.clean_rows(self.raw("fatalities"))

    @cached_property
    def victims(self) -> DataFrame:
        """Cleaned victim rows that have a matching cleaned crash."""
        return staging.stage_victims(self.cleaned_fatalities, self.cleaned_crashes)

    @cached_property
    def unfilled_people(self) -> DataFrame:
        """Distinct victims, before missing ages are imputed."""
        return dimensions.unfilled_people(self.cleaned_fatalities, self.cleaned_crashes)

    @cached_property
    def unfilled_locations(self) -> DataFrame:
        """Distinct crash locations, before missing names are filled."""
        return dimensions.build_unfilled_location(self.cleaned_crashes)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = _BUILDERS[name](self)
        return self._tables[name]

    def aligned(self, *names: str) -> list[tuple[DataFrame, ...]]:
        return [
            tuple(
                self.people() if name == "dim_driver" else self.table(name)
                for name in names
            )
        ]

    def crashes(self, *columns: str) -> DataFrame:
        return self.table("crash_records").select(*columns)

    def people(self) -> DataFrame:
        return self._people

    def lga_populations(self) -> DataFrame:
        report_df = population_reports.lga_populations(
            measure(self.raw("lga_report_lines")).frame
        )
        return dimensions.lga_populations(self.counted_crashes, report_df)

    def victim_groups(self) -> DataFrame:
        return self.cleaned_fatalities.select("crash_id", *VICTIM_GROUP).distinct()

    @cached_property
    def _people(self) -> DataFrame:
        if buckets := self._buckets:
            return dimensions.people(
                buckets.gather(self.cleaned_fatalities),
                self.counted_crashes,
                buckets.join,
            )
        return dimensions.people(self.cleaned_fatalities, self.counted_crashes)


def crash_records(cleaned_crashes: DataFrame) -> DataFrame:
    """Deduplicate crash rows, adding an occurrence count (``copies``) and a row hash for partitioning."""
    deduplicated_df = cleaned_crashes.groupBy(*CLEAN_CRASHES).agg(
        F.count("*").alias("copies")
    )
    return deduplicated_df.withColumn("record_hash", row_hash(list(CLEAN_CRASHES)))


def keyed_facts(star: Star, state_populations: DataFrame) -> DataFrame:
    """Build the keyed fact table from a star schema."""
    seasons = star.table("dim_season")
    crashes = star.crashes(*facts.KEYED_SOURCE_COLUMNS)
    people, lgas = run_concurrently(
        star.spark, star.people, lambda: star.table("dim_lga")
    )
    return facts.build_keyed_facts(
        crashes,
        people,
        lgas,
        seasons,
        state_populations,
        star.id_join("crash_records", "dim_driver"),
    )


def _build_population_dimension(star: DerivedStar) -> DataFrame:
    report_df = population_reports.extract_remoteness_populations(
        star.raw("remoteness_report_lines")
    )
    return dimensions.population(star.counted_crashes, report_df)


_BUILDERS: dict[str, Callable[[DerivedStar], DataFrame]] = {
    "dim_location": lambda star: dimensions.build_location(star.counted_crashes),
    "dim_vehicle": lambda star: dimensions.vehicle(star.counted_crashes),
    "dim_road_condition": lambda star: dimensions.build_road_condition(
        star.counted_crashes
    ),
    "dim_driver": lambda star: dimensions.driver(star.people()),
    "dim_time": lambda star: dimensions.time(
        staging.stage_crashes(star.counted_crashes)
    ),
    "dim_population": _build_population_dimension,
    "dim_lga": lambda star: dimensions.lga(star.lga_populations()),
    "dim_crash_type": lambda star: dimensions.crash_type(star.counted_crashes),
    "dim_season": lambda star: dimensions.season(star.counted_crashes),
    "fact_monthly": lambda star: facts.build_monthly_facts(star.counted_crashes),
    "crash_records": lambda star: crash_records(
        staging.clean_and_repartition(star.raw("crashes"))
    ),
    "fact_keyed": lambda star: keyed_facts(star, star.raw("state_populations")),
}


def derive_star(spark: SparkSession, data_dir: str) -> DerivedStar:
    """Create a star schema backed by a directory of raw tables."""
    return DerivedStar(spark, raw_tables_from_folder(spark, data_dir))
