"""Repairing stored tables: study the faults, keep a backup, rewrite, and count again.

A repair always starts from the table that is stored now, never from a backup, so it cannot undo a
later load. It writes the repaired rows aside, moves the table to the run's backups, and moves the
repaired one into its place. Done again under the same ``run_id``, it finishes what a stop cut
short, and reports the same findings as long as the table has not been written since. Findings are
stored under ``reports/<repair>`` in the warehouse.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame

from roadtoll import folders
from roadtoll.errors import MissingColumnError
from roadtoll.functions.date_layouts import DATE_PARSERS
from roadtoll.operators import date_inference
from roadtoll.operators.cleaning import normalize_column_names, to_snake_case
from roadtoll.operators.lineage import checkpoint
from roadtoll.operators.profiling import summarize_nulls, null_counts
from roadtoll.operators.unions import union_labelled
from roadtoll.operators.weights import total_weight
from roadtoll.quality import (
    age_gaps,
    location_gaps,
    repair_checks,
    star_checks,
    validity,
)
from roadtoll.session import map_concurrently
from roadtoll.sources.tables import write_tables
from roadtoll.warehouse import repairs
from roadtoll.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Repaired:
    """How many rows a repair changed, and its stored reports by name."""

    rows_changed: int
    reports: dict[str, DataFrame]


class _TableRewrite:
    """One run's replacement of one table."""

    def __init__(self, warehouse: Warehouse, name: str, run_id: str) -> None:
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._name = name
        self._backups = warehouse.backups(run_id)
        self._aside = self._backups.shelf("repaired")
        if not folders.exists(
            self._spark, warehouse.table_path(name)
        ) and self._aside.has(name):
            self._move(self._aside, warehouse)

    def _move(self, source: Warehouse, target: Warehouse, suffix: str = "") -> None:
        self._warehouse.check_writable()
        folders.rename(
            self._spark,
            source.table_path(self._name),
            target.table_path(self._name) + suffix,
        )

    def _receipt(self, holder: Warehouse) -> str:
        """The file that says that this very write of the table came from this run's backup."""
        return self._backups.path("receipts", self._name, holder.write_id(self._name))

    def _is_done(self) -> bool:
        return folders.exists(
            self._spark, self._receipt(self._warehouse)
        ) and self._backups.has(self._name)

    def _original(self) -> Warehouse:
        return self._backups if self._is_done() else self._warehouse

    def before(self) -> DataFrame:
        """The table as this run found it."""
        return self._original().stored(self._name, strict=False)

    def before_as_written(self) -> DataFrame:
        """The same, without any value read as its declared type."""
        return normalize_column_names(self._original().untyped(self._name))

    def after(self) -> DataFrame:
        """The table as it is now."""
        return self._warehouse.stored(self._name, strict=False)

    def apply(self, repair: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table by its repair. A backup of an earlier load is kept under a numbered name."""
        if self._is_done():
            return
        table = self._warehouse.untyped(self._name)
        headers = {to_snake_case(header): header for header in table.columns}
        repaired = repair(normalize_column_names(table)).withColumnsRenamed(headers)
        self._aside.write(self._name, repaired, self._warehouse.buckets(self._name))
        if not folders.exists(self._spark, self._receipt(self._aside)):
            folders.write_bytes(self._spark, self._receipt(self._aside), b"")
        if folders.exists(self._spark, self._backups.table_path(self._name)):
            earlier = folders.count_glob_matches(
                self._spark, self._backups.root, f"{self._name}.*"
            )
            self._move(self._backups, self._backups, f".{earlier + 1}")
        self._move(self._warehouse, self._backups)
        self._move(self._aside, self._warehouse)


def _as_only_writer(repair: Callable[..., Repaired]) -> Callable[..., Repaired]:
    @wraps(repair)
    def leased(
        warehouse: Warehouse, run_id: str, *arguments: object, **options: object
    ) -> Repaired:
        with warehouse.writing(f"{repair.__name__} {run_id}"):
            return repair(warehouse, run_id, *arguments, **options)

    return leased


def _write_reports(
    warehouse: Warehouse, repair: str, **reports: DataFrame
) -> dict[str, DataFrame]:
    folder = warehouse.path("reports", repair)
    log.info("Writing the findings to %s", folder)
    return write_tables(reports, folder)


def _count_fixed_faults(reports: dict[str, DataFrame]) -> int:
    counts = reports["faults"].first()
    return counts.faults_before - counts.faults_after


@_as_only_writer
def repair_ages(warehouse: Warehouse, run_id: str) -> Repaired:
    """Fill the missing ages of ``dim_driver``. A table without any is neither copied nor rewritten."""
    faults = repair_checks.age_fault_rules()
    rewrite = _TableRewrite(warehouse, "dim_driver", run_id)
    if not repair_checks.filter_faulty_rows(rewrite.before(), faults).isEmpty():
        rewrite.apply(repairs.fill_ages)
    before, after = rewrite.before(), rewrite.after()
    reports = _write_reports(
        warehouse,
        "age_repair",
        faults=repair_checks.compare(before, after, faults),
        examples=age_gaps.sample_missing_ages(before),
        age_group_medians=age_gaps.medians_by_age_group(before),
    )
    return Repaired(_count_fixed_faults(reports), reports)


@_as_only_writer
def repair_locations(warehouse: Warehouse, run_id: str) -> Repaired:
    """Fill the missing area names of ``dim_location``, and look for nulls in the other dimensions."""
    others = warehouse.tables(
        name for name in star_checks.KEYED_DIMENSIONS if name != "dim_location"
    )
    rewrite = _TableRewrite(warehouse, "dim_location", run_id)
    rewrite.apply(repairs.fill_places)
    before, after = rewrite.before(), rewrite.after()
    dimensions = warehouse.tables(["dim_location"]) | others
    counts = {name: null_counts(table) for name, table in dimensions.items()}
    nulls = checkpoint(union_labelled(counts, "table_name"))
    reports = _write_reports(
        warehouse,
        "location_repair",
        faults=repair_checks.compare(before, after, repair_checks.place_fault_rules()),
        nulls_before=null_counts(before),
        missing_patterns=location_gaps.count_location_null_patterns(before),
        missing_both_names=location_gaps.count_missing_both_areas(before),
        missing_by_group=location_gaps.count_missing_sa4_by_group(before),
        nulls_after=nulls.filter("table_name = 'dim_location'").drop("table_name"),
        dimension_column_nulls=nulls,
        dimension_nulls=summarize_nulls(nulls),
    )
    filled = reports["missing_patterns"].filter("sa4_missing OR lga_missing")
    return Repaired(total_weight(filled, "row_count"), reports)


@_as_only_writer
def repair_times(warehouse: Warehouse, run_id: str) -> Repaired:
    """Set the malformed times of ``dim_time`` to midnight, and standardise the facts' dates.

    Dates that cannot be read are left as they are, and counted in the report ``dates``.
    """
    times, facts = (
        _TableRewrite(warehouse, name, run_id) for name in ("dim_time", "fact_monthly")
    )
    fixes = {times: repairs.fix_times}
    if "date" in facts.before().columns:
        fixes[facts] = repairs.standardise_dates
    map_concurrently(
        warehouse.spark, lambda rewrite: rewrite.apply(fixes[rewrite]), fixes
    )

    before, after = times.before(), times.after()
    written = {
        name: normalize_column_names(warehouse.untyped(name))
        for name in ("dim_time", "fact_monthly")
    }
    dates = {
        name: validity.validate_date_column(rows, "date")
        for name, rows in written.items()
        if "date" in rows.columns
    }
    faults = repair_checks.time_fault_rules()
    reports = _write_reports(
        warehouse,
        "time_repair",
        faults=repair_checks.compare(before, after, faults),
        examples=repair_checks.sample_faulty_rows(before, faults),
        **({"dates": union_labelled(dates, "table_name")} if dates else {}),
    )
    return Repaired(_count_fixed_faults(reports), reports)


@_as_only_writer
def repair_dates(
    warehouse: Warehouse,
    run_id: str,
    table: str = "fact_monthly",
    column: str = "date",
    by: Sequence[str] = (),
    layouts: Collection[str] = DATE_PARSERS,
    in_place: bool = True,
) -> Repaired:
    """Infer the layout of a stored date column, for each group of ``by``, and bring its dates to YYYY-MM-DD.

    They replace the column's values, or else are added beside them as ``layout`` and ``repaired_date``.
    The report ``layouts`` has each group's layout and unreadable dates. Groups that fit several layouts
    equally well are left alone and listed in ``ambiguous``. Naming fewer ``layouts`` settles those, under
    a new ``run_id``. The figure returned counts the dates that were read.
    """
    rewrite = _TableRewrite(warehouse, table, run_id)
    if missing := {column, *by}.difference(rewrite.before_as_written().columns):
        raise MissingColumnError(f"{table} has no column {', '.join(sorted(missing))}")
    repair = (
        date_inference.standardise_column
        if in_place
        else date_inference.with_repaired_dates
    )
    rewrite.apply(lambda rows: repair(rows, column, by, layouts))

    found = checkpoint(
        date_inference.infer_layouts(rewrite.before_as_written(), column, by, layouts)
    )
    ambiguous = found.filter("size(tied_layouts) > 0").select(*by, "tied_layouts")
    reports = _write_reports(
        warehouse,
        folders.child("date_repair", table),
        layouts=found,
        ambiguous=ambiguous,
    )
    settled = found.filter("size(tied_layouts) = 0").selectExpr(
        "dates - unreadable_dates AS read"
    )
    return Repaired(total_weight(settled, "read"), reports)


def repair_day_books(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Give the stored ``day_books`` each file's layout and each entry's ISO date, and return them."""
    repair_dates(
        warehouse, run_id, "day_books", "date_text", by=["file_name"], in_place=False
    )
    return warehouse.stored("day_books")
