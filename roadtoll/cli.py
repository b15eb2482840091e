"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtoll import catalog, folders
from roadtoll.amendments.changes import export_changes
from roadtoll.amendments.history import CrashHistory
from roadtoll.amendments.register import CrashRegister
from roadtoll.amendments.star import apply_amendments, compare_editions
from roadtoll.amendments.totals import MonthlyTotals
from roadtoll.errors import RoadtollError
from roadtoll.functions.date_layouts import DATE_PARSERS
from roadtoll.ingest.layouts import read_csv_with_inferred_schema
from roadtoll.operators.unions import union_labelled
from roadtoll.plans import fact_tables, load, publish, repair
from roadtoll.plans.audit import audit_warehouse
from roadtoll.plans.csv_import import import_csv_warehouse
from roadtoll.plans.places import conform_places
from roadtoll.plans.rebuild import rebuild_warehouse
from roadtoll.plans.refresh import refresh_warehouse
from roadtoll.plans.validate import publish_validated
from roadtoll.quality.table_report import build_table_report
from roadtoll.reports import circumstances, cube, dashboard
from roadtoll.reports.summaries import (
    DEFAULT_NUM_SUMMARIES,
    Summaries,
    refresh_summaries,
)
from roadtoll.session import build_session
from roadtoll.sources import text_files
from roadtoll.sources.raw import raw_tables_from_folder, read_raw
from roadtoll.sources.tables import write_table
from roadtoll.streaming.crash_load import CrashLoad
from roadtoll.streaming.feeds import FileFeed
from roadtoll.streaming.notices import NoticeUpsert, QualityMonitor
from roadtoll.streaming.victim_join import VictimCrashJoin
from roadtoll.warehouse.store import FILE_FORMATS, Warehouse

log = logging.getLogger("roadtoll")

REPAIRS = {
    "ages": repair.repair_ages,
    "locations": repair.repair_locations,
    "times": repair.repair_times,
}

# Maps each stream name to its job class and input feeds.
STREAMS = {
    "crashes": (CrashLoad, ["crashes"]),
    "notices": (NoticeUpsert, ["crash_updates"]),
    "quality": (QualityMonitor, ["crash_updates"]),
    "victims": (VictimCrashJoin, ["crashes", "fatalities"]),
}


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.format)


def _read_season_labels(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.season_labels) if args.season_labels else None


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the warehouse from a folder of raw tables."""
    load.load_warehouse(
        raw_tables_from_folder(spark, args.data), _warehouse(spark, args)
    )
    return load.collect_table_stats(_warehouse(spark, args))


def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the warehouse from a folder of incoming CSV files and population reports."""
    load.load_from_files(args.inbox, _warehouse(spark, args))
    return load.collect_table_stats(_warehouse(spark, args))


def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the ten warehouse tables from another tool's CSV export."""
    return import_csv_warehouse(args.csv, _warehouse(spark, args))


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the crash records, keyed facts and reports from the ten tables, and list the ambiguous ids."""
    populations_df = read_raw(spark, args.data, "state_populations")
    return rebuild_warehouse(
        _warehouse(spark, args), populations_df, _read_season_labels(spark, args)
    ).ambiguous_ids


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each table's storage layout and the folders it depends on."""
    return _warehouse(spark, args).status()


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish crashes that pass validation, along with their victims, and quarantine the rest."""
    return publish_validated(
        raw_tables_from_folder(spark, args.data), args.output
    ).failures


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Back up a stored table and repair it."""
    return REPAIRS[args.repair](_warehouse(spark, args), args.run_id).reports["faults"]


def _repair_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the format of a stored date column, back up the table and normalize its dates to ISO format."""
    repair_args = (args.table, args.column, args.by, args.layouts)
    return repair.repair_dates(
        _warehouse(spark, args), args.run_id, *repair_args, not args.beside
    ).reports["layouts"]


def _conform_places(spark: SparkSession, args: Namespace) -> DataFrame:
    """Standardize area names and show the spellings that were remapped."""
    warehouse = _warehouse(spark, args)
    conform_places(warehouse)
    return (
        warehouse.table("place_spellings")
        .filter("spelling != clean_lga_name")
        .orderBy("row_count", ascending=False)
    )


def _keyed_fact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the keyed fact table."""
    populations_df = read_raw(spark, args.data, "state_populations")
    return fact_tables.build_keyed_fact(_warehouse(spark, args), populations_df)


def _declare_fact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate the catalog table fact_table from the keyed facts, and check its keys."""
    warehouse = _warehouse(spark, args)
    populations_df = read_raw(spark, args.data, "state_populations")
    with warehouse.writing():
        return fact_tables.recreate_fact_table(
            warehouse, populations_df, warehouse.path(fact_tables.FACT_TABLE_NAME)
        )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write data quality reports for the warehouse."""
    return audit_warehouse(_warehouse(spark, args), args.output)["summary"]


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the eight standard reports."""
    return publish.publish_reports(
        _warehouse(spark, args), args.output, _read_season_labels(spark, args)
    )


def _summarise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Materialize the summary tables that most reduce cube query scans, or refresh them after amendments."""
    groupings_df = refresh_summaries(_warehouse(spark, args), args.picks).groupings
    return groupings_df.filter("pick_no IS NOT NULL").orderBy("pick_no")


def _cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate crashes and deaths by the given dimensions, using the smallest summary table that covers the query."""
    filters: dict[str, list[str]] = {}
    for dimension, _, member in (condition.partition("=") for condition in args.where):
        filters.setdefault(dimension, []).append(member)
    totals_df = cube.query_cube(Summaries(_warehouse(spark, args)), args.by, filters)
    return totals_df.orderBy(totals_df.columns)


def _mine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the baskets and mine the strongest association rules."""
    return publish.mine_warehouse(_warehouse(spark, args), args.output).rules


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one denormalized row per crash for dashboard tools."""
    return write_table(dashboard.flatten(_warehouse(spark, args)), args.output)


def _victims(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one denormalized row per victim, including all crash attributes."""
    return write_table(
        circumstances.denormalize_victims(_warehouse(spark, args)), args.output
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every stage from loading to mining, or resume an interrupted run."""
    return refresh_warehouse(
        raw_tables_from_folder(spark, args.data), _warehouse(spark, args), args.run_id
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse's tables."""
    _warehouse(spark, args).register_views()
    return spark.sql(args.statement)


def _amend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge amendment notices into a crash register, and show the months whose totals changed."""
    register = CrashRegister(spark, folders.child(args.output, "register"))
    register.start(read_raw(spark, args.data, "crashes"))
    totals = MonthlyTotals(spark, folders.child(args.output, "monthly_totals"))
    return totals.apply(register, read_raw(spark, args.data, "crash_updates")).filter(
        "changed"
    )


def _amend_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply amendment notices to all warehouse tables as a single new edition."""
    before = _warehouse(spark, args)
    raw_tables = raw_tables_from_folder(spark, args.data)
    return compare_editions(
        before, apply_amendments(before, raw_tables, raw_tables("crash_updates"))
    )


def _changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export and count the rows added to or removed from the per-crash dimensions since a given edition."""
    warehouse = _warehouse(spark, args)
    changes_by_table = export_changes(
        warehouse.as_of(args.since), warehouse, args.output
    )
    counts_by_table = {
        name: changes_df.groupBy("row_change").count()
        for name, changes_df in changes_by_table.items()
    }
    return union_labelled(counts_by_table, "table_name")


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add amendment notices to the stored crash version history."""
    history = CrashHistory(spark, args.output)
    history.start(read_raw(spark, args.data, "crashes"))
    history.add(read_raw(spark, args.data, "crash_updates"))
    return history.versions()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream files from the inbox's subfolders, resuming where the last run stopped."""
    job_class, feed_names = STREAMS[args.stream]
    job = job_class(spark, args.output)
    job.run(
        *[FileFeed(folders.child(args.inbox, name)) for name in feed_names],
        every=args.every
    )
    return job.result()


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a Parquet table or a CSV with a header. The CSV schema is inferred."""
    if args.format == "csv":
        return build_table_report(
            read_csv_with_inferred_schema(text_files.from_folder(spark, args.table)),
            args.key,
        )
    return build_table_report(spark.read.parquet(args.table), args.key)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the named queries on a folder of raw tables."""
    result_df = catalog.queries()[args.query](spark, args.data)
    return write_table(result_df, args.save) if args.save else result_df


_ARGUMENT_SPECS = {
    "--data": {
        "required": True,
        "help": "folder of raw tables, each named <table>.parquet",
    },
    "--csv": {
        "required": True,
        "help": "folder with a file or folder of CSV for each table",
    },
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder for each kind of arriving file",
    },
    "--warehouse": {"required": True, "help": "folder of the stored warehouse"},
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "format of the stored tables",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--run-id": {
        "required": True,
        "help": "name of this run; give the same one to resume it",
    },
    "--season-labels": {"help": "Parquet table of season spellings"},
    "--every": {
        "help": "keep running, and look for new files at this interval, such as '1 minute'"
    },
    "--save": {"help": "folder to store the result in, as Parquet"},
    "--key": {"help": "column that should be unique"},
    "--table": {"default": "fact_monthly", "help": "name of a stored table"},
    "--column": {"default": "date", "help": "its column of dates"},
    "--layouts": {
        "nargs": "+",
        "choices": DATE_PARSERS,
        "default": list(DATE_PARSERS),
        "help": "the layouts to consider",
    },
    "--beside": {
        "action": "store_true",
        "help": "add the repaired dates as a column, and keep the written ones",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "columns to group by",
    },
    "--where": {
        "nargs": "+",
        "default": [],
        "metavar": "DIMENSION=MEMBER",
        "help": "the members to keep",
    },
    "--picks": {
        "type": int,
        "default": DEFAULT_NUM_SUMMARIES,
        "help": "summaries to store beside the finest",
    },
    "--since": {
        "type": int,
        "required": True,
        "help": "number of an earlier edition, as status gave it",
    },
    "table": {"help": "file or folder"},
    "repair": {"choices": REPAIRS},
    "stream": {"choices": STREAMS},
    "statement": {"help": "the SQL text"},
    "query": {
        "choices": catalog.queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}

_WAREHOUSE_ARGUMENTS = ("--warehouse", "--format")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame], Sequence[str]]
] = {
    "load": (_load, ["--data", *_WAREHOUSE_ARGUMENTS]),
    "load-files": (_load_files, ["--inbox", *_WAREHOUSE_ARGUMENTS]),
    "import-csv": (_import_csv, ["--csv", *_WAREHOUSE_ARGUMENTS]),
    "rebuild": (_rebuild, ["--data", *_WAREHOUSE_ARGUMENTS, "--season-labels"]),
    "status": (_status, _WAREHOUSE_ARGUMENTS),
    "validate": (_validate, ["--data", "--output"]),
    "repair": (_repair, ["repair", *_WAREHOUSE_ARGUMENTS, "--run-id"]),
    "repair-dates": (
        _repair_dates,
        [
            *_WAREHOUSE_ARGUMENTS,
            "--run-id",
            "--table",
            "--column",
            "--by",
            "--layouts",
            "--beside",
        ],
    ),
    "conform-places": (_conform_places, _WAREHOUSE_ARGUMENTS),
    "keyed-fact": (_keyed_fact, ["--data", *_WAREHOUSE_ARGUMENTS]),
    "declare-fact": (_declare_fact, ["--data", *_WAREHOUSE_ARGUMENTS]),
    "audit": (_audit, [*_WAREHOUSE_ARGUMENTS, "--output"]),
    "report": (_report, [*_WAREHOUSE_ARGUMENTS, "--output", "--season-labels"]),
    "summarise": (_summarise, [*_WAREHOUSE_ARGUMENTS, "--picks"]),
    "cube": (_cube, [*_WAREHOUSE_ARGUMENTS, "--by", "--where"]),
    "mine": (_mine, [*_WAREHOUSE_ARGUMENTS, "--output"]),
    "dashboard": (_dashboard, [*_WAREHOUSE_ARGUMENTS, "--output"]),
    "victims": (_victims, [*_WAREHOUSE_ARGUMENTS, "--output"]),
    "refresh": (_refresh, ["--data", *_WAREHOUSE_ARGUMENTS, "--run-id"]),
    "sql": (_sql, ["statement", *_WAREHOUSE_ARGUMENTS]),
    "amend": (_amend, ["--data", "--output"]),
    "amend-warehouse": (_amend_warehouse, ["--data", *_WAREHOUSE_ARGUMENTS]),
    "changes": (_changes, [*_WAREHOUSE_ARGUMENTS, "--since", "--output"]),
    "history": (_history, ["--data", "--output"]),
    "stream": (_stream, ["stream", "--inbox", "--output", "--every"]),
    "profile": (_profile, ["table", "--format", "--key"]),
    "query": (_query, ["query", "--data", "--save"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "roadtoll", description="A warehouse of fatal road crashes on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its result. Return exit code 0 on success or 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        )
        args.job(spark, args).show(args.show, truncate=60)
    except RoadtollError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The job %s failed", args.command)
        return 1
    return 0
