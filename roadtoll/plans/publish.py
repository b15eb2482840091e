"""Publish the standard reports and association rules from a persisted warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadtoll import folders
from roadtoll.mining import baskets, victim_rules
from roadtoll.operators.lineage import materialize
from roadtoll.operators.unions import union_labelled
from roadtoll.operators.weights import total_weight
from roadtoll.reports import standard
from roadtoll.reports.measures import RATE, TOTALS
from roadtoll.session import run_concurrently
from roadtoll.sources.tables import write_table, write_tables
from roadtoll.warehouse.store import Warehouse

# Warehouse tables required by the reporting and rule mining jobs.
REPORT_INPUTS = ("crash_records", "dim_driver")
MINING_INPUTS = ("dim_vehicle", "dim_driver", "dim_location")


def _summarize_report(report: DataFrame) -> DataFrame:
    return report.selectExpr(
        "count(*) AS row_count",
        *[f"coalesce(sum({name}), 0) AS {name}" for name in TOTALS],
        f"double(max({RATE if RATE in report.columns else 'NULL'})) AS top_rate",
    )


def publish_reports(
    warehouse: Warehouse, report_dir: str, season_labels: DataFrame | None = None
) -> DataFrame:
    """Write the eight standard reports, preserving their sort order, and return a summary row for each.

    Also registers the warehouse tables as views for ad hoc SQL queries.
    """
    warehouse.register_views()
    if season_labels is None:
        season_labels = standard.default_season_labels(warehouse.spark)
    reports = {
        "rate_by_vehicle_type": standard.by_vehicle_type(warehouse),
        "rate_by_demographics": standard.by_demographics(warehouse),
        "rate_by_state": standard.by_state(warehouse),
        "rate_by_time_of_day": standard.by_time_of_day(warehouse),
        "yearly_trend": standard.by_year(warehouse),
        "rate_by_holiday": standard.by_holiday(warehouse),
        "rate_by_season_state_demographics": standard.by_season_state_demographics(
            warehouse
        ),
        "rate_by_clean_season": standard.by_clean_season(warehouse, season_labels),
    }
    published = write_tables(reports, report_dir)
    return union_labelled(
        {name: _summarize_report(df) for name, df in published.items()}, "report_name"
    )


@dataclass(frozen=True)
class MiningResult:
    """The exported basket count and the persisted top association rules."""

    baskets: int
    rules: DataFrame


def mine_warehouse(warehouse: Warehouse, output_dir: str) -> MiningResult:
    """Export the baskets as CSV to ``transactions`` and write the top association rules to ``rules``."""
    weighted_baskets = materialize(baskets.build_weighted_baskets(warehouse))
    _, basket_count, rules = run_concurrently(
        warehouse.spark,
        lambda: baskets.export_transactions(
            weighted_baskets, folders.child(output_dir, "transactions")
        ),
        lambda: total_weight(weighted_baskets, "baskets"),
        lambda: write_table(
            victim_rules.mine_top_rules(weighted_baskets),
            folders.child(output_dir, "rules"),
        ),
    )
    return MiningResult(basket_count, rules)
