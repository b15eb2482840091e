"""End-to-end warehouse refresh that can resume after an interruption."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.plans import repair
from roadtoll.plans.audit import audit_warehouse
from roadtoll.plans.fact_tables import build_keyed_fact
from roadtoll.plans.load import load_warehouse
from roadtoll.plans.publish import mine_warehouse, publish_reports
from roadtoll.schemas import STAR_TABLES
from roadtoll.session import map_concurrently, create_small_df
from roadtoll.sources.numbered import AppendTable
from roadtoll.sources.raw import RawTables
from roadtoll.warehouse.store import Warehouse

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = {"stage_no": "int", "stage_name": "string", "amount": "bigint"}


def _build_stages(
    raw: RawTables, warehouse: Warehouse, run_id: str
) -> dict[str, Callable[[], int]]:
    """Build the stages in execution order. Each stage returns a single metric to record in the journal."""
    state_populations = raw("state_populations")
    season_labels = raw("season_labels")

    def load_and_count_rows() -> int:
        load_warehouse(raw, warehouse)
        return sum(
            map_concurrently(
                warehouse.spark, lambda name: warehouse.table(name).count(), STAR_TABLES
            )
        )

    def audit_and_count_bad_times() -> int:
        reports = audit_warehouse(warehouse, warehouse.path("reports", "audit"))
        return reports["time_validity"].first().bad_times

    def publish_and_count_rows() -> int:
        summary = publish_reports(
            warehouse, warehouse.path("reports", "analysis"), season_labels
        )
        return summary.agg(F.sum("row_count")).first()[0]

    return {
        "warehouse_load": load_and_count_rows,
        "driver_age_repair": lambda: repair.repair_ages(warehouse, run_id).rows_changed,
        "location_missing_repair": lambda: repair.repair_locations(
            warehouse, run_id
        ).rows_changed,
        "time_repair": lambda: repair.repair_times(warehouse, run_id).rows_changed,
        "keyed_fact_build": lambda: build_keyed_fact(
            warehouse, state_populations
        ).count(),
        "quality_audit": audit_and_count_bad_times,
        "analysis_reports_run": publish_and_count_rows,
        "association_mining": lambda: mine_warehouse(
            warehouse, warehouse.path("mining")
        ).baskets,
    }


def refresh_warehouse(raw: RawTables, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Run the load, repair, keyed fact, audit, reporting and mining stages, and return the run's journal.

    A stage is recorded in the journal only after its last write. Rerunning with the same
    ``run_id`` skips completed stages and restarts the first incomplete one, so no stage reads a
    partially written table. Stage errors propagate to the caller. The writer lease is held for the
    whole run, so no other job can write to the warehouse between stages.
    """
    stages = _build_stages(raw, warehouse, run_id)
    journal = AppendTable(
        warehouse.spark, warehouse.path("runs", run_id), JOURNAL_SCHEMA
    )
    with warehouse.writing(run_id):
        completed_stages = journal.numbers()
        for stage_no, (name, run_stage) in enumerate(stages.items(), start=1):
            if stage_no in completed_stages:
                log.info("Stage %d, %s, is already done", stage_no, name)
                continue
            log.info("Starting stage %d, %s", stage_no, name)
            entry = create_small_df(
                warehouse.spark, [(stage_no, name, run_stage())], JOURNAL_SCHEMA
            )
            warehouse.check_writable()
            journal.append(stage_no, entry)
    return journal.read().orderBy("stage_no")
