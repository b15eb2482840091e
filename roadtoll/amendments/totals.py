"""Materialized monthly totals, maintained incrementally from the crash register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.amendments.register import CrashRegister
from roadtoll.domain import DEATHS
from roadtoll.functions.calendar import is_valid_month
from roadtoll.operators.joins import broadcast_if_small
from roadtoll.operators.unions import union_all
from roadtoll.sources.numbered import SnapshotTable

_MONTH_KEY = ["year", "month"]
_MEASURES = ["crashes", "fatalities"]
_SCHEMA = dict.fromkeys(_MONTH_KEY, "int") | dict.fromkeys(_MEASURES, "bigint")


def _signed_contributions(crashes_df: DataFrame, sign: int) -> DataFrame:
    valid_df = crashes_df.filter(is_valid_month(F.col("month")))
    return valid_df.selectExpr(
        *_MONTH_KEY,
        f"bigint({sign}) AS crashes",
        f"{sign} * coalesce({DEATHS}, 0) AS fatalities",
    )


class MonthlyTotals:
    """Crash and fatality counts per month. Snapshot versions match the register's version numbers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = SnapshotTable(spark, root, _SCHEMA)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the totals for each month with at least one crash."""
        return self._table.read(as_of)

    def refresh(self, register: CrashRegister) -> bool:
        """Update the totals to the register's current version. Return True if they were out of date.

        The first refresh aggregates all crashes. Later refreshes are incremental: for each crash amended
        since the last refresh, the old rows are subtracted and the new rows are added.
        """
        target_version = register.version()
        last_version = max(self._table.numbers(), default=None)
        if target_version == last_version:
            return False
        if last_version is None:
            contribution_dfs = [
                _signed_contributions(register.crashes(target_version), 1)
            ]
        else:
            ids_df = broadcast_if_small(
                register.amended_ids(last_version, target_version)
            )
            old_df, new_df = (
                register.crashes(version, ids_df)
                for version in (last_version, target_version)
            )
            contribution_dfs = [
                self.read(),
                _signed_contributions(old_df, -1),
                _signed_contributions(new_df, 1),
            ]
        totals_df = (
            union_all(contribution_dfs)
            .groupBy(_MONTH_KEY)
            .agg(*[F.sum(name).alias(name) for name in _MEASURES])
        )
        self._table.write(target_version, totals_df.filter("crashes > 0"))
        return True

    def apply(self, register: CrashRegister, raw_notices_df: DataFrame) -> DataFrame:
        """Merge notices into an initialized register, refresh the totals, and return a before/after comparison."""
        with register.writing():
            self.refresh(register)
            previous_version = register.version()
            register.merge(raw_notices_df)
            self.refresh(register)
            return self.changes_since(previous_version)

    def changes_since(self, version: int) -> DataFrame:
        """Return each month's totals at ``version`` and at the latest version, with a ``changed`` flag."""
        before_df, after_df = (
            totals_df.withColumnsRenamed(
                {name: f"{name}_{suffix}" for name in _MEASURES}
            )
            for suffix, totals_df in [
                ("before", self.read(version)),
                ("after", self.read()),
            ]
        )
        changed_expr = (
            "crashes_before != crashes_after OR fatalities_before != fatalities_after"
        )
        return (
            before_df.join(after_df, _MONTH_KEY, "full")
            .fillna(0)
            .withColumn("changed", F.expr(changed_expr))
        )
