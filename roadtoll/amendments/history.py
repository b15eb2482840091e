"""Version history of each crash, with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.amendments.notices import (
    DECODED_NOTICE_SCHEMA,
    decode_notices,
    filter_active_notices,
    repartition_by_crash,
)
from roadtoll.amendments.register import OriginalCrashes
from roadtoll.operators.joins import lookup_join, shuffle_join
from roadtoll.operators.lineage import measure
from roadtoll.operators.ordering import first_row_per_key, add_row_numbers
from roadtoll.sources.numbered import ChangeLog

# When several notices for a crash have the same issue time, only the one with the highest update_id is kept.
_VERSION_KEY = ["crash_id", "issued_at"]


def _deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    return first_row_per_key(
        entries_df, _VERSION_KEY, ["update_id", "version"], descending=True
    )


def _with_next_issued_at(notices_df: DataFrame) -> DataFrame:
    """Add ``next_issue`` by self-joining on row number, since a window would send all of a crash's notices to one task."""
    numbered_df = add_row_numbers(
        notices_df, [F.col(name) for name in _VERSION_KEY], "place"
    )
    next_df = numbered_df.selectExpr(
        "crash_id", "place - 1 AS place", "issued_at AS next_issue"
    )
    return shuffle_join(numbered_df, next_df, ["crash_id", "place"], "left")


class CrashHistory(OriginalCrashes):
    """A change log of deduplicated notices, each with its ``valid_to``. Later entries supersede earlier ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._log = ChangeLog(
            spark,
            folders.child(root, "periods"),
            DECODED_NOTICE_SCHEMA | {"valid_to": "timestamp"},
        )

    def add(self, raw_notices_df: DataFrame) -> int:
        """Add notices, including late-arriving ones, and return the number of entries inserted or corrected.

        Only the crashes referenced by the notices are processed, and only changed entries are written.
        """
        incoming_df = decode_notices(raw_notices_df)
        with self.writing(), folders.scratch():
            stored_df = self._log.read()
            matched_df = lookup_join(
                stored_df,
                incoming_df.select("crash_id").distinct(),
                ["crash_id"],
                "left_semi",
            )
            affected_df, all_entries_df = (
                df.unionByName(incoming_df, allowMissingColumns=True)
                for df in (matched_df, stored_df)
            )
            periods_df = _with_next_issued_at(
                _deduplicate_entries(
                    repartition_by_crash(affected_df, among=all_entries_df)
                )
            )
            changed_entries = measure(
                periods_df.filter("version IS NULL OR NOT valid_to <=> next_issue")
            )
            if changed_entries.rows:
                self._lease.check()
                self._log.append(
                    changed_entries.frame.withColumn("valid_to", F.col("next_issue"))
                )
        return changed_entries.rows

    def versions(self) -> DataFrame:
        """Return one row per version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

        Original rows have a null ``update_id`` and ``valid_from``; current rows have a null ``valid_to``. A withdrawal
        closes a period without opening a new one. If a crash has an undated notice, its original rows are omitted.
        """
        entries_df = self._log.read()
        first_notices_df = entries_df.groupBy("crash_id").agg(
            F.min("issued_at").alias("valid_to"),
            F.bool_or(F.isnull("issued_at")).alias("has_undated"),
        )
        originals_df = lookup_join(
            self._originals.read(), first_notices_df, ["crash_id"]
        ).filter("has_undated IS NOT TRUE")
        amended_df = filter_active_notices(
            _deduplicate_entries(repartition_by_crash(entries_df))
        ).withColumnRenamed("issued_at", "valid_from")
        return amended_df.unionByName(originals_df, allowMissingColumns=True).drop(
            "has_undated", "version"
        )
