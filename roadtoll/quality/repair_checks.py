"""Data quality rules for the faults that repairs target, and before/after comparison of a repair."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import LGA, SA4
from roadtoll.functions.clock import is_malformed_time
from roadtoll.operators.ordering import ascending
from roadtoll.quality.validity import MAX_EXAMPLES


class FaultRule(NamedTuple):
    """A condition that flags a faulty value, and the helper column that can be used to impute it."""

    condition: Column
    helper: str


def age_fault_rules() -> dict[str, FaultRule]:
    """Return the rule for a null or NaN age, with the age group as its helper column."""
    return {"age": FaultRule(F.isnull("age") | F.isnan("age"), "age_group")}


def place_fault_rules() -> dict[str, FaultRule]:
    """Return the rules for null SA4 and LGA names, each with the other as its helper column."""
    return {SA4: FaultRule(F.isnull(SA4), LGA), LGA: FaultRule(F.isnull(LGA), SA4)}


def time_fault_rules() -> dict[str, FaultRule]:
    """Return the rule for a malformed time, with ``time_of_day`` as its helper column."""
    return {"time": FaultRule(is_malformed_time(F.col("time")), "time_of_day")}


def filter_faulty_rows(df: DataFrame, rules: Mapping[str, FaultRule]) -> DataFrame:
    """Return the rows that match any of the fault rules."""
    return df.filter(
        reduce(
            lambda acc, condition: acc | condition,
            [rule.condition for rule in rules.values()],
        )
    )


def sample_faulty_rows(df: DataFrame, rules: Mapping[str, FaultRule]) -> DataFrame:
    """Return the first ``MAX_EXAMPLES`` faulty rows, sorted by all columns."""
    return (
        filter_faulty_rows(df, rules)
        .orderBy(ascending(*df.columns))
        .limit(MAX_EXAMPLES)
    )


def compare(
    before_df: DataFrame, after_df: DataFrame, rules: Mapping[str, FaultRule]
) -> DataFrame:
    """Count rows and faults per column before and after a repair, and the original faults with a non-null helper."""
    is_before = F.col("_is_before")
    combined_df = before_df.withColumn("_is_before", F.lit(True)).unionByName(
        after_df.select(before_df.columns).withColumn("_is_before", F.lit(False))
    )
    metrics = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(is_before).alias("rows_before"),
            F.count_if(~is_before).alias("rows_after"),
            F.count_if(is_before & is_faulty).alias("faults_before"),
            F.count_if(is_before & is_faulty & F.isnotnull(helper_column)).alias(
                "faults_with_helper"
            ),
            F.count_if(~is_before & is_faulty).alias("faults_after"),
        )
        for column, (is_faulty, helper_column) in rules.items()
    ]
    return combined_df.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )
