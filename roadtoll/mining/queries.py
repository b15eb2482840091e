"""Mining jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll import folders
from roadtoll.mining import baskets, crash_factors, victim_rules
from roadtoll.operators.itemsets import one_hot_encode, build_vocabulary
from roadtoll.operators.lineage import materialize
from roadtoll.operators.weights import expand_weights
from roadtoll.sources.tables import write_table
from roadtoll.warehouse.star import derive_star


def _load_weighted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_weighted_baskets(derive_star(spark, data_dir))


def mining_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's vehicle type, age group, gender and state as flat columns for external tools."""
    return expand_weights(
        baskets.build_weighted_features(derive_star(spark, data_dir)), "baskets"
    )


def transactions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a four-item basket for every victim, and return the exported baskets."""
    export_path = folders.new_work_folder(spark, "transactions")
    baskets.export_transactions(_load_weighted_baskets(spark, data_dir), export_path)
    return baskets.read_transactions(spark, export_path)


def one_hot_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the baskets as a Boolean matrix, and save the vocabulary that labels its columns."""
    transactions_df = baskets.as_item_lists(
        materialize(_load_weighted_baskets(spark, data_dir))
    )
    vocabulary_df = write_table(
        build_vocabulary(transactions_df, "transaction"),
        folders.new_work_folder(spark, "vocabulary"),
    )
    encoded_df = one_hot_encode(transactions_df, "transaction", vocabulary_df).select(
        "crash_id", "flags", "baskets"
    )
    return expand_weights(encoded_df, "baskets")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of vehicle, age group, gender and state with at least 20% support."""
    return victim_rules.mine_itemsets(_load_weighted_baskets(spark, data_dir))


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from a fixed-size sample, estimating support to within 0.02."""
    return victim_rules.mine_sampled_itemsets(derive_star(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive all association rules with a lift of at least 1 from the frequent itemsets."""
    return victim_rules.mine_rules(_load_weighted_baskets(spark, data_dir))


def rules_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules separately for each state, so that large states don't mask patterns in small ones."""
    return victim_rules.mine_rules_by_attribute(
        _load_weighted_baskets(spark, data_dir), "state"
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on data up to 2018 and validate them on later years."""
    star = derive_star(spark, data_dir)
    return victim_rules.validate_rules_on_holdout(
        baskets.build_weighted_baskets(star), star.cleaned_crashes
    )


def killed_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules for victim types (road user and age group) that co-occur in multi-fatality crashes."""
    return victim_rules.mine_co_fatality_rules(derive_star(spark, data_dir).victims)


def crash_factor_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of ten crash attributes with at least 1% support, flagging closed and maximal ones."""
    return crash_factors.mine_factor_itemsets(derive_star(spark, data_dir))


def multi_fatality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the factor combinations associated with an elevated rate of multi-fatality crashes."""
    return crash_factors.mine_severity_rules(derive_star(spark, data_dir))


def multi_fatality_rule_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten risk rules by sequential covering, each on the crashes not covered by earlier rules."""
    return crash_factors.mine_covering_rules(derive_star(spark, data_dir))
