"""Profile missing ages in the victim table before imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.domain import UNKNOWN
from roadtoll.operators.cleaning import nan_to_null
from roadtoll.operators.imputation import with_fill_value
from roadtoll.operators.joins import shuffle_join
from roadtoll.operators.lineage import measure
from roadtoll.operators.medians import build_histogram, weighted_median
from roadtoll.quality import repair_checks


def medians_by_age_group(victims: DataFrame) -> DataFrame:
    """Return the known and missing age counts, ``median_age`` and imputation value for each age group.

    ``fill_stage`` gives the source of ``fill_age``: ``group`` for the group median, ``overall`` for the
    overall median if the group is null or unknown, or ``after_filling`` for the overall median after
    imputing the other groups if the group has no known ages. Both are null when nothing is imputed.
    """
    # Wrap the age group in a struct to make the join key null-safe.
    histogram = measure(
        build_histogram(
            nan_to_null(victims).withColumn("key", F.struct("age_group")),
            ["key"],
            "age",
        )
    )
    ages_with_fill = with_fill_value(
        histogram.frame.select("*", "key.*"), "value", "age_group", [UNKNOWN], "weight"
    )
    group_stats = ages_with_fill.groupBy("key", "age_group").agg(
        F.expr("sum(nvl2(value, weight, 0)) AS known_ages"),
        F.expr("sum(nvl2(value, 0, weight)) AS missing_ages"),
        F.expr("max(nvl2(value, NULL, fill)) AS fill_age"),
    )
    fill_stage = (
        F.when(F.isnull("fill_age"), None)
        .when(F.isnull("age_group") | (F.col("age_group") == UNKNOWN), "overall")
        .when(F.col("known_ages") > 0, "group")
        .otherwise("after_filling")
    )
    return shuffle_join(
        group_stats,
        weighted_median(histogram.frame, ["key"], histogram.rows),
        ["key"],
        "left",
    ).select(
        "age_group",
        "known_ages",
        "missing_ages",
        F.col("median").alias("median_age"),
        "fill_age",
        fill_stage.alias("fill_stage"),
    )


def sample_missing_ages(victims: DataFrame) -> DataFrame:
    """Return the first few victim records with a missing age."""
    return repair_checks.sample_faulty_rows(victims, repair_checks.age_fault_rules())
