"""Tests that each model beats its baseline on held-out data and handles edge cases and missing data."""

import numpy as np
import pytest

from roadtoll.models import area_clusters, queries, severity
from roadtoll.warehouse.star import derive_star
from tests.helpers import assert_same_rows, frame, rows, write_data_dir


def compute_roc_auc(scored_pdf):
    n_pos = scored_pdf.is_severe.sum()
    n_neg = (~scored_pdf.is_severe).sum()
    return (
        scored_pdf.probability.rank()[scored_pdf.is_severe].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def test_severity_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_pdf = queries.multi_fatality_model(spark, medium_dir).toPandas()
    assert scored_pdf.year.min() == 2019
    assert compute_roc_auc(scored_pdf) >= 0.66
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.is_severe.mean(), abs=0.03
    )


def test_severity_model_meets_auc_threshold_on_validation_split(
    spark, medium_dir, tmp_path
):
    crashes_df = severity.label_crashes(derive_star(spark, medium_dir))
    model = severity.train(crashes_df.where("year <= 2013"), str(tmp_path / "model"))
    assert (
        compute_roc_auc(
            severity.score(
                model, crashes_df.where("year BETWEEN 2014 AND 2018")
            ).toPandas()
        )
        >= 0.66
    )


def test_severity_model_has_no_leakage_from_holdout_years(spark, tmp_path):
    train_records = [
        {"crash_id": n, "year": "2010", "number_fatalities": 1, "speed_limit": 60}
        for n in range(5)
    ]
    holdout_records = [
        {"year": "2020", "number_fatalities": 3, "speed_limit": limit}
        for limit in (60, 999, None)
    ]
    scored_df = queries.multi_fatality_model(
        spark,
        write_data_dir(tmp_path / "both", crashes=train_records + holdout_records),
    )
    assert rows(scored_df) == [(None, 2020, True, 0.0)] * 3
    untrained_df = queries.multi_fatality_model(
        spark, write_data_dir(tmp_path / "late", crashes=holdout_records)
    )
    assert rows(untrained_df) == [(None, 2020, True, None)] * 3


def test_age_model_beats_median_baseline(spark, medium_dir):
    scored_pdf = queries.victim_age_model(spark, medium_dir).toPandas()
    labeled_pdf = scored_pdf.dropna(subset="age")
    assert labeled_pdf.year.min() == 2019
    assert scored_pdf.predicted_age.notna().all()

    # The median of these rows is the constant prediction with the lowest mean absolute error.
    baseline_mae = (labeled_pdf.age - labeled_pdf.age.median()).abs().mean()
    assert (
        labeled_pdf.age - labeled_pdf.predicted_age
    ).abs().mean() <= 0.95 * baseline_mae


def test_age_model_falls_back_for_unseen_categories_and_avoids_join_fanout(
    spark, tmp_path
):
    crashes = [
        {"crash_id": 1, "year": "2010", "time_of_day": time}
        for time in ("Day", "Night", None)
    ]
    victims = [("2010", "Driver", 20.0), ("2010", "Driver", 30.0), ("2010", None, -9.0)]
    victims += [("2020", "Cyclist", 90.0)] * 2
    fatalities = [
        {"crash_id": 1, "year": year, "road_user": user, "age": age}
        for year, user, age in victims
    ]
    scored_df = queries.victim_age_model(
        spark, write_data_dir(tmp_path, crashes=crashes, fatalities=fatalities)
    )
    assert_same_rows(
        rows(scored_df.select("age", "predicted_age")),
        [(None, 25.0), (90.0, 25.0), (90.0, 25.0)],
    )


def test_areas_are_assigned_to_nearest_of_five_compact_clusters(spark, medium_dir):
    areas_pdf = queries.lga_profile_clusters(spark, medium_dir).toPandas()
    shares = areas_pdf[list(area_clusters.SHARE_CONDITIONS)]
    centroids = shares.groupby(areas_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert areas_pdf.total_crashes.min() >= 10
    assert (distances.argmin(axis=1) == areas_pdf.cluster_id).all()
    assert (distances.min(axis=1) ** 2).sum() <= (
        (shares - shares.mean()) ** 2
    ).sum().sum() / 2


@pytest.mark.parametrize("night_shares", [[], [0.5], [0.1, 0.1, 0.9]])
def test_clustering_handles_fewer_areas_than_clusters(spark, night_shares):
    schema = "lga_name string, " + ", ".join(
        f"{name} double" for name in area_clusters.SHARE_CONDITIONS
    )
    profiles_df = frame(
        spark,
        schema,
        [(str(n), share, 0.0, 0.0, 0.0) for n, share in enumerate(night_shares)],
    )
    assignments = rows(
        area_clusters.cluster_profiles(profiles_df).select("night_share", "cluster_id")
    )
    assert len(assignments) == len(night_shares)
    assert (
        len(set(assignments))
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(night_shares))
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    forecast_pdf = queries.monthly_deaths_forecast(spark, medium_dir).toPandas()
    assert len(forecast_pdf) == 8 * 12
    total_abs_error = (
        (forecast_pdf.forecast_deaths - forecast_pdf.actual_deaths).abs().sum()
    )
    assert (
        total_abs_error
        < (forecast_pdf.year_ago_deaths - forecast_pdf.actual_deaths).abs().sum()
    )


def make_monthly_crashes(state, deaths_by_year):
    return [
        {"state": state, "year": str(year), "month": month, "number_fatalities": deaths}
        for year, deaths in deaths_by_year.items()
        for month in range(1, 13)
    ]


def test_forecast_carries_level_shift_forward(spark, tmp_path):
    crashes = make_monthly_crashes(
        "NSW", dict.fromkeys(range(2001, 2022), 1000) | {2022: 1100}
    )
    forecast_df = queries.monthly_deaths_forecast(
        spark, write_data_dir(tmp_path, crashes=crashes)
    )
    assert forecast_df.first().forecast_deaths == pytest.approx(1100, abs=10)


def test_forecast_follows_trend_without_leakage_from_target_year(spark, tmp_path):
    trending_crashes = make_monthly_crashes(
        " nsw", {year: year - 2000 for year in range(2001, 2023)} | {2023: 999}
    )
    crashes = (
        trending_crashes
        + make_monthly_crashes("WA", {2013: 50})
        + make_monthly_crashes("NT", {2023: 1})
    )
    forecast_df = queries.monthly_deaths_forecast(
        spark, write_data_dir(tmp_path, crashes=crashes)
    )
    assert_same_rows(
        rows(forecast_df.drop("month")),
        [("NSW", 999, 22, 23.0), ("WA", 0, 0, 0.0)] * 12,
    )
