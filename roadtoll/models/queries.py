"""Jobs that train each model on a directory of raw tables and score unseen rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.domain import LAST_TRAINING_YEAR, LAST_YEAR
from roadtoll.models import area_clusters, forecast, severity, victim_age
from roadtoll.operators.lineage import materialize
from roadtoll.reports.trends import monthly_series
from roadtoll.warehouse.star import derive_star


def multi_fatality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the severity model on data up to 2018, then score later crashes with the saved model."""
    crashes_df = severity.label_crashes(derive_star(spark, data_dir))
    is_training = F.col("year") <= LAST_TRAINING_YEAR
    model_path = folders.child(folders.new_work_folder(spark, "model"), "severity")
    model = severity.train(crashes_df.filter(is_training), model_path)
    scored_df = severity.score(model, crashes_df.filter(~is_training))
    return scored_df.select("crash_id", "year", "is_severe", "probability")


def victim_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the age model on data up to 2018, then predict for later victims and all with a missing age."""
    star = derive_star(spark, data_dir)
    columns = ["crash_id", "year", "road_user", "gender", "age"]
    victims_df = materialize(
        victim_age.with_crash_features(
            star.cleaned_fatalities.select(columns), star.cleaned_crashes
        )
    )
    is_training = (F.col("year") <= LAST_TRAINING_YEAR) & F.isnotnull("age")
    model = victim_age.train(victims_df.filter(is_training))
    return victim_age.predict(model, victims_df.filter(~is_training)).select(
        *columns, "predicted_age"
    )


def lga_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group local government areas into five clusters by night, single-vehicle, high-speed and truck crash shares."""
    return area_clusters.cluster_profiles(
        area_clusters.build_area_profiles(derive_star(spark, data_dir))
    )


def monthly_deaths_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly deaths for the latest year from prior years."""
    return forecast.forecast_year(
        monthly_series(derive_star(spark, data_dir)), LAST_YEAR
    )
