"""Forecast each state's monthly deaths as a yearly total times a seasonal share.

The yearly total extrapolates the recent trend. If the previous year deviated from that trend by more
than random noise explains, the excess is treated as a level shift and carried forward.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.reports.measures import CRASHES, FATALITIES

# Number of recent years used to fit the linear trend.
TREND_YEARS = 10

# Additive smoothing: this pseudo-count is added to every month to shrink seasonal shares towards 1/12.
# It keeps noise in small states from being mistaken for seasonality.
PRIOR_DEATHS_PER_MONTH = 50


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _sum_over_year(monthly_col: str) -> Column:
    return F.sum(monthly_col).over(Window.partitionBy("state"))


def _forecast_yearly_total() -> Column:
    """Forecast the yearly total as the trend plus the previous year's residual, shrunk for noise.

    Least squares is linear, so the twelve monthly trends sum to the trend of the yearly totals.
    The variance of a count is about equal to its mean (Poisson noise), so that part of the residual is discounted.
    """
    expected = _sum_over_year("trend") - _sum_over_year("slope")
    residual = _sum_over_year("year_ago_deaths") - expected
    shrinkage_factor = _clip_at_zero(
        1 - F.try_divide(_clip_at_zero(expected), residual**2)
    )
    return _clip_at_zero(_sum_over_year("trend") + residual * shrinkage_factor)


def forecast_year(series_df: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` from prior years, and return the forecasts with the actuals.

    ``series_df`` is the gap-free output of ``monthly_series``. States with no prior crashes are excluded.
    All states are fitted in one aggregation, and each window partition holds twelve rows.
    """
    deaths = F.col(FATALITIES)
    year_offset = F.col("year") - year
    is_past = year_offset < 0
    recent_deaths = F.when(year_offset.between(-TREND_YEARS, -1), deaths)
    monthly_df = series_df.groupBy("state", "month").agg(
        F.sum(F.when(year_offset == 0, deaths)).alias("actual_deaths"),
        F.sum(F.when(year_offset == -1, deaths)).alias("year_ago_deaths"),
        F.sum(F.when(is_past, F.col(CRASHES))).alias("past_crashes"),
        (_clip_at_zero(F.sum(F.when(is_past, deaths))) + PRIOR_DEATHS_PER_MONTH).alias(
            "weight"
        ),
        F.coalesce(
            F.regr_intercept(recent_deaths, year_offset), F.avg(recent_deaths)
        ).alias("trend"),
        F.zeroifnull(F.regr_slope(recent_deaths, year_offset)).alias("slope"),
    )
    forecast = _forecast_yearly_total() * F.col("weight") / _sum_over_year("weight")
    return (
        monthly_df.withColumns(
            {
                "forecast_deaths": forecast,
                "past_crashes": _sum_over_year("past_crashes"),
            }
        )
        .filter("past_crashes > 0")
        .select("state", "month", "actual_deaths", "year_ago_deaths", "forecast_deaths")
    )
