"""Forecasting of the number of films and series added each month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    month,
    months_between,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from titlemill.operators.trends import monthly_additions
from titlemill.schemas import MOVIE, TV_SHOW

# Half-life of the exponentially decaying weights used to fit the trend.
_HALF_LIFE_MONTHS = 12

# Prior weight that shrinks each calendar month's seasonal effect towards zero.
_SEASON_SHRINKAGE = 4.0

# Anscombe transform: sqrt(count + 3/8) has nearly constant variance at every level.
_ANSCOMBE_OFFSET = 0.375


def backtest_additions(titles: DataFrame, horizon: int = 12) -> DataFrame:
    """Hold out the last ``horizon`` months and return ``actual_titles`` and ``forecast_titles`` per type and month.

    The model fits a linear trend to the square roots of the monthly counts, with exponentially decaying weights,
    and adds a seasonal effect per calendar month. Only the count aggregation scales with the input size.
    """
    series = (
        monthly_additions(titles)
        .select(
            "month_start",
            col("added_movies").alias(MOVIE),
            col("added_tv_shows").alias(TV_SHOW),
        )
        .unpivot("month_start", [MOVIE, TV_SHOW], "type", "actual_titles")
    )
    type_window = Window.partitionBy("type")
    season_window = Window.partitionBy("type", month("month_start"))
    ahead, weight, level, trend = map(col, ("ahead", "weight", "level", "trend"))

    def mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(type_window), F.sum(weight).over(type_window)
        )

    slope = try_divide(
        mean(ahead * level) - mean(ahead) * mean(level),
        mean(ahead * ahead) - mean(ahead) ** 2,
    )
    seasonality = F.sum(weight * (level - trend)).over(season_window) / (
        F.sum(weight).over(season_window) + _SEASON_SHRINKAGE
    )
    forecast = greatest(
        greatest(trend + seasonality, lit(0.0)) ** 2 - _ANSCOMBE_OFFSET, lit(0.0)
    )
    return (
        series.withColumn(
            "ahead",
            months_between("month_start", F.max("month_start").over(type_window))
            + horizon,
        )
        .withColumn(
            "weight",
            when(ahead <= 0, F.pow(2.0, ahead / _HALF_LIFE_MONTHS)).otherwise(0.0),
        )
        .withColumn("level", sqrt(col("actual_titles") + _ANSCOMBE_OFFSET))
        .withColumn("trend", mean(level) + zeroifnull(slope) * (ahead - mean(ahead)))
        .withColumn("forecast_titles", forecast)
        .filter(ahead > 0)
        .select("month_start", "type", "actual_titles", "forecast_titles")
    )
