"""Daily and monthly time series.

Data is aggregated by day or month first, so the unpartitioned windows process at most one row per period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lead,
    min_by,
    posexplode,
    sequence,
    trim,
    trunc,
    when,
)

from titlemill.operators.feed import EXPORT_DAY, with_export_day
from titlemill.schemas import DUPLICATE_KEY, MOVIE, TV_SHOW


def fill_missing_periods(counts: DataFrame, period: str, unit: str) -> DataFrame:
    """Add a zero-filled row for each missing ``unit`` ('DAY' or 'MONTH') between the first and last period."""
    last_day = coalesce(date_sub(lead(period).over(Window.orderBy(period)), 1), period)
    periods = sequence(period, "last_day", expr(f"INTERVAL 1 {unit}"))
    filled = counts.withColumn("last_day", last_day).select(
        "*", posexplode(periods).alias("gap", "start")
    )
    metrics = [
        when(col("gap") == 0, col(name)).otherwise(0).alias(name)
        for name in counts.drop(period).columns
    ]
    return filled.select(col("start").alias(period), *metrics)


def monthly_additions(titles: DataFrame) -> DataFrame:
    """Count the titles, movies and TV shows added per month.

    Rows are deduplicated by title and date, keeping the lowest ``row_id``.
    """
    deduplicated = (
        titles.filter(isnotnull("date_added"))
        .groupBy(*DUPLICATE_KEY)
        .agg(
            min_by(col("type") == MOVIE, "row_id").alias("is_movie"),
            min_by(col("type") == TV_SHOW, "row_id").alias("is_tv_show"),
        )
    )
    monthly_counts = deduplicated.groupBy(
        trunc(col("date_added").cast("date"), "month").alias("month_start")
    ).agg(
        count("*").alias("added_titles"),
        count_if("is_movie").alias("added_movies"),
        count_if("is_tv_show").alias("added_tv_shows"),
    )
    return fill_missing_periods(monthly_counts, "month_start", "MONTH")


def growth_by_month(titles: DataFrame) -> DataFrame:
    """Return the monthly additions and the running total ``total_titles``. Types are trimmed to match the marts."""
    monthly_counts = monthly_additions(titles.withColumn("type", trim("type")))
    return monthly_counts.withColumn(
        "total_titles", F.sum("added_titles").over(Window.orderBy("month_start"))
    )


def volume_alerts(
    feed: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Compare each day's distinct record count with the mean of the preceding ``baseline_days`` days.

    ``status`` is 'missing' for a day with no records, 'no_baseline' if there is too little history, 'low' or
    'high' if the count deviates from the baseline by more than ``factor`` times, and 'ok' otherwise.
    """
    daily_counts = (
        with_export_day(feed)
        .groupBy(EXPORT_DAY)
        .agg(count_distinct("seq").alias("records"))
    )
    baseline_window = Window.orderBy(EXPORT_DAY).rowsBetween(-baseline_days, -1)
    baseline_sum = when(
        count("*").over(baseline_window) == baseline_days,
        F.sum("records").over(baseline_window),
    )
    # Compare integers to avoid rounding errors at the thresholds, e.g. exactly half or twice the baseline.
    scaled_count = col("records") * baseline_days
    status = (
        when(scaled_count == 0, "missing")
        .when(isnull("earlier"), "no_baseline")
        .when(scaled_count * factor < col("earlier"), "low")
        .when(scaled_count > col("earlier") * factor, "high")
        .otherwise("ok")
    )
    return (
        fill_missing_periods(daily_counts, EXPORT_DAY, "DAY")
        .withColumn("earlier", baseline_sum)
        .select(
            EXPORT_DAY,
            "records",
            (col("earlier") / baseline_days).alias("baseline"),
            status.alias("status"),
        )
    )
