"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
)

from titlemill.functions.text import null_if_missing_marker, trimmed_or_unknown
from titlemill.operators.feed import EXPORT_DAY, with_export_day
from titlemill.schemas import UNKNOWN

# 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14

# Per-partition frequent-item sketches are merged in this many buckets to avoid a single-task bottleneck.
_MERGE_BUCKETS = 512

_YEAR_QUANTILES = {"p10_year": 0.1, "median_year": 0.5, "p90_year": 0.9}
_QUANTILE_ACCURACY = 1000


def daily_sketches(feed: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``titles`` and ``countries`` per export day, ignoring records without a title."""
    title = null_if_missing_marker("title")
    country = when(
        title.isNotNull(), coalesce(null_if_missing_marker("country"), lit(UNKNOWN))
    )
    return (
        with_export_day(feed)
        .groupBy(EXPORT_DAY)
        .agg(
            hll_sketch_agg(title, _HLL_PRECISION).alias("titles"),
            hll_sketch_agg(country, _HLL_PRECISION).alias("countries"),
        )
    )


def cumulative_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles per day, and cumulative distinct titles and countries, from the daily sketches."""
    cumulative_window = Window.orderBy(EXPORT_DAY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        EXPORT_DAY,
        hll_sketch_estimate("titles").alias("day_titles"),
        hll_sketch_estimate(hll_union_agg("titles").over(cumulative_window)).alias(
            "titles_to_date"
        ),
        hll_sketch_estimate(hll_union_agg("countries").over(cumulative_window)).alias(
            "countries_to_date"
        ),
    )


def distinct_counts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``titles`` and ``countries`` over an inclusive date range by merging the daily sketches."""
    return sketches.filter(col(EXPORT_DAY).between(start_date, end_date)).agg(
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("titles", "countries")
        ]
    )


def frequent_values(
    raw: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find heavy hitters in string columns, with their ``estimated_rows``, ignoring nulls and missing-value markers.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half of that.
    The estimation error is less than a fifth of ``min_support``: under a tenth from values truncated by each
    bucket's top-k, and under a tenth from the frequent-item sketches themselves.
    """
    top_k = math.ceil(10 / min_support)
    buckets = (
        raw.select(
            spark_partition_id().alias("task"),
            *[null_if_missing_marker(c).alias(c) for c in columns],
        )
        .groupBy(pmod("task", lit(_MERGE_BUCKETS)))
        .agg(
            count("*").alias("rows"),
            *[
                call_function("approx_top_k", col(c), lit(top_k), lit(4 * top_k)).alias(
                    c
                )
                for c in columns
            ],
        )
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
    )
    return (
        buckets.unpivot("all_rows", list(columns), "column_name", "items")
        .select("all_rows", "column_name", inline("items"))
        .groupBy("all_rows", "column_name", col("item").alias("raw_value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(
            isnotnull("raw_value")
            & (col("estimated_rows") >= col("all_rows") * min_support * 0.75)
        )
        .drop("all_rows")
    )


def year_quantiles(titles: DataFrame) -> DataFrame:
    """Estimate the p10, median and p90 release year per trimmed country, with a rank error of at most 0.1%."""
    years = percentile_approx(
        "release_year", list(_YEAR_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        titles.filter(isnotnull("release_year"))
        .groupBy(trimmed_or_unknown("country").alias("country"))
        .agg(
            count("*").alias("title_count"),
            *[years[i].alias(name) for i, name in enumerate(_YEAR_QUANTILES)],
        )
    )
