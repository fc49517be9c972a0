"""Grade manually entered scores and join them to the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    max_by,
    try_divide,
)

from titlemill.functions.grades import BAD_SCORE, GRADES, grade, parse_score

_COUNT_COLUMNS = {
    name: "bad_count" if name == BAD_SCORE else f"{name.lower()}_count"
    for name in GRADES
}


def grade_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate the entries and add a ``grade`` column."""
    return (
        entries.select("entry_id", "show_id", "score")
        .distinct()
        .withColumn("grade", grade(col("score")))
    )


def grade_distribution(entries: DataFrame) -> DataFrame:
    """Return each grade's count of ``entries`` and ``share`` of the total, including grades with no entries."""
    grades = entries.select("entry_id", grade(col("score")).alias("grade")).distinct()
    counts = grades.agg(
        count("*").alias("all"), *[count_if(col("grade") == g).alias(g) for g in GRADES]
    )
    return counts.unpivot("all", list(GRADES), "grade", "entries").select(
        "grade", "entries", try_divide("entries", "all").alias("share")
    )


def grades_by_country(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute entry counts, grade counts and the mean valid score by country. Unmatched entries get a null country.

    A show's country comes from its latest stored row. Both sides are aggregated to one row per show before
    the join, so frequently rated shows don't cause skew.
    """
    show_stats = (
        grade_entries(entries)
        .withColumn("value", parse_score(col("score")))
        .groupBy("show_id")
        .agg(
            count("*").alias("entries"),
            *[
                count_if(col("grade") == name).alias(column)
                for name, column in _COUNT_COLUMNS.items()
            ],
            F.sum("value").alias("score_sum"),
            count("value").alias("scores"),
        )
    )
    show_countries = titles.groupBy("show_id").agg(
        max_by("country", "row_id").alias("country")
    )
    return (
        show_stats.join(show_countries, "show_id", "left")
        .groupBy("country")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("entries", *_COUNT_COLUMNS.values())
            ],
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )


def find_unknown_shows(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Find scored show ids that are missing from ``titles``, with their entry count and first and last entry times."""
    shows = (
        entries.filter(isnotnull("show_id"))
        .groupBy("show_id")
        .agg(
            count_distinct("entry_id").alias("entries"),
            F.min("entered_at").alias("first_entered_at"),
            F.max("entered_at").alias("last_entered_at"),
        )
    )
    # Avoid an anti join: Spark could push it below the aggregation, where a frequently rated show is a hot key.
    return (
        shows.join(titles.groupBy("show_id").count(), "show_id", "left")
        .filter(isnull("count"))
        .drop("count")
    )
