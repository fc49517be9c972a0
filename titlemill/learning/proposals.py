"""Predictions of a title's type, country and release year.

Every row is predicted by a model trained without its title, so the predictions for rows with a known
value estimate the accuracy of the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    lit,
    transform,
    trim,
    when,
    year,
)

from titlemill.functions.text import (
    split_distinct_entries,
    extract_known_countries,
    words,
)
from titlemill.learning import bayes
from titlemill.schemas import MAX_YEAR, MIN_YEAR, MOVIE, TITLE_TYPES, TV_SHOW


def _build_features(**extra_columns: Column) -> Column:
    """Build a feature array from the genres, the description's words and any non-null ``extra_columns``."""
    genres = transform(
        split_distinct_entries("listed_in"), lambda genre: concat(lit("genre:"), genre)
    )
    extras = [
        array(concat(lit(f"{name}:"), column.cast("string")))
        for name, column in extra_columns.items()
    ]
    return concat(genres, words("description"), *map(array_compact, extras))


def predict_type(titles: DataFrame) -> DataFrame:
    """Return ``known_type`` per ``row_id``, with ``predicted_type`` and ``movie_probability`` from genres and text."""
    known_type = when(trim("type").isin(*TITLE_TYPES), trim("type"))
    probability = col("probability")
    movie_probability = coalesce(
        when(col("guess") == MOVIE, probability).otherwise(1 - probability), lit(0.5)
    )
    return bayes.predict_out_of_fold(
        titles, known_type, _build_features(), bayes.most_likely
    ).select(
        "row_id",
        col("label").alias("known_type"),
        when(movie_probability >= 0.5, MOVIE)
        .otherwise(TV_SHOW)
        .alias("predicted_type"),
        movie_probability.alias("movie_probability"),
    )


def predict_country(titles: DataFrame) -> DataFrame:
    """Return the first ``known_country`` per ``row_id``, with ``predicted_country`` from director, genres and text."""
    known_country = get(extract_known_countries("country"), 0)
    predictions = bayes.predict_out_of_fold(
        titles,
        known_country,
        _build_features(director=col("director")),
        bayes.most_likely,
    )
    return predictions.toDF(
        "row_id", "known_country", "predicted_country", "confidence"
    )


def predict_release_year(titles: DataFrame) -> DataFrame:
    """Return a valid ``known_year`` per ``row_id``, with ``predicted_year`` from type, date added, genres and text."""
    known_year = when(
        col("release_year").between(MIN_YEAR, MAX_YEAR), col("release_year")
    )
    features = _build_features(type=col("type"), added=year("date_added"))
    predictions = bayes.predict_out_of_fold(titles, known_year, features, bayes.median)
    return predictions.drop("probability").toDF(
        "row_id", "known_year", "predicted_year"
    )
