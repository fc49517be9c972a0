"""Tests for model training and data leakage. Model accuracy is covered by the named query tests."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_plan_metrics,
    collect_tuples,
)
from titlemill.learning import bayes, forecast, proposals
from titlemill.operators import sketches
from titlemill.sources.datasets import read_dataset


def stored(spark, rows: list[dict]):
    full_rows = [
        {"row_id": i, "title": f"Work {i}", "country": "Unknown", **row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, "stored_titles", full_rows)


@pytest.fixture
def largest_shuffle(monkeypatch):
    """Return a helper that finds the maximum of a shuffle metric across a query and its scratch table writes."""

    def get_max_metric(build_df, metric: str) -> int:
        metric_values = []
        original_write = DataFrameWriter.parquet

        def write_with_metrics(writer, path):
            metric_values.extend(collect_plan_metrics(writer._df, "Exchange", metric))
            original_write(writer, path)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_with_metrics)
            result_df = build_df()
        return max(metric_values + collect_plan_metrics(result_df, "Exchange", metric))

    return get_max_metric


def test_predictions_do_not_leak_labels_from_same_title(spark):
    other_rows = [
        {"type": "Movie", "listed_in": "Drama"},
        {"type": "TV Show", "listed_in": "Talk"},
    ] * 30

    def predict_with_label(label: str):
        duplicates = [
            {
                "title": "Kite",
                "type": label,
                "listed_in": "Drama",
                "description": "giveaway",
            }
        ] * 100
        return (
            proposals.predict_type(stored(spark, duplicates + other_rows))
            .filter("row_id < 100")
            .drop("known_type")
        )

    tv_show_results = collect_tuples(predict_with_label("TV Show"))
    assert_same_rows(predict_with_label("Movie"), tv_show_results)
    assert {prediction for _, prediction, _ in tv_show_results} == {"Movie"}


def test_single_labelled_title_yields_predictions_only_for_other_titles(spark):
    result_df = proposals.predict_country(
        stored(spark, [{"country": " , Unknown, Peru"}, *[{}] * 20])
    )
    assert_same_rows(
        result_df,
        [
            (0, "Peru", None, None),
            *((row_id, None, "Peru", 1.0) for row_id in range(1, 21)),
        ],
    )


def test_labels_too_rare_to_learn_still_lower_confidence(spark):
    countries = ["Peru"] * 40 + [f"Land {i}" for i in range(60)]
    result_df = proposals.predict_country(
        stored(spark, [{"country": country} for country in countries])
    )
    assert {row[2] for row in collect_tuples(result_df)} == {"Peru"}
    assert result_df.filter("confidence NOT BETWEEN 0.3 AND 0.5").isEmpty()


def test_predict_type_uses_uniform_prior_without_labels(spark):
    assert_same_rows(
        proposals.predict_type(stored(spark, [{"type": "Clip"}])),
        [(0, None, "Movie", 0.5)],
    )


def test_predict_country_handles_thousands_of_classes(spark):
    rows = [
        {"country": f"Land {i}", "director": f"Director {i}"} for i in range(3000)
    ] * 8
    result_df = proposals.predict_country(stored(spark, rows))
    assert result_df.filter("predicted_country = known_country").count() >= 0.95 * len(
        rows
    )


def make_high_cardinality_catalogue(num_rows: int) -> list[dict]:
    """Generate a synthetic catalogue where each genre maps to 50 countries and years, and each director to one."""
    return [
        {
            "country": f"Land {n}",
            "release_year": 1900 + n,
            "listed_in": f"Kind {n // 50}",
            "director": f"Director {n}",
        }
        for n in random.Random(0).choices(range(100), k=num_rows)
    ]


def test_scoring_parallelism_scales_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(bayes, "_TASK_CANDIDATES", 5000, raising=False)
    partition_sizes = []
    original_most_likely = bayes.most_likely

    def record_partition_sizes(candidates_df):
        partition_sizes.extend(
            n
            for _, n in collect_tuples(
                candidates_df.groupBy(spark_partition_id()).count()
            )
        )
        return original_most_likely(candidates_df)

    monkeypatch.setattr(bayes, "most_likely", record_partition_sizes)
    proposals.predict_country(stored(spark, make_high_cardinality_catalogue(4000)))
    assert sum(partition_sizes) >= 50 * 4000
    assert max(partition_sizes) <= 2 * 5000


@pytest.mark.parametrize("room", [0, 40_000], ids=["joined", "mixed"])
def test_predictions_are_independent_of_broadcast_threshold(spark, monkeypatch, room):
    titles_df = stored(spark, make_high_cardinality_catalogue(2000))
    expected = collect_tuples(proposals.predict_country(titles_df))
    monkeypatch.setattr(bayes, "BROADCAST_DECODED_BYTES", room)
    assert_same_rows(proposals.predict_country(titles_df), expected)


def test_candidate_years_are_never_shuffled(spark, largest_shuffle):
    titles_df = stored(spark, make_high_cardinality_catalogue(4000))
    assert (
        largest_shuffle(
            lambda: proposals.predict_release_year(titles_df), "shuffleRecordsWritten"
        )
        <= 4000
    )


def test_forecast_uses_history_and_ignores_holdout_months(spark):
    def run_backtest(holdout_per_month: int):
        rows = [
            {"type": "Movie", "date_added": datetime(year, month, 1)}
            for year, per_month in ((2021, 6), (2022, 6), (2023, holdout_per_month))
            for month in range(1, 13)
            for _ in range(per_month)
        ]
        return collect_tuples(
            forecast.backtest_additions(stored(spark, rows)).select(
                "type", "forecast_titles"
            )
        )

    expected = [("Movie", pytest.approx(6))] * 12 + [
        ("TV Show", pytest.approx(0, abs=1e-9))
    ] * 12
    assert sorted(run_backtest(1)) == expected
    assert sorted(run_backtest(40)) == expected


def test_forecast_beats_seasonal_naive_by_ten_percent_on_larger_dataset(
    spark, supplied_dir
):
    titles_df = read_dataset(spark, supplied_dir.with_name("sf0.1"), "stored_titles")
    deduplicated_rows = brute_force.get_first_row_per_key(
        titles_df.toArrow().to_pylist(), "title", "date_added"
    )
    dated_rows = [row for row in deduplicated_rows if row["date_added"]]
    counts = Counter(
        (row["date_added"].year, row["date_added"].month, row["type"])
        for row in dated_rows
    )
    rows = collect_tuples(forecast.backtest_additions(titles_df))
    naive_error = sum(
        abs(actual - counts[month.year - 1, month.month, type_])
        for month, type_, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        <= 0.9 * naive_error
    )


def test_daily_sketches_estimate_distinct_counts_over_date_range(spark):
    rows = [
        {
            "seq": n,
            "exported_at": datetime(2025, 1, day),
            "title": f"Work {n + 1000 * day}",
            "country": f"Land {day}",
        }
        for day in (1, 2, 3, 4)
        for n in range(5000)
    ]
    daily_df = sketches.daily_sketches(make_df(spark, "title_feed", rows))
    title_count, country_count = sketches.distinct_counts_between(
        daily_df, date(2025, 1, 2), date(2025, 1, 3)
    ).first()
    assert (title_count, country_count) == (pytest.approx(6000, rel=0.03), 2)
