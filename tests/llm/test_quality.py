"""Tests for quality rules, checked against reference counts, NumPy and labels. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples
from titlemill.llm import covariance, quality, queries


def counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_quality_counts_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "#a* <b>\n#a* <b>\n \n ",
        generate_text(0, 200_000),
        generate_text(1, 50),
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    scored = quality.score_quality(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    expected = [counts(*row) for row in zip(ids, texts)]
    assert_same_rows(scored, [(*row, not row[-1], None) for row in expected])
    assert quality.score_quality(documents(spark, [])).count() == 0


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([1, 2, 3], true_cov, 6000)
    samples = np.concatenate([inliers, rng.normal([1, 12, 8], 0.5, (3000, 3))])
    rows = [(1, n, x.tolist()) for n, x in enumerate(samples)]
    rows += [(2, n, [5.0] * 3) for n in range(60)] + [(3, 0, [0.0] * 3)]
    models = covariance.fit_robust_covariances(
        make_df(spark, "cohort long, tie long, x array<double>", rows), 3
    )
    (_, center, precision, log_det), constant_model = sorted(collect_tuples(models))
    estimated_cov = np.linalg.inv(np.reshape(precision, (3, 3)))
    assert center == pytest.approx([1, 2, 3], abs=0.1)
    assert estimated_cov / estimated_cov[0, 0] == pytest.approx(true_cov / 4, abs=0.03)
    assert log_det == pytest.approx(np.linalg.slogdet(estimated_cov)[1])
    assert constant_model[1] == pytest.approx([5, 5, 5])


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.975, 6, 14.449), (0.5, 3, 2.366), (0.99, 1, 6.635)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert covariance.chi_square_quantile(probability, degrees) == pytest.approx(
        tabled, abs=1e-3
    )


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", "| ")

    good_rows = [(generate_text(seed, 100), None) for seed in range(120)] + [
        (make_table_text(seed), "tables") for seed in range(55)
    ]
    good_rows += [(generate_text(500, 100), "tiny")]
    bad_rows = [(make_table_text(0), None)] * 200 + [
        (generate_text(1, 100).upper(), None),
        (generate_text(2, 100).upper(), "tiny"),
        (None, None),
    ]
    texts, sources = zip(*good_rows, *bad_rows)
    docs = with_conflicting_columns(documents(spark, texts, source=sources))
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select("text", "source"), good_rows)


def test_repetition_just_below_fixed_threshold_is_an_outlier(spark):
    def make_text(seed: int, repeated_words: int = 0, duplicate_lines: int = 0) -> str:
        """Generate a 391-word line ending in its first ``repeated_words`` words, followed by nine one-word lines."""
        words = generate_text(seed, 400).split()
        line = " ".join(words[: 391 - repeated_words] + words[:repeated_words])
        return "\n".join(
            [line, *words[391 : 400 - duplicate_lines], *[words[391]] * duplicate_lines]
        )

    inliers = [make_text(seed) for seed in range(100)] + [make_text(100, 40, 2)]
    outliers = [make_text(101, 80, 5), make_text(102, 98, 2), make_text(103, 0, 7)]
    scored = quality.score_quality(documents(spark, inliers + outliers)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(
        scored,
        [
            (doc_id, False, doc_id < len(inliers))
            for doc_id in range(len(inliers + outliers))
        ],
    )


def test_supplied_corpus_verdicts_agree_with_labels(spark, supplied_dir):
    rows = collect_tuples(queries.quality_verdicts(spark, supplied_dir))
    texts = collect_tuples(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    assert sorted(row[:7] for row in rows) == sorted(counts(*row) for row in texts)
    labels = dict(
        collect_tuples(
            queries.read_table(spark, supplied_dir, "labels").select(
                "doc_id", "quality"
            )
        )
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), kept) for doc_id, *_, failed, kept, _ in rows if not failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
