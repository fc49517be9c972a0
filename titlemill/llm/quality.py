"""Quality filtering: two fixed rules, followed by outlier detection per language and source.

Text statistics vary by language and source, and low-quality documents would distort ordinary means and variances.
Each cohort therefore gets a minimum covariance determinant (MCD) estimate over six transformed statistics, and
outliers are rejected by Mahalanobis distance. Scoring uses only DataFrame expressions, reads each text once and never
shuffles the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    sqrt,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from titlemill.llm.columns import fingerprint
from titlemill.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariances,
    squared_mahalanobis,
)
from titlemill.llm.sieve import sparse_join
from titlemill.llm.text_statistics import text_statistics
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize, materialized

# Maps each feature expression to its minimum standard deviation in any cohort. The arcsine square root transform
# stabilizes the variance of proportions. Repetition ratios are left untransformed: most clean texts have none, and a
# square root would exaggerate a single repeated footer. In a cohort without repetition, about 50% in either ratio is an
# outlier, as is about 35% in both words and lines. Lower minimums reject clean texts with repeated boilerplate.
_FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.05,
    "asin(sqrt(n_symbols / (word_chars + 1)))": 0.04,
    "asin(sqrt(n_capitals / (word_chars + 1)))": 0.06,
    "asin(sqrt(n_non_letters / (word_chars + 1)))": 0.06,
    "n_repeat_words / (n_words + 1)": 0.08,
    "n_dup_lines / (n_lines + 1)": 0.08,
}
_DIMENSIONS = len(_FEATURES)
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and outlier detection.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated windows. A text
    that passes is an outlier if its tail probability under a multivariate normal distribution is below ``tail``. The
    other settings are passed to :func:`fit_robust_covariances`; ``min_spread`` scales each feature's minimum standard
    deviation.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    support: float = 0.6
    min_cohort: int = 50
    min_spread: float = 1.0


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, five :func:`text_statistics` counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    A row is kept if it passes the fixed rules and is not an outlier. Null or empty texts have no words, so they fail.
    A null ``lang`` or ``source`` is treated as a regular value. A source with too few documents in a language falls
    back to the language-wide cohort; if that is also too small, the distance is null and only the fixed rules apply.
    Duplicate rows are all returned with the same result. Empty input gives empty output. Other columns are ignored.
    """
    return _compute_verdicts(docs, rules).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, unchanged."""
    keyed_df = docs.select(struct("*").alias("row"), _input_digest(), "doc_id")
    joined_df = sparse_join(
        keyed_df, _rejected(docs, rules), ["digest"], spread_by="doc_id", how="left"
    )
    return joined_df.filter("kept IS NULL").select("row.*")


@materialized
def _rejected(docs: DataFrame, rules: QualityRules) -> DataFrame:
    return (
        _compute_verdicts(docs, rules)
        .filter("NOT kept")
        .select("digest", "kept")
        .distinct()
    )


def _input_digest() -> Column:
    """Return a digest of all the columns that a quality verdict depends on."""
    return fingerprint(to_json(struct("lang", "source")), "text").alias("digest")


def _build_features() -> Column:
    return array(
        *[expr(feature) / min_stddev for feature, min_stddev in _FEATURES.items()]
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats_df = docs.select(
        "doc_id",
        _input_digest(),
        monotonically_increasing_id().alias("tie"),
        xxhash64(to_json(struct("lang", "source"))).alias("own"),
        xxhash64(to_json(array("lang"))).alias("pooled"),
        inline(array(text_statistics("text"))),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    features_df = materialize(stats_df, "statistics").withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
            "x": _build_features(),
        }
    )

    # Deduplicate before fitting: a text that makes up a third of a cohort would otherwise dominate the estimate.
    passed_df = (
        features_df.filter("NOT base_failed")
        .select("digest", "own", "pooled", "x")
        .distinct()
    )
    points_df = materialize(passed_df, "points").select(
        explode(array("own", "pooled")).alias("cohort"), "x", col("digest").alias("tie")
    )
    models_df = fit_robust_covariances(
        points_df, _DIMENSIONS, rules.support, rules.min_cohort, rules.min_spread
    )

    for cohort_key in ("own", "pooled"):
        lookup_df = models_df.select(
            col("cohort").alias(cohort_key), "center", "precision"
        )
        joined_df = lookup_join(
            features_df, lookup_df, [cohort_key], spread_by="tie", how="left"
        )
        features_df = joined_df.withColumn(
            f"from_{cohort_key}", squared_mahalanobis(_DIMENSIONS)
        ).drop("center", "precision")
    squared_distance = coalesce("from_own", "from_pooled")
    is_inlier = zeroifnull(squared_distance) <= chi_square_quantile(
        1 - rules.tail, _DIMENSIONS
    )
    return features_df.withColumns(
        {"kept": ~col("base_failed") & is_inlier, "distance": sqrt(squared_distance)}
    )
