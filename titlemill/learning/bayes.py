"""Naive Bayes with out-of-fold prediction.

Titles are split into folds, and each row is scored using counts from the other folds, so a row's own title never
leaks into its model. MLlib would train once per fold; here a single aggregation computes the counts for all folds.

The model is a table of weights joined to the rows' features, so it supports any number of labels and features.
Scoring expands each row into one candidate per label. Rows are repartitioned first, so candidates are never shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from titlemill.operators.ranking import first_per_key
from titlemill.operators.skew import BROADCAST_DECODED_BYTES, lookup_join
from titlemill.sources.scratch import materialize, materialized

FOLDS = 4

# Dirichlet smoothing strength: pseudo-counts added to each feature, distributed according to the prior.
_SMOOTHING = 5.0

# Feature selection thresholds: minimum gain in leave-one-out log likelihood, in total and per row.
_LEAST_GAIN = 2.0
_LEAST_GAIN_PER_ROW = 0.02

# Constant feature added to every row. It has zero weight, so rows with no informative features fall back to the prior.
_ANY = 0

# Target number of candidates per task, small enough to aggregate and sort in memory.
_TASK_CANDIDATES = 500_000

# Reduces the rows of ``row_id``, ``label``, ``prior`` and ``evidence`` to each row's ``guess`` and its ``probability``.
DecisionRule = Callable[[DataFrame], DataFrame]


def most_likely(candidates: DataFrame) -> DataFrame:
    """Predict the most probable label, which minimizes the error rate. Ties go to the lowest label."""
    # A label without evidence keeps its prior, and can't beat the most frequent label, which is always a candidate.
    remaining_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("evidence"))
    best_label = F.min(struct(-col("mass"), "label"))["label"]
    grouped = _with_unnormalized_posterior(
        candidates, Window.partitionBy("row_id")
    ).groupBy("row_id")
    return grouped.agg(
        best_label.alias("guess"),
        (F.max("mass") / (F.sum("mass") + remaining_mass)).alias("probability"),
    )


def median(candidates: DataFrame) -> DataFrame:
    """Predict the posterior median, which minimizes absolute error. Scores every label, so keep cardinality low."""
    # All windows share the same ordering, so the candidates are sorted only once.
    running_window = Window.partitionBy("row_id").orderBy("label")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "total": F.sum("mass").over(full_window),
        "so_far": F.sum("mass").over(running_window),
    }
    upper_half = (
        _with_unnormalized_posterior(candidates, full_window)
        .withColumns(sums)
        .filter("so_far >= total / 2")
    )
    probability = min_by(col("mass") / col("total"), "label")
    return upper_half.groupBy("row_id").agg(
        F.min("label").alias("guess"), probability.alias("probability")
    )


def predict_out_of_fold(
    titles: DataFrame, label: Column, features: Column, decision_rule: DecisionRule
) -> DataFrame:
    """Return one row per ``row_id`` with its ``label`` and the ``guess`` of a model trained without its title.

    ``guess`` and its ``probability`` are null when the other folds contain no training data.

    :param label: the target to predict; null where it is unknown.
    :param features: an array of distinct strings.
    """
    hashed_features = transform(features, lambda feature: xxhash64(feature))
    labelled = titles.withColumn("label", label)
    fold, sizes = _assign_folds(labelled.filter(isnotnull("label")))
    # Feature extraction is much slower than the scan, so use more partitions than the input size suggests.
    num_partitions = max(
        titles.sparkSession.sparkContext.defaultParallelism, len(titles.inputFiles())
    )
    repartitioned = labelled.repartition(num_partitions, "row_id")
    examples = materialize(
        repartitioned.select(
            "row_id", "label", fold.alias("fold"), hashed_features.alias("features")
        ),
        "examples",
    )
    model = _train(
        examples.filter(isnotnull("label")),
        sizes,
        all_labels=decision_rule is not most_likely,
    )
    return examples.select("row_id", "label").join(
        decision_rule(_score_candidates(examples, model)), "row_id", "left"
    )


def _score_candidates(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``prior`` and ``evidence`` per ``row_id`` and ``label`` that a feature votes for, partitioned by row.

    Frequent features vote for many labels, so their votes are broadcast and joined after the shuffle.
    Rarer features that don't fit in the broadcast are joined before it.
    """
    join_keys = ["fold", "feature"]
    is_common = _fits_in_broadcast(model)
    common = model.filter(is_common)
    rare = model.filter(~is_common)
    rows = examples.select(
        "row_id", "fold", array_append("features", _ANY).alias("features")
    )
    vote_columns = ["common_votes"]
    if not rare.isEmpty():
        row_features = rows.select(
            "row_id", "fold", explode("features").alias("feature")
        )
        row_features = row_features.join(
            broadcast(common.select(join_keys)), join_keys, "anti"
        )
        rare_votes = lookup_join(
            row_features, rare, join_keys, spread_by="row_id"
        ).select("row_id", "votes")
        rows = rows.unionByName(rare_votes, allowMissingColumns=True)
        vote_columns = [*vote_columns, "votes"]
    return (
        rows.repartition(_estimate_scoring_tasks(examples, model), "row_id")
        .withColumn("feature", explode_outer("features"))
        .join(
            broadcast(common.select(*join_keys, col("votes").alias("common_votes"))),
            join_keys,
            "left",
        )
        .select("row_id", inline(coalesce(*vote_columns)))
        .groupBy("row_id", "label", "prior")
        .agg(F.sum("weight").alias("evidence"))
    )


def _fits_in_broadcast(model: DataFrame) -> Column:
    """Return a predicate that selects the most frequent features, up to the broadcast size limit."""
    frequency_bucket = floor(4 * log2("share"))
    label_bytes = octet_length(col("votes.label").cast("string"))
    bucket_sizes = model.groupBy(frequency_bucket).agg(
        F.sum(64 + 48 * F.size("votes") + label_bytes)
    )
    remaining_bytes = BROADCAST_DECODED_BYTES
    for bucket, bucket_bytes in sorted(bucket_sizes.collect(), reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)


def _estimate_scoring_tasks(examples: DataFrame, model: DataFrame) -> int:
    """Estimate the task count for scoring. A row's candidates are bounded by the label count and by its vote count."""
    num_rows, num_labels = examples.agg(
        count("*"), approx_count_distinct("label")
    ).first()
    (votes_per_row,) = model.agg(F.sum(col("share") * F.size("votes")) / FOLDS).first()
    num_tasks = math.ceil(
        num_rows * min(num_labels, votes_per_row or 0) / _TASK_CANDIDATES
    )
    return max(num_tasks, examples.sparkSession.sparkContext.defaultParallelism)


def _with_unnormalized_posterior(
    candidates: DataFrame, row_window: WindowSpec
) -> DataFrame:
    """Add each label's unnormalized posterior as ``mass``, subtracting the maximum evidence to avoid overflow."""
    max_evidence = F.max("evidence").over(row_window)
    return candidates.withColumn(
        "mass", col("prior") * exp(col("evidence") - max_evidence)
    )


def _assign_folds(labelled: DataFrame) -> tuple[Column, list[int]]:
    """Return an expression for each title's fold, and the number of labelled rows per fold.

    If all labelled titles hash to the same fold, the first title gets one fold and the rest get another.
    """

    def with_sizes(fold: Column) -> tuple[Column, list[int]]:
        return fold, list(
            labelled.agg(
                *[count_if(fold == fold_id) for fold_id in range(FOLDS)]
            ).first()
        )

    fold, sizes = with_sizes(pmod(xxhash64("title"), lit(FOLDS)).cast("int"))
    if sum(sizes) > max(sizes):
        return fold, sizes
    (first_title,) = labelled.agg(F.min("title")).first()
    return with_sizes(col("title").eqNullSafe(first_title).cast("int"))


def _out_of_fold_counts(examples: DataFrame, *keys: str) -> DataFrame:
    """For each key and ``fold``, count the examples in the other folds as ``n``. Zero counts are dropped."""
    other_fold_counts = array(*[count_if(col("fold") != fold) for fold in range(FOLDS)])
    counts = examples.groupBy(*keys).agg(other_fold_counts.alias("others"))
    return counts.select(*keys, posexplode("others").alias("fold", "n")).filter(
        col("n") > 0
    )


@materialized
def _train(examples: DataFrame, sizes: list[int], all_labels: bool) -> DataFrame:
    """Return, per ``fold`` and informative ``feature``, the ``share`` of examples that have it and its ``votes``.

    A vote holds a ``label`` seen with the feature, the label's ``prior`` and the feature's ``weight``.
    Under Dirichlet smoothing, all labels never seen with a feature get the same factor. It cancels out, so
    they need no rows. The constant feature lists the most frequent label, or every label if ``all_labels`` is set.
    """
    n = col("n")
    prior = col("prior")
    keys = ["fold", "feature"]
    train_size = get(lit([sum(sizes) - size for size in sizes]), "fold")
    priors = materialize(
        _out_of_fold_counts(examples, "label")
        .withColumn("prior", n / train_size)
        .drop("n"),
        "priors",
    )
    counts = _out_of_fold_counts(
        examples.withColumn("feature", explode("features")), "feature", "label"
    )
    counts = materialize(
        lookup_join(counts, priors, ["fold", "label"], spread_by="feature"), "counts"
    )

    support = F.sum(n)
    gain = F.sum(n * log((n - 1) / prior + _SMOOTHING)) - support * log(
        support - 1 + _SMOOTHING
    )
    is_informative = gain >= greatest(lit(_LEAST_GAIN), support * _LEAST_GAIN_PER_ROW)
    features = counts.groupBy(keys).agg(
        is_informative.alias("tells"), (support / train_size).alias("share")
    )
    selected_features = materialize(features.filter("tells").drop("tells"), "features")
    weight = log1p(n / (_SMOOTHING * prior))
    weights = lookup_join(
        counts, selected_features, keys, spread_by="label"
    ).withColumn("weight", weight)
    default_priors = (
        priors
        if all_labels
        else first_per_key(priors, ["fold"], [prior.desc(), "label"])
    )
    default_weights = default_priors.withColumns(
        {"feature": lit(_ANY), "weight": lit(0.0), "share": lit(1.0)}
    )
    votes = sort_array(collect_list(struct("label", "prior", "weight")))
    return (
        weights.drop("n")
        .unionByName(default_weights)
        .groupBy(*keys, "share")
        .agg(votes.alias("votes"))
    )
