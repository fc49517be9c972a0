"""Minimum covariance determinant estimates for any number of cohorts at once (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the subset of a cohort's points whose covariance has the smallest
determinant, which makes it robust to outliers. It is initialized from the points nearest the median. Each
concentration step (C-step) refits on the points nearest the previous estimate, which never increases the determinant.

Each step is one aggregation: moments are summed in narrow distance bins (shells), which are then accumulated from the
nearest outwards until they cover the support fraction. Skewed cohorts are therefore combined map-side, and the models
stay in a DataFrame.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    ln,
    log2,
    posexplode,
    sinh,
    sort_array,
    struct,
    transform,
    when,
)

from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize, delete_materialized

_SHELLS_PER_DOUBLING = 32
# Approximate relative width of the histogram bins used to estimate medians.
_BIN_WIDTH = 1 / 256


def fit_robust_covariances(
    points: DataFrame,
    dimensions: int,
    support: float = 0.6,
    min_points: int = 50,
    min_stddev: float = 1e-3,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit a ``center``, ``precision`` matrix and ``log_det`` per ``cohort`` with at least ``min_points`` vectors ``x``.

    ``points`` must also have a ``tie`` column that varies within a cohort. Iteration stops when no cohort's
    ``log_det`` falls more than ``tolerance`` below its previous minimum.

    :param support: the fraction of points used for the estimate. The last distance bin gets a fractional weight, so
        tied points contribute equally.
    :param min_stddev: a regularizing standard deviation added in every dimension, which keeps the matrix invertible
        when a feature is constant across most points (Boudt et al., 2020).
    """
    scaled_identity = lit(
        [
            float(row == column) / min_stddev**2
            for row, column in product(range(dimensions), repeat=2)
        ]
    )
    initial = _estimate_medians(points, min_points, min_stddev).select(
        "cohort", "center", scaled_identity, lit(math.inf)
    )
    models = materialize(
        initial.toDF("cohort", "center", "precision", "lowest"), "covariances"
    )
    while True:
        updated_models = _run_concentration_step(
            points, models, dimensions, support, min_stddev
        )
        models, previous_models = materialize(updated_models, "covariances"), models
        delete_materialized(previous_models)
        if models.filter(col("gain") > tolerance).isEmpty():
            return models.drop("gain", "lowest")


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _estimate_medians(
    points: DataFrame, min_points: int, min_stddev: float
) -> DataFrame:
    """Estimate the per-axis median, as ``center``, of each ``cohort`` with at least ``min_points`` points.

    Uses histograms so that the result does not depend on how the points are partitioned.
    """
    bin_index = F.round(asinh(col("value") / min_stddev) / _BIN_WIDTH).alias("bin")
    bins = (
        points.select("cohort", posexplode("x").alias("axis", "value"))
        .groupBy("cohort", "axis", bin_index)
        .count()
    )
    axis_window = Window.partitionBy("cohort", "axis")
    return (
        bins.withColumns(
            {
                "n": F.sum("count").over(axis_window),
                "so_far": F.sum("count").over(axis_window.orderBy("bin")),
            }
        )
        .filter((col("n") >= min_points) & (2 * col("so_far") >= col("n")))
        .groupBy("cohort", "axis")
        .agg((min_stddev * sinh(F.min("bin") * _BIN_WIDTH)).alias("median"))
        .groupBy("cohort")
        .agg(
            sort_array(collect_list(struct("axis", "median")))["median"].alias("center")
        )
    )


def _run_concentration_step(
    points: DataFrame,
    models: DataFrame,
    dimensions: int,
    support: float,
    min_stddev: float,
) -> DataFrame:
    axes = range(dimensions)
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    distance_bin = floor(
        _SHELLS_PER_DOUBLING * log2(squared_mahalanobis(dimensions) + 1e-3)
    )
    binned_moments = (
        lookup_join(points, models, ["cohort"], spread_by="tie")
        .groupBy("cohort", "lowest", distance_bin.alias("shell"))
        .agg(
            count("*").alias("n"),
            *[expr(f"sum({moment}) AS {name}") for name, moment in moments.items()],
        )
    )

    cohort_window = Window.partitionBy("cohort")
    remaining = support * F.sum("n").over(cohort_window) - (
        F.sum("n").over(cohort_window.orderBy("shell")) - col("n")
    )
    means = (
        binned_moments.withColumn("weight", least(remaining / col("n"), lit(1.0)))
        .filter("weight > 0")
        .groupBy("cohort", "lowest")
        .agg(
            *[
                expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
                for name in moments
            ]
        )
    )

    # Consistency correction: the central subset of a normal distribution underestimates its covariance by this factor.
    consistency = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    entries = (
        f"{consistency:e} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_stddev**2:e}"
        for i, j in product(axes, repeat=2)
    )
    inverted = means.withColumn(
        "solved", _invert_matrix(expr(f"array({', '.join(entries)})"), dimensions)
    )
    estimates = inverted.select(
        "cohort", array(*[f"m{i}" for i in axes]).alias("center"), "solved.*", "lowest"
    )
    return estimates.withColumns(
        {"gain": col("lowest") - col("log_det"), "lowest": least("lowest", "log_det")}
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return a positive definite matrix's inverse (``precision``) and ``log_det``, using Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        def get_entry(row: Column, column: Column) -> Column:
            return get(state["precision"], row * size + column)

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            scaled = when(column == k, 1.0).otherwise(get_entry(k, column)) / get_entry(
                k, k
            )
            return when(row == k, scaled).otherwise(
                when(column == k, 0.0).otherwise(value) - get_entry(row, k) * scaled
            )

        log_det = state["log_det"] + ln(get_entry(k, k))
        return struct(
            transform(state["precision"], update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = struct(matrix, lit(0.0)).cast(
        "struct<precision: array<double>, log_det: double>"
    )
    return aggregate(lit(list(range(size))), initial_state, eliminate)
