"""Version history of each show, with validity intervals, as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from titlemill.operators.feed import EXPORT_ORDER
from titlemill.operators.skew import Slicing
from titlemill.schemas import CORE_COLUMNS

_TRACKED_COLUMNS = [name for name in CORE_COLUMNS if name != "show_id"]


def build_version_history(records: DataFrame) -> DataFrame:
    """Build one row per show and version from the output of :func:`~titlemill.operators.feed.show_records`.

    A version starts whenever a record differs from the previously exported one, so reverting to older values
    creates a new version and a duplicate record never does. It is valid from ``valid_from`` to ``valid_to``.

    Most shows need a single window. A show too large for one task (a hot key) is split into time slices; each
    slice is versioned independently, and the results are then merged across slice boundaries.
    """
    slicing = Slicing.for_cluster(records, ["show_id", *EXPORT_ORDER])
    columns = [
        *CORE_COLUMNS,
        col("version_no").cast("bigint"),
        col("exported_at").alias("valid_from"),
        "valid_to",
    ]
    if hot_shows := slicing.hot_values():
        is_hot = col("show_id").isin(hot_shows)
        # Identical records can't be split across slices, so deduplicate them first.
        sliced = (
            records.filter(is_hot)
            .distinct()
            .withColumn("slice", slicing.slice_number())
        )
        hot = _merge_slice_versions(_detect_versions(sliced, ["show_id", "slice"]))
        versions = (
            _detect_versions(records.filter(~is_hot), ["show_id"])
            .select(columns)
            .unionByName(hot.select(columns))
        )
    else:
        versions = _detect_versions(records, ["show_id"]).select(columns)
    return versions.withColumn("is_current", isnull("valid_to"))


def _detect_versions(records: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy(*EXPORT_ORDER)
    tracked_values = struct(*_TRACKED_COLUMNS)
    return (
        records.withColumn(
            "changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("changed")
        .withColumns(
            {
                "version_no": row_number().over(window),
                "valid_to": lead("exported_at").over(window),
            }
        )
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions into a single version sequence per show."""
    slices = versions.groupBy("show_id", "slice").agg(
        count("*").alias("versions"),
        min_by(struct(*_TRACKED_COLUMNS), "version_no").alias("opening"),
        max_by(struct(*_TRACKED_COLUMNS), "version_no").alias("closing"),
        F.min("exported_at").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    slice_window = Window.partitionBy("show_id").orderBy("slice")
    earlier_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    later_slices = (
        Window.partitionBy("show_id")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # If a slice's first values match the previous slice's last values, they continue the same version.
    carried_over = col("carried")
    first_change = when(carried_over == 1, col("second_start")).otherwise(
        col("first_start")
    )
    is_continuation = col("opening").eqNullSafe(lag("closing").over(slice_window))
    boundaries = slices.withColumn("carried", is_continuation.cast("int")).select(
        "show_id",
        "slice",
        "carried",
        zeroifnull(F.sum(col("versions") - carried_over).over(earlier_slices)).alias(
            "versions_before"
        ),
        last(first_change, ignorenulls=True).over(later_slices).alias("next_change"),
    )
    # Safe to broadcast: there are at most two boundary rows per cut point, and the number of cut points is bounded.
    return (
        versions.join(broadcast(boundaries), ["show_id", "slice"], "left")
        .withColumn("version_no", col("version_no") - zeroifnull(carried_over))
        .filter(col("version_no") > 0)
        .withColumns(
            {
                "version_no": col("versions_before") + col("version_no"),
                "valid_to": coalesce("valid_to", "next_change"),
            }
        )
    )
