"""Line-based CSV reader that splits a file across tasks even when it contains multiline values.

A task that starts mid-file can't know whether it is inside a quoted field. Each line is therefore
evaluated for both initial quote states. One summary row per file split resolves the actual state, and the
lines are then reassembled into records.
"""

from collections.abc import Iterable, Iterator, Sequence
from enum import IntFlag, auto

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    is_valid_utf8,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from titlemill.functions.csv_text import (
    with_open_quote,
    ends_inside_quotes,
    is_standard_line,
)


class FileTrait(IntFlag):
    """Properties of a file that determine how it must be read."""

    INVALID_UTF8 = auto()
    # Quotes that don't enclose whole fields, or NUL characters.
    IRREGULAR = auto()
    LF_AFTER_RECORD = auto()
    CRLF_AFTER_RECORD = auto()
    CRLF_IN_VALUE = auto()


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one row per line: ``file``, ``file_size``, ``split``, ``line_id`` (ascending within a split) and ``line``.

    ``opens`` is true if the line ends inside quotes when it starts outside them; ``stays`` is true if it
    ends inside quotes when it starts inside them.
    """
    line = col("value")
    return spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_id"),
        line.alias("line"),
        line.isin("", "\r").alias("blank"),
        ends_inside_quotes(line).alias("opens"),
        ends_inside_quotes(with_open_quote(line)).alias("stays"),
    )


def inspect_files(lines: DataFrame, header: str) -> DataFrame:
    """Return one row per non-blank ``file`` with its ``file_size``, ``traits`` and ``has_header`` flag.

    Up to the first irregular line, quote parity determines whether a line starts inside a value. One task reads
    each split in order and pre-aggregates its flags, so only one row per split is shuffled. The ``records`` count
    includes the header and is accurate unless the file is irregular.
    """
    line = col("line")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1

    def detect_traits(text: Column, ends_inside: Column) -> Column:
        line_ending_trait = when(
            line.endswith("\r"),
            when(ends_inside, FileTrait.CRLF_IN_VALUE.value).otherwise(
                FileTrait.CRLF_AFTER_RECORD.value
            ),
        ).when(~ends_inside, FileTrait.LF_AFTER_RECORD.value)
        return (
            when(~is_valid_utf8(line), FileTrait.INVALID_UTF8.value)
            .when(~is_standard_line(text), FileTrait.IRREGULAR.value)
            .otherwise(line_ending_trait.otherwise(0))
        )

    flags = {
        "has_header": when(~col("blank"), line.isin(header, f"{header}\r")),
        "flips": has_odd_quotes,
        "if_outside": detect_traits(line, has_odd_quotes),
        "if_inside": detect_traits(with_open_quote(line), ~has_odd_quotes),
        "ends_if_outside": (~has_odd_quotes & ~col("blank")).cast("long"),
        "ends_if_inside": has_odd_quotes.cast("long"),
    }
    flags_df = lines.select(
        "file",
        "file_size",
        "split",
        *[flag.alias(name) for name, flag in flags.items()],
    )
    preceding_splits = (
        Window.partitionBy("file", "file_size")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flags_df.mapInArrow(_aggregate_split_flags, flags_df.schema)
        .withColumn("flipped", count_if("flips").over(preceding_splits) % 2 == 1)
        .groupBy("file", "file_size")
        .agg(
            expr(
                f"bit_or(if(flipped, if_inside, if_outside)) | count_if(flips) % 2 * {FileTrait.IRREGULAR:d} AS traits"
            ),
            expr("sum(if(flipped, ends_if_inside, ends_if_outside)) AS records"),
            expr(
                "min_by(has_header, split) FILTER (WHERE has_header IS NOT NULL) AS has_header"
            ),
        )
        .filter(isnotnull("has_header"))
    )


def count_records(lines: DataFrame) -> DataFrame:
    """Return the record ``count`` per ``file``, including the header. Handles irregular quoting."""
    return assemble_records(lines, on_unclosed_quote=lit(False)).groupBy("file").count()


def _aggregate_split_flags(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the per-line flags from :func:`inspect_files` into one row per split."""
    summaries, schema = {}, None
    reducers = {
        ("if_outside", "if_inside"): np.bitwise_or,
        ("ends_if_outside", "ends_if_inside"): np.add,
    }
    for batch in batches:
        schema = batch.schema
        split_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            )
        )
        boundaries = [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
        for lines in (
            batch[start:end] for start, end in zip(boundaries, boundaries[1:])
        ):
            (first_row,) = lines[:1].to_pylist()
            initial_summary = (
                first_row
                | {"has_header": None, "flips": False}
                | {name: 0 for column_pair in reducers for name in column_pair}
            )
            summary = summaries.setdefault(
                (first_row["file"], first_row["split"]), initial_summary
            )
            has_odd_quotes = np.asarray(lines["flips"])
            state_flipped = (
                np.logical_xor.accumulate(has_odd_quotes)
                ^ has_odd_quotes
                ^ summary["flips"]
            )
            for column_pair, reducer in reducers.items():
                for column, opposite_column in (column_pair, column_pair[::-1]):
                    summary[column] = int(
                        reducer.reduce(
                            np.where(
                                state_flipped, lines[opposite_column], lines[column]
                            ),
                            initial=summary[column],
                        )
                    )
            summary["flips"] = bool(state_flipped[-1] ^ has_odd_quotes[-1])
            if summary["has_header"] is None:
                summary["has_header"] = pc.first(lines["has_header"]).as_py()
    if summaries:
        yield pa.RecordBatch.from_pylist(list(summaries.values()), schema)


def assemble_records(lines: DataFrame, on_unclosed_quote: Column) -> DataFrame:
    """Assemble :func:`read_lines` output into records: ``file``, ``record_no`` (0 is the header) and ``record``.

    ``on_unclosed_quote`` is evaluated for a file that ends inside quotes, and is meant to raise an error.
    """
    split_window = Window.partitionBy("file", "split").orderBy("line_id")
    lines = _propagate_quote_state(lines, split_window).withColumns(
        {
            "ends_if_outside": ~(col("blank") | col("opens")),
            "ends_if_inside": ~(col("blank") | col("stays")),
        }
    )
    lines = lines.join(
        _compute_split_start_states(lines, on_unclosed_quote), ["file", "split"]
    )

    ends_record = _select_by_quote_state("ends_if_outside", "ends_if_inside")
    preceding_record_count = count_if(ends_record).over(
        split_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    fragment = when(ends_record, regexp_replace("line", r"\r\z", "")).otherwise(
        col("line")
    )
    return (
        lines.withColumn("record_no", col("records_before") + preceding_record_count)
        .filter(ends_record | _select_by_quote_state("opens", "stays"))
        .groupBy("file", "record_no")
        .agg(
            sort_array(
                collect_list(struct("split", "line_id", fragment.alias("text")))
            ).alias("pieces")
        )
        .select("file", "record_no", array_join("pieces.text", "\n").alias("record"))
    )


def _compute_split_start_states(
    lines: DataFrame, on_unclosed_quote: Column
) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``) and record offset (``records_before``)."""
    splits_df = lines.groupBy("file", "split").agg(
        *[max_by(name, "line_id").alias(name) for name in ("opens", "stays")],
        *[count_if(name).alias(name) for name in ("ends_if_outside", "ends_if_inside")],
    )
    file_window = Window.partitionBy("file").orderBy("split")
    has_unclosed_quote = col("opens") & lead("split").over(file_window).isNull()
    starts_inside = when(has_unclosed_quote, on_unclosed_quote).otherwise(
        lag("opens", 1, False).over(file_window)
    )
    record_count = F.sum(_select_by_quote_state("ends_if_outside", "ends_if_inside"))
    return (
        _propagate_quote_state(splits_df, file_window)
        .withColumn("starts_inside", starts_inside)
        .withColumn(
            "records_before",
            zeroifnull(
                record_count.over(
                    file_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
        )
        .select("file", "split", "starts_inside", "records_before")
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Recompute ``opens`` and ``stays`` cumulatively, from the start of the window through each row.

    A row whose end state is independent of its start state resets the state; later rows preserve or toggle it.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = col("opens")
    stays = col("stays")
    flip_count = col("flips")
    last_reset_state = last(
        when(opens == stays, opens.cast("int") + flip_count), ignorenulls=True
    ).over(cumulative_window)
    end_states = {
        name: (coalesce("settled", lit(start_state)) + flip_count) % 2 == 1
        for name, start_state in (("opens", 0), ("stays", 1))
    }
    return (
        df.withColumn("flips", count_if(opens & ~stays).over(cumulative_window))
        .withColumn("settled", last_reset_state)
        .withColumns(end_states)
        .drop("flips", "settled")
    )


def _select_by_quote_state(if_outside: str, if_inside: str) -> Column:
    return when(col("starts_inside"), col(if_inside)).otherwise(col(if_outside))
