"""Metrics for the catalogue report.

A single pass over the titles produces a small table of counts by type, country and year (see :func:`tally`).
All metrics derive from these counts, so a stream that maintains them produces the same report.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    format_string,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from titlemill.operators.ranking import top

# JSON report keys, in output order. Downstream consumers depend on them.
TITLES = "nb_titres"
COUNTRIES = "nb_pays_uniques"
BY_TYPE = "repartition_par_type"
TOP_COUNTRIES = "top_10_pays"
BY_YEAR = "titres_par_annee"
MISSING_DATES = "taux_date_added_manquante"
SECTIONS = (TITLES, COUNTRIES, BY_TYPE, TOP_COUNTRIES, BY_YEAR, MISSING_DATES)
LIST_SECTIONS = (BY_TYPE, TOP_COUNTRIES, BY_YEAR)

NULL_TYPE_LABEL = "nan"
COUNTRIES_LISTED = 10
LONGEST_BAR_PX = 300

_DIMENSIONS = ("type", "country", "release_year")
COUNTED_COLUMNS = (*_DIMENSIONS, "date_added")

# A (dimension, value) pair.
Label = tuple[str, str | None]


def _aggregate_by_dimension(
    titles: DataFrame, dimensions: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by each dimension in a single pass, returning ``dimension``, ``label`` and the measures."""
    groups = titles.groupingSets([[name] for name in dimensions], *dimensions)
    dimension = coalesce(*[when(grouping(name) == 0, name) for name in dimensions])
    label = coalesce(*[col(name).cast("string") for name in dimensions])
    return groups.agg(
        dimension.alias("dimension"), label.alias("label"), *measures
    ).drop(*dimensions)


def tally(
    titles: DataFrame, order: str = "seq", dimensions: Sequence[str] = _DIMENSIONS
) -> DataFrame:
    """Count titles by dimension and label.

    ``n`` is the row count, ``undated`` counts null ``date_added`` values, and ``first_seen`` is the minimum ``order``.
    """
    return _aggregate_by_dimension(
        titles,
        dimensions,
        count("*").alias("n"),
        count_if(isnull("date_added")).alias("undated"),
        F.min(order).alias("first_seen"),
    )


def apply_count_deltas(
    previous_counts: DataFrame | None, changes: DataFrame, order: str = "seq"
) -> DataFrame:
    """Incrementally update the counts with inserted (``sign`` 1) and deleted (``sign`` -1) titles.

    If a label's first row is deleted while others remain, its ``first_seen`` is null until it is recomputed.
    """
    sign, position = col("sign"), col(order)
    deltas = _aggregate_by_dimension(
        changes,
        _DIMENSIONS,
        count_if(sign > 0).alias("joined"),
        (-count_if(sign < 0)).alias("n"),
        F.sum(when(isnull("date_added"), sign).otherwise(0)).alias("undated"),
        F.min(when(sign > 0, position)).alias("first_joined"),
        F.min(when(sign < 0, position)).alias("first_left"),
        lit(None).cast("bigint").alias("first_seen"),
    )
    if previous_counts is not None:
        deltas = deltas.unionByName(previous_counts, allowMissingColumns=True)
    remaining = F.sum("n")
    min_seen = F.min("first_seen")
    min_added = F.min("first_joined")
    first_seen = when(remaining == 0, min_added).when(
        min_seen.isNotNull(), least(min_seen, min_added)
    )
    return (
        deltas.groupBy("dimension", "label")
        .agg(
            (remaining + zeroifnull(F.sum("joined"))).alias("n"),
            F.sum("undated").alias("undated"),
            nullif(first_seen, F.min("first_left")).alias("first_seen"),
        )
        .filter(col("n") > 0)
    )


def totals(counts: DataFrame) -> DataFrame:
    """Return one row with ``titles``, distinct ``countries`` and ``missing_date_rate`` (null if no titles)."""
    return _filter_dimension(counts, "country").agg(
        zeroifnull(F.sum("n")).alias("titles"),
        count("label").alias("countries"),
        try_divide(F.sum("undated"), F.sum("n")).alias("missing_date_rate"),
    )


def type_counts(counts: DataFrame) -> DataFrame:
    """Return the counts by type, including the null type."""
    return _filter_dimension(counts, "type")


def year_counts(counts: DataFrame) -> DataFrame:
    """Return the counts by non-null release year."""
    return _filter_dimension(counts, "release_year").filter(isnotnull("label"))


def top_country_counts(counts: DataFrame) -> DataFrame:
    """Return the top ten countries by count, ranked in ``place``, with ties broken by ``first_seen``."""
    return top(
        _filter_dimension(counts, "country").filter(isnotnull("label")),
        [desc("n"), "first_seen"],
        COUNTRIES_LISTED,
    )


def find_unresolved_ties(counts: DataFrame) -> list[Label]:
    """Find reported types and countries with tied counts and a null ``first_seen`` after :func:`apply_count_deltas`."""
    # A null first_seen sorts first within a tie, so a country that could take the last reported rank is included.
    countries = top(
        _filter_dimension(counts, "country"),
        [desc("n"), "first_seen"],
        COUNTRIES_LISTED + 1,
    )
    candidates = type_counts(counts).withColumn("place", lit(0)).unionByName(countries)
    ties = candidates.withColumn(
        "equals", count("*").over(Window.partitionBy("dimension", "n"))
    )
    unresolved = ties.filter(
        (col("equals") > 1) & isnull("first_seen") & (col("place") <= COUNTRIES_LISTED)
    )
    return [tuple(row) for row in unresolved.select("dimension", "label").collect()]


def has_label(labels: Sequence[Label]) -> Column:
    """Return a predicate matching titles with any of the given types or countries."""
    return reduce(
        or_,
        (
            _is_in_labels(col(dimension), dimension, labels)
            for dimension in dict(labels)
        ),
    )


def recount_labels(
    counts: DataFrame, labels: Sequence[Label], titles: DataFrame
) -> DataFrame:
    """Recompute the counts for ``labels`` from ``titles``, which must contain every title with those labels."""
    label = col("label")
    is_stale = reduce(
        or_,
        (
            (col("dimension") == name) & _is_in_labels(label, name, labels)
            for name in dict(labels)
        ),
    )
    return counts.filter(~is_stale.eqNullSafe(True)).unionByName(
        tally(titles).filter(is_stale)
    )


def _is_in_labels(column: Column, dimension: str, labels: Sequence[Label]) -> Column:
    values = [label for name, label in labels if name == dimension]
    return column.isin([label for label in values if label is not None]) | (
        column.isNull() & lit(None in values)
    )


def compute_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two count tables by dimension: row counts, added and removed labels, and distribution ``shift``.

    The shift is the total variation distance: the fraction of rows whose label would have to change to make the
    distributions equal. It is null if either input is empty. Both are read twice, so they should be materialized.
    """
    label_counts = (
        before.select("dimension", "label", col("n").alias("old"), lit(0).alias("new"))
        .union(after.select("dimension", "label", lit(0), "n"))
        .groupBy("dimension", "label")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    old_total, new_total = (
        totals(counts).select("titles").scalar() for counts in (before, after)
    )
    share_diff = F.abs(try_divide("new", new_total) - try_divide("old", old_total))
    return (
        label_counts.withColumn("gap", share_diff)
        .groupBy(col("dimension").alias("column_name"))
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            count_if(col("old") == 0).alias("new_values"),
            count_if(col("new") == 0).alias("lost_values"),
            (F.sum("gap") / 2).alias("shift"),
        )
    )


def scalar_entries(metrics: DataFrame) -> DataFrame:
    """Unpivot a row with one column per scalar section into three report entries."""
    return metrics.selectExpr(f"""stack(3,
            '{TITLES}', 1, {TITLES}, NULL,
            '{COUNTRIES}', 1, {COUNTRIES}, NULL,
            '{MISSING_DATES}', 1, NULL, {MISSING_DATES}
        ) AS (section, place, n, rate)""")


def entries(counts: DataFrame) -> DataFrame:
    """Build the report with one row per entry: ``section``, ``place``, ``label``, and ``n`` or ``rate``.

    ``counts`` is read once per section type, so it should be materialized.
    """
    list_sections = {
        BY_TYPE: type_counts(counts).fillna({"label": NULL_TYPE_LABEL}),
        TOP_COUNTRIES: top_country_counts(counts),
        BY_YEAR: year_counts(counts),
    }
    report = scalar_entries(totals(counts).toDF(TITLES, COUNTRIES, MISSING_DATES))
    for section, section_counts in list_sections.items():
        report = report.unionByName(
            section_counts.withColumn("section", lit(section)), allowMissingColumns=True
        )
    year = when(col("section") == BY_YEAR, col("label").try_cast("bigint"))
    rank = row_number().over(
        Window.partitionBy("section").orderBy(year, desc("n"), "first_seen")
    )
    return report.select("section", rank.alias("place"), "label", "n", "rate")


def with_display_columns(report: DataFrame) -> DataFrame:
    """Add the display text ``shown`` and, for countries, the bar length ``bar_px`` to the report entries."""
    percentage = when(isnotnull("rate"), format_string("%.1f%%", col("rate") * 100))
    bar_length = (
        try_divide("n", F.max("n").over(Window.partitionBy("section"))) * LONGEST_BAR_PX
    )
    return report.withColumns(
        {
            "shown": coalesce(col("n").cast("string"), percentage),
            "bar_px": when(col("section") == TOP_COUNTRIES, bar_length.cast("int")),
        }
    )


def build_page_entries(report: DataFrame) -> DataFrame:
    """Map the report entries to the page sections 'cards', 'types', 'countries' and 'years'."""
    cards = {TITLES: "titles", COUNTRIES: "countries", MISSING_DATES: "missing_dates"}
    tables = {BY_TYPE: "types", TOP_COUNTRIES: "countries", BY_YEAR: "years"}

    def map_section(mapping: dict[str, object]) -> Column:
        return expr(
            f"CASE section {' '.join(f'WHEN {old!r} THEN {new!r}' for old, new in mapping.items())} END"
        )

    return with_display_columns(report).select(
        coalesce(map_section(tables), lit("cards")).alias("section"),
        coalesce(
            map_section({section: rank for rank, section in enumerate(cards, 1)}),
            "place",
        ).alias("place"),
        coalesce(map_section(cards), "label").alias("label"),
        "shown",
        "bar_px",
    )


def _filter_dimension(counts: DataFrame, dimension: str) -> DataFrame:
    return counts.filter(col("dimension") == dimension)
