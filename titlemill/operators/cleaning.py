"""Cleaning: from an export's text to typed rows without duplicates."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from titlemill.errors import MissingColumnsError
from titlemill.functions.dates import DATE_FORMS, EXPORT_DATE_FORMATS
from titlemill.functions.numbers import parse_whole_number
from titlemill.functions.text import (
    is_missing_marker,
    named,
    is_valid_title,
    null_if_missing_marker,
)
from titlemill.operators.ranking import first_per_key
from titlemill.schemas import DUPLICATE_KEY, MISSING_MARKERS, REQUIRED_COLUMNS, UNKNOWN

log = logging.getLogger(__name__)


def require_columns(rows: DataFrame) -> DataFrame:
    """Pass the rows on, or raise :class:`MissingColumnsError` naming the required columns that they lack."""
    if missing := set(REQUIRED_COLUMNS) - set(rows.columns):
        raise MissingColumnsError(missing)
    return rows


def markers_to_null(rows: DataFrame) -> DataFrame:
    """Turn missing-value markers, such as 'NA' and the empty string, into null in every text column."""
    text_columns = [
        field.name for field in rows.schema if field.dataType == StringType()
    ]
    return rows.withColumns(
        {name: null_if_missing_marker(name) for name in text_columns}
    )


def drop_untitled(rows: DataFrame) -> DataFrame:
    """Drop rows whose title is null or a marker; a blank title is a title."""
    return rows.filter(isnotnull("title") & ~is_missing_marker("title"))


def parse_date_added(
    rows: DataFrame,
    forms: Sequence[str] = EXPORT_DATE_FORMATS,
    dates: Observation | None = None,
) -> DataFrame:
    """Type ``date_added`` by the first of the named ``forms`` that fits; other text becomes null."""
    date = col("date_added")
    is_text = rows.schema["date_added"].dataType == StringType()
    day = (
        coalesce(*[DATE_FORMS[form](date) for form in forms])
        if is_text
        else date.cast("timestamp_ntz")
    )
    if dates is None:
        return rows.withColumn("date_added", day)
    both = rows.withColumn(
        "date_added", struct(date.cast("string").alias("text"), day.alias("day"))
    )
    lost = when(
        date["day"].isNull() & ~date["text"].isin(*MISSING_MARKERS), date["text"]
    )
    observed = both.observe(
        dates, count(lost).alias("lost"), F.max(lost).alias("example")
    )
    return observed.withColumn("date_added", date["day"])


def warn_of_lost_dates(dates: Observation, cleaned: DataFrame) -> None:
    """Once the ``cleaned`` rows are stored, warn if dates were in none of the named forms."""
    # An empty result may have been found without running the step that counts.
    if not cleaned.isEmpty() and dates.get["lost"]:
        log.warning(
            "%(lost)d dates such as %(example)r were in none of the named forms and are now null, so rows that differ "
            "only in them count as duplicates; have further forms read with --dates, from %(forms)s",
            dates.get | {"forms": ",".join(DATE_FORMS)},
        )


def parse_release_year(rows: DataFrame) -> DataFrame:
    """Type ``release_year``; anything but a whole number becomes null."""
    return rows.withColumn(
        "release_year", parse_whole_number(col("release_year").cast("string"))
    )


def fill_country(rows: DataFrame) -> DataFrame:
    """File rows without a country under 'Unknown'."""
    return rows.withColumn("country", coalesce("country", lit(UNKNOWN)))


def apply_row_rules(
    rows: DataFrame,
    date_forms: Sequence[str] = EXPORT_DATE_FORMATS,
    dates: Observation | None = None,
) -> DataFrame:
    """Apply every rule that looks at one row at a time; this works on streams too."""
    return (
        require_columns(rows)
        .transform(drop_untitled)
        .transform(parse_date_added, date_forms, dates)
        .transform(parse_release_year)
        .transform(markers_to_null)
        .transform(fill_country)
    )


def drop_duplicates(
    rows: DataFrame, order: Sequence[str] = ("seq",), within: Sequence[str] = ()
) -> DataFrame:
    """Of rows with the same title and date keep the first in ``order``, separately for each value of ``within``.

    Null dates are equal; case, white space and Unicode form matter.
    """
    return first_per_key(rows, [*DUPLICATE_KEY, *within], order)


def clean(
    rows: DataFrame,
    order: Sequence[str] = ("seq",),
    within: Sequence[str] = (),
    date_forms: Sequence[str] = EXPORT_DATE_FORMATS,
    dates: Observation | None = None,
) -> DataFrame:
    """Type the rows and then drop duplicates, in one shuffle. Nothing is trimmed, and other columns pass through.

    Dates are parsed first, so two rows with one title and different unreadable dates are duplicates.

    :param dates: counts the unreadable dates on the way, for :func:`warn_of_lost_dates`.
    """
    return drop_duplicates(apply_row_rules(rows, date_forms, dates), order, within)


def clean_and_fill_nulls(rows: DataFrame) -> DataFrame:
    """Clean as :func:`clean` does, but fill each kept row's gaps from the first of its duplicates that has a value.

    ``filled_columns`` names the columns that were filled. Only rows with a date and a real title take part, as
    undated rows of one title, or placeholders of one day, needn't be the same work.
    """
    typed = apply_row_rules(rows).withColumn("country", nullif("country", lit(UNKNOWN)))
    others = sorted(typed.drop("seq", *DUPLICATE_KEY).columns)
    earliest = {
        name: when(named(name).isNotNull(), struct("seq", named(name).alias("value")))
        for name in others
    }
    groups = typed.groupBy(*DUPLICATE_KEY).agg(
        F.min("seq").alias("seq"),
        *[F.min(source).alias(name) for name, source in earliest.items()],
    )
    one_work = isnotnull("date_added") & is_valid_title("title")
    values = {
        name: when(one_work | (named(name)["seq"] == col("seq")), named(name)["value"])
        for name in others
    }
    filled = [
        when(one_work & (named(name)["seq"] > col("seq")), name) for name in others
    ]
    completed = groups.withColumns(
        {**values, "filled_columns": concat_ws(",", *filled)}
    )
    return fill_country(completed).select(*map(named, typed.columns), "filled_columns")
