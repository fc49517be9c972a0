"""Run ad hoc SQL and the four sample queries against the stored table."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

TABLE_NAME = "titles"

SAMPLE_YEAR = 2020
SAMPLE_COUNTRY = "Japan"

_TOKEN = re.compile(
    r"""(?P<filler> \s+ | ; | --[^\n]* | /\*.*?\*/ )
      | "(?P<quoted_name> (?:[^"]|"")*+ )"
      | [rR]'[^']*' | '(?:\\.|[^'\\])*+' | `[^`]*` | \w+ | .""",
    re.VERBOSE | re.DOTALL,
)


def run_query(
    df: DataFrame, statement: str | None = None, *, name: str = TABLE_NAME, **parameters
) -> DataFrame:
    """Run a query with ``df`` available as the table ``name``. See :func:`query_tables`."""
    return query_tables({name: df}, statement, **parameters)


def query_tables(
    tables: Mapping[str, DataFrame], statement: str | None = None, **parameters
) -> DataFrame:
    """Run a Spark SQL query on named tables, or return the first table if no statement is given.

    ``parameters`` are bound to named markers such as ``:year``. As in standard SQL, double quotes delimit identifiers
    and single quotes delimit string literals. Table names are scoped to this statement. The statement is wrapped in
    parentheses, where Spark's grammar allows only queries, so it cannot modify any table.
    """
    tokens = list(_TOKEN.finditer(statement or ""))
    while tokens and tokens[-1]["filler"]:
        tokens.pop()
    first_df = next(iter(tables.values()))
    if not tokens:
        return first_df
    query = "".join(
        (
            _quote_identifier(t["quoted_name"].replace('""', '"'))
            if t["quoted_name"]
            else t[0]
        )
        for t in tokens
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    bindings = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{_quote_identifier(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    return first_df.sparkSession.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", args=parameters or None, **bindings
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def titles_of_year(df: DataFrame, year: int = SAMPLE_YEAR) -> DataFrame:
    """Return titles of any type released in the given year."""
    return run_query(df, "SELECT * FROM titles WHERE release_year = :year", year=year)


def titles_and_types(df: DataFrame) -> DataFrame:
    return run_query(df, "SELECT title, type FROM titles")


def movies_since(df: DataFrame, year: int = SAMPLE_YEAR) -> DataFrame:
    """Return movies released in or after the given year."""
    return run_query(
        df,
        "SELECT * FROM titles WHERE type = 'Movie' AND release_year >= :year",
        year=year,
    )


def count_titles_for_country(df: DataFrame, country: str = SAMPLE_COUNTRY) -> DataFrame:
    """Return a single row with ``n``, the number of rows whose country value exactly matches ``country``."""
    return run_query(
        df, "SELECT count(*) AS n FROM titles WHERE country = :country", country=country
    )


def sample_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the counts from the four sample queries, which run concurrently."""

    def count_rows(result_df: DataFrame) -> DataFrame:
        return result_df.agg(count("*"))

    counts = {
        "year_2020_rows": count_rows(titles_of_year(df)),
        "title_type_rows": count_rows(titles_and_types(df)),
        "recent_movie_rows": count_rows(movies_since(df)),
        "japan_rows": count_titles_for_country(df),
    }
    return df.sparkSession.range(0, 1, 1, 1).select(
        *[count_df.scalar().alias(name) for name, count_df in counts.items()]
    )
