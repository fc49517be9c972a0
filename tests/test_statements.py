"""Tests for running user-supplied SQL."""

import pytest
from pyspark.errors import ParseException

from tests.support import assert_same_rows, make_df
from titlemill.jobs import statements

ROWS = [("Kite", "Peru"), ("Sea {1}", "C\xf4te d'Ivoire")]


@pytest.fixture
def table(spark):
    return make_df(spark, "title string, country string", ROWS)


@pytest.mark.parametrize("statement", [None, "", " \n"])
def test_empty_statement_returns_all_rows(table, statement):
    assert_same_rows(statements.run_query(table, statement), ROWS)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT title FROM titles WHERE title LIKE '%{1}';",
        "WITH ranked AS (SELECT max(title) FROM titles) SELECT * FROM ranked -- the last one",
        "SELECT a.title FROM titles a JOIN titles b ON a.title > b.title ORDER BY 1",
        "SELECT max(title) FROM titles; -- it's the last\n /* really; */ ;",
        """SELECT "title" AS "a ""b"" `c`" FROM "titles" WHERE "country" NOT IN ('Peru', '"; --')""",
    ],
)
def test_runs_arbitrary_queries(table, statement):
    assert_same_rows(statements.run_query(table, statement), [("Sea {1}",)])


def test_custom_table_name_does_not_persist_in_catalog(spark, table):
    assert statements.run_query(table, "SELECT * FROM films", name="films").count() == 2
    assert not spark.catalog.tableExists("films")


def test_values_are_bound_as_parameters(table):
    assert_same_rows(
        statements.count_titles_for_country(table, "C\xf4te d'Ivoire"), [(1,)]
    )


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE titles",
        "INSERT INTO titles SELECT * FROM titles",
        "SET a=b",
        "SELECT 1; SET a=b",
    ],
)
def test_rejects_non_query_statements(table, statement):
    with pytest.raises(ParseException):
        statements.run_query(table, statement)
