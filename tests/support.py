"""Helpers for building small DataFrames and comparing results."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlemill.sources.datasets import SCHEMAS


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts where missing columns become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or a dataset name."""
    struct = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct, rows), struct)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    expected_rows = sort_rows(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    )
    approx_rows = [
        tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]
    assert sort_rows(collect_tuples(actual)) == approx_rows


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: Path) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` on the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register("incoming", pq.read_table(data_dir / f"{name}.parquet"))
            connection.execute(f"CREATE TABLE {name} AS FROM incoming")
        expected = connection.sql(sql)
        assert sorted(expected.columns) == sorted(actual.column_names)
        assert_same_rows(
            actual,
            expected.select(*[f'"{name}"' for name in actual.column_names]).fetchall(),
        )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session whose temporary views and configuration are isolated from other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to verify that it is unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the query and return ``metric`` for each node in the executed plan whose name starts with ``operator``."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(operator):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return values
