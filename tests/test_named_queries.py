"""Tests comparing each named query with its SQL or brute-force reference on supplied, edge-case and empty datasets."""

import importlib
import importlib.util
import math
import statistics
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_isolated_session,
    collect_tuples,
)
from titlemill.plans import named_queries
from titlemill.schemas import CATALOGUE_COLUMNS, MISSING_MARKERS, TITLE_TYPES

QUERIES = named_queries()

# Results must not depend on these settings. Samoa skipped 30 December 2011, which appears in the edge-case datasets.
UNUSUAL_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.ansi.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}
SETTINGS = {
    "supplied": {},
    "awkward": UNUSUAL_SETTINGS,
    "empty": {"spark.sql.shuffle.partitions": 1},
}

# Expected sort order for each query, as (column, descending).
ROW_ORDERS = {
    "mart_by_country": ("title_count", True),
    "model_build_job": ("title_count", True),
    "count_by_type": ("title_count", True),
    "titles_by_year": ("release_year", False),
}


def sql_of(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), name.upper(), None
    )


class Datasets(NamedTuple):
    kind: str
    folder: Path
    results: dict[str, Future]

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=SETTINGS)
def data(request, spark):
    """Yield the datasets with the selected queries already running in parallel, as one alone leaves cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](
            create_isolated_session(spark, SETTINGS[request.param]), str(data_dir)
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    query_names = dict.fromkeys(
        params["name"] for params in selected_params if params["data"] == request.param
    )
    pool = ThreadPoolExecutor(5)
    yield Datasets(
        request.param,
        data_dir,
        {name: pool.submit(run_query, name) for name in query_names},
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(data, name) -> pa.Table:
    return data.results[name].result()


@pytest.fixture
def files(data) -> list[brute_force.Delivery]:
    return [
        brute_force.read_delivery(row["file_id"], row["content"])
        for row in data.rows("export_files")
    ]


@pytest.fixture
def stored(data) -> list[dict]:
    return data.rows("stored_titles")


def query(*names: str):
    return pytest.mark.parametrize("name", names)


def is_present(text: str | None) -> bool:
    return text is not None and text not in MISSING_MARKERS


@query(*filter(sql_of, QUERIES))
def test_result_matches_sql(data, name, result):
    assert_matches_sql(result, sql_of(name), data.folder)


@query(*ROW_ORDERS)
def test_result_is_sorted(name, result):
    column, descending = ROW_ORDERS[name]
    assert result[column].to_pylist() == sorted(
        result[column].to_pylist(), reverse=descending
    )


def test_every_query_without_sql_has_dedicated_test():
    assert [
        name for name in QUERIES if not sql_of(name) and f"test_{name}" not in globals()
    ] == []


@query("scan_csv")
def test_scan_csv(result, files):
    assert_same_rows(
        result, [tuple(row.values()) for file in files for row in file.rows()]
    )


@query("csv_file_check")
def test_csv_file_check(result, files):
    def get_file_stats(file):
        num_short_records = sum(
            len(record) < len(file.header) for record in file.records
        )
        return (
            (len(file.header), len(file.records), num_short_records)
            if file.status == "ok"
            else (None, None, None)
        )

    assert_same_rows(
        result, [(file.file_id, file.status, *get_file_stats(file)) for file in files]
    )


@query("required_columns_check")
def test_required_columns_check(result, files):
    readable_files = [file for file in files if file.status == "ok"]
    expected = [
        (f.file_id, ",".join(f.missing()), ",".join(f.extra()), not f.missing())
        for f in readable_files
    ]
    assert_same_rows(result, expected)


@query("csv_type_inference")
def test_csv_type_inference(result, files):
    expected = [
        (
            file.file_id,
            index + 1,
            column_name,
            brute_force.inferred_type(values),
            values.count(None),
        )
        for file in files
        for index, column_name in enumerate(file.header)
        if (values := file.column(index))
    ]
    assert_same_rows(result, expected)


@query("file_run_ledger")
def test_file_run_ledger(result, files):
    def get_row_counts(file):
        raw_count = len(file.records) if file.status == "ok" else None
        cleaned_count = None if file.missing() else len(file.cleaned())
        return raw_count, cleaned_count, (raw_count or 0) - (cleaned_count or 0)

    assert_same_rows(result, [(file.file_id, *get_row_counts(file)) for file in files])


@query("export_files_job")
def test_export_files_job(result, files):
    loaded_files = [file for file in files if file.verdict() == "loaded"]
    assert_same_rows(
        result, [tuple(row.values()) for file in loaded_files for row in file.cleaned()]
    )


@query("validation_log_job")
def test_validation_log_job(result, files, data):
    sorted_rows = sorted(data.rows("titles_raw"), key=lambda row: row["seq"])
    records = [[row[name] for name in CATALOGUE_COLUMNS] for row in sorted_rows]
    runs = [
        ("main", brute_force.Delivery(None, "ok", list(CATALOGUE_COLUMNS), records))
    ]
    runs += [("files", file) for file in files if file.verdict() == "loaded"]
    allowed_values = {
        ("type", "accepted_values"): TITLE_TYPES,
        ("release_year", "in_range"): range(1900, 2031),
    }
    expected = [
        (
            job,
            file.file_id,
            row["record_no"],
            row["show_id"],
            row["title"],
            column,
            check,
            str(row[column]),
        )
        for job, file in runs
        for row in file.cleaned()
        for (column, check), values in allowed_values.items()
        if row[column] is not None and row[column] not in values
    ]
    assert_same_rows(result, expected)


@query("catalog_dimensions_job")
def test_catalog_dimensions_job(result, stored):
    expected = [
        (row["row_id"], row["title"], dimension, position, entry)
        for row in stored
        for dimension, column in (("country", "country"), ("genre", "listed_in"))
        for position, entry in enumerate(
            brute_force.entries(row[column]) or ["Unknown"], 1
        )
    ]
    assert_same_rows(result.drop("entry_id"), expected)
    keys = (["entry"], ["entry_id"], ["entry", "entry_id"])
    assert (
        len(
            {
                len(set(collect_tuples(result.select(["dimension", *key]))))
                for key in keys
            }
        )
        == 1
    )
    assert result["entry_id"].null_count == 0


@query("stream_file_ingest")
def test_stream_file_ingest(result, files):
    expected = [
        (f.file_id, f.verdict(), len(f.cleaned()) if f.verdict() == "loaded" else 0)
        for f in files
    ]
    assert_same_rows(result, expected)


@query("country_coproduction_rank")
def test_country_coproduction_rank(result, stored):
    assert_same_rows(
        result,
        brute_force.page_rank(
            [brute_force.countries(row["country"]) for row in stored]
        ),
    )


def compute_error_rates(result: pa.Table) -> tuple[float, float]:
    """Return the error rates of the model and of a majority-class baseline on the labelled rows."""
    pairs = [
        (label, pred)
        for _, label, pred, _ in collect_tuples(result)
        if label is not None
    ]
    majority = statistics.mode(label for label, _ in pairs)
    return np.mean([label != pred for label, pred in pairs]), np.mean(
        [label != majority for label, _ in pairs]
    )
