"""Scratch space that every executor can reach, for DataFrames that are to be computed only once."""

import atexit
import tempfile
import uuid
from collections.abc import Callable
from contextlib import suppress
from contextvars import ContextVar
from functools import wraps
from itertools import accumulate
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from titlemill.errors import SettingsError
from titlemill.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_dfs: ContextVar[list[DataFrame]] = ContextVar("made_on_the_way")


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the cluster's shared checkpoint folder; what is put there lasts until Python exits."""
    return f"{_get_process_scratch_dir(spark, _get_scratch_root(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This cuts the lineage, survives the loss of executors, and tells the planner the true size.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    _intermediate_dfs.get([]).append(table)
    return table


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A decorator that materializes a function's result, and then releases every table that it made on the way."""

    @wraps(build)
    def build_and_store(*arguments, **options) -> DataFrame:
        made = []
        scope = _intermediate_dfs.set(made)
        try:
            rows = build(*arguments, **options)
        finally:
            _intermediate_dfs.reset(scope)
        table = materialize(rows, build.__name__.strip("_"))
        delete_materialized(*made)
        return table

    return build_and_store


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of results of :func:`materialize` that nothing will read again; others are left alone."""
    for table in tables:
        if table in _materialized_paths:
            Location(table.sparkSession, _materialized_paths.pop(table)).remove()


def is_within_size_limit(rows: DataFrame, limit: int) -> bool:
    """Whether the rows are read from files that together have at most ``limit`` bytes."""
    if rows in _materialized_paths:
        return Location(rows.sparkSession, _materialized_paths[rows]).size() <= limit
    files = rows.inputFiles()
    sizes = (Location(rows.sparkSession, unquote(file)).size() for file in files)
    return bool(files) and all(total <= limit for total in accumulate(sizes))


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise SettingsError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


_process_scratch_dirs: dict[str, Location] = {}


def _get_process_scratch_dir(spark: SparkSession, shared: str) -> Location:
    if shared not in _process_scratch_dirs:
        folder = Location(spark, shared) / f"titlemill-{uuid.uuid4().hex}"
        atexit.register(_discard, folder)
        _process_scratch_dirs[shared] = folder
    return _process_scratch_dirs[shared]


def _discard(folder: Location) -> None:
    # The JVM may be gone by the time Python exits.
    with suppress(Py4JError, ConnectionError):
        folder.remove()
