"""Parquet tables with staged writes and atomic commits.

Spark's overwrite deletes before it writes, and its append is not idempotent. Each write is therefore a plain
Parquet write to a new subdirectory, a *load*, which becomes visible only once it has a commit marker::

    catalogue/000001-replace-4f0c2a9be1d3/
    catalogue/000002-append-2025-01-02/
    catalogue/000003-append-2025-01-03/        interrupted: no commit marker, so readers ignore it
    catalogue/_published/000001-replace-4f0c2a9be1d3
    catalogue/_published/000002-append-2025-01-02

A table consists of its latest committed replace and the committed appends after it. Committing moves no
data, which makes it as safe on an object store as on HDFS. A table supports one writer at a time and any
number of readers.

A table may have a deduplication key, stored in its markers. An append is then an upsert: every reader sees
one row per key.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.types import StructField, StructType

from titlemill.errors import (
    ExtraColumnsError,
    MissingInputError,
    SettingsError,
    TableExistsError,
    WriteModeError,
)
from titlemill.operators.ranking import first_per_key
from titlemill.sources.files import Location

WRITE_MODES = ("replace", "append", "fail")

_LOAD_ID_PATTERN = r"\w[\w.-]*"
_LOAD_NAME_PATTERN = re.compile(rf"(\d+)-(replace|append)-({_LOAD_ID_PATTERN})")


def check_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise WriteModeError(
            f"The write mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )


def check_load_id(load_id: str) -> None:
    if not re.fullmatch(_LOAD_ID_PATTERN, load_id):
        raise SettingsError(
            f"An id is a letter, digit or '_', followed by any of these, '.' and '-': {load_id!r}"
        )


class DeduplicationKey(NamedTuple):
    """Deduplicates on ``columns``, keeping the first row by ``order``, or the last if ``latest_wins``."""

    columns: Sequence[str]
    order: Sequence[str]
    latest_wins: bool

    def winners(self, rows: DataFrame) -> DataFrame:
        return first_per_key(
            rows, self.columns, list(map(desc if self.latest_wins else asc, self.order))
        )


class _Load(NamedTuple):
    number: int
    kind: str
    load_id: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.kind}-{self.load_id}"


def _list_loads(directory: Location) -> list[_Load]:
    """Parse the loads from a directory's entry names, oldest first."""
    matches = filter(None, map(_LOAD_NAME_PATTERN.fullmatch, directory.names()))
    return sorted(_Load(int(match[1]), match[2], match[3]) for match in matches)


class Table:
    """A path-based table with atomic writes that are idempotent per load ID.

    :param key: the deduplication key, stored with this instance's writes. Readers and later appends can omit it.
    """

    def __init__(
        self, spark: SparkSession, path: object, key: DeduplicationKey | None = None
    ):
        self.spark = spark
        self._key = key
        self.location = Location(spark, path)
        self._markers = self.location / "_published"
        self._own_loads: list[_Load] = []

    def exists(self) -> bool:
        return bool(_list_loads(self._markers))

    def holds(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return any(load.load_id == load_id for load in _list_loads(self._markers))

    def folders(self) -> list[str]:
        """Return the plain Parquet directories of the current snapshot, for external tools to read."""
        return [self._folder(load) for load in self._live_loads()]

    def expired_folders(self) -> list[str]:
        """Return the directories superseded by a later write, for a retention policy to remove."""
        loads = _list_loads(self.location)
        live_loads = self._live_loads()
        return [
            self._folder(load)
            for load in loads
            if live_loads and load not in live_loads and load < live_loads[-1]
        ]

    def has_superseded_rows(self) -> bool:
        """Return whether :meth:`folders` may contain multiple rows per key, which :meth:`read` deduplicates."""
        loads = self._live_loads()
        return len(loads) > 1 and self._layout(loads[-1])[1] is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df, key = self._scan()
        return key.winners(df) if key else df

    def read_versions(self, *notes: StructField) -> DataFrame:
        """Read all row versions, including those superseded by key, with the metadata columns in ``notes``."""
        return self._scan(*notes)[0]

    def write(
        self,
        rows: DataFrame,
        mode: str = "replace",
        *,
        load_id: str | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Write and commit the rows, and return them as written. See :meth:`staging` for the parameters."""
        with self.staging(rows, mode, load_id=load_id, notes=notes) as staged_df:
            return staged_df

    @contextmanager
    def staging(
        self,
        rows: DataFrame,
        mode: str = "replace",
        *,
        load_id: str | None = None,
        notes: Sequence[str] = (),
    ) -> Iterator[DataFrame]:
        """Stage the rows, yield them, and commit them if the ``with`` block exits without an error.

        :param rows: the data to write, which may be derived from this same table.
        :param mode: ``replace`` the content, ``append`` to it, or ``fail`` if the table exists. An append
            matches columns by name, fills missing ones with null, and rejects unknown ones.
        :param load_id: the idempotency key. Writing with an already committed ID is a no-op, so reruns are safe.
        :param notes: metadata columns that are stored in the load's files and included in the yielded
            DataFrame, but excluded from the table schema.
        """
        check_write_mode(mode)
        load_id = load_id or uuid.uuid4().hex[:12]
        check_load_id(load_id)
        committed_loads = _list_loads(self._markers)
        for load in committed_loads:
            if load.load_id == load_id:
                data_exists = (self.location / load.name).exists()
                yield (
                    self.spark.read.parquet(self._folder(load))
                    if data_exists
                    else rows.filter(lit(False))
                )
                return

        if committed_loads and mode == "fail":
            raise TableExistsError(f"The table at {self.location} already exists")
        kind = mode if committed_loads else "replace"
        key = self._key
        if kind == "append":
            schema, stored_key = self._layout(committed_loads[-1])
            rows, key = _align_to_schema(rows, schema, notes), key or stored_key
        load = _Load(
            1 + max((load.number for load in _list_loads(self.location)), default=0),
            kind,
            load_id,
        )
        schema = StructType(
            [
                StructField(f.name, f.dataType)
                for f in rows.schema
                if f.name not in notes
            ]
        )

        rows.write.parquet(self._folder(load))
        yield self.spark.read.schema(rows.schema).parquet(self._folder(load))
        (self._markers / load.name).write_text(
            [json.dumps(schema.jsonValue() | {"key": key})]
        )
        self._own_loads.append(load)

    def discard_own_expired(self, keep: int = 2) -> None:
        """Delete the loads this instance wrote before its last ``keep`` replaces, to limit a stream's disk usage."""
        retained_replaces = [
            load for load in self._own_loads if load.kind == "replace"
        ][-keep:]
        while (
            len(retained_replaces) == keep
            and self._own_loads[0] != retained_replaces[0]
        ):
            name = self._own_loads.pop(0).name
            (self._markers / name).remove()
            (self.location / name).remove()

    def _live_loads(self) -> list[_Load]:
        committed_loads = _list_loads(self._markers)
        start = max(
            (
                index
                for index, load in enumerate(committed_loads)
                if load.kind == "replace"
            ),
            default=0,
        )
        return committed_loads[start:]

    def _folder(self, load: _Load) -> str:
        return f"{self.location}/{load.name}"

    def _scan(self, *notes: StructField) -> tuple[DataFrame, DeduplicationKey | None]:
        loads = self._live_loads()
        if not loads:
            raise MissingInputError(f"There is no table at {self.location}")
        schema, key = self._layout(loads[-1])
        return (
            self.spark.read.schema(StructType([*schema, *notes])).parquet(
                *map(self._folder, loads)
            ),
            key,
        )

    def _layout(self, load: _Load) -> tuple[StructType, DeduplicationKey | None]:
        marker = json.loads((self._markers / load.name).read_text())
        return StructType.fromJson(marker), (
            DeduplicationKey(*marker["key"]) if marker.get("key") else None
        )


def _align_to_schema(
    rows: DataFrame, schema: StructType, notes: Sequence[str]
) -> DataFrame:
    target_schema = StructType(
        [*schema, *(StructField(name, rows.schema[name].dataType) for name in notes)]
    )
    if extra_columns := set(rows.columns) - set(target_schema.names):
        raise ExtraColumnsError(extra_columns)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in rows.columns
    }
    return rows.withColumns(missing_columns).to(target_schema)
