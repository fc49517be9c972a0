"""The SQL layer: a seed table, a staging view over it, the country mart, and their data tests."""

import json
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from titlemill.functions.numbers import strict_int
from titlemill.jobs.batch import run_batch
from titlemill.jobs.settings import Settings
from titlemill.jobs.statements import query_tables
from titlemill.operators import data_tests, marts
from titlemill.schemas import seed_schema
from titlemill.sources.csv_files import read_typed_csv
from titlemill.sources.exports import SEQ, open_export
from titlemill.sources.files import Location
from titlemill.sources.table import Table

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_titles"

_MART_LAG_SQL = """
    SELECT coalesce(nullif(trim(country), ''), 'Unknown') AS country,
           sum(seed_rows) AS seed_rows, sum(staged_rows) AS staged_rows, sum(mart_rows) AS mart_rows
    FROM (
        SELECT country, 1 AS seed_rows, 0 AS staged_rows, 0 AS mart_rows FROM seed
        UNION ALL SELECT country, 0, 1, 0 FROM stg_titles
        UNION ALL SELECT country, 0, 0, title_count FROM mart_by_country)
    GROUP BY ALL"""


@dataclass(frozen=True)
class ModelRun:
    """Result of a completed build: the mart, one row per data test, and whether all tests passed."""

    mart: DataFrame
    test_results: DataFrame
    passed: bool


class Models:
    """Manages the ``seed`` and ``mart_by_country`` tables in one folder, with the last build result in ``run.json``."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.seed = Table(spark, self.folder / "seed")
        self.mart = Table(spark, self.folder / "mart_by_country")

    def load_seed(self, df: DataFrame) -> DataFrame:
        """Overwrite the seed table. The staging view reflects the new data, but the mart is not rebuilt."""
        return self.seed.write(df)

    def load_seed_file(self, seed_path: str) -> DataFrame:
        """Load a cleaned CSV as is with :meth:`load_seed`. Only empty fields are read as null."""
        with open_export(self.spark, seed_path) as df:
            return self.load_seed(_cast_seed(df))

    def publish_staging(self, seed_df: DataFrame) -> DataFrame:
        """Create or replace the ``stg_titles`` temporary view."""
        marts.build_staging(seed_df).createOrReplaceTempView(STAGING_VIEW)
        return self.spark.table(STAGING_VIEW)

    def build_mart(self, staging_df: DataFrame) -> DataFrame:
        """Rebuild the mart table from the staging data."""
        return self.mart.write(marts.build_country_mart(staging_df))

    def build(self, source_df: DataFrame) -> ModelRun:
        """Build and test all models. Failed tests mark the run as failed but leave the mart in place."""
        self._record({"status": "unfinished"})
        seed_df = self.load_seed(source_df)
        staging_df = self.publish_staging(seed_df)
        mart_df = self.build_mart(staging_df)

        results = data_tests.run_data_tests(
            {"seed": seed_df, "staging": staging_df, "mart": mart_df}
        ).toArrow()
        failed_tests = [test for test in results.to_pylist() if not test["passed"]]
        for test in failed_tests:
            log.error(
                "Data test %(test_name)s on %(model)s.%(column_name)s found %(failures)d failures",
                test,
            )
        self._record(
            {
                "status": "failed" if failed_tests else "passed",
                "tests": results.to_pylist(),
            }
        )
        return ModelRun(
            marts.sort_by_title_count(mart_df),
            self.spark.createDataFrame(results),
            passed=not failed_tests,
        )

    def build_from_export(self, settings: Settings) -> ModelRun:
        """Run the main job with the seed file as its cleaned output, and build the models from that file."""
        self._record({"status": "unfinished"})
        seed_path = str(self.folder / "seed.csv")
        batch_result = run_batch(
            self.spark, replace(settings, cleaned_output=seed_path)
        )
        return self.build(
            read_typed_csv(self.spark, seed_path, seed_schema(batch_result.columns))
        )

    def build_from_file(self, seed_path: str) -> ModelRun:
        """Build the models from a cleaned CSV, used as is. Only empty fields are read as null."""
        self._record({"status": "unfinished"})
        with open_export(self.spark, seed_path) as df:
            return self.build(_cast_seed(df))

    def relations(self) -> dict[str, DataFrame]:
        """Return the existing relations, keyed by name. The staging view is redefined over the stored seed."""
        relations = {}
        if self.seed.exists():
            relations |= {
                "seed": self.seed.read(),
                STAGING_VIEW: marts.build_staging(self.seed.read()),
            }
        if self.mart.exists():
            relations["mart_by_country"] = self.mart.read()
        return relations

    def mart_lag(self) -> DataFrame:
        """Return ``seed_rows``, ``staged_rows`` and ``mart_rows`` per country; the last two differ for a stale mart."""
        return query_tables(
            {"seed": self.seed.read()} | self.relations(), _MART_LAG_SQL
        )

    def last_run(self) -> dict:
        """Return the last build's ``status`` ('passed', 'failed' or 'unfinished'), plus ``tests`` if it completed."""
        return json.loads((self.folder / "run.json").read_text())

    def _record(self, run_result: dict) -> None:
        (self.folder / "run.json").write_text([json.dumps(run_result, indent=2)])


def _cast_seed(df: DataFrame) -> DataFrame:
    return df.drop(SEQ).withColumn(
        "release_year", strict_int(df["release_year"], "release_year").cast("bigint")
    )


def refresh_mart(mart: Table, batch_df: DataFrame, batch_id: str) -> DataFrame:
    """Incrementally update the country mart from an appended batch, without reading the stored titles.

    Idempotent for a given ``batch_id``. Returns the mart as of that batch, with each country's ``batch_rows``.
    """
    return mart.write(
        marts.add_to_country_mart(mart.read(), batch_df),
        load_id=batch_id,
        notes=["batch_rows"],
    )
