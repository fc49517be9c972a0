"""The main job split into five steps that a scheduler can run individually: load, clean, store, report, summary.

Steps share state through the cleaned CSV and a small JSON checkpoint that each writes on completion.
Checkpointed steps are skipped, so an interrupted run resumes where it stopped.
"""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession

from titlemill.errors import MissingInputError, SettingsError, StepOrderError
from titlemill.jobs.failures import FailureLog
from titlemill.jobs.settings import Settings
from titlemill.operators import cleaning
from titlemill.schemas import cleaned_schema
from titlemill.session import run_concurrently
from titlemill.sources.csv_files import read_typed_csv, write_csv
from titlemill.sources.exports import SEQ, ExportInspection, inspect_export, open_export
from titlemill.sources.files import Location
from titlemill.sources.reports import html_report_path, write_reports
from titlemill.sources.scratch import materialize
from titlemill.sources.table import Table, check_load_id

log = logging.getLogger(__name__)

STEPS = ("load", "clean", "store", "report", "summary")

RETRIES = 1
RETRY_DELAY_SECONDS = 300


class DailyRun:
    """A single run of the daily job. Reusing a ``run_id`` resumes that run; a new id starts a new one.

    A run id is bound to the settings used for its first step, and different settings are rejected.

    :param audit: write-audit-publish callback, called with the staged rows before the store step publishes them.
        If it raises, the rows are not published.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        run_id: str,
        audit: Callable[[DataFrame], None] | None = None,
    ):
        check_load_id(run_id)
        self.spark = spark
        self.settings = settings
        self.run_id = run_id
        self.table = Table(spark, settings.table)
        self._audit = audit
        self._records = self.table.location / f"_runs/{run_id}"

    def run(
        self, max_retries: int = RETRIES, retry_delay: float = RETRY_DELAY_SECONDS
    ) -> dict:
        """Run all pending steps in order, retrying failures after a delay, and return the summary."""
        self._require_same_settings()
        for step in STEPS:
            for retries_left in reversed(range(max_retries + 1)):
                try:
                    self.run_step(step)
                    break
                except Exception:
                    if not retries_left:
                        raise
                    log.exception(
                        "Step %s failed; trying again in %s seconds", step, retry_delay
                    )
                    time.sleep(retry_delay)
        return self.record("summary")

    def run_step(self, step: str) -> dict:
        """Run a step unless it is already complete, and return its checkpoint. The previous step must be complete."""
        self._require_same_settings()
        upstream_steps = STEPS[: STEPS.index(step)]
        if (checkpoint := self.record(step)) is not None:
            log.info("Step %s of run %s is already finished", step, self.run_id)
            return checkpoint
        if upstream_steps and self.record(upstream_steps[-1]) is None:
            raise StepOrderError(
                f"Step {step} of run {self.run_id} has to wait for step {upstream_steps[-1]}"
            )
        handlers = dict(
            zip(
                STEPS,
                (self._load, self._clean, self._store, self._report, self._summary),
            )
        )
        checkpoint = handlers[step]()
        (self._records / f"{step}.json").write_text([json.dumps(checkpoint, indent=2)])
        log.info("Step %s of run %s: %s", step, self.run_id, checkpoint)
        return checkpoint

    def record(self, step: str) -> dict | None:
        """Return the step's checkpoint, or None if the step has not completed."""
        checkpoint_file = self._records / f"{step}.json"
        return (
            json.loads(checkpoint_file.read_text())
            if checkpoint_file.exists()
            else None
        )

    def _require_same_settings(self) -> None:
        saved_settings = (self.record("load") or {}).get("settings", {})
        changed = [
            f"{name}={value}"
            for name, value in saved_settings.items()
            if getattr(self.settings, name) != value
        ]
        if changed:
            raise SettingsError(
                f"Run {self.run_id} was started with {', '.join(changed)}; use another run id"
            )

    def _load(self) -> dict:
        inspection = inspect_export(self.spark, self.settings.input)
        with open_export(
            self.spark, self.settings.input, known=inspection
        ) as export_df:
            raw_count = export_df.count()
        (self._records / "inspection.json").write_text([json.dumps(inspection)])
        return {"raw_rows": raw_count, "settings": asdict(self.settings)}

    def _clean(self) -> dict:
        inspection = ExportInspection(
            *json.loads((self._records / "inspection.json").read_text())
        )
        date_metrics = Observation()
        with open_export(
            self.spark, self.settings.input, known=inspection
        ) as export_df:
            cleaned_df = materialize(
                cleaning.clean(
                    export_df, date_forms=self.settings.date_forms, dates=date_metrics
                ),
                "cleaned",
            )
        columns = cleaned_df.drop(SEQ).columns
        row_count, failure_count, *_ = run_concurrently(
            self.spark,
            cleaned_df.count,
            lambda: FailureLog(self.table, self.settings.failures).record(
                cleaned_df, "daily", self.run_id, record_no=SEQ
            ),
            # Preserve the export's row order, which the report uses to break ties.
            lambda: write_csv(
                cleaned_df.orderBy(SEQ), self.settings.cleaned_output, columns
            ),
            lambda: cleaning.warn_of_lost_dates(date_metrics, cleaned_df),
        )
        return {
            "cleaned_rows": row_count,
            "validation_failures": failure_count,
            "columns": columns,
            "part": self._first_part(),
        }

    def _store(self) -> dict:
        # Derive the load id from the run id for idempotency: a load published just before a crash isn't rewritten.
        load_id = f"run-{self.run_id}"
        if not self.table.holds(load_id):
            with self.table.staging(
                self._cleaned_rows(), self.settings.if_exists, load_id=load_id
            ) as staged_df:
                if self._audit:
                    self._audit(staged_df)
        return {"table": self.settings.table, "mode": self.settings.if_exists}

    def _report(self) -> dict:
        write_reports(self._cleaned_rows(position=SEQ), self.settings.report)
        return {
            "report": self.settings.report,
            "page": html_report_path(self.settings.report),
        }

    def _summary(self) -> dict:
        raw_count = self.record("load")["raw_rows"]
        cleaned_count = self.record("clean")["cleaned_rows"]
        counts = {
            "raw_rows": raw_count,
            "cleaned_rows": cleaned_count,
            "dropped_rows": raw_count - cleaned_count,
        }
        return (
            counts
            | {"cleaned_output": self.settings.cleaned_output}
            | self.record("store")
            | self.record("report")
        )

    def _cleaned_rows(self, position: str | None = None) -> DataFrame:
        checkpoint = self.record("clean")
        path = self.settings.cleaned_output
        if self._first_part() != checkpoint["part"]:
            raise MissingInputError(
                f"{path} no longer holds what run {self.run_id} has cleaned"
            )
        return read_typed_csv(
            self.spark, path, cleaned_schema(checkpoint["columns"]), position
        )

    def _first_part(self) -> str | None:
        """Return the first part file's name. Spark generates new names per write, so it identifies the CSV version."""
        file_names = Location(self.spark, self.settings.cleaned_output).names()
        return min(
            (name for name in file_names if name.startswith("part-")), default=None
        )
