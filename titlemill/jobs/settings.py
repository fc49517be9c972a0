"""Job configuration. Explicit values take precedence over environment variables, which override the defaults."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

from titlemill.errors import SettingsError
from titlemill.functions.dates import DATE_FORMS, EXPORT_DATE_FORMATS
from titlemill.sources.table import check_write_mode

# Maps each setting to its environment variable.
SETTING_ENV_VARS = {
    "input": "INPUT_PATH",
    "cleaned_output": "CLEANED_OUTPUT",
    "table": "DB_PATH",
    "report": "REPORT_PATH",
    "if_exists": "IF_EXISTS",
    "dates": "DATE_FORMS",
    "failures": "FAILURES_PATH",
}


@dataclass(frozen=True)
class Settings:
    """Paths, write mode and date formats for a run. Validated on construction, before any data is read."""

    input: str = "data/titles.csv"
    cleaned_output: str = "outputs/cleaned_data.csv"
    table: str = "data/catalogue"
    report: str = "outputs/report.json"
    if_exists: str = "replace"
    dates: str = ",".join(EXPORT_DATE_FORMATS)
    failures: str | None = None

    def __post_init__(self) -> None:
        check_write_mode(self.if_exists)
        if not set(self.date_forms) <= set(DATE_FORMS):
            raise SettingsError(
                f"The forms of dates must be among {', '.join(DATE_FORMS)}, not {self.dates!r}"
            )
        # Each run overwrites the entire cleaned output directory, so no other path may be inside it.
        output_dir = os.path.abspath(self.cleaned_output)
        for name in ("input", "table", "report", "failures"):
            if (path := getattr(self, name)) and os.path.commonpath(
                [output_dir, os.path.abspath(path)]
            ) == output_dir:
                raise SettingsError(
                    f"Writing the cleaned output to {self.cleaned_output} would overwrite the {name}"
                )

    @property
    def date_forms(self) -> list[str]:
        return [date_format.strip() for date_format in self.dates.split(",")]

    @classmethod
    def resolve(
        cls, env: Mapping[str, str] = os.environ, **overrides: str | None
    ) -> "Settings":
        """Resolve settings from non-None ``overrides``, falling back to the environment and then the defaults."""
        env_settings = {
            name: env[env_var]
            for name, env_var in SETTING_ENV_VARS.items()
            if env_var in env
        }
        return cls(
            **env_settings
            | {name: value for name, value in overrides.items() if value is not None}
        )
