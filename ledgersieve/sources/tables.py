"""Readers for a folder of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from ledgersieve.config import LedgerSettings, RiskSettings, Settings
from ledgersieve.schemas import require_columns
from ledgersieve.sources.files import require_path

MAX_CONFIGURATION_ROWS = 10_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise rather than truncate if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit} entries")
    return rows


class Tables:
    """Expose the data tables as DataFrames and the configuration tables as settings objects."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return require_path(
            self.spark, f"{self.folder}/{name}.parquet", f"table {name}"
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. Without ``schema``, infer it from the files, including any optional columns present."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(name)
        )

    @cached_property
    def transfers(self) -> DataFrame:
        return require_columns(self.read("transfers"), "transfers")

    @cached_property
    def alerts(self) -> DataFrame:
        return require_columns(self.read("alerts"), "alerts")

    @cached_property
    def targets(self) -> DataFrame:
        return require_columns(self.read("targets"), "targets").select("acct")

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.read(
            "csv_lines", "file_id bigint, line_no bigint, feed string, line_text string"
        )

    @cached_property
    def run_scores(self) -> DataFrame:
        return self.read(
            "run_scores", "run_id bigint, acct string, cohort string, score double"
        )

    @cached_property
    def encoder_params(self) -> DataFrame:
        return self.read("encoder_params")

    @cached_property
    def ledger_rules(self) -> LedgerSettings:
        """The default ledger settings with exchange rates loaded from ``fx_rates``."""
        return LedgerSettings(
            rates=dict(
                self._configuration("fx_rates", "currency_type string, ntd_rate double")
            )
        )

    @cached_property
    def currency_rules(self) -> RiskSettings:
        """The default risk settings with high-risk flags and scores loaded from ``currency_risks``."""
        schema = "currency_type string, is_high_risk boolean, risk_score double"
        rows = self._configuration("currency_risks", schema)
        return RiskSettings(
            high_risk_currencies=tuple(
                row.currency_type for row in rows if row.is_high_risk
            ),
            currency_scores={row.currency_type: row.risk_score for row in rows},
        )

    @cached_property
    def channel_rules(self) -> RiskSettings:
        """The default risk settings with scores loaded from ``channel_risks``."""
        rows = self._configuration(
            "channel_risks", "channel_type string, risk_score double"
        )
        return RiskSettings(channel_scores=dict(rows))

    @cached_property
    def risk_rules(self) -> RiskSettings:
        return replace(
            self.currency_rules, channel_scores=self.channel_rules.channel_scores
        )

    def configured(self, settings: Settings = Settings()) -> Settings:
        """Return a copy of ``settings`` with exchange rates and risk scores from the configuration tables."""
        risk_fields = ("high_risk_currencies", "currency_scores", "channel_scores")
        risk = replace(
            settings.risk,
            **{name: getattr(self.risk_rules, name) for name in risk_fields},
        )
        return replace(
            settings,
            ledger=replace(settings.ledger, rates=self.ledger_rules.rates),
            risk=risk,
        )

    def _configuration(self, name: str, schema: str) -> list[Row]:
        return sorted(
            collect_bounded(
                self.read(name, schema), MAX_CONFIGURATION_ROWS, f"table {name}"
            )
        )
