"""Constants and default settings for the screening job."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

# Day numbers in the ledger and in alerts are offsets from this date, so day 1 is 2 January.
BASE_DATE = datetime.date(2025, 1, 1)

# New Taiwan dollars (NTD) per unit of each currency.
NTD_RATES = {
    "AUD": 20.5,
    "CAD": 23.0,
    "CHF": 35.0,
    "CNY": 4.35,
    "EUR": 34.5,
    "GBP": 39.5,
    "HKD": 4.05,
    "JPY": 0.215,
    "MXN": 1.85,
    "NTD": 1.0,
    "NZD": 18.8,
    "SEK": 2.95,
    "SGD": 23.5,
    "THB": 0.88,
    "TWD": 1.0,
    "USD": 31.5,
    "ZAR": 1.65,
}

# Currencies treated as high-risk, and country risk scores by currency.
HIGH_RISK_CURRENCIES = ("CNY", "HKD", "JPY", "KHR", "MMK", "MYR", "PHP", "THB", "ZAR")
CURRENCY_SCORES = {
    "CNY": 8.5,
    "EUR": 2.5,
    "HKD": 7.8,
    "JPY": 6.5,
    "KHR": 8.2,
    "MMK": 9.0,
    "MYR": 7.0,
    "NTD": 1.0,
    "PHP": 6.8,
    "THB": 7.2,
    "TWD": 1.0,
    "USD": 4.0,
    "ZAR": 6.0,
}

# Risk scores by channel label: ATM, branch counter, mobile banking, online banking, unknown.
CHANNEL_SCORES = {
    "ATM(1)": 2.0,
    "櫃台(2)": 0.5,
    "行動銀行(3)": 1.5,
    "線上銀行(4)": 1.0,
    "UNK": 0.5,
}

ONE_WAY_MODES = ("non_self", "unreciprocated")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class LedgerSettings:
    """Settings for normalising raw transfers.

    A screening run fails on a CSV file that is missing a required column, unless ``skip_unusable_files`` is set.
    """

    rates: Mapping[str, float] = field(default_factory=NTD_RATES.copy)
    base_date: datetime.date = BASE_DATE
    default_hour: int = 12
    skip_unusable_files: bool = False

    def __post_init__(self) -> None:
        _require(0 <= self.default_hour < 24, "default_hour must be an hour of the day")


@dataclass(frozen=True)
class RiskSettings:
    """Settings for per-transfer risk features.

    ``one_way_mode`` controls which counterparties count as one-way: all except the account itself
    (``non_self``), or only those with no transfer in the opposite direction (``unreciprocated``).
    Category values seen in fewer than ``min_category_transfers`` transfers get no feature; the default keeps all.
    """

    high_risk_currencies: tuple[str, ...] = HIGH_RISK_CURRENCIES
    currency_scores: Mapping[str, float] = field(default_factory=CURRENCY_SCORES.copy)
    default_currency_score: float = 1.0
    channel_scores: Mapping[str, float] = field(default_factory=CHANNEL_SCORES.copy)
    default_channel_score: float = 0.5
    office_hours: tuple[int, int] = (9, 18)
    small_amount_limit: float = 1000.0
    one_way_mode: str = "non_self"
    min_category_transfers: int = 1

    def __post_init__(self) -> None:
        _require(
            self.one_way_mode in ONE_WAY_MODES,
            f"one_way_mode must be one of {ONE_WAY_MODES}",
        )


@dataclass(frozen=True)
class EncoderSettings:
    """Architecture and training hyperparameters of the graph encoder. ``widths`` holds each layer's output size."""

    widths: tuple[int, ...] = (64, 64, 64)
    epochs: int = 25
    learning_rate: float = 0.01
    weight_decay: float = 0.0005
    dropout: float = 0.3
    momentum: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            min(self.widths, default=0) > 0,
            "the encoder needs at least one layer of positive width",
        )
        _require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the train/validation split of labelled accounts."""

    validation_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 <= self.validation_share < 1,
            "validation_share must be at least 0 and below 1",
        )


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters of the boosted-tree classifier. ``bins`` is the number of candidate split points per feature.

    ``tasks`` is the minimum number of partitions for a large training set. Up to 100,000 accounts, rows are sampled
    per partition, so the model depends on this value; it never depends on the cluster. ``max_rows`` caps the number
    of training accounts: each class is then downsampled and reweighted to compensate. By default all accounts are
    used.
    """

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    bins: int = 256
    seed: int = 42
    tasks: int = 8
    max_rows: int | None = None

    def __post_init__(self) -> None:
        _require(
            self.trees > 0 and self.depth >= 0,
            "the fit needs at least one tree, of no negative depth",
        )
        _require(self.bins >= 2, "a feature needs at least two bins")
        for name in ("learning_rate", "row_sampling", "column_sampling"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )
        _require(self.tasks > 0, "the fit needs at least one task")
        _require(
            self.max_rows is None or self.max_rows >= 2,
            "max_rows must leave room for both classes",
        )


@dataclass(frozen=True)
class ThresholdSettings:
    """Settings for selecting a score threshold under an alert budget.

    The grid search evaluates ``grid_points`` evenly spaced thresholds. Those whose number of flagged targets is
    within ``budget`` are ranked by validation F1, minus ``penalty`` if that number is outside ``preferred``.
    ``fallback`` is used if no threshold is selected.
    """

    grid_low: float = 0.1
    grid_high: float = 0.9
    grid_points: int = 500
    budget: tuple[int, int] = (165, 170)
    preferred: tuple[int, int] = (166, 169)
    penalty: float = 0.015
    fallback: float = 0.3

    def __post_init__(self) -> None:
        _require(self.grid_low < self.grid_high, "grid_low must be below grid_high")
        _require(self.grid_points >= 2, "the grid needs at least two points")
        _require(
            self.budget[0] <= self.budget[1],
            "the budget must be given as (least, most)",
        )

    @property
    def grid_step(self) -> float:
        return (self.grid_high - self.grid_low) / (self.grid_points - 1)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a screening run."""

    ledger: LedgerSettings = field(default_factory=LedgerSettings)
    risk: RiskSettings = field(default_factory=RiskSettings)
    encoder: EncoderSettings = field(default_factory=EncoderSettings)
    split: SplitSettings = field(default_factory=SplitSettings)
    booster: BoosterSettings = field(default_factory=BoosterSettings)
    threshold: ThresholdSettings = field(default_factory=ThresholdSettings)

    def override(self, overrides: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Return a copy with per-section overrides applied, e.g. ``{"threshold": {"budget": [20, 25]}}``."""
        unknown_keys = overrides.keys() - {section.name for section in fields(self)}
        _require(not unknown_keys, f"unknown settings sections: {sorted(unknown_keys)}")
        updated_sections = {}
        for name, values in overrides.items():
            section = getattr(self, name)
            unknown_keys = values.keys() - {setting.name for setting in fields(section)}
            _require(
                not unknown_keys,
                f"unknown settings in [{name}]: {sorted(unknown_keys)}",
            )
            values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
            updated_sections[name] = replace(section, **values)
        return replace(self, **updated_sections)
