"""Ledger normalisation and filters that prevent leakage of post-alert data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.config import LedgerSettings, RiskSettings
from ledgersieve.functions import risk
from ledgersieve.functions.clock import parse_hour, to_offset_seconds, offset_to_date
from ledgersieve.functions.lookups import to_ntd
from ledgersieve.operators.skew import HotKeys, LookupTable
from ledgersieve.schemas import (
    CATEGORY_DEFAULTS,
    CURRENCY_COLUMNS,
    SIDES,
    require_columns,
)


def add_default_columns(ledger: DataFrame) -> DataFrame:
    """Add missing category columns with default values. Nulls in existing columns are not filled."""
    missing_cols = {
        name: F.lit(value)
        for name, value in CATEGORY_DEFAULTS.items()
        if name not in ledger.columns
    }
    return ledger.withColumns(missing_cols) if missing_cols else ledger


def convert_currency(ledger: DataFrame, rates: Mapping[str, float]) -> DataFrame:
    """Add ``txn_amt_ntd``, converted by ``currency_type`` or else ``currency``, or unconverted if neither exists."""
    currency_col = next(
        (name for name in CURRENCY_COLUMNS if name in ledger.columns), None
    )
    amount = (
        to_ntd("txn_amt", currency_col, rates)
        if currency_col
        else F.col("txn_amt").cast("double")
    )
    return ledger.withColumn("txn_amt_ntd", amount)


def extract_hour(
    ledger: DataFrame, default: int = LedgerSettings.default_hour
) -> DataFrame:
    """Add ``txn_hour``, falling back to ``default`` where the time is missing or malformed."""
    return ledger.withColumn("txn_hour", parse_hour("txn_time", default))


def normalise(transfers: DataFrame, settings: LedgerSettings) -> DataFrame:
    """Add missing category columns, the NTD amount, the hour and the calendar date.

    Transfers loaded from CSV keep their existing ``txn_amt_ntd``, because the currency column is resolved per file.
    """
    ledger = add_default_columns(require_columns(transfers, "transfers"))
    if "txn_amt_ntd" not in ledger.columns:
        ledger = convert_currency(ledger, settings.rates)
    ledger = extract_hour(ledger, settings.default_hour)
    return ledger.withColumn(
        "txn_date_converted", offset_to_date("txn_date", settings.base_date)
    )


def get_earliest_alert_days(alerts: DataFrame) -> DataFrame:
    """Return one row per alerted account with its earliest ``alert_day``, which is null if unknown."""
    day_sql = "event_date" if "event_date" in alerts.columns else "int(NULL)"
    return (
        alerts.filter("acct IS NOT NULL")
        .groupBy("acct")
        .agg(F.expr(f"min({day_sql}) AS alert_day"))
    )


def attach_alert_dates(
    ledger: DataFrame, alerts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``{side}_alert_day`` and the ``{side}_alerted`` flag for both endpoints of each transfer."""
    alert_lookup = LookupTable(
        get_earliest_alert_days(alerts).withColumn("alerted", F.lit(True)),
        selective=True,
    )
    return alert_lookup.attach_each(ledger, hot=hot_keys).fillna(
        False, [f"{side}_alerted" for side in SIDES]
    )


def precedes_alerts() -> Column:
    """Return a predicate for transfers known to precede both endpoints' alert days, which must already be attached."""
    conditions = (
        f"({side}_alert_day IS NULL OR coalesce(txn_date < {side}_alert_day, false))"
        for side in SIDES
    )
    return F.expr(" AND ".join(conditions))


def drop_post_alert_transfers(
    ledger: DataFrame, alerts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Drop transfers on or after either account's alert day to prevent target leakage.

    The result keeps the columns added by :func:`attach_alert_dates`.
    """
    return attach_alert_dates(ledger, alerts, hot_keys).filter(precedes_alerts())


def prepare_ledger(
    transfers: DataFrame,
    alerts: DataFrame,
    settings: LedgerSettings,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Normalise the ledger, drop post-alert transfers, and add alert dates as ``from_event`` and ``to_event``."""
    ledger = normalise(transfers, settings)
    event_date_cols = (
        offset_to_date(f"{side}_alert_day", settings.base_date).alias(f"{side}_event")
        for side in SIDES
    )
    temp_cols = (
        f"{side}_{name}" for side in SIDES for name in ("alert_day", "alerted")
    )
    return (
        drop_post_alert_transfers(ledger, alerts, hot_keys)
        .select("*", *event_date_cols)
        .drop(*temp_cols)
    )


def add_currency_signals(ledger: DataFrame, settings: RiskSettings) -> DataFrame:
    """Add ``is_high_risk_curr`` and ``curr_country_risk``."""
    signals = {
        "is_high_risk_curr": risk.flag_high_risk_currency(settings),
        "curr_country_risk": risk.currency_risk_score(settings),
    }
    return ledger.withColumns(signals)


def add_risk_signals(ledger: DataFrame, settings: RiskSettings) -> DataFrame:
    """Add all per-transfer risk signals to a normalised ledger; currency signals require ``currency_type``.

    ``is_safe_hour`` is an established but misleading feature name: 1 means *outside* office hours.
    """
    signals = {
        "is_safe_hour": risk.flag_off_hours(settings),
        "channel_risk_score": risk.channel_risk_score(settings),
        "is_cross_bank": risk.flag_cross_bank(),
        "is_small_txn": risk.flag_small_amount(settings),
    }
    if "currency_type" in ledger.columns:
        ledger = add_currency_signals(ledger, settings)
    return ledger.withColumns(signals)


def filter_complete_transfers(ledger: DataFrame) -> DataFrame:
    """Keep transfers whose payer and payee are both non-null."""
    return ledger.filter("from_acct IS NOT NULL AND to_acct IS NOT NULL")


def filter_non_self_transfers(ledger: DataFrame) -> DataFrame:
    """Keep transfers between two different, non-null accounts."""
    return ledger.filter("from_acct <> to_acct")


def filter_payments(ledger: DataFrame) -> DataFrame:
    """Keep transfers of a positive amount between two different, non-null accounts."""
    return filter_non_self_transfers(ledger).filter("txn_amt > 0")


def filter_timed_transfers(ledger: DataFrame) -> DataFrame:
    """Keep transfers with a date and a valid time, adding ``instant`` as seconds since the base date."""
    return ledger.withColumn(
        "instant", to_offset_seconds("txn_date", "txn_time")
    ).filter("instant IS NOT NULL")


def explode_endpoints(ledger: DataFrame) -> DataFrame:
    """Explode each transfer into one row per endpoint, adding ``side``, ``acct`` and the counterparty ``partner``."""
    endpoints_sql = "stack(2, 'from', from_acct, to_acct, 'to', to_acct, from_acct) AS (side, acct, partner)"
    return ledger.selectExpr("*", endpoints_sql)


def split_endpoints_by_skew(
    ledger: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split :func:`explode_endpoints` rows into regular rows and hot-key rows that need pre-shuffle aggregation."""
    hot_transfers = ledger.filter(
        hot_keys.covers("from_acct") | hot_keys.covers("to_acct")
    )
    return explode_endpoints(ledger).filter(
        ~hot_keys.covers("acct")
    ), explode_endpoints(hot_transfers).filter(hot_keys.covers("acct"))


def explode_known_endpoints(ledger: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_endpoints` with a non-null account."""
    return explode_endpoints(ledger).filter("acct IS NOT NULL")


def explode_distinct_endpoints(ledger: DataFrame) -> DataFrame:
    """Like :func:`explode_known_endpoints`, but emit one row instead of two for a self-transfer."""
    return explode_known_endpoints(ledger).filter(
        "side = 'from' OR NOT from_acct <=> to_acct"
    )
