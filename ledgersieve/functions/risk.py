"""Risk signals for a single normalised transfer. Flags are 1 or 0 and never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersieve.config import RiskSettings
from ledgersieve.functions.lookups import lookup_value


def _flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def flag_high_risk_currency(settings: RiskSettings) -> Column:
    """Flag transfers in a high-risk currency."""
    return _flag(F.col("currency_type").isin(list(settings.high_risk_currencies)))


def flag_off_hours(settings: RiskSettings) -> Column:
    """Flag transfers made outside office hours. Both bounds of ``office_hours`` are inclusive."""
    return _flag(~F.col("txn_hour").between(*settings.office_hours))


def flag_cross_bank() -> Column:
    """Flag transfers where the payer's and payee's banks differ or either is unknown."""
    return F.expr("if(from_acct_type = to_acct_type, 0, 1)")


def flag_small_amount(settings: RiskSettings) -> Column:
    """Flag transfers whose NTD amount is below ``small_amount_limit``."""
    return _flag(F.col("txn_amt_ntd") < settings.small_amount_limit)


def currency_risk_score(settings: RiskSettings) -> Column:
    """Return the country risk score for the transfer's currency."""
    return lookup_value(
        "currency_type",
        settings.currency_scores,
        float(settings.default_currency_score),
    )


def channel_risk_score(settings: RiskSettings) -> Column:
    """Return the risk score for the transfer's channel."""
    return lookup_value(
        "channel_type", settings.channel_scores, float(settings.default_channel_score)
    )
