"""Schemas of the three input feeds: transfers, alerts and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

FEEDS = ("transfers", "alerts", "targets")

# The two sides of a transfer: ``from`` is the sender and ``to`` is the receiver.
SIDES = ("from", "to")

COLUMN_TYPES = {
    "transfers": {
        "from_acct": "string",
        "from_acct_type": "string",
        "to_acct": "string",
        "to_acct_type": "string",
        "is_self_txn": "string",
        "txn_amt": "double",
        "txn_date": "int",
        "txn_time": "string",
        "currency_type": "string",
        "channel_type": "string",
    },
    "alerts": {"acct": "string", "event_date": "int"},
    "targets": {"acct": "string"},
}

REQUIRED_COLUMNS = {
    "transfers": ("from_acct", "to_acct", "txn_amt", "txn_date", "txn_time"),
    "alerts": ("acct",),
    "targets": ("acct",),
}

# Defaults for categorical transfer columns, applied when the entire column is missing from the input.
CATEGORY_DEFAULTS = {
    "is_self_txn": "UNK",
    "from_acct_type": "00",
    "to_acct_type": "00",
    "channel_type": "UNK",
}

# Candidate currency code columns for amount conversion, in order of precedence.
CURRENCY_COLUMNS = ("currency_type", "currency")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def feed_schema_ddl(feed: str) -> str:
    """Return the full schema of a feed as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES[feed].items()
    )


def require_columns(df: DataFrame, feed: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if a required column of the feed is missing."""
    missing = [name for name in REQUIRED_COLUMNS[feed] if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"the {feed} input lacks required columns: {', '.join(missing)}"
        )
    return df
