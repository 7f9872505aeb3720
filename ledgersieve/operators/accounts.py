"""Build account sets and label accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.operators.ledger import explode_known_endpoints
from ledgersieve.operators.skew import HotKeys, LookupTable


def distinct_accounts(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null ``acct`` values across all inputs."""
    accounts = reduce(DataFrame.union, (df.select("acct") for df in dfs))
    return accounts.filter("acct IS NOT NULL").distinct()


def account_universe(ledger: DataFrame) -> DataFrame:
    """Return every account that appears in the ledger as a payer or payee."""
    return distinct_accounts(explode_known_endpoints(ledger))


def embedding_targets(ledger_accounts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the accounts that need an embedding: the union of the ledger accounts and the scoring targets."""
    return distinct_accounts(ledger_accounts, targets)


def flag_members(accounts: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether ``acct`` is in ``members``.

    Intended for tables with one row per account, which cannot be skewed. Otherwise use :func:`flag_members_skew_safe`.
    """
    member_flags = distinct_accounts(members).withColumn(flag_col, F.lit(True))
    return accounts.join(member_flags, "acct", "left").fillna({flag_col: False})


def flag_members_skew_safe(
    df: DataFrame,
    members: DataFrame,
    flag_col: str,
    on: str = "acct",
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`flag_members`, but for tables that may have any number of rows per account."""
    member_lookup = LookupTable(
        distinct_accounts(members).withColumn(flag_col, F.lit(True))
    )
    return member_lookup.attach(df, on, hot=hubs).fillna({flag_col: False})


def label_accounts(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the account has any alert, otherwise 0."""
    return flag_members(accounts, alerts, "label").withColumn(
        "label", F.expr("int(label)")
    )


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Return a single row with the number of accounts in each class."""
    return labelled.selectExpr(
        "count_if(label = 0) AS n_negative", "count_if(label = 1) AS n_positive"
    )
