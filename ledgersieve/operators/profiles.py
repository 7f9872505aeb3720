"""Per-account behaviour and risk features.

An *aggregate block* is a set of named aggregates over the transfers on one side of an account. Any number of
blocks are computed in a single aggregation, and every aggregate has a fixed-size buffer, so a hub's rows are
combined on the map side before the shuffle.

For the full feature set, the ledger is first reduced to *partial aggregates*: totals per account, side and
combination of category values. Blocks, category counts and the vocabulary are all derived from these partials,
which are shuffled by account only once. An :class:`AggregateScope` gives a block its row filter and weight, so
the same block works on both raw transfers and partials.

A typical account has almost as many partials as transfers, and a partial is twice as wide. So when the hubs are
known, only their rows are combined on the map side, and all other rows are repartitioned by account unaggregated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import call, methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.config import RiskSettings
from ledgersieve.functions import sparse
from ledgersieve.functions.aggregates import round_to_four_decimals, sum_scores, total
from ledgersieve.operators.ledger import (
    add_risk_signals,
    explode_endpoints,
    explode_known_endpoints,
    split_endpoints_by_skew,
)
from ledgersieve.operators.partners import partner_counts
from ledgersieve.operators.skew import HotKeys
from ledgersieve.operators.vocabulary import (
    CATEGORY_COLUMNS,
    Vocabulary,
    fit_vocabulary,
    value_key,
)
from ledgersieve.schemas import SIDES
from ledgersieve.session import map_concurrently, shuffle_partitions
from ledgersieve.sources.workspace import drop_shuffle_files, materialize_cache

AggregateBlock = dict[str, Column]
CacheFn = Callable[[DataFrame], DataFrame]

# Added to the amount sent so that an account that only receives has a finite in/out ratio.
FLOW_RATIO_OFFSET = 0.001

DIVERSITY_COLUMNS = {"ch_nuniq": "channel_type", "curr_nuniq": "currency_type"}
COUNT_COLUMNS = tuple(f"{side}_category_counts" for side in SIDES)

_cache = methodcaller("cache")
_SUM_COLUMNS = (
    "txn_hour",
    "is_high_risk_curr",
    "is_safe_hour",
    "channel_risk_score",
    "is_cross_bank",
    "is_small_txn",
)


@dataclass(frozen=True)
class AggregateScope:
    """SQL row filter and weight for an aggregate. The weight is the number of transfers each row represents."""

    where: str = "true"
    weight: str = "1"

    def over(self, aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE {self.where})"

    def sum(self, value: str) -> str:
        return self.over(f"sum({value})")

    @property
    def n_rows(self) -> str:
        return self.sum(self.weight)

    def mean(self, value: str) -> Column:
        return F.expr(f"{self.sum(value)} / {self.n_rows}")


def amount_stats() -> AggregateBlock:
    """Return the count, sum, mean and sample standard deviation of non-null amounts, with 0 where undefined."""
    return {
        "txn_cnt": F.count("txn_amt_ntd"),
        "amt_sum": total("txn_amt_ntd"),
        "amt_mean": F.expr("coalesce(avg(txn_amt_ntd), 0)"),
        "amt_std": F.expr("coalesce(stddev_samp(txn_amt_ntd), 0)"),
    }


def hour_stats(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Return the mean hour of day."""
    return {"hour_mean": scope.mean("txn_hour")}


def currency_risk_profile(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Return high-risk currency and country risk aggregates. ``nuniq`` counts distinct flag values, so it is 1 or 2."""
    n_high_risk = scope.sum("is_high_risk_curr")
    country_risk = sum_scores("curr_country_risk", scope.where)
    return {
        "is_high_risk_curr_mean": round_to_four_decimals(
            scope.mean("is_high_risk_curr")
        ),
        "is_high_risk_curr_sum": F.expr(n_high_risk),
        "is_high_risk_curr_nuniq": F.expr(
            f"bigint({n_high_risk} > 0) + bigint({n_high_risk} < {scope.n_rows})"
        ),
        "curr_country_risk_mean": round_to_four_decimals(
            country_risk / F.expr(scope.n_rows)
        ),
        "curr_country_risk_sum": round_to_four_decimals(country_risk),
    }


def _ratio_and_count(
    flag_column: str, prefix: str, scope: AggregateScope
) -> AggregateBlock:
    return {
        f"{prefix}_ratio": scope.mean(flag_column),
        f"{prefix}_cnt": F.expr(scope.sum(flag_column)),
    }


def off_hours_profile(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Return the ratio and count of transfers outside office hours."""
    return _ratio_and_count("is_safe_hour", "is_safe_hour", scope)


def channel_risk_profile(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Return the mean and sum of the channel risk score."""
    score_column = "channel_risk_score"
    return {
        "channel_risk_mean": scope.mean(score_column),
        "channel_risk_sum": F.expr(scope.sum(score_column)),
    }


def cross_bank_profile(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Return the ratio and count of cross-bank transfers."""
    return _ratio_and_count("is_cross_bank", "is_cross_bank", scope)


def small_amount_profile(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Return the ratio and count of small transfers. The denominator includes transfers with a null amount."""
    return _ratio_and_count("is_small_txn", "small", scope)


def behaviour_profile(scope: AggregateScope = AggregateScope()) -> AggregateBlock:
    """Combine the off-hours, channel risk, cross-bank and small-amount blocks."""
    block_fns = (
        off_hours_profile,
        channel_risk_profile,
        cross_bank_profile,
        small_amount_profile,
    )
    return {
        name: aggregate
        for block_fn in block_fns
        for name, aggregate in block_fn(scope).items()
    }


def profile_by_side(ledger: DataFrame, block: AggregateBlock) -> DataFrame:
    """Evaluate a block in long format, with one row per account and side. Supports streaming DataFrames."""
    aggregated = (
        explode_known_endpoints(ledger).groupBy("acct", "side").agg(*block.values())
    )
    return aggregated.toDF("acct", "side", *block)


def profile_sides(ledger: DataFrame, block: AggregateBlock) -> list[DataFrame]:
    """Evaluate a block per payer and per payee, prefixing the aggregate names with ``from_`` and ``to_``."""
    return [
        ledger.filter(f"{side}_acct IS NOT NULL")
        .groupBy(f"{side}_acct")
        .agg(*block.values())
        .toDF("acct", *(f"{side}_{name}" for name in block))
        for side in SIDES
    ]


def join_profiles(first: DataFrame, *others: DataFrame, how: str = "full") -> DataFrame:
    """Join per-account profiles into one row per account, filling null bigint and double values with 0.

    Each profile is already partitioned by account after its aggregation, so the joins need no shuffle.
    """
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), "acct", how), others, first
    )
    return joined.selectExpr(
        *(
            f"coalesce({name}, 0) AS {name}" if dtype in ("bigint", "double") else name
            for name, dtype in joined.dtypes
        )
    )


def with_flow_balance(features: DataFrame) -> DataFrame:
    """Add ``net_amt`` (sent minus received) and ``io_ratio`` (received divided by sent)."""
    return features.selectExpr(
        "*",
        "from_amt_sum - to_amt_sum AS net_amt",
        f"coalesce(try_divide(to_amt_sum, from_amt_sum + {FLOW_RATIO_OFFSET}D), 0) AS io_ratio",
    )


def flow_profile(ledger: DataFrame, keep: CacheFn = _cache) -> DataFrame:
    """Compute per-side amount stats, mean hour and diversity, plus flow balance, per account of a prepared ledger."""
    partials = _materialize_and_drop_shuffles(
        keep(_partial_aggregates(ledger, categories=()))
    )
    profile = join_profiles(
        _profile_totals(partials, [hour_stats]), _profile_values(partials), how="left"
    )
    return with_flow_balance(profile.select("acct", *_flow_column_names(partials)))


def account_features(
    ledger: DataFrame,
    rules: RiskSettings,
    vocabulary_path: str | None = None,
    keep: CacheFn = _cache,
    hubs: HotKeys | None = None,
) -> tuple[DataFrame, Vocabulary]:
    """Return all tabular features for each account in a prepared ledger, along with the fitted vocabulary.

    The vocabulary can be any size and is stored at ``vocabulary_path``. Its counts are the sparse vectors
    ``from_category_counts`` and ``to_category_counts``. The ledger is scanned twice concurrently, for the partial
    aggregates and for the partner counts. Both are cached; pass a scratch workspace's ``cache`` as ``keep`` to
    release them with that workspace. Passing ``hubs`` adds a third scan for their transfers but shuffles far less.
    """
    partials = keep(_partial_aggregates(ledger, CATEGORY_COLUMNS, rules, hubs))

    def fit_and_count_categories() -> tuple[Vocabulary, DataFrame]:
        outgoing = partials.filter("side = 'from'")
        min_count = rules.min_category_transfers
        fitted_vocabulary = fit_vocabulary(
            outgoing, CATEGORY_COLUMNS, vocabulary_path, min_count, weight="n_rows"
        )
        return fitted_vocabulary, _profile_values(partials, fitted_vocabulary)

    def compute_totals() -> DataFrame:
        return _join_totals(
            _materialize_and_drop_shuffles(
                keep(partner_counts(ledger, rules.one_way_mode))
            ),
            partials,
        )

    (vocabulary, category_features), totals = map_concurrently(
        ledger.sparkSession, call, [fit_and_count_categories, compute_totals]
    )
    drop_shuffle_files(partials)
    return _assemble_features(partials, category_features, totals), vocabulary


def build_features_with_vocabulary(
    ledger: DataFrame,
    rules: RiskSettings,
    vocabulary: Vocabulary | None,
    keep: CacheFn = _cache,
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Compute :func:`account_features` with an existing vocabulary, such as one from a saved model.

    Out-of-vocabulary values get no feature. If ``vocabulary`` is None, the category count vectors are omitted.
    """
    partials = _materialize_and_drop_shuffles(
        keep(
            _partial_aggregates(
                ledger, vocabulary.sizes if vocabulary else (), rules, hubs
            )
        )
    )
    totals = _join_totals(partner_counts(ledger, rules.one_way_mode), partials)
    return _assemble_features(partials, _profile_values(partials, vocabulary), totals)


def with_dense_counts(features: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Convert each side's sparse counts to a dense array in vocabulary order, with 0 for unused values."""
    return features.withColumns(
        {
            name: F.expr(sparse.to_dense(name, vocabulary.size, "0L"))
            for name in COUNT_COLUMNS
        }
    )


def category_counts(side: str) -> str:
    """Build SQL for one side's sparse vector of transfer counts by vocabulary index. Expects one row per value."""
    entry_sql = f"if(pays = {side == 'from'} AND position IS NOT NULL, {sparse.entry('position', 'n_rows')}, NULL)"
    return f"sort_array(collect_list({entry_sql})) AS {side}_category_counts"


def diversity_counts_sql(side: str) -> list[str]:
    """Build SQL for one side's distinct channel and currency counts. Expects one row per value."""
    format_count = "count_if(pays = {} AND startswith(value_key, {})) AS {}_{}".format
    return [
        format_count(side == "from", value_key(column, "''"), side, name)
        for name, column in DIVERSITY_COLUMNS.items()
    ]


def _materialize_and_drop_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a cached DataFrame and delete its upstream shuffle files to free disk space."""
    drop_shuffle_files(materialize_cache(df))
    return df


def _join_totals(partner_features: DataFrame, partials: DataFrame) -> DataFrame:
    totals = _profile_totals(
        partials, [hour_stats, *_currency_blocks(partials), behaviour_profile]
    )
    return partner_features.join(totals.hint("merge"), "acct")


def _assemble_features(
    partials: DataFrame, category_features: DataFrame, totals: DataFrame
) -> DataFrame:
    return with_flow_balance(
        join_profiles(totals, category_features, how="left")
    ).selectExpr(
        "acct",
        *_flow_column_names(partials),
        "net_amt",
        "io_ratio",
        *_with_side_prefixes(
            [
                name
                for block_fn in _currency_blocks(partials)
                for name in block_fn(AggregateScope())
            ]
        ),
        *_with_side_prefixes(["total_partners", "oneway_partners", "oneway_ratio"]),
        *_with_side_prefixes(behaviour_profile()),
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in COUNT_COLUMNS
            if name in category_features.columns
        ),
    )


def _currency_blocks(
    partials: DataFrame,
) -> list[Callable[[AggregateScope], AggregateBlock]]:
    return [currency_risk_profile] if "currency_type" in partials.columns else []


def _partial_aggregates(
    ledger: DataFrame,
    categories: Iterable[str],
    rules: RiskSettings | None = None,
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Pre-aggregate the ledger by account, side and combination of category values.

    ``spread`` is the sum of squared deviations from the group mean, which merges without catastrophic cancellation.
    Null accounts are included, since the category values in their transfers belong in the vocabulary.
    """
    amount_aggs = (
        "count(*) AS n_rows",
        "count(txn_amt_ntd) AS txn_cnt",
        "sum(txn_amt_ntd) AS amt_sum",
        "var_pop(txn_amt_ntd) * count(txn_amt_ntd) AS spread",
        "min(txn_amt_ntd) AS amt_min",
        "max(txn_amt_ntd) AS amt_max",
    )
    signal_aggs = {name: F.sum(name) for name in _SUM_COLUMNS} | {
        "curr_country_risk": sum_scores("curr_country_risk")
    }
    group_keys = [
        "acct",
        "side",
        *sorted({*categories, *DIVERSITY_COLUMNS.values()} & {*ledger.columns}),
    ]
    n_partitions = shuffle_partitions(ledger.sparkSession)

    def aggregate(endpoints: DataFrame) -> DataFrame:
        endpoints = add_risk_signals(endpoints, rules) if rules else endpoints
        available_aggs = (
            agg.alias(name)
            for name, agg in signal_aggs.items()
            if name in endpoints.columns
        )
        return endpoints.groupBy(*group_keys).agg(
            *map(F.expr, amount_aggs), *available_aggs
        )

    if hubs is None:
        return aggregate(explode_endpoints(ledger)).repartition(n_partitions, "acct")
    non_hub_rows, hub_rows = split_endpoints_by_skew(ledger, hubs)
    # Both inputs are co-partitioned by account, and the union preserves that partitioning.
    return aggregate(non_hub_rows.repartition(n_partitions, "acct")).union(
        aggregate(hub_rows).repartition(n_partitions, "acct")
    )


def _merged_amount_stats(scope: AggregateScope) -> AggregateBlock:
    """Compute :func:`amount_stats` from partial aggregates. Identical amounts have a standard deviation of exactly 0.

    The between-group sum of squares is the sum of ``txn_cnt * (mean - overall_mean)^2``. It equals the co-moment of
    the group means with ``amt_sum - overall_mean * txn_cnt``, which splits into two co-moments that need no second
    pass and avoid squaring large numbers.
    """
    count = scope.sum("txn_cnt")
    amount = scope.sum("amt_sum")
    overall_mean = f"try_divide({amount}, {count})"
    co_moment = scope.over("regr_sxy({}, try_divide(amt_sum, txn_cnt))").format
    sum_of_squares = f"{scope.sum('spread')} + greatest({co_moment('amt_sum')} - {overall_mean} * {co_moment('txn_cnt')}, 0)"
    has_variance = f"{scope.over('min(amt_min)')} < {scope.over('max(amt_max)')}"
    stddev = f"if({has_variance}, sqrt(({sum_of_squares}) / ({count} - 1)), 0)"
    return dict(
        zip(
            ("txn_cnt", "amt_sum", "amt_mean", "amt_std"),
            map(F.expr, (count, amount, overall_mean, stddev)),
        )
    )


def _profile_totals(
    partials: DataFrame, block_fns: Iterable[Callable[[AggregateScope], AggregateBlock]]
) -> DataFrame:
    """Compute each account's amount stats and the given blocks for both sides, using conditional aggregation."""
    aggregates = {
        f"{side}_{name}": aggregate
        for side in SIDES
        for block_fn in (_merged_amount_stats, *block_fns)
        for name, aggregate in block_fn(
            AggregateScope(f"side = '{side}'", weight="n_rows")
        ).items()
    }
    return (
        partials.filter("acct IS NOT NULL")
        .groupBy("acct")
        .agg(*aggregates.values())
        .toDF("acct", *aggregates)
    )


def _profile_values(
    partials: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Compute diversity and, given a vocabulary, category counts for each account with a non-null category value.

    Unpivoting to long format keeps the number of aggregates constant regardless of cardinality.
    """
    columns = sorted(
        {*CATEGORY_COLUMNS, *DIVERSITY_COLUMNS.values()} & {*partials.columns}
    )
    unpivot_sql = (
        f"stack({len(columns)}, {', '.join(map(value_key, columns))}) AS value_key"
    )
    unpivoted = partials.selectExpr(
        "acct", "side = 'from' AS pays", "n_rows", unpivot_sql
    ).dropna(subset=["acct", "value_key"])
    counts = unpivoted.groupBy("acct", "pays", "value_key").agg(
        F.expr("sum(n_rows) AS n_rows")
    )
    aggregates = [
        count_sql for side in SIDES for count_sql in diversity_counts_sql(side)
    ]
    if vocabulary:
        counts = vocabulary.encode(counts)
        aggregates = [*aggregates, *map(category_counts, SIDES)]
    return counts.groupBy("acct").agg(*map(F.expr, aggregates))


def _flow_column_names(partials: DataFrame) -> list[str]:
    diversity_names = (
        name for name, column in DIVERSITY_COLUMNS.items() if column in partials.columns
    )
    return _with_side_prefixes([*amount_stats(), *hour_stats(), *diversity_names])


def _with_side_prefixes(names: Iterable[str]) -> list[str]:
    return [f"{side}_{name}" for side in SIDES for name in names]
