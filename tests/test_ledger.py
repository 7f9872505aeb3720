"""Tests for ledger normalisation, the leakage guard and account features, using hand-computed cases."""

import datetime
import re
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.config import LedgerSettings, RiskSettings, Settings
from ledgersieve.functions.clock import parse_hour, parse_second_of_day
from ledgersieve.operators.accounts import label_accounts, label_distribution
from ledgersieve.operators.ledger import add_risk_signals, normalise, prepare_ledger
from ledgersieve.operators.matrix import (
    FeatureLayout,
    assemble_features,
    build_feature_matrix,
)
from ledgersieve.operators.profiles import (
    account_features,
    build_features_with_vocabulary,
    flow_profile,
)
from ledgersieve.operators.vocabulary import fit_vocabulary
from ledgersieve.schemas import MissingColumnsError
from ledgersieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    make_df,
    collect_rows,
    make_transfer,
)

LEDGER = [
    ("A", "01", "B", "01", "N", 100.0, 1, "09:00:00", "USD", "ATM(1)"),
    ("B", "01", "A", "01", "N", 200.0, 2, "18:59:00", "EUR", "櫃台(2)"),
    ("A", "01", "A", "01", "Y", 1000.0, 3, "19:00:00", "TWD", "行動銀行(3)"),
    ("A", "01", "C", "02", "N", 999.0, 4, "bad", "MYR", None),
    ("A", "01", "C", "02", "N", 50.0, 5, "08:59:00", "TWD", "UNK"),
    ("C", "02", "D", None, "UNK", None, 4, "00:00:00", None, "99"),
    ("D", "01", "E", "01", "N", 10.0, 9, "12:00:00", "JPY", "線上銀行(4)"),
]


@pytest.fixture
def transfers(spark):
    return make_df(spark, LEDGER, "transfers")


@pytest.fixture
def alerts(spark):
    return make_df(spark, [("C", 5)], "alerts")


def test_derives_amount_hour_date_and_risk_signal_columns(transfers):
    columns = (
        add_risk_signals(normalise(transfers, LedgerSettings()), RiskSettings())
        .toArrow()
        .to_pydict()
    )
    assert columns["txn_amt_ntd"] == [3150, 6900, 1000, 999, 50, None, 2.15]
    assert columns["txn_hour"] == [9, 18, 19, 12, 8, 0, 12]
    assert columns["txn_date_converted"][0] == datetime.date(2025, 1, 2)
    assert columns["is_high_risk_curr"] == [0, 0, 0, 1, 0, 0, 1]
    assert columns["curr_country_risk"] == [4, 2.5, 1, 7, 1, 1, 6.5]
    assert columns["is_safe_hour"] == [0, 0, 1, 0, 1, 1, 0]
    assert columns["channel_risk_score"] == [2, 0.5, 1.5, 0.5, 0.5, 0.5, 1]
    assert columns["is_cross_bank"] == [0, 0, 0, 1, 1, 1, 0]
    assert columns["is_small_txn"] == [0, 0, 0, 1, 1, 0, 1]


def test_account_features_after_leakage_guard(transfers, alerts):
    features_df, _ = account_features(
        prepare_ledger(transfers, alerts, LedgerSettings()), RiskSettings()
    )
    labelled_df = label_accounts(features_df, alerts)
    accounts = collect_by_key(labelled_df)
    expected = {
        "from_txn_cnt": 3,
        "from_amt_sum": 5149,
        "from_hour_mean": 40 / 3,
        "from_ch_nuniq": 2,
        "from_curr_nuniq": 3,
        "net_amt": -2751,
        "io_ratio": 7900 / 5149.001,
        "from_is_high_risk_curr_mean": 0.3333,
        "from_is_high_risk_curr_nuniq": 2,
        "from_curr_country_risk_sum": 12,
        "from_total_partners": 3,
        "from_oneway_partners": 2,
        "from_channel_risk_sum": 4,
    }
    assert {name: accounts["A"][name] for name in expected} == pytest.approx(expected)
    assert [
        accounts["C"][f"from_{name}"]
        for name in ("txn_cnt", "amt_sum", "amt_mean", "amt_std")
    ] == [0, 0, 0, 0]
    assert collect_rows(label_distribution(labelled_df)) == [(4, 1)]


def test_features_respect_custom_settings(transfers, alerts):
    ledger_df = prepare_ledger(
        transfers, alerts, LedgerSettings(rates={"MYR": 7}, default_hour=3)
    )
    risk_settings = RiskSettings(
        one_way_mode="unreciprocated",
        small_amount_limit=5000,
        office_hours=(0, 5),
        channel_scores={},
    )
    payer = collect_by_key(account_features(ledger_df, risk_settings)[0])["A"]
    assert payer["from_amt_sum"] == 100 + 1000 + 7 * 999
    assert (
        payer["from_oneway_partners"],
        payer["from_small_cnt"],
        payer["from_is_safe_hour_cnt"],
    ) == (1, 2, 2)
    assert payer["from_channel_risk_sum"] == 1.5


def test_missing_optional_columns_get_defaults(transfers, alerts):
    required_only_df = transfers.select(
        "from_acct", "to_acct", "txn_amt", "txn_date", "txn_time"
    )
    ledger_df = prepare_ledger(
        required_only_df, alerts.drop("event_date"), LedgerSettings()
    )
    columns = (
        "txn_amt_ntd",
        "is_self_txn",
        "channel_type",
        "from_acct_type",
        "to_acct_type",
    )
    assert_same_rows(
        ledger_df.select(*columns),
        [(row[5], "UNK", "UNK", "00", "00") for row in LEDGER],
    )


def test_currency_column_alias_converts_amounts_but_adds_no_currency_features(
    transfers, alerts
):
    ledger_df = prepare_ledger(
        transfers.withColumnRenamed("currency_type", "currency"),
        alerts,
        LedgerSettings(),
    )
    features_df, vocabulary = account_features(ledger_df, RiskSettings())
    assert collect_by_key(features_df)["B"]["from_amt_sum"] == 6900
    assert (
        build_feature_matrix(features_df, vocabulary).layout.width
        == 36 + 2 * vocabulary.entries.count()
    )


def test_missing_required_column_is_named_in_the_error(transfers):
    with pytest.raises(MissingColumnsError, match="txn_time"):
        normalise(transfers.drop("txn_time"), LedgerSettings())


def test_prefitted_vocabulary_determines_feature_layout(spark, transfers):
    vocabulary = fit_vocabulary(
        make_df(spark, [("retired",), ("UNK",)], "channel_type string"),
        ["channel_type"],
    )
    features_df = build_features_with_vocabulary(
        normalise(transfers, LedgerSettings()), RiskSettings(), vocabulary
    )
    matrix = assemble_features(
        features_df,
        FeatureLayout(
            ("from_channel_type_", "from_ch_nuniq", "to_channel_type_"), vocabulary
        ),
    )
    names = ["from_channel_type_UNK", "from_channel_type_retired", "from_ch_nuniq"]
    assert_same_rows(
        matrix.layout.names(),
        enumerate([*names, "to_channel_type_UNK", "to_channel_type_retired"]),
    )
    assert collect_by_key(matrix.dense())["A"]["features"][:3] == [1, 0, 3]
    with pytest.raises(ValueError, match="from_age"):
        assemble_features(features_df, matrix.layout.followed_by(["from_age"]))
    with pytest.raises(ValueError, match="to_channel_type_"):
        FeatureLayout(("from_channel_type_",), vocabulary)


def test_stddev_is_numerically_stable_when_merging_partial_aggregates(spark):
    amounts = [1e9 + i * i % 17 / 8 for i in range(60)]
    rows = [
        make_transfer("A", "B", amount, channel_type=str(i % 11 % 4))
        for i, amount in enumerate(amounts)
    ]
    rows += [
        make_transfer("C", "D", amount, channel_type=str(i))
        for i, amount in enumerate([0.1] * 7 + [None])
    ]
    profiles = collect_by_key(
        flow_profile(normalise(make_df(spark, rows, "transfers"), LedgerSettings()))
    )
    assert profiles["A"]["from_amt_std"] == pytest.approx(
        statistics.stdev(amounts), rel=1e-6
    )
    assert (profiles["C"]["from_amt_std"], profiles["C"]["to_amt_std"]) == (0, 0)


def test_distinct_counts_are_exact_for_high_cardinality_columns(spark):
    rows = [
        make_transfer("A", "B", currency_type=f"c{i % 70}", channel_type=f"t{i}")
        for i in range(1004)
    ]
    payer = collect_by_key(
        flow_profile(normalise(make_df(spark, rows, "transfers"), LedgerSettings()))
    )["A"]
    assert (payer["from_curr_nuniq"], payer["from_ch_nuniq"]) == (70, 1004)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.from_regex(r"\A[0-9]{1,3}:[0-7]?[0-9](:[0-7]?[0-9])?\s?\Z")
        | st.text(max_size=8),
        min_size=40,
        max_size=80,
    )
)
def test_parses_only_well_formed_times(spark, time_strings):
    def parse_expected(text):
        match = re.fullmatch("([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", text)
        hour, minute, second = map(int, match.groups("0")) if match else (99, 0, 0)
        return (
            (hour, hour * 3600 + minute * 60 + second)
            if hour < 24 and minute < 60 and second < 60
            else (12, None)
        )

    times_df = make_df(spark, [(text,) for text in time_strings], "time string")
    assert collect_rows(
        times_df.select(parse_hour("time", 12), parse_second_of_day("time"))
    ) == list(map(parse_expected, time_strings))


ACCOUNTS = st.sampled_from(["a", "b", "c", None])
DAYS = st.none() | st.integers(0, 4)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(ACCOUNTS, ACCOUNTS, DAYS), min_size=20),
    st.lists(st.tuples(ACCOUNTS, DAYS), min_size=2),
)
def test_leakage_guard_keeps_only_transfers_before_all_payer_and_payee_alerts(
    spark, transfer_rows, alert_rows
):
    def is_allowed(payer, payee, day):
        cutoffs = [
            alert_day
            for account, alert_day in alert_rows
            if account and alert_day is not None and account in (payer, payee)
        ]
        return all(day is not None and day < cutoff for cutoff in cutoffs)

    transfers_df = make_df(
        spark,
        [make_transfer(payer, payee, day=day) for payer, payee, day in transfer_rows],
        "transfers",
    )
    ledger_df = prepare_ledger(
        transfers_df, make_df(spark, alert_rows, "alerts"), LedgerSettings()
    )
    assert_same_rows(
        ledger_df.select("from_acct", "to_acct", "txn_date"),
        [row for row in transfer_rows if is_allowed(*row)],
    )


def test_default_settings_match_config_tables(spark):
    assert Tables(spark, data_dir("sf0.001")).configured() == Settings()


def test_settings_overrides_are_applied_by_section_and_validated():
    assert Settings().override({"threshold": {"budget": [2, 4]}}).threshold.budget == (
        2,
        4,
    )
    for invalid_override in (
        {"treshold": {}},
        {"booster": {"tres": 5}},
        {"encoder": {"dropout": 1}},
    ):
        with pytest.raises(ValueError):
            Settings().override(invalid_override)
