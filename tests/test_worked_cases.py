"""Edge-case tests for reports and network analyses, using hand-calculated expected results."""

import datetime
import math

import pytest

from ledgersieve.operators import drift, skew
from ledgersieve.plans.evidence import CaseEvidence
from ledgersieve.queries import features, investigations, runs
from ledgersieve.queries.common import converted_ledger
from ledgersieve.session import session_settings
from ledgersieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    make_transfer,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda query, **tables: query(
            spark, write_tables(tmp_path / query.__name__, **tables)
        )


def make_transfer_at(day, time, payer="a", payee="b", amount=100.0, **overrides):
    return make_transfer(payer, payee, amount, day, txn_time=time, **overrides)


def make_timestamp(day, hour):
    return datetime.datetime(2025, 1, 1 + day, hour)


def test_structuring_burst_requires_five_small_payments_in_under_24_hours(run):
    within_window = [
        *[make_transfer_at(1, "10:00")] * 4,
        make_transfer_at(2, "9:59:59", amount=999.0),
        *[make_transfer_at(9, "8:00")] * 5,
    ]
    outside_window = [
        *[make_transfer_at(1, "10:00", "c")] * 4,
        make_transfer_at(2, "10:00", "c"),
    ]
    outside_amount_range = [
        *[make_transfer_at(1, "10:00", "d")] * 4,
        make_transfer_at(1, "10:00", "d", amount=1000.0),
        make_transfer_at(1, "10:00", "d", amount=0.0),
    ]
    bursts_df = run(
        investigations.structuring_bursts,
        transfers=[*within_window, *outside_window, *outside_amount_range],
    )
    assert_same_rows(bursts_df, [("a", make_timestamp(1, 10), 5, 1399.0)])


def test_rapid_pass_through_window_includes_exactly_one_hour(run):
    transfers = [
        make_transfer_at(1, "23:30"),
        make_transfer_at(2, "0:30:00", "b", "c", 7.0),
        make_transfer_at(2, "0:30:01", "b", "c"),
        make_transfer_at(1, "23:29", "b", "c"),
    ]
    transfers += [
        make_transfer_at(2, "0:30:01", "c", "d", 5.0),
        make_transfer_at(2, "0:29", "b", "b"),
        make_transfer_at(2, "bad", "b", "c"),
    ]
    expected = [("a", 1, 0, 0.0, None), ("b", 3, 1, 7.0, 3600), ("c", 1, 1, 5.0, 0)]
    assert_same_rows(
        run(investigations.rapid_pass_through, transfers=transfers), expected
    )


def test_rolling_velocity_uses_six_day_lookback(run):
    transfers = [
        make_transfer("a", "b", 1.0, 1),
        make_transfer("b", "b", 2.0, 7),
        make_transfer(None, "b", None, 8),
    ]
    expected = [("a", 1, 1, 0, 1.0, 0.0, 0), ("b", 1, 0, 1, 0.0, 1.0, 1)]
    expected += [("b", 7, 1, 2, 2.0, 3.0, 2), ("b", 8, 1, 2, 2.0, 2.0, 1)]
    assert_same_rows(
        run(investigations.rolling_account_velocity, transfers=transfers), expected
    )


def test_activity_gaps_use_distinct_days_before_alert(run):
    transfers = [
        make_transfer("a", None, float(i), day)
        for i, day in enumerate([1, 1, 2, 9, 10])
    ]
    gaps_df = run(
        investigations.activity_gap_profile,
        transfers=[*transfers, make_transfer(None, "b", None, None)],
        alerts=[("a", 10)],
    )
    assert_same_rows(
        gaps_df,
        [
            ("a", "from", 0.0, 3.0, 3, 1, 9, 4.0, 7),
            ("b", "to", None, None, 0, None, None, None, None),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    transfers = [
        make_transfer("a", "b", 1.0),
        make_transfer("a", "c", 2.0, channel_type=None),
    ]
    expected = [
        (
            channel_grouping_bit + 2 * (currency is None) + (hour is None),
            channel,
            currency,
            hour,
            *totals,
            1,
        )
        for channel_grouping_bit, channel, totals in [
            (0, "UNK", (1, 1.0, 0)),
            (0, None, (1, 2.0, 1)),
            (4, None, (2, 3.0, 1)),
        ]
        for currency in ("TWD", None)
        for hour in (10, None)
    ]
    assert_same_rows(
        run(investigations.risk_volume_cube, transfers=transfers, alerts=[("c", None)]),
        expected,
    )


def test_top_counterparties_tie_despite_floating_point_error(run):
    payments = [
        ("z", 0.1),
        ("z", 0.2),
        ("Y", 0.3),
        ("x", 0.3),
        ("w", 0.3),
        ("a", 9.0),
        ("v", -9.0),
    ]
    top_df = run(
        investigations.top_counterparties,
        transfers=[make_transfer("a", *payment) for payment in payments],
        alerts=[("w", 1)],
    )
    expected = [
        ("a", "from", rank, counterparty, 1, 0.3, 0.25, counterparty == "w")
        for rank, counterparty in enumerate("Ywx", start=1)
    ]
    assert_same_rows(top_df.filter("acct = 'a'"), expected)


def test_post_alert_activity_starts_on_earliest_alert_day(run):
    transfers = [
        make_transfer("a", "x", 1.0, 4),
        make_transfer("a", "a", 2.0, 5),
        make_transfer("x", "a", 4.0, 6),
        make_transfer("a", "x", 8.0, None),
    ]
    activity_df = run(
        investigations.post_alert_activity,
        transfers=transfers,
        alerts=[("a", 9), ("a", 5), ("b", 1), ("x", None)],
    )
    assert_same_rows(
        activity_df, [("a", 5, 1, 2, 1, 6, 2.0, 6.0), ("b", 1, 0, 0, 0, None, 0.0, 0.0)]
    )


def test_label_leakage_audit_counts_accounts_by_flag_combination(run):
    transfers = [
        make_transfer("alerted", "near", day=4),
        make_transfer("alerted", "lost", day=5),
        make_transfer("far", "away"),
    ]
    audit_df = run(
        investigations.label_leakage_audit,
        transfers=transfers,
        alerts=[("alerted", 5)],
        targets=[("idle",)],
    )
    counts_by_flags = {"10111": 1, "00101": 1, "00010": 1, "00100": 2, "01001": 1}
    assert_same_rows(
        audit_df,
        [
            (*(flag == "1" for flag in flags), count)
            for flags, count in counts_by_flags.items()
        ],
    )


VALIDATION_SCORES = [("bad", 1.0), ("bad", 0.3), ("good", 0.3), (None, 0.1)]
SCORE_TABLES = {
    "run_scores": [
        *((1, acct, "validation", score) for acct, score in VALIDATION_SCORES),
        (1, "bad", "shadow", 0.0),
        (2, "bad", "shadow", 0.9),
    ],
    "alerts": [("bad", None)],
}


def test_validation_metrics_give_ties_half_credit_and_clip_extreme_scores(run):
    log_loss = -math.log(0.999999 * 0.3 * 0.7 * 0.9) / 4
    assert_same_rows(
        run(runs.validation_metrics, **SCORE_TABLES),
        [(1, 4, 2, 3.5 / 4, (1 + 2 / 3) / 2, log_loss, 0.8)],
    )


def test_calibration_assigns_score_of_one_to_top_bin(run):
    expected = [
        (1, 9, 1, 1, 1.0, 1.0, 0),
        (1, 3, 2, 1, 0.3, 0.5, 0),
        (1, 1, 1, 0, 0.1, 0.0, 0),
    ]
    assert_same_rows(run(runs.score_calibration, **SCORE_TABLES), expected)


def test_threshold_is_inclusive_and_runs_without_validation_scores_are_retained(run):
    expected = [(1, 0.3, 2, 1, 0, 1, 0.8, 0.8), (2, 0.3, 0, 0, 0, 0, 0.0, 0.0)]
    assert_same_rows(run(runs.threshold_confusion, **SCORE_TABLES), expected)
    assert_same_rows(
        run(runs.select_alert_threshold, **SCORE_TABLES),
        [(run_id, 0.3, 0, None, True) for run_id in (1, 2)],
    )
    sweep_df = run(runs.threshold_sweep, **SCORE_TABLES).filter("run_id = 2")
    assert_same_rows(
        sweep_df.select("grid_index", "alert_cnt", "f1"),
        [(index, 0, 0.0) for index in range(500)],
    )


def test_review_queue_breaks_ties_by_account_and_is_limited_to_budget(run):
    scores = [(1, f"t{i:03d}", "target", 0.5) for i in range(200)]
    scores += [
        (1, "t199", "target", 0.6),
        (1, "bad", "target", 0.9),
        (1, None, "target", 0.9),
        (1, "v", "validation", 0.9),
    ]
    queue_df = run(
        runs.review_queue,
        run_scores=scores,
        alerts=[("bad", 1)],
        transfers=[make_transfer("t199", "t199", 2.0)],
    )
    expected = [(1, i + 2, f"t{i:03d}", 0.5, 0.0, 0.0) for i in range(169)]
    assert_same_rows(queue_df, [(1, 1, "t199", 0.6, 2.0, 2.0), *expected])


def test_feature_separation_reports_auc_below_half_for_inversely_related_feature(run):
    transfers = [
        make_transfer(payer, None, amount)
        for payer, amount in zip("abc", (2.0, 2.0, 6.0))
    ]
    stats_by_feature = collect_by_key(
        run(features.feature_separation, transfers=transfers, alerts=[("a", None)]),
        "feature",
    )
    assert len(stats_by_feature) == 48
    assert tuple(stats_by_feature["from_amt_sum"].values()) == (
        "from_amt_sum",
        2.0,
        4.0,
        0.25,
    )
    assert stats_by_feature["from_txn_cnt"]["roc_auc"] == 0.5


def test_statement_shares_running_totals_across_tied_timestamps_and_export_overwrites(
    spark, warehouse, tmp_path
):
    transfers = [
        make_transfer_at(1, "9:00", amount=1.0),
        make_transfer_at(1, "10:00", "a", "a", 2.0),
        make_transfer_at(1, "10:00", "a", None, 4.0),
        make_transfer_at(1, "?", "b", "a"),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, transfers=transfers, alerts=[("b", 0)])
    )
    evidence = CaseEvidence(warehouse)
    for flagged_rows in ([("b", 6)], [("a", 7), ("idle", 8)]):
        exported_df = evidence.export(
            make_df(spark, flagged_rows, "acct string, run_id bigint"),
            converted_ledger(tables),
            tables.alerts,
        )
    assert_same_rows(exported_df.filter("acct <> 'a'"), [("idle", 8, *[None] * 8)])
    assert_same_rows(
        evidence.statement("a").drop("acct", "run_id", "txn_date"),
        [
            ("from", "b", True, "9:00", 1.0, 1.0, 0.0),
            ("from", "a", False, "10:00", 2.0, 7.0, 2.0),
            ("to", "a", False, "10:00", 2.0, 7.0, 2.0),
            ("from", None, False, "10:00", 4.0, 7.0, 2.0),
            ("to", "b", True, "?", 100.0, None, None),
        ],
    )


def test_drift_uses_exact_deciles_and_handles_duplicate_cut_points(spark):
    training_df = spark.range(1, 16).selectExpr("id AS rising", "0D AS flat")
    baseline_df = drift.fit_baseline(training_df)
    assert collect_by_key(baseline_df, "feature")["rising"]["cuts"] == [
        2,
        3,
        5,
        6,
        8,
        9,
        11,
        12,
        14,
    ]
    current_df = training_df.selectExpr(
        "rising + 0.0000009D AS rising", "double(rising > 12) AS flat"
    )
    psi = (0.8 - 1) * math.log(0.8) + (0.2 - 0.0001) * math.log(0.2 / 0.0001)
    expected = [
        ("rising", [2, 1] * 5, [2, 1] * 5, 0.0),
        ("flat", [15, *[0] * 9], [12, *[0] * 8, 3], psi),
    ]
    assert_same_rows(drift.measure_drift(current_df, baseline_df), expected)


def test_evidence_lookup_uses_bucket_count_derived_from_export_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "BUCKET_BYTES", 10)
    ledger_df = make_df(
        spark, [make_transfer("a", "b"), make_transfer("b", "c")], "transfers"
    ).selectExpr("*", "txn_amt txn_amt_ntd")
    flagged_df = make_df(spark, [("a", 1), ("b", 1)], "acct string, run_id bigint")
    CaseEvidence(warehouse).export(flagged_df, ledger_df, make_df(spark, [], "alerts"))
    reopened_evidence = CaseEvidence(warehouse)
    assert reopened_evidence.table.notes["n_buckets"] > skew.LEAST_BUCKETS
    assert [reopened_evidence.statement(account).count() for account in "ab"] == [1, 2]


def test_account_pairs_aggregate_pre_alert_flows_in_both_directions(run):
    transfers = [
        make_transfer("b", "a", 1.0),
        make_transfer("b", "a", None),
        make_transfer("a", "b", 2.0, currency_type="USD"),
    ]
    transfers += [
        make_transfer("c", "c", 5.0),
        make_transfer("d", "B", 7.0),
        make_transfer("B", "d", day=9),
        make_transfer("a", None),
    ]
    expected = [
        ("a", "b", 1, 63.0, 2, 1.0, True),
        ("c", "c", 1, 5.0, 0, 0.0, True),
        ("B", "d", 0, 0.0, 1, 7.0, False),
    ]
    assert_same_rows(
        run(features.account_pairs, transfers=transfers, alerts=[("d", 9)]), expected
    )


def make_channel_transfer(payer, payee, channel, **overrides):
    null_categories = dict.fromkeys(["is_self_txn", "from_acct_type", "to_acct_type"])
    return make_transfer(
        payer, payee, channel_type=channel, **null_categories, **overrides
    )


def test_category_counts_cover_both_sides_and_vocabulary_includes_null_account_transfers(
    run,
):
    transfers = [
        make_channel_transfer("a", "a", "x"),
        make_channel_transfer("a", None, "x"),
        make_channel_transfer("a", "b", "X"),
    ]
    transfers += [
        make_channel_transfer("b", "a", None),
        make_channel_transfer(None, None, "orphan"),
        make_channel_transfer("a", "b", "late", day=2),
    ]
    tables = {"transfers": transfers, "alerts": [("b", 2)]}
    expected_counts = [
        ("a", "from", "x", 2),
        ("a", "to", "x", 1),
        ("a", "from", "X", 1),
        ("b", "to", "X", 1),
    ]
    assert_same_rows(
        run(features.account_category_counts, **tables).drop("category"),
        expected_counts,
    )
    expected_vocabulary = [("X", 0, 1), ("orphan", 1, 1), ("x", 2, 2)]
    assert_same_rows(
        run(features.category_vocabulary, **tables).drop("category"),
        expected_vocabulary,
    )


def test_account_with_all_null_categories_is_retained(run):
    transfers = [
        make_channel_transfer("a", None, None, currency_type=None),
        make_channel_transfer("b", None, "UNK"),
    ]
    profiles = collect_by_key(run(features.account_flow_profile, transfers=transfers))
    assert [
        profiles["a"][f"from_{name}"] for name in ("txn_cnt", "ch_nuniq", "curr_nuniq")
    ] == [1, 0, 0]
    assert collect_by_key(run(features.model_matrix, transfers=transfers))["a"][
        "features"
    ][:7] == [100, 0, 100, 0, 0.5, 0.5, 0]


def test_target_features_are_sorted_by_name_and_zero_filled_without_history(run):
    transfers = [
        make_channel_transfer("a", "b", "UNK", amount=2000.0),
        make_channel_transfer("c", "d", "ATM(1)"),
    ]
    rows_by_account = collect_by_key(
        run(
            features.target_scoring_frame,
            transfers=transfers,
            targets=[("a",), ("new",), (None,)],
        )
    )
    amounts = [2000, 0, 2000]
    channels = [1, 0.5, 0.5, 0, 1]
    currencies = [1, 1, 1]
    hour = [10]
    flags = [1, 1, 0, 1, 0, 0, 0]
    partners_and_counts = [1, 1, 0, 0, 1, 1]
    balance = [0, 2000]
    outgoing_features = [
        *amounts,
        *channels,
        *currencies,
        *hour,
        *flags,
        *partners_and_counts,
    ]
    assert rows_by_account["a"] == {
        "acct": "a",
        "has_history": True,
        "features": [*outgoing_features, *balance, *[0] * 25],
    }
    assert all(
        rows_by_account[account]
        == {"acct": account, "has_history": False, "features": [0] * 52}
        for account in ("new", None)
    )
