"""Tests for ingesting user-supplied CSV files. The malformed lines are synthetic."""

import gzip

import pytest

from ledgersieve.plans.ingestion import ingest_all, ingest_feed, profile_delivery
from ledgersieve.queries import deliveries
from ledgersieve.sources.files import list_names
from ledgersieve.sources.workspace import get_checkpoint_dir
from tests.odd_rows import SHORT_HEADER
from tests.support import assert_same_rows, collect_rows, write_tables


def write_files(directory, **contents):
    directory.mkdir()
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_malformed_lines_are_quarantined_with_path_text_and_reason(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        good=f"{SHORT_HEADER}\na,b,1,1,\na,b,x,1,\na,b,1,1.5,\na,b,1,1,,\n",
        narrow="from_acct\na\n",
        headless="\na,b,1,1,\n",
    )
    ingest_feed(warehouse, "transfers", input_dir)
    assert not any(
        "temporary" in name
        for name in list_names(warehouse.spark, get_checkpoint_dir(warehouse.spark))
    )
    assert len(list_names(warehouse.spark, input_dir)) == 3
    quarantine_df = warehouse.table("transfers_quarantine").read()
    assert warehouse.table("transfers").read().count() == 1
    assert_same_rows(
        quarantine_df.selectExpr(
            "substring_index(path, '/', -1)", "line_text", "reason"
        ),
        [
            ("good.csv", "a,b,x,1,", "unreadable txn_amt"),
            ("good.csv", "a,b,1,1.5,", "unreadable txn_date"),
            ("good.csv", "a,b,1,1,,", "more fields than the header"),
            ("narrow.csv", "a", "file lacks a required column"),
            ("headless.csv", "a,b,1,1,", "file has no header"),
        ],
    )


@pytest.fixture
def delivery(tmp_path):
    return {
        "transfers": write_files(
            tmp_path / "transfers",
            day=f"{SHORT_HEADER}\na,b,5,1,\na,b,7,2,\na,b,x,1,\n",
        ),
        "alerts": write_files(tmp_path / "alerts", day="acct,event_date\nb,2\n"),
        "targets": write_files(tmp_path / "targets", day="acct\na\n"),
    }


def test_ingest_all_fails_before_loading_when_a_feed_has_no_files(
    warehouse, delivery, tmp_path
):
    for path in (write_files(tmp_path / "empty"), str(tmp_path / "absent")):
        with pytest.raises(FileNotFoundError, match="targets"):
            ingest_all(warehouse, delivery | {"targets": path})
    assert not warehouse.table("transfers").exists()


def test_profile_delivery_reconciles_line_counts(warehouse, delivery):
    profiles_df = profile_delivery(warehouse, delivery)
    assert_same_rows(
        profiles_df,
        [("a", 1, 5.0, 0, 0.0, 5.0, 0, True), ("b", 0, 0.0, 1, 5.0, -5.0, 1, False)],
    )
    audit_counts = dict(collect_rows(warehouse.table("delivery_audit").read()))
    assert [
        audit_counts[f"transfers_{status}"]
        for status in ("read", "rejected", "dropped_by_guard")
    ] == [3, 1, 1]


def test_each_file_is_reported_once_under_the_feed_of_its_first_line(spark, tmp_path):
    lines = [
        (1, 1, "transfers", SHORT_HEADER),
        (2, 1, "alerts", "acct"),
        (2, 2, "targets", "a"),
        (3, 1, "targets", "acct"),
    ]
    lines += [
        (4, 1, "memos", "note,acct"),
        (4, 2, "memos", "x,a"),
        (4, 3, "memos", "x,a,y"),
        (5, 2, "", "a"),
    ]
    assert_same_rows(
        deliveries.load_input_files(spark, write_tables(tmp_path, csv_lines=lines)),
        [
            (1, "transfers", True, 5, 0, 0),
            (2, "alerts", True, 1, 1, 0),
            (3, "targets", True, 1, 0, 0),
            (4, "memos", True, 2, 1, 1),
            (5, "", False, 0, 0, 1),
        ],
    )
