"""Tests that streams neither lose nor duplicate records after mid-batch failures or out-of-order input."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgersieve.sources import store
from ledgersieve.streaming.state import AccountState
from tests.odd_rows import SHORT_HEADER
from tests.support import assert_same_rows, make_df


def test_state_lookup_reads_one_bucket_from_few_directories_after_many_batches(
    spark, warehouse
):
    state = AccountState(warehouse.table("state"), n_buckets=4)
    for batch_id in range(20):
        state.update(
            spark.range(batch_id, 40, numPartitions=1).selectExpr(
                "string(id) AS acct", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    reopened = AccountState(warehouse.table("state"), n_buckets=9)
    result_df = reopened.rows_for(make_df(spark, [("17",)], "targets"))
    assert_same_rows(result_df, [("17", 17)])
    assert_same_rows(
        state.table.read(), [(str(account), min(account, 19)) for account in range(40)]
    )
    bucket_dirs = {Path(path).parent for path in result_df.inputFiles()}
    assert len({bucket_dir.name for bucket_dir in bucket_dirs}) == 1
    assert len(bucket_dirs) == 20 - store.MAX_UPSERT_FOLDERS
