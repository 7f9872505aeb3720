"""Shared test helpers for Spark sessions, small input tables and result comparison."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgersieve import config
from ledgersieve.schemas import COLUMN_TYPES, feed_schema_ddl
from ledgersieve.session import build_session

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "array<double>": pa.list_(pa.float64()),
}
DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "DOUBLE[]": "array<double>",
    "BIGINT[]": "array<bigint>",
}

SCHEMAS = {feed: feed_schema_ddl(feed) for feed in COLUMN_TYPES} | {
    "csv_lines": "file_id bigint, line_no bigint, feed string, line_text string",
    "run_scores": "run_id bigint, acct string, cohort string, score double",
    "fx_rates": "currency_type string, ntd_rate double",
    "currency_risks": "currency_type string, is_high_risk boolean, risk_score double",
    "channel_risks": "channel_type string, risk_score double",
    "encoder_params": "layer_no int, dim int, weights array<double>, bias double, gamma double, beta double,"
    " running_mean double, running_var double",
}


def create_spark_session(directory: Path) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "400",
        "spark.checkpoint.dir": str(directory / "checkpoints"),
        "spark.sql.warehouse.dir": str(directory / "warehouse"),
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_transfer(
    payer: str | None,
    payee: str | None,
    amount: float | None = 100.0,
    day: int | None = 1,
    **overrides,
) -> tuple:
    """Build a transfer row, using default values for unspecified columns."""
    values = {
        "from_acct": payer,
        "from_acct_type": "01",
        "to_acct": payee,
        "to_acct_type": "01",
        "is_self_txn": "N",
        "txn_amt": amount,
        "txn_date": day,
        "txn_time": "10:00:00",
        "currency_type": "TWD",
        "channel_type": "UNK",
    }
    assert overrides.keys() <= values.keys()
    return tuple((values | overrides).values())


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    records = [
        dict(zip((name for name, _ in fields), row, strict=True)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(directory: Path, **rows: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Unspecified config tables get default rows; other tables are empty."""
    rng = np.random.default_rng(7)
    defaults = {
        "fx_rates": config.NTD_RATES.items(),
        "currency_risks": [
            (code, code in config.HIGH_RISK_CURRENCIES, risk)
            for code, risk in config.CURRENCY_SCORES.items()
        ],
        "channel_risks": config.CHANNEL_SCORES.items(),
        "encoder_params": [
            (
                layer,
                dim,
                rng.uniform(-0.3, 0.3, 2 if layer == 1 else 64),
                *rng.uniform(0.1, 1.2, 5),
            )
            for layer in (1, 2, 3)
            for dim in range(64)
        ],
    }
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table((defaults | rows).get(name, []), name),
            directory / f"{name}.parquet",
        )
    return str(directory)


def run_sql(sql: str, directory: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'")
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, with timestamps as timezone-naive UTC values."""
    table = df.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan, or the initial plan if no action has run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of every query this thread ran in the block."""
    sc = spark.sparkContext
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        last_execution = status_store.executionsList().lastOption()
        return last_execution.get().executionId() if last_execution.isDefined() else 0

    job_description = uuid.uuid4().hex
    start_id = get_latest_execution_id()
    plans = []
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    for execution in map(
        status_store.execution, range(start_id, get_latest_execution_id() + 1)
    ):
        if execution.isDefined() and execution.get().description() == job_description:
            plans.append(
                execution.get().physicalPlanDescription().split("== Initial Plan ==")[0]
            )


def collect_by_key(df: DataFrame, *key_columns: str) -> dict[Any, dict[str, Any]]:
    """Collect rows into a dict indexed by a unique key, which defaults to ``acct``."""
    rows = [dict(zip(df.columns, row)) for row in collect_rows(df)]
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0] if key_columns else "acct"]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "the key is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, directory: str, tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, directory)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall(), tolerance)


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs."""
    labels = np.array(labels, bool)
    scores = np.array(scores)
    positives = scores[labels, None]
    negatives = scores[~labels]
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


@contextmanager
def stopping(
    target: Any, name: str, after: bool = False, call: int = 1, once: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the n-th call to a function, and expect the block to raise it.

    Later calls also fail, simulating a process crash. Set ``once`` to simulate a transient error instead.
    """
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        call_number = next(call_counter)
        if call_number < call or once and call_number > call:
            return original(*args, **kwargs)
        if after and call_number == call:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with mock.patch.object(target, name, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if isinstance(value, (str, int, datetime.date))
    ]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, (float, list))],
    )


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return (
        isinstance(actual, float)
        and expected is not None
        and math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10)
    )
