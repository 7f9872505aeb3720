import pytest

from ledgersieve.sources.store import Warehouse
from tests import odd_rows
from tests.support import create_spark_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_spark_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        transfers=odd_rows.TRANSFERS,
        alerts=odd_rows.ALERTS,
        targets=odd_rows.TARGETS,
        csv_lines=odd_rows.CSV_LINES,
        run_scores=odd_rows.RUN_SCORES,
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Empty tables, plus a header-only CSV file for each feed."""
    headers = [
        (1, 1, "transfers", odd_rows.SHORT_HEADER),
        (2, 1, "alerts", "acct"),
        (3, 1, "targets", "acct"),
    ]
    return write_tables(tmp_path_factory.mktemp("empty"), csv_lines=headers)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
