import pytest

from ledgersieve.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce the partition count, since task startup overhead dominates on these tiny inputs."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield
