"""Read corpus tables from a folder containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators.skew import estimated_bytes
from ledgersieve.sources.tables import Tables

# Text processing is expensive, so even this little input justifies a separate task.
MIN_TASK_BYTES = 1 << 20
# Above this many bytes per core, the scan already produces enough partitions.
MAX_REPARTITION_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Tables(spark, folder).read(name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus that has too few files to keep the cores busy. A large corpus is returned unchanged."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(docs)
    n_tasks = min(cores, n_bytes // MIN_TASK_BYTES)
    if n_bytes <= cores * MAX_REPARTITION_BYTES and len(docs.inputFiles()) < n_tasks:
        return docs.repartition(n_tasks)
    return docs
