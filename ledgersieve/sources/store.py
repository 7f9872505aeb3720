"""Parquet tables with atomic commits.

Each write goes to a new folder and is then committed by appending a small journal entry. An interrupted job
therefore leaves the table unchanged, and a job can read a table while writing its next version. Files are
never deleted or overwritten. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersieve.sources import files
from ledgersieve.sources.workspace import new_temp_path

# An upsert compacts the table, or one partition of it, once readers would have to merge this many folders.
MAX_UPSERT_FOLDERS = 16

_VERSION = "_version"
_PARTITION = "partition"


class Journal:
    """An append-only log of numbered JSON documents, each of which supersedes the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._length = 0
        self._loaded: tuple[int, dict[str, Any]] = (0, {})

    @property
    def length(self) -> int:
        # Entry numbers are contiguous, so exponential search finds the last one without listing the whole log.
        step = 1
        while step:
            if files.exists(self.spark, self._entry(self._length + step)):
                self._length, step = self._length + step, step * 2
            else:
                step //= 2
        return self._length

    def latest(self) -> dict[str, Any]:
        """Return the latest document, or an empty dict if the journal is empty."""
        if (version := self.length) != self._loaded[0]:
            self._loaded = version, files.read_json(self.spark, self._entry(version))
        return self._loaded[1]

    def newest_first(self) -> Iterator[dict[str, Any]]:
        return (
            files.read_json(self.spark, self._entry(version))
            for version in range(self.length, 0, -1)
        )

    def append(self, document: dict[str, Any]) -> None:
        files.create_json(self.spark, self._entry(self.length + 1), document)

    def _entry(self, version: int) -> str:
        return f"{self.path}/{version:010d}.json"


class StoredTable:
    """A versioned table at ``path``. Each write commits its rows and JSON metadata (``notes``) atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/_commits")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._commits.length

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the latest commit; empty before the first write."""
        return self._commits.latest().get("notes", {})

    def exists(self) -> bool:
        return self.version > 0

    def read(
        self,
        partitions: Iterable[object] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table, or of the given partitions, that is unaffected by later writes.

        ``matching`` holds key columns and is applied as a semi join before a keyed table is deduplicated by version.
        """
        commit = self._commits.latest()
        if not commit:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = (
            commit["folders"]
            if partitions is None
            else _filter_by_partitions(commit["folders"], partitions)
        )
        df = self._scan(folders, StructType.fromJson(commit["schema"]))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if (
            commit["key"]
            and max(_count_folders_per_partition(folders).values(), default=0) > 1
        ):
            df = _get_latest_records(df, commit["key"])
        return df.drop(_VERSION)

    def replace(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Replace the contents of the table with ``rows``."""
        return self._commit(rows, self._write(rows), [], notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        by: Column,
        only: Iterable[object] | None = None,
        **notes: Any,
    ) -> StoredTable:
        """Write ``rows`` partitioned on ``by``, replacing the partitions in ``only`` (default: all partitions)."""
        existing_folders = [] if only is None else self._folders(key=[])
        replaced_folders = set(_filter_by_partitions(existing_folders, only or []))
        retained_folders = [
            name for name in existing_folders if name not in replaced_folders
        ]
        return self._commit(rows, retained_folders + self._write(rows, by), [], notes)

    def append(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Append ``rows`` to the table."""
        return self._commit(
            rows, [*self._folders(key=[]), *self._write(rows)], [], notes
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        by: Column | None = None,
        **notes: Any,
    ) -> StoredTable:
        """Upsert ``rows``, superseding all stored rows with the same key. Writes only the delta unless compacting.

        ``by`` is the partition expression. It must be derived from the key and be the same in every write.
        """
        existing_folders = self._folders(list(key))
        rows = rows.withColumn(_VERSION, F.lit(self.version + 1))
        folder_counts = _count_folders_per_partition(existing_folders)
        retained_folders = [
            folder
            for folder in existing_folders
            if folder_counts[_partition_of(folder)] < MAX_UPSERT_FOLDERS
        ]
        if folders_to_compact := sorted({*existing_folders} - {*retained_folders}):
            rows = _get_latest_records(
                rows.unionByName(self._scan(folders_to_compact, rows.schema)), key
            )
        if by is not None:
            rows = (
                rows.withColumn(_PARTITION, by)
                .hint("rebalance", _PARTITION)
                .drop(_PARTITION)
            )
        return self._commit(
            rows, retained_folders + self._write(rows, by), list(key), notes
        )

    def _folders(self, key: list[str]) -> list[str]:
        commit = self._commits.latest()
        if commit and commit["key"] != key:
            raise ValueError(
                f"the table at {self.path} is keyed by {commit['key']}, not by {key}"
            )
        return commit.get("folders", [])

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, rows: DataFrame, by: Column | None = None) -> list[str]:
        folder = files.unique_name("rows")
        if by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return [folder]
        rows.withColumn(_PARTITION, by).write.partitionBy(_PARTITION).parquet(
            f"{self.path}/{folder}"
        )
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
        ]

    def _commit(
        self, rows: DataFrame, folders: list[str], key: list[str], notes: dict[str, Any]
    ) -> StoredTable:
        self._commits.append(
            {
                "folders": folders,
                "schema": rows.schema.jsonValue(),
                "key": key,
                "notes": notes,
            }
        )
        return self


class Warehouse:
    """A root folder for a job's named tables and journals."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, folder: str | None = None
    ) -> Warehouse:
        """Return a warehouse at ``folder``, or by default at a new temporary path on the cluster's shared storage."""
        return cls(spark, folder or new_temp_path(spark, purpose))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_path(self, prefix: str) -> str:
        return self.path(files.unique_name(prefix))

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name))

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, self.path(name))


def _filter_by_partitions(
    folders: Sequence[str], partitions: Iterable[object]
) -> list[str]:
    partition_names = {f"{_PARTITION}={value}" for value in partitions}
    return [folder for folder in folders if _partition_of(folder) in partition_names]


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _count_folders_per_partition(folders: Sequence[str]) -> Counter[str]:
    return Counter(map(_partition_of, folders))


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    version_rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc(_VERSION)))
    return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
