"""Versioned output tables that can be safely overwritten or upserted during reads.

Overwriting a Parquet directory in place loses data if the job fails, and does not work when the
new rows are derived from the old. Each write therefore goes to a new version directory and becomes
visible once it is committed with a success marker. Earlier versions stay readable until expired.
"""

import json
import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from plumbline.functions.columns import quoted
from plumbline.session import run_concurrently
from plumbline.sources import workspace
from plumbline.sources.workspace import exists, new_folder, list_subfolders, touch

# Compact the table into a full snapshot after this many upserts to keep reads cheap.
MAX_CHANGE_SETS = 16
# In a partitioned write, each task buffers one row group per open file.
MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 << 20

SUCCESS_MARKER = "_SUCCESS"
_EXPIRED = "_EXPIRED"
_SCHEMA_FILE = "_schema.json"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{9})-(full|changes)")

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# One session entry per active write that relies on this module's override of that setting.
_ACTIVE_WRITERS: list[SparkSession] = []
_ACTIVE_WRITERS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StoredTable:
    """A versioned, single-writer table at `path`. Upserts require a non-null `key`."""

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_folders())

    def versions(self) -> list[int]:
        """Return the readable version numbers, oldest first."""
        return [int(match[1]) for match in self._writes() if self._is_readable(match)]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at `version`, defaulting to the latest. Later writes do not affect it."""
        folders = self._current_folders(version)
        if not folders or (version is not None and version not in self.versions()):
            error_prefix = (
                "No table" if version is None else f"No version {version} of a table"
            )
            raise FileNotFoundError(f"{error_prefix} is stored at {self.path}")
        base_df, *change_sets = map(self._load, folders)
        if not change_sets:
            return base_df
        self._require_key()
        indexed_dfs = [
            df.withColumn("_write", lit(i)) for i, df in enumerate(change_sets)
        ]
        changes_df = reduce(DataFrame.unionByName, indexed_dfs)
        latest_df = (
            change_sets[0] if len(change_sets) == 1 else self._latest(changes_df)
        )
        return base_df.join(changes_df, list(self.key), "left_anti").unionByName(
            latest_df
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and return its rows read back from storage."""
        return self._write(df, "full", partition_by)

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert rows, one per key, and return them. Only these rows are written."""
        self._require_key()
        num_writes = len(self._current_folders())
        upserted_df = self._write(updates_df, "changes" if num_writes else "full")
        if num_writes >= MAX_CHANGE_SETS:
            self.replace(self.read())
        return upserted_df

    def expire(self, keep: int = 1) -> list[str]:
        """Expire directories the last `keep` versions do not need, and return those not deleted.

        Only directories written by this process are deleted. Those from earlier runs are marked as
        expired and returned for their owner to delete.
        """
        if keep < 1:
            raise ValueError("The current version must be kept")
        retained_versions = self.versions()[-keep:]
        oldest_required = (
            self._current_folders(retained_versions[0])[0] if retained_versions else ""
        )
        folders = (f"{self.path}/{match[0]}" for match in self._writes())
        obsolete = [folder for folder in folders if folder < oldest_required]
        undeleted = [
            folder
            for folder in obsolete
            if not workspace.remove_if_claimed(self.spark, folder)
        ]
        for folder in undeleted:
            touch(self.spark, f"{folder}/{_EXPIRED}")
        return undeleted

    def _write(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        next_version = max((int(match[1]) for match in self._writes()), default=0) + 1
        folder = f"{self.path}/v{next_version:09d}-{kind}"
        workspace.claim_folder(self.spark, folder)
        # Save the schema, or readers would infer partition column types and fail on empty tables.
        workspace.write_text(self.spark, f"{folder}/{_SCHEMA_FILE}", df.schema.json())
        if partition_by:
            writer = df.write.partitionBy(list(partition_by))
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
            with _concurrent_output_writers(df.sparkSession):
                writer.save(folder, self.file_format, "append")
        else:
            df.write.save(folder, self.file_format, "append")
        # Spark usually writes the success marker itself, but not with every format and committer.
        touch(self.spark, f"{folder}/{SUCCESS_MARKER}")
        return self._load(folder)

    def _load(self, folder: str) -> DataFrame:
        if not exists(self.spark, schema_path := f"{folder}/{_SCHEMA_FILE}"):
            return self.spark.read.load(folder, self.file_format)
        schema = StructType.fromJson(
            json.loads(workspace.read_text(self.spark, schema_path))
        )
        df = self.spark.read.load(folder, self.file_format, schema)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _writes(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _VERSION_FOLDER_PATTERN.fullmatch,
                    list_subfolders(self.spark, self.path),
                ),
            )
        )

    def _is_readable(self, match: re.Match) -> bool:
        folder = f"{self.path}/{match[0]}"
        is_committed = exists(self.spark, f"{folder}/{SUCCESS_MARKER}")
        return is_committed and not exists(self.spark, f"{folder}/{_EXPIRED}")

    def _current_folders(self, version: int | None = None) -> list[str]:
        """Return the paths of the last committed snapshot and its change sets, up to `version`."""
        folders = []
        for match in reversed(self._writes()):
            if (version is None or int(match[1]) <= version) and self._is_readable(
                match
            ):
                folders.insert(0, f"{self.path}/{match[0]}")
                if match[2] == "full":
                    return folders
        return []

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        values = struct(*changes_df.drop("_write", *self.key).columns)
        latest_df = changes_df.groupBy(*self.key).agg(
            max_by(values, "_write").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"The table at {self.path} is updated by key; open it with that key"
            )


class Store:
    """A job's output directory. `root` defaults to a new path in the shared working directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = str(root or new_folder(spark, "output"))
        self.file_format = file_format

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), tuple(key), self.file_format)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return them read back from storage."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def report(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write reports to `reports/<name>` and return them read back from storage."""
        stored_reports = self.replace_all(
            {f"reports/{name}": df for name, df in reports.items()}
        )
        return dict(zip(reports, stored_reports.values(), strict=True))


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so partitioned writes avoid buffering and sorting rows.

    A task that reaches `MAX_OPEN_FILES` partitions falls back to sorting its remaining rows. An
    existing session setting takes precedence; otherwise the last active write unsets the override.
    """
    with _ACTIVE_WRITERS_LOCK:
        if (
            owns_setting := spark in _ACTIVE_WRITERS
            or spark.conf.get(_MAX_WRITERS_SETTING, None) is None
        ):
            spark.conf.set(_MAX_WRITERS_SETTING, MAX_OPEN_FILES)
            _ACTIVE_WRITERS.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _ACTIVE_WRITERS_LOCK:
                _ACTIVE_WRITERS.remove(spark)
                if spark not in _ACTIVE_WRITERS:
                    spark.conf.unset(_MAX_WRITERS_SETTING)
