"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new version directory and becomes visible only once its empty commit marker exists.
An interrupted write leaves no marker and is overwritten by the next one. Each table supports a single
writer. Old versions are never deleted here; ``superseded`` lists them for an external retention policy.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.operators.ranking import top_per_group
from cellarflow.workspace import locate, validate_overwrite_path

_COMMIT_MARKER_PREFIX = "done-"
_BASE, _MERGED = "base", "merged"


class Version(NamedTuple):
    """A committed write. Version numbers are consecutive and start at 1."""

    number: int
    note: str
    path: str


class VersionedTable:
    """A table in which each version is a full snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self, version_no: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        fs, commit_dir = locate(self.spark, f"{self.path}/_commits/{version_no:08d}")
        markers = (
            [status.getPath().getName() for status in fs.listStatus(commit_dir)]
            if fs.exists(commit_dir)
            else []
        )
        return (
            Version(
                version_no,
                markers[0].removeprefix(_COMMIT_MARKER_PREFIX),
                self.folder(version_no),
            )
            if markers
            else None
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any. Uses binary search to scale to long histories."""
        fs, legacy_marker_glob = locate(self.spark, f"{self.path}/_commits/00000001-*")
        if not self.version(1) and fs.globStatus(legacy_marker_glob):
            raise ValueError(
                f"The table at {self.path} was written by version 0.1; build it again in a new folder."
            )
        upper_bound = 1
        while self.version(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda version_no: not self.version(version_no),
        )
        return self.version(first_missing - 1)

    def folder(self, version_no: int) -> str:
        """Return the data directory of a version, which may not exist yet."""
        return f"{self.path}/v{version_no:08d}"

    def publish(self, df: DataFrame, note: str = "") -> Version:
        """Write and commit the next version. The note is stored in the commit marker's file name."""
        version_no = latest.number + 1 if (latest := self.latest()) else 1
        df.write.parquet(
            validate_overwrite_path(self.spark, self.folder(version_no)),
            mode="overwrite",
        )
        fs, marker_path = locate(
            self.spark,
            f"{self.path}/_commits/{version_no:08d}/{_COMMIT_MARKER_PREFIX}{note}",
        )
        fs.create(marker_path, False).close()
        return Version(version_no, note, self.folder(version_no))

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        return self._read(self._in_use())

    def superseded(self) -> list[Version]:
        """List the versions that new readers no longer need."""
        active_versions = set(self._in_use())
        return [
            self.version(version_no)
            for version_no in range(1, max(active_versions))
            if version_no not in active_versions
        ]

    def _in_use(self) -> list[int]:
        return [self._latest_or_fail().number]

    def _read(self, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(*map(self.folder, versions))

    def _latest_or_fail(self) -> Version:
        if latest := self.latest():
            return latest
        raise FileNotFoundError(f"No finished version of the table at {self.path}.")


class AppendOnlyTable(VersionedTable):
    """A table that is the union of all its committed batches."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is a replay of the last committed batch."""
        latest = self.latest()
        if latest is None or latest.note != str(batch_id):
            self.publish(df, str(batch_id))

    def _in_use(self) -> list[int]:
        return list(range(1, self._latest_or_fail().number + 1))


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key that supports upserts without rewriting its base snapshot.

    Base rows are written once and are overridden by any upsert. Batches are stored as delta layers, across
    which the row with the highest ``precedence`` values is kept (nulls rank lowest). Upserts are therefore
    idempotent and order-independent. Once there are more than ``max_layers`` layers, a single job compacts
    them into one, at a cost proportional to the number of keys ever upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[str],
        max_layers: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.precedence = list(precedence)
        self.max_layers = max_layers

    def start(self, df: DataFrame, is_unique: bool = False) -> None:
        """Write the base snapshot if none exists. Set ``is_unique`` to skip deduplication when keys are unique."""
        if self.latest() is None:
            self.publish(df if is_unique else self._winners(df), _BASE)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys, and replace existing rows of lower precedence."""
        self.start(df.limit(0), is_unique=True)
        self.publish(self._winners(df))
        _, *delta_versions = self._in_use()
        if len(delta_versions) > self.max_layers:
            self.publish(self._winners(self._read(delta_versions)), _MERGED)

    def read(self) -> DataFrame:
        """Return the current row for each key. The base snapshot is scanned once and never ranked."""
        base_version, *delta_versions = self._in_use()
        base_df = self._read([base_version])
        if not delta_versions:
            return base_df
        delta_df = self.spark.read.schema(base_df.schema).parquet(
            *map(self.folder, delta_versions)
        )
        return (
            base_df.join(delta_df, self.key, "left_anti")
            .unionByName(self._winners(delta_df))
            .select(base_df.columns)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return top_per_group(
            df, self.key, [F.desc(column) for column in self.precedence], 1
        ).drop("rank_no")

    def _in_use(self) -> list[int]:
        latest_no = self._latest_or_fail().number
        first_delta_no = next(
            (
                version_no
                for version_no in range(latest_no, 1, -1)
                if self.version(version_no).note == _MERGED
            ),
            2,
        )
        return [1, *range(first_delta_no, latest_no + 1)]
