"""A Parquet table with atomic, idempotent upserts."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from earworm.errors import IncompleteOutputError
from earworm.sources import files
from earworm.sources.tables import SUCCESS_MARKER, create_writer

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION = "_version"

# Maps each running-total column to the aggregate function that merges its values.
Aggregations = Mapping[str, Callable[[str], Column]]


class _Commit(NamedTuple):
    path: str
    version: int
    kind: str
    label: str

    @classmethod
    def at(cls, path: str) -> "_Commit":
        version, kind, label = path.rsplit("/", 1)[1].split("-", 2)
        return cls(path, int(version), kind, label)


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus subsequent deltas.

    Each write creates a `<version>-<kind>-<label>` directory, which is committed once its success marker
    exists. An interrupted write therefore leaves the previous version readable, and the label identifies
    batches that are already committed. An upsert writes only its own rows, except that after `max_changes`
    deltas the next one compacts the table into a snapshot to keep reads fast. Only a single writer is supported.
    If `totals` is set, upserted rows are aggregated with existing rows instead of replacing them.

    If `retained` is set, versions written by this instance are deleted, along with their labels, once that many
    later versions are also superseded. Other versions are never deleted; `superseded` lists them for a retention job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 16,
        totals: Aggregations | None = None,
        retained: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self.totals = totals or {}
        self.retained = retained
        self._own_folders: dict[int, str] = {}

    def exists(self) -> bool:
        return bool(self._commits())

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [unquote(commit.label) for commit in self._commits()]

    def contains(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned rows."""
        active_commits = self._live_commits()
        if not active_commits:
            raise IncompleteOutputError(f"There is no finished table at {self.path}")
        snapshot_df = self.spark.read.parquet(active_commits[0].path)
        if len(active_commits) == 1:
            return snapshot_df.drop(_VERSION)
        delta_df = self.spark.read.schema(snapshot_df.schema).parquet(
            *(commit.path for commit in active_commits[1:])
        )
        unchanged_df = snapshot_df.join(delta_df, self.keys, "left_anti")
        if self.totals:
            delta_df = delta_df.unionByName(
                snapshot_df.join(delta_df, self.keys, "left_semi")
            )
        if self.totals or len(active_commits) > 2:
            delta_df = self._merged(delta_df)
        return delta_df.unionByName(unchanged_df).drop(_VERSION)

    def written(self, label: str) -> DataFrame:
        """Read the rows committed under `label`: either the upserted rows or a full snapshot."""
        (path,) = (
            commit.path
            for commit in self._commits()
            if commit.label == quote(label, safe="")
        )
        return self.spark.read.parquet(path).drop(_VERSION)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns are some or all of the key columns.

        Rows are filtered before versions are merged, so a small batch scans the table without shuffling it.
        """
        versioned_df = self.spark.read.parquet(
            *(commit.path for commit in self._live_commits())
        )
        return self._merged(
            versioned_df.join(keys_df, keys_df.columns, "left_semi")
        ).drop(_VERSION)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with `rows`, unless `label` is already committed."""
        if not self.contains(label):
            self._write(rows, _SNAPSHOT, label)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert `rows` by key, unless `label` is already committed."""
        if self.contains(label):
            return
        active_commits = self._live_commits()
        if not active_commits:
            self._write(rows, _SNAPSHOT, label)
        elif len(active_commits) > self.max_changes:
            versioned_df = rows.withColumn(_VERSION, lit(1)).unionByName(
                self.read().withColumn(_VERSION, lit(0))
            )
            self._write(self._merged(versioned_df), _SNAPSHOT, label)
        else:
            self._write(rows, _CHANGES, label)

    def superseded(self) -> list[str]:
        """List directories whose Parquet files are no longer read. Their success markers still record their labels."""
        active_commits = self._live_commits()
        return [
            commit.path for commit in self._commits() if commit not in active_commits
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        def get_latest(name: str) -> Column:
            return max_by(name, _VERSION)

        aggs = [
            self.totals.get(name, get_latest)(name).alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*aggs).select(*df.columns)

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        version_paths = files.glob_paths(self.spark, f"{self.path}/[0-9]*-*-*")
        version = _Commit.at(version_paths[-1]).version + 1 if version_paths else 0
        commit_path = f"{self.path}/{version:010d}-{kind}-{quote(label, safe='')}"
        create_writer(rows.withColumn(_VERSION, lit(version))).parquet(commit_path)
        self._own_folders[version] = commit_path
        if self.retained is not None and kind == _SNAPSHOT:
            for path in self.superseded()[::-1][self.retained :]:
                if expired_path := self._own_folders.pop(
                    _Commit.at(path).version, None
                ):
                    fs, hadoop_path = files.resolve_hadoop_path(
                        self.spark, expired_path
                    )
                    fs.delete(hadoop_path, True)

    def _commits(self) -> list[_Commit]:
        markers = files.glob_paths(
            self.spark, f"{self.path}/[0-9]*-*-*/{SUCCESS_MARKER}"
        )
        return [_Commit.at(marker.rsplit("/", 1)[0]) for marker in markers]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []
