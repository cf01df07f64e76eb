"""A versioned Parquet table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from assayer.operators.joins import broadcast_if_small, latest_per_key
from assayer.sources import storage

MAX_POINT_LOOKUPS = 100


def _version(commit: str) -> int:
    return int(commit.partition("-")[0])


def _first_version(commit: str) -> int:
    return int(commit.rpartition("-")[2])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus versioned deltas.

    An upsert writes only the changed rows to a new directory, followed by a commit marker. An interrupted
    write therefore leaves the table unchanged, and rewriting a version is idempotent. Compaction is tiered:
    every `merge_every` commits in one tier are merged into one commit in the next, so write amplification
    is logarithmic. Compacted files are range-partitioned by key, so a lookup reads rows from one file per
    key in each compacted commit. Keys must be non-null, and concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    merge_every: int = 16
    first_hidden_version: int | None = None

    def before(self, version: int) -> "KeyedTable":
        """Return a time-travel view of the table from just before `version` was written."""
        return replace(self, first_hidden_version=version)

    @property
    def next_version(self) -> int:
        """The default version for the next upsert, or 0 if the table has no commits."""
        return max((_version(commit) + 1 for commit in self._commits()), default=0)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._commits())

    def look_up(self, keys_df: DataFrame, after: str | None = None) -> DataFrame:
        """Return the current rows that match `keys_df` on the key columns it contains.

        `keys_df` should be materialized. `after` names one of its columns to use as an exclusive lower bound on
        the table's last key column. Rows are filtered before versions are merged, to avoid shuffling the whole
        table. Files are sorted by key, so predicate pushdown can skip row groups: small lookups use one predicate
        per key, and larger ones use a single min/max range.
        """
        commits = self._commits()
        join_keys = [key for key in self.keys if key in keys_df.columns]
        if not commits:
            return self._load()
        lower_bound_col = col(after) if after else lit(None)
        key_ranges = keys_df.select(join_keys[0], join_keys[0], lower_bound_col).take(
            MAX_POINT_LOOKUPS + 1
        )
        if len(key_ranges) > MAX_POINT_LOOKUPS:
            key_ranges = keys_df.agg(
                F.min(join_keys[0]), F.max(join_keys[0]), F.min(lower_bound_col)
            ).collect()

        def last_key_exceeds(bound: object) -> Column:
            return col(self.keys[-1]) > bound if after else lit(True)

        range_predicates = [
            col(join_keys[0]).between(low, high) & last_key_exceeds(bound)
            for low, high, bound in key_ranges
        ]
        pushdown_filter = reduce(or_, range_predicates, lit(False))
        lookup_df = broadcast_if_small(
            keys_df.select(
                struct(*join_keys).alias("_key"), lower_bound_col.alias("_after")
            )
        )
        join_condition = (struct(*join_keys) == col("_key")) & last_key_exceeds(
            col("_after")
        )
        return self._latest(
            self._history(commits)
            .filter(pushdown_filter)
            .join(lookup_df, join_condition, "left_semi")
        )

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Insert `updates_df`, replacing existing rows with matching keys. Its keys must be unique."""
        version = self.next_version if version is None else version
        prior_commits, compaction_span = self.before(version)._commits(), 1
        while (version + 1) % (compaction_span * self.merge_every) == 0:
            compaction_span *= self.merge_every
        commits_to_compact = [
            commit
            for commit in prior_commits
            if _first_version(commit) > version - compaction_span
        ]
        if commits_to_compact:
            updates_df = self._overlay(
                self._current(commits_to_compact), updates_df
            ).repartitionByRange(*self.keys)
        commit_type = "snapshot" if commits_to_compact == prior_commits else "changes"
        start_version = (
            _first_version(commits_to_compact[0]) if commits_to_compact else version
        )
        commit = f"{version:010d}-{commit_type}-{start_version}"
        updates_df.sortWithinPartitions(*self.keys).write.parquet(
            f"{self.path}/{commit}", mode="overwrite"
        )
        storage.write_bytes(self.spark, f"{self.path}/commits/{commit}", b"")

    def superseded(self) -> list[str]:
        """Return the directories that can be deleted without affecting current rows or a replay of the last version."""
        required_commits = {
            *self._commits(),
            *self.before(self.next_version - 1)._commits(),
        }
        return [
            f"{self.path}/{commit}"
            for commit in self._all_commits()
            if commit not in required_commits
        ]

    def _all_commits(self) -> list[str]:
        commits = sorted(storage.list_folder(self.spark, f"{self.path}/commits"))
        cutoff_version = self.first_hidden_version
        return [
            commit
            for commit in commits
            if cutoff_version is None or _version(commit) < cutoff_version
        ]

    def _commits(self) -> list[str]:
        """Return the directory names of commits not superseded by compaction, oldest first."""
        active_commits = []
        for commit in reversed(self._all_commits()):
            if not active_commits or _version(commit) < _first_version(
                active_commits[0]
            ):
                active_commits.insert(0, commit)
        return active_commits

    def _current(self, commits: Sequence[str]) -> DataFrame:
        base_df = self._load(*commits[:1])
        return (
            self._overlay(base_df, self._latest(self._history(commits[1:])))
            if commits[1:]
            else base_df
        )

    def _load(self, *commits: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{commit}" for commit in commits]
        )

    def _history(self, commits: Sequence[str]) -> DataFrame:
        commit_dfs = [
            self._load(commit).withColumn("_version", lit(_version(commit)))
            for commit in commits
        ]
        return reduce(DataFrame.union, commit_dfs)

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return latest_per_key(history_df, self.keys, ["_version"]).drop("_version")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, list(self.keys), "left_anti")
            .unionByName(updates_df)
            .select(base_df.columns)
        )
