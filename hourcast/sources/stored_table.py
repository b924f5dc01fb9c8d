"""A Parquet table that supports inserts and upserts by key.

Parquet files are immutable, and rewriting a large table for each small batch is too expensive. The table
therefore uses merge-on-read: a write adds only new or changed rows, and `read` filters out the rows they
supersede. Every write is atomic and idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, trunc, when
from pyspark.sql.types import StructType

from hourcast import schemas
from hourcast.operators.grouping import collect_distinct_days, keep_last_per_key
from hourcast.scratch import materialize
from hourcast.sources.commits import (
    COMMIT_COLUMN,
    Commit,
    list_active_commits,
    new_commit,
    read_commit_metadata,
)

# Tiered compaction merges this many commits of the same tier into one, so reads open few directories.
FOLD_EVERY = 16

_NEW_KEYS = "rows"
_CHANGED_KEYS = "changes"
_LAYOUT = {
    "stored_day": schemas.DATE,
    COMMIT_COLUMN: schemas.STRING,
    "stored_month": schemas.DATE,
}


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A keyed table stored at `path`. It is empty until the first write.

    `day` is a date expression that must be non-null and the same for all rows of a key. Rows are
    partitioned by month and clustered by day, and a write scans only the affected days.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    day: Column | None = None
    serial: str | None = None

    def exists(self) -> bool:
        return bool(list_active_commits(self.spark, self.path))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to `days`. Later writes don't affect the result."""
        return self._resolve(list_active_commits(self.spark, self.path), days)

    def greatest_serial(self) -> int | None:
        """Return the maximum value of the `serial` column, using commit metadata where available."""
        commit_metadata = [
            read_commit_metadata(self.spark, commit) or self._note(commit)
            for commit in list_active_commits(self.spark, self.path)
        ]
        return max(
            (value for value in map(json.loads, commit_metadata) if value is not None),
            default=None,
        )

    def _note(self, commit: Commit) -> str:
        return (
            json.dumps(self._scan([commit], None).agg(F.max(self.serial)).first()[0])
            if self.serial
            else ""
        )

    def days_of(self, df: DataFrame) -> list[date] | None:
        """Return the distinct days in `df` to pass to `read`, or None if the table has no `day` expression."""
        return None if self.day is None else collect_distinct_days(df, self.day)

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `df` on the join keys `on`, reading only the days present in `df`.

        For a small batch this scans a few days without a shuffle and reduces the input to downstream joins.
        """
        return self.read(self.days_of(df)).join(df.select(*on), list(on), "left_semi")

    def create(self, df: DataFrame) -> None:
        """Write the initial load unless the table already exists. `df` may contain duplicate keys."""
        if not self.exists():
            self.append(df)

    def append(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Append rows whose keys are known to be new, and return the written rows.

        Set `clustered` to skip the shuffle when `df` is already evenly range-partitioned by day.
        """
        return self._commit(df, _NEW_KEYS, clustered)

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert the rows whose key is not yet in the table, and return the written rows."""
        if self.exists():
            df = materialize(df)
            df = df.join(self.matching(df, self.key), list(self.key), "left_anti")
        return self.append(df)

    def put(self, df: DataFrame) -> DataFrame:
        """Insert or overwrite rows by key, and return the written rows. `df` must have one row per key."""
        return self._commit(df, _CHANGED_KEYS if self.exists() else _NEW_KEYS)

    def upsert(
        self, df: DataFrame, order_by: Sequence[str], action: str = "_action"
    ) -> DataFrame:
        """Upsert `df`, keeping the stored or incoming row with the greatest `order_by` values for each key.

        The outcome doesn't depend on arrival order or batching. Returns the incoming rows that were written.
        `action` may name a table column that records whether each row was `inserted` or `updated`.
        """
        latest_df = keep_last_per_key(df, self.key, order_by)
        if not self.exists():
            return self.append(latest_df.withColumn(action, lit("inserted")))
        latest_df = materialize(latest_df)
        sort_key = struct(*order_by)
        existing_df = (
            self.matching(latest_df, self.key)
            .groupBy(*self.key)
            .agg(F.max(sort_key).alias("_stored"))
        )
        changes_df = latest_df.join(existing_df, list(self.key), "left").filter(
            isnull("_stored") | (sort_key > col("_stored"))
        )
        return self.put(
            changes_df.withColumn(
                action, when(isnull("_stored"), "inserted").otherwise("updated")
            )
        )

    def compact(self, first: int = 0) -> None:
        """Merge the commits from number `first` onward into one. After a full compaction a read is a plain scan."""
        commits = [
            commit
            for commit in list_active_commits(self.spark, self.path)
            if commit.first >= first
        ]
        if len(commits) > 1:
            supersedes_older = commits[0].first > 0 and any(
                c.kind == _CHANGED_KEYS for c in commits
            )
            self._write(
                self._resolve(commits),
                _CHANGED_KEYS if supersedes_older else _NEW_KEYS,
                commits[0].first,
            )

    def _commit(self, df: DataFrame, kind: str, clustered: bool = False) -> DataFrame:
        commit = self._write(df, kind, clustered=clustered)
        while (first := self._start_of_full_tier()) is not None:
            self.compact(first)
        return self._resolve([commit])

    def _start_of_full_tier(self) -> int | None:
        """Return the starting number of the latest `FOLD_EVERY` commits if each spans the same number of writes.

        The initial load is excluded, so the bulk of a table is rewritten only by an explicit compaction.
        """
        recent_commits = list_active_commits(self.spark, self.path)[1:][-FOLD_EVERY:]
        spans = {commit.number - commit.first for commit in recent_commits}
        return (
            recent_commits[0].first
            if len(recent_commits) == FOLD_EVERY and len(spans) == 1
            else None
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        first: int | None = None,
        clustered: bool = False,
    ) -> Commit:
        # Rebalancing merges small partitions and splits large ones, so a skewed day is still written in parallel.
        df = df.select(*self.schema.names)
        if self.day is None:
            writer = df.hint("rebalance").write
        else:
            dated_df = df.withColumn("stored_day", self.day)
            writer = (
                (dated_df if clustered else dated_df.hint("rebalance", "stored_day"))
                .withColumn("stored_month", trunc("stored_day", "month"))
                .sortWithinPartitions("stored_month", "stored_day", *self.key)
                .write.partitionBy("stored_month")
            )
        with new_commit(self.spark, self.path, kind, first, self._note) as commit:
            writer.parquet(commit.folder, compression="zstd")
        return commit

    def _resolve(
        self, commits: Sequence[Commit], days: Collection[date] | None = None
    ) -> DataFrame:
        insert_commits = [commit for commit in commits if commit.kind == _NEW_KEYS]
        update_commits = [commit for commit in commits if commit.kind == _CHANGED_KEYS]
        if not update_commits:
            return self._scan(insert_commits, days).select(*self.schema.names)
        updates_df = self._scan(update_commits, days)
        latest_df = (
            keep_last_per_key(updates_df, self.key, [COMMIT_COLUMN])
            if len(update_commits) > 1
            else updates_df
        )
        # Rows inserted after the last update cannot have been superseded, so they skip the anti join.
        older_inserts = [
            commit
            for commit in insert_commits
            if commit.number < update_commits[-1].number
        ]
        merged_df = (
            self._scan(older_inserts, days)
            .join(updates_df.select(*self.key), list(self.key), "left_anti")
            .unionByName(latest_df)
        )
        if newer_inserts := insert_commits[len(older_inserts) :]:
            merged_df = merged_df.unionByName(self._scan(newer_inserts, days))
        return merged_df.select(*self.schema.names)

    def _scan(
        self, commits: Sequence[Commit], days: Collection[date] | None
    ) -> DataFrame:
        schema = schemas.struct(**schemas.columns_of(self.schema), **_LAYOUT)
        if not commits or (days is not None and not days):
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*(c.folder for c in commits))
        )
        if days is None:
            return df
        months = {day.replace(day=1) for day in days}
        return df.filter(
            f"stored_month IN ({_format_date_literals(months)}) AND stored_day IN ({_format_date_literals(days)})"
        )


def _format_date_literals(days: Collection[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
