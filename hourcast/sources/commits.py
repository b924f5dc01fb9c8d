"""Atomic writes on a plain file system.

Every write goes to a new numbered folder, which becomes visible only once its marker file exists. A job that
fails midway therefore leaves the previous state active. Nothing is renamed or deleted, which makes the protocol
safe for object stores. A folder's name also encodes which earlier commits it supersedes. Each path supports one
writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hourcast.sources.files import Location

# Folders use partition-style names, so a scan over several commits can identify each row's commit.
COMMIT_COLUMN = "commit"

_PREFIX = f"{COMMIT_COLUMN}="
_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Commit:
    """A folder containing the combined result of the writes numbered `first` through `number`."""

    folder: str
    number: int
    first: int
    kind: str


def _list_commit_attempts(spark: SparkSession, path: str) -> list[Commit]:
    """List all commits, including incomplete ones, newest first."""
    attempts = []
    for name in sorted(Location(spark, path).children(_PREFIX), reverse=True):
        number, first, kind, _ = name.removeprefix(_PREFIX).split("-")
        attempts.append(Commit(f"{path}/{name}", int(number), int(first), kind))
    return attempts


def list_active_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the completed commits that have not been superseded, oldest first."""
    active: list[Commit] = []
    for commit in _list_commit_attempts(spark, path):
        if (not active or commit.number < active[-1].first) and Location(
            spark, f"{commit.folder}/{_MARKER}"
        ).exists():
            active.append(commit)
    return active[::-1]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that new readers will never open, for cleanup by the deployment's retention policy."""
    active = list_active_commits(spark, path)
    return [
        c.folder
        for c in _list_commit_attempts(spark, path)
        if active and c.number <= active[-1].number and c not in active
    ]


def read_commit_metadata(spark: SparkSession, commit: Commit) -> str:
    return Location(spark, f"{commit.folder}/{_MARKER}").read_text()


@contextmanager
def new_commit(
    spark: SparkSession,
    path: str,
    kind: str,
    first: int | None = None,
    metadata_fn: Callable[[Commit], str] | None = None,
) -> Iterator[Commit]:
    """Yield a commit to write to, and mark it complete if the block exits without an error.

    It supersedes the commits from number `first` onward, or none by default. The result of `metadata_fn` is
    stored in the marker file.
    """
    active = list_active_commits(spark, path)
    number = active[-1].number + 1 if active else 0
    first = number if first is None else first
    name = f"{_PREFIX}{number:010d}-{first:010d}-{kind}-{uuid.uuid4().hex[:8]}"
    commit = Commit(f"{path}/{name}", number, first, kind)
    yield commit
    metadata = metadata_fn(commit) if metadata_fn else ""
    if list_active_commits(spark, path) != active:
        raise RuntimeError(
            f"Another job wrote to {path} at the same time. This write was dropped; run it again."
        )
    Location(spark, f"{commit.folder}/{_MARKER}").write_text(metadata)
