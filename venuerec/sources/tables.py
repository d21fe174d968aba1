"""Tables with atomic, idempotent writes.

Each write goes to a new data directory and is then committed by creating the empty marker file
`commit=<number>-<kind>-<token>@<data directory>`. This avoids atomic renames, which object stores lack.
A table's snapshot is its latest `full` commit plus the `add` commits after it; an `after<number>` commit
supersedes all commits between that number and itself. Unlike with `mode("overwrite")`, readers see the
previous snapshot until the new one is complete. The token is an idempotency key: a write whose token is
already committed is treated as a replay. A table supports one writer at a time.

A writer first claims its commit number with an empty marker file. A `Table`'s cached commit list stays
valid until the next number is claimed, so a streaming query never has to list the directory again.
"""

import logging
import re
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuerec.runtime.folders import Folder
from venuerec.runtime.scratch import scratch_path

Writer = Callable[[DataFrame, str], None]

COMMIT_PREFIX = "commit="
COMMIT_NAME = re.compile(
    rf"{COMMIT_PREFIX}(\d+)-([a-z]+\d*)-(.*?)(?:@(data-\d+-[0-9a-f]{{32}}))?"
)

# Rows per Parquet page in a clustered table. A single-key lookup reads at least one page.
PAGE_ROWS = 1_000

log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A completed write. If `data` is None, the commit entry is itself the data directory."""

    number: int
    kind: str
    token: str
    data: str | None

    @classmethod
    def parse(cls, name: str) -> "Commit":
        if not (parts := COMMIT_NAME.fullmatch(name)):
            raise ValueError(f"not the name of a commit: {name!r}")
        return cls(int(parts[1]), *parts.groups()[1:])

    @property
    def name(self) -> str:
        name = f"{COMMIT_PREFIX}{self.number:010d}-{self.kind}-{self.token}"
        return f"{name}@{self.data}" if self.data else name

    @property
    def folder(self) -> str:
        return self.data or self.name


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def write_clustered(rows: DataFrame, path: str, key: str) -> None:
    """Write Parquet clustered by `key`, so that each key spans only a few small pages."""
    sorted_df = rows.hint("rebalance", key).sortWithinPartitions(key)
    sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


def materialize_clustered(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the rows to scratch storage with `write_clustered` and read them back."""
    path = scratch_path(rows.sparkSession, "clustered")
    write_clustered(rows, path, key)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_text(lines: DataFrame, path: str) -> None:
    lines.write.text(path)


class Table:
    """A table stored as a directory of commits. Given a `schema`, a table with no commits reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._own_commits: list[Commit] = []
        self._known_commits: list[Commit] | None = None

    @property
    def path(self) -> str:
        return self._folder.path

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [
            self._folder.child(commit.folder)
            for commit in _current_commits(self._commits())
        ]

    def last_token(self) -> str | None:
        """Return the token of the latest commit, if any."""
        return commits[-1].token if (commits := self._commits()) else None

    def has(self, token: str) -> bool:
        """Return whether a write with this token has been committed."""
        return any(commit.token == token for commit in self._commits())

    def read(self) -> DataFrame:
        return self._scan(self.folders())

    def read_commit(self, token: str) -> DataFrame:
        """Read the rows committed with this token."""
        commits = [commit for commit in self._commits() if commit.token == token]
        return self._scan([self._folder.child(commit.folder) for commit in commits])

    def append(
        self, rows: DataFrame, token: str | None = None, write: Writer = write_parquet
    ) -> "Table":
        """Append rows, unless this token has already been committed."""
        self._commit(rows, "add", token, write)
        return self

    def replace(
        self, rows: DataFrame, token: str | None = None, write: Writer = write_parquet
    ) -> "Table":
        """Overwrite the table with `rows`, which may be derived from the current snapshot.

        The previous snapshot is retained for in-flight readers. Older commits are deleted if this
        instance wrote them; cleaning up after earlier runs is left to the directory's owner.
        """
        self._remove_outdated(self._commit(rows, "full", token, write))
        return self

    def _remove_outdated(self, previous_snapshot: list[Commit]) -> None:
        """Delete this instance's commits, except its latest and those in the previous snapshot."""
        for expired in [
            c
            for c in self._own_commits[:-1]
            if previous_snapshot and c not in previous_snapshot
        ]:
            self._folder.remove(expired.name)
            self._folder.remove(expired.folder)
            self._own_commits.remove(expired)
            self._known_commits = [
                commit for commit in self._commits() if commit != expired
            ]

    def _commits(self) -> list[Commit]:
        if self._known_commits is None or self._folder.has(
            _claim_path(_next_commit_number(self._known_commits))
        ):
            self._known_commits = [
                Commit.parse(name) for name in self._folder.names(f"{COMMIT_PREFIX}*")
            ]
        return self._known_commits

    def _scan(self, paths: list[str]) -> DataFrame:
        if self._schema is not None:
            return self.spark.read.schema(self._schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.parquet(*paths)

    def _commit(
        self, rows: DataFrame, kind: str, token: str | None, write: Writer
    ) -> list[Commit]:
        """Write and publish a commit. Return the previous snapshot's commits, or an empty list on replay."""
        prior_commits = self._commits()
        if any(commit.token == token for commit in prior_commits):
            return []
        commit_number = _next_commit_number(prior_commits)
        attempt_id = uuid.uuid4().hex
        data_dir = f"data-{commit_number:010d}-{attempt_id}"
        write(rows, self._folder.child(data_dir))
        self._folder.create(data_dir)
        if self._commits()[-1:] != prior_commits[-1:]:
            raise RuntimeError(
                f"another writer changed {self.path}; run this write again"
            )
        self._folder.create(_claim_path(commit_number))
        commit = self._publish(
            Commit(commit_number, kind, token or attempt_id, data_dir)
        )
        self._known_commits = [*prior_commits, commit]
        self._own_commits.append(commit)
        log.info("wrote %s", self._folder.child(commit.folder))
        if self._schema is None:
            self._schema = rows.schema
        return _current_commits(prior_commits)

    def _publish(self, commit: Commit) -> Commit:
        self._folder.write_text(commit.name, "")
        return commit


class WatchedTable(Table):
    """A table that a streaming file source can read through the glob `commit=*`.

    A file source picks up every file it finds, so a write is committed by renaming its completed data
    directory. This requires a file system with atomic directory renames.
    """

    def _publish(self, commit: Commit) -> Commit:
        published = commit._replace(data=None)
        self._folder.rename(commit.folder, published.folder)
        return published


class MergingTable(Table):
    """A keyed merge-on-read table. Upserts append changes, so their cost scales with the changed rows.

    `merge` reduces the rows for each key to one with the same columns, and must be commutative and
    associative. It is applied on read, and persisted by compaction once there are over `compact_after` commits.
    If `clustered_by` is set, files are sorted by that column so that filters on it skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 64,
        clustered_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._compact_after = compact_after
        self._write = (
            partial(write_clustered, key=clustered_by)
            if clustered_by
            else write_parquet
        )

    def read(self) -> DataFrame:
        return self._merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        return super().read()

    def upsert(self, changes: DataFrame, token: str | None = None) -> "MergingTable":
        self.append(changes, token, self._write)
        if len(commits := _current_commits(self._commits())) > self._compact_after:
            self._compact(commits)
        return self

    def _compact(self, commits: list[Commit]) -> None:
        """Compact recent commits, skipping old ones that are larger than all later commits combined."""
        sizes, start = [self._folder.size(commit.folder) for commit in commits], 0
        while start < self._compact_after // 2 and sizes[start] > sum(
            sizes[start + 1 :]
        ):
            start += 1
        recent_df = self._scan(
            [self._folder.child(commit.folder) for commit in commits[start:]]
        )
        kind = f"after{commits[start - 1].number}" if start else "full"
        self._remove_outdated(
            self._commit(self._merge(recent_df), kind, None, self._write)
        )


def _next_commit_number(commits: list[Commit]) -> int:
    return commits[-1].number + 1 if commits else 1


def _claim_path(commit_number: int) -> str:
    return f"_claims/{commit_number}"


def _current_commits(commits: list[Commit]) -> list[Commit]:
    snapshot = []
    max_active_number = _next_commit_number(commits)
    for commit in reversed(commits):
        if commit.number <= max_active_number:
            snapshot.append(commit)
            if commit.kind == "full":
                break
            if commit.kind != "add":
                max_active_number = int(commit.kind.removeprefix("after"))
    return snapshot[::-1]


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    return Table(rows.sparkSession, path).replace(rows).read()


def resolve_current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current snapshot's data directories, or `[path]` if the path is not a table."""
    return Table(spark, path).folders() or [path]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table's current snapshot, or a plain Parquet path."""
    return spark.read.parquet(*resolve_current_paths(spark, path))
