"""Versioned Parquet tables with atomic commits.

Each commit writes a new numbered folder, which becomes visible once Spark writes its success
marker. An interrupted write therefore leaves either the old or the new version, and an existing
DataFrame keeps reading the version it was created from. Concurrent writers are not supported.

Commits are compacted as they accumulate, and a small index lists the active folders, so commits
and reads stay fast as the table's history grows.
"""

import json
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.frames import union_all
from starforge.operators.joins import split_join
from starforge.sources.tables import create_small_df
from starforge.storage.files import SUCCESS_MARKER, Storage, join_path

_VERSION = "_version"
_INDEX = "_live"
_COMMIT_NAME = re.compile(r"(\d+)\.(?:(changes)|snapshot|since-(\d+))")


class _Commit(NamedTuple):
    """A folder covering versions ``first`` through ``version``. A snapshot starts at version 0."""

    version: int
    first: int

    @property
    def name(self) -> str:
        suffix = {self.version: "changes", 0: "snapshot"}.get(
            self.first, f"since-{self.first}"
        )
        return f"{self.version:012d}.{suffix}"

    @property
    def steps(self) -> int:
        return self.version - self.first + 1


class AppendLog:
    """An append-only versioned table.

    Once more than ``max_changes`` of the latest folders span a similar number of versions, they
    are compacted into one. This keeps write and read amplification logarithmic.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, max_changes: int = 16
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_changes = max_changes
        self._storage = Storage(spark)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return next((commit.version for commit in self._commits()), 0)

    def commit(self, df: DataFrame, version: int | None = None) -> bool:
        """Commit ``df`` as ``version``, which defaults to the next version.

        Returns False without writing if the table has already reached that version. Deriving
        versions from streaming batch IDs therefore makes replays idempotent.
        """
        current_version = self.version()
        if version is not None and version <= current_version:
            return False
        version = version or current_version + 1
        self._write(df, _Commit(version, version))
        self._compact_if_due()
        return True

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(*self._commits())

    def obsolete_folders(self) -> list[str]:
        """Return the folders superseded by compaction, which a retention policy may delete."""
        active = self._commits()
        current_version = self.version()
        all_commits = _parse_commits(
            entry.name for entry in self._storage.list_folder(self.path)
        )
        return [
            self._folder(commit)
            for commit in all_commits
            if commit not in active and commit.version <= current_version
        ]

    def _compact_if_due(self) -> None:
        while (
            len(candidates := self._commits()[: self.max_changes + 1])
            > self.max_changes
        ):
            *newer, oldest = candidates
            if oldest.steps * self.max_changes > sum(commit.steps for commit in newer):
                return
            self._write(
                self._scan(*candidates), _Commit(candidates[0].version, oldest.first)
            )

    def _commits(self) -> list[_Commit]:
        """Return the completed commits that make up the table, newest first."""
        names = self._storage.read_json_marker(join_path(self.path, _INDEX))
        # The index is only an optimization. If it is missing or truncated, list the folders.
        names = names or [entry.name for entry in self._storage.list_folder(self.path)]
        active: list[_Commit] = []
        for commit in sorted(
            _parse_commits(names), key=lambda commit: (-commit.version, commit.first)
        ):
            is_needed = not active or commit.version < active[-1].first
            if is_needed and self._storage.exists(
                join_path(self._folder(commit), SUCCESS_MARKER)
            ):
                active.append(commit)
        return active

    def _folder(self, commit: _Commit) -> str:
        return join_path(self.path, commit.name)

    def _scan(self, *commits: _Commit) -> DataFrame:
        if not commits:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, commits))

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        names = [entry.name for entry in (commit, *self._commits())]
        self._storage.write_marker(join_path(self.path, _INDEX), json.dumps(names))
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(commit)
        )


class KeyedTable(AppendLog):
    """A merge-on-read table in which each commit replaces all rows for the keys it contains.

    A commit writes only the upserted rows, and reads merge them with the latest snapshot. After
    more than ``max_changes`` commits, the table is compacted into a snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, path, schema, max_changes)
        self.keys = list(keys)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as a new snapshot."""
        self._write(df, _Commit(self.version() + 1, first=0))

    def compact(self) -> None:
        """Rewrite the current rows as one snapshot so that reads skip superseded rows."""
        commits = self._commits()
        if commits and commits[0].first:
            self._write(self.read(), _Commit(commits[0].version, first=0))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        commits = self._commits()
        if len(commits) <= 1:
            return self._scan(*commits)
        *deltas, base = commits
        changes_df = union_all(
            self._scan(commit).withColumn(_VERSION, F.lit(commit.version))
            for commit in deltas
        )
        latest_versions = changes_df.groupBy(*self.keys).agg(
            F.max(_VERSION).alias(_VERSION)
        )
        if len(deltas) > 1:
            changes_df = split_join(
                changes_df,
                latest_versions,
                [*self.keys, _VERSION],
                "semi",
                null_safe=True,
            )
        unchanged_df = split_join(
            self._scan(base), latest_versions, self.keys, "anti", null_safe=True
        )
        return unchanged_df.unionByName(changes_df.drop(_VERSION))

    def _compact_if_due(self) -> None:
        if sum(commit.first > 0 for commit in self._commits()) > self.max_changes:
            self.compact()


def _parse_commits(names: Iterable[str]) -> list[_Commit]:
    matches = filter(None, map(_COMMIT_NAME.fullmatch, names))
    return [
        _Commit(int(match[1]), int(match[1] if match[2] else match[3] or 0))
        for match in matches
    ]
