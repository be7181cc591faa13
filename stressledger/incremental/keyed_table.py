"""A versioned, merge-on-read Parquet table in which a batch replaces all rows for its keys.

Each batch writes one new directory, `<version>-<kind>`, without modifying existing ones. A
directory is committed once Spark writes its success marker. Interrupted writes are therefore
invisible, retries are idempotent, and earlier versions stay readable.

Every directory is range-partitioned and sorted by key. A read for specific keys pushes their
bounds down to the scan, where Parquet statistics skip the other files, row groups and pages.

With `ranged=False`, batches avoid that shuffle. Their files are sorted but have overlapping key
ranges, so until the next compaction a read skips only row groups and pages.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from stressledger.functions.sql import aliased_exprs
from stressledger.incremental.key_bounds import build_key_range_filter
from stressledger.operators.joins import (
    with_hash_join_hint,
    lookup,
    selective_semi_join,
)
from stressledger.session import estimate_size_bytes
from stressledger.sources.filesystem import StoragePath
from stressledger.sources.tables import SUCCESS_MARKER, read_tables, write_table

# Commit kinds: a snapshot holds the full table, changes upsert by key, and additions only append.
# A merge also upserts by key, and supersedes all batches since the version in its name's suffix.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_ADDITIONS = "additions"
_MERGE = "merge"
_COMMIT_DIR_PATTERN = re.compile(
    rf"(\d+)-({_SNAPSHOT}|{_CHANGES}|{_ADDITIONS}|{_MERGE})(?:-(\d+))?"
)


class _Commit(NamedTuple):
    version: int
    kind: str
    since: int = 0


class KeyedTable:
    """Versioned table for one writer, using ascending versions, and any number of readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 24,
        ranged: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.compact_after = compact_after
        self.ranged = ranged
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _version bigint, _removed boolean"

    def has(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return any(commit.version == version for commit in self._commits())

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the table as of version `as_of`, by default the latest.

        If `only` is given, semi-join the table with it on all of its columns. Rows are filtered
        during the scan, which skips most of the table if `only` includes the first key column.
        """
        commits = self._live_commits(as_of)
        upsert_commits = [commit for commit in commits[1:] if commit.kind != _ADDITIONS]
        df = self._scan(commits)
        upserts_df = self._scan(upsert_commits)
        if commits and only is not None:
            if self.key[0] in only.columns:
                range_filter = build_key_range_filter(only, self.key[0])
                df = df.where(range_filter)
                upserts_df = upserts_df.where(range_filter)
            df = selective_semi_join(df, only, only.columns)
        if upsert_commits:
            latest_versions = upserts_df.groupBy(*self.key).agg(
                *aliased_exprs(_latest="max(_version)")
            )
            df = lookup(
                df,
                with_hash_join_hint(latest_versions),
                self.key,
                "left_anti",
                where="_version < _latest",
            )
        return self._data(df)

    def changed_keys(self, after: int, through: int) -> DataFrame:
        """Return the keys changed in versions (`after`, `through`], including deleted keys."""
        return self._batches(after, through).select(*self.key).distinct()

    def rows_written(self, version: int) -> DataFrame:
        """Return the rows written by this batch."""
        return self._data(self._batches(version - 1, version))

    def rows_replaced(self, version: int) -> DataFrame:
        """Return the previous rows for the keys changed by this batch."""
        return self.read(version - 1, only=self.changed_keys(version - 1, version))

    def superseded_folders(self) -> list[str]:
        """List the directories needed only to read earlier versions, for retention policies."""
        live_commits = self._live_commits(None)
        return [
            self._folder(commit)
            for commit in self._commits()
            if commit not in live_commits
        ]

    def load(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with a full snapshot."""
        if not self.has(version):
            self._write(_Commit(version, _SNAPSHOT), df)

    def replace(
        self, version: int, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all stored rows for its keys. Any other `keys` are deleted."""
        if not self.has(version):
            self._write(_Commit(version, _CHANGES), df, keys)
            self._compact(version)

    def append(self, version: int, df: DataFrame) -> None:
        """Append rows, keeping the existing rows for the same keys."""
        if not self.has(version):
            self._write(_Commit(version, _ADDITIONS), df)
            self._compact(version)

    def _compact(self, version: int) -> None:
        """Compact commits, starting at the oldest that is no larger than all later ones combined.

        This limits write amplification: the bulk of the table is rewritten only after an equal
        amount of new data has been written.
        """
        commits = self._live_commits(version)
        if len(commits) <= self.compact_after:
            return
        sizes = [estimate_size_bytes(self._scan([commit])) for commit in commits]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        if start_index := next(candidates, len(commits) - 2):
            keys = self._scan(commits[start_index:]).select(*self.key).distinct()
            merge_commit = _Commit(
                version, _MERGE, since=commits[start_index - 1].version + 1
            )
            self._write(merge_commit, self.read(version, only=keys), keys)
        else:
            self._write(_Commit(version, _SNAPSHOT), self.read(version))

    def _write(
        self, commit: _Commit, df: DataFrame, tombstone_keys: DataFrame | None = None
    ) -> None:
        if commit.version < self.latest_version():
            raise ValueError(f"{self.path} is already past batch {commit.version}.")
        version_expr = f"{commit.version}L AS _version"
        output_df = df.to(self._schema).selectExpr(
            "*", version_expr, "false AS _removed"
        )
        if tombstone_keys is not None:
            tombstones = tombstone_keys.selectExpr(
                *self.key, version_expr, "true AS _removed"
            )
            output_df = output_df.unionByName(tombstones, allowMissingColumns=True)
        if self.ranged or commit.kind in (_SNAPSHOT, _MERGE):
            # Salt with a row hash so that a skewed key can span several range partitions.
            hashable_cols = [
                name for name, dtype in output_df.dtypes if not dtype.startswith("map")
            ]
            output_df = output_df.repartitionByRange(
                *self.key, xxhash64(*hashable_cols)
            )
        write_table(output_df.sortWithinPartitions(*self.key), self._folder(commit))

    def _folder(self, commit: _Commit) -> str:
        suffix = f"-{commit.since:08d}" if commit.kind == _MERGE else ""
        return f"{self.path}/{commit.version:08d}-{commit.kind}{suffix}"

    def _commits(self) -> list[_Commit]:
        """List the completed commits. A compaction sorts after the batch with the same version."""
        folders = StoragePath(self.spark, self.path).subfolders_holding(SUCCESS_MARKER)
        matches = filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, folders))
        return sorted(
            _Commit(int(match[1]), match[2], int(match[3] or 0)) for match in matches
        )

    def _live_commits(self, as_of: int | None) -> list[_Commit]:
        live: list[_Commit] = []
        for commit in self._commits():
            if as_of is None or commit.version <= as_of:
                if commit.kind in (_SNAPSHOT, _MERGE):
                    live = [
                        earlier for earlier in live if earlier.version < commit.since
                    ]
                live.append(commit)
        return live

    def _batches(self, after: int, through: int) -> DataFrame:
        """Scan the commits for versions (`after`, `through`], excluding compactions."""
        batch_commits = {commit.version: commit for commit in reversed(self._commits())}
        return self._scan(
            [
                commit
                for version, commit in batch_commits.items()
                if after < version <= through
            ]
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return read_tables(
            self.spark, [self._folder(c) for c in commits], self._stored_schema
        )

    @staticmethod
    def _data(stored_df: DataFrame) -> DataFrame:
        return stored_df.where("NOT _removed").drop("_version", "_removed")
