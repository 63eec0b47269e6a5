"""A versioned Parquet table with exactly-once writes.

Each version is written to a new directory and is committed only once Spark adds the ``_SUCCESS`` marker.
Partial writes are therefore invisible, and repeated writes are skipped. Files are never modified
in place or deleted, so readers need no lock. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillmark.sources.folders import exists, list_folder
from tillmark.sources.tables import create_literal_table

_FOLDER_NAME = re.compile(r"(?P<kind>whole|merged|change)_(?P<version>-?\d+)_[0-9a-f]+")


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class StoredTable:
    """A versioned table that supports ``append``, ``upsert`` by ``key``, and full overwrite with ``replace``.

    Versions are increasing integers chosen by the caller, such as streaming batch IDs. Appends and upserts
    write only their own rows, and trigger compaction every ``compact_every`` commits. Upsert compaction rewrites
    the whole table to drop superseded rows. Append compaction merges only the commits since the last compaction,
    so no row is rewritten twice. Pass ``compact_every=None`` to disable compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        compact_every: int | None = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.compact_every = compact_every
        self._complete: set[str] = set()

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max((commit.version for commit in self._commits()), default=None)

    def next_version(self) -> int:
        """Return the next version to write, for callers that do not track their own versions."""
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed. Raise ValueError if it was skipped and can no longer be written."""
        commits = self._commits()
        if not commits or version > commits[-1].version:
            return False
        next_commit = next(commit for commit in commits if commit.version >= version)
        # The directory of a compacted version may already have been deleted.
        expired = next_commit.kind == "merged" or (
            next_commit.kind == "whole" and next_commit == commits[0]
        )
        if expired or next_commit.version == version:
            return True
        raise ValueError(
            f"version {version} comes after version {commits[-1].version} of {self.path}"
        )

    def read(
        self, *, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``only`` holds the key values to keep. It is applied as a semi join ahead of the deduplication shuffle.
        """
        active_commits = self._live(before)
        df = self._scan(active_commits)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return (self._newest(df) if len(active_commits) > 1 else df).select(
            self.schema.names
        )

    def written_as(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        df = self._scan(
            [commit for commit in self._commits() if commit.version == version]
        )
        return df.filter(F.col("_version") == version).drop("_version")

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows to a table without a key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._add(df, version)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique in ``df``."""
        if not self.key:
            raise ValueError("a table without a key takes appends, not upserts")
        self._add(df, version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self._stamped(df, version), version, "whole")

    def superseded(self) -> list[str]:
        """List directories not needed for reads or to replay the latest version, for a retention job to delete."""
        commits = self._commits()
        required_commits = self._live(commits[-1].version) if commits else []
        return [
            commit.path for commit in commits[:-1] if commit not in required_commits
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for match in filter(
            None, map(_FOLDER_NAME.fullmatch, list_folder(self.spark, self.path))
        ):
            commit_dir = f"{self.path}/{match[0]}"
            if commit_dir in self._complete or exists(
                self.spark, f"{commit_dir}/_SUCCESS"
            ):
                self._complete.add(commit_dir)
                commits.append(
                    _Commit(int(match["version"]), match["kind"], commit_dir)
                )
        return sorted(commits)

    def _live(self, before: int | None) -> list[_Commit]:
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.version < before
        ]
        active_commits = []
        for commit in commits:
            if commit.kind != "change":
                active_commits = [
                    prev
                    for prev in active_commits
                    if commit.kind == "merged" and prev.kind != "change"
                ]
            active_commits.append(commit)
        return active_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        storage_schema = StructType(list(self.schema)).add("_version", LongType())
        if not commits:
            return create_literal_table(self.spark, [], storage_schema)
        return self.spark.read.schema(storage_schema).parquet(
            *(commit.path for commit in commits)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        values = F.struct(*(name for name in df.columns if name not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(values, "_version").alias("_row"))
            .select(*self.key, "_row.*")
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return (
            df.select(self.schema.names)
            .to(self.schema)
            .withColumn("_version", F.lit(version).cast("bigint"))
        )

    def _add(self, df: DataFrame, version: int) -> None:
        new_df = self._stamped(df, version)
        active_commits = self._live(version)
        to_compact = (
            active_commits
            if self.key
            else [commit for commit in active_commits if commit.kind == "change"]
        )
        if self.compact_every and len(to_compact) >= self.compact_every:
            self._write(
                self._newest(new_df.unionByName(self._scan(to_compact))),
                version,
                "whole" if to_compact == active_commits else "merged",
            )
        else:
            self._write(new_df, version, "change")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if not self.has(version):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{self.path}/{kind}_{version}_{uuid.uuid4().hex[:8]}")
