"""Atomic commits on any file system, including object stores, using immutable versions and commit markers.

Each version is written to a new directory that is not yet visible to readers, then committed by creating an empty
marker file whose name identifies it. Nothing is ever renamed, overwritten or deleted, so a writer can safely fail at
any step, and a reader that has resolved a marker is unaffected by later commits. Only one writer may run at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohortvalue.sources import folders

VERSION_COLUMN = "table_version"

# Markers are sharded into directories of this size so that finding the latest stays fast as the commit log grows.
MARKERS_PER_FOLDER = 256


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of versions with a commit log in ``_commits``. Old and uncommitted versions may be expired freely."""

    spark: SparkSession
    path: str

    def is_started(self) -> bool:
        """Return whether a versioned write was ever started, committed or not."""
        return folders.path_exists(self.spark, f"{self.path}/_commits")

    def current_folder(self) -> str | None:
        """Return the path of the latest committed version, or None before the first commit."""
        _, version = self._newest_commit()
        return version and self.folder_of(version)

    def published(self) -> list[str]:
        """List the committed versions, oldest first."""
        commits_dir = f"{self.path}/_commits"
        shards = (
            f"{commits_dir}/{shard}"
            for shard in folders.list_names(self.spark, commits_dir)
        )
        return [
            marker.split("-")[1]
            for shard in shards
            for marker in folders.list_names(self.spark, shard)
        ]

    def folder_of(self, version: str) -> str:
        """Return a version's path. Hive-style partition naming lets a single scan read from several versions."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        folders.make_folder(self.spark, f"{self.path}/_commits")
        version = f"v{uuid.uuid4().hex}"
        yield self.folder_of(version)
        seq = self._newest_commit()[0] + 1
        folders.write_text(
            self.spark,
            f"{self.path}/_commits/{seq // MARKERS_PER_FOLDER:08}/{seq:012}-{version}",
        )

    def _newest_commit(self) -> tuple[int, str | None]:
        for shard in reversed(folders.list_names(self.spark, f"{self.path}/_commits")):
            if markers := folders.list_names(
                self.spark, f"{self.path}/_commits/{shard}"
            ):
                seq, version = markers[-1].split("-")
                return int(seq), version
        return 0, None


def parse_version(folder: str) -> str:
    """Extract the version ID from a ``VersionedFolder`` version path."""
    return folder.rpartition("=")[2]
