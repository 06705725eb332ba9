"""Immutable, numbered version directories for publishing a set of files atomically.

A version is visible only once committed, so a partial write is never read and earlier versions
stay intact. This module never deletes data: `superseded` lists the directories that a retention
policy may remove.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import substring_index

from folioflow.sources.commits import CommitLog
from folioflow.sources.filesystem import child_names, get_disk_usage

# Writers compact once this many deltas accumulate, which bounds how many a reader opens.
COMPACTION_INTERVAL = 16

# Compaction rewrites the snapshot only once the deltas reach this fraction of its size.
COMPACT_FROM_SHARE = 0.1

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{8}")


def version_number_expr(depth: int = 1) -> Column:
    """Parse each row's version from its file path, `depth` levels below the version directory."""
    return (
        substring_index("_metadata.file_path", "/", -depth - 1)
        .substr(1, 10)
        .cast("bigint")
    )


class Version(NamedTuple):
    """The path and size of a single snapshot or delta."""

    path: str
    size_bytes: int


class VersionedFolder:
    """Manages the versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)
        self.path = path.rstrip("/")

    def current(self) -> list[Version]:
        """Return the current snapshot and its deltas, oldest first, or [] before any write."""
        sizes = self._log.latest().get("versions", {})
        return [Version(f"{self.path}/{name}", size) for name, size in sizes.items()]

    def label(self) -> str | None:
        """Return the label most recently set by a write."""
        return self._log.latest().get("label")

    def superseded(self) -> list[str]:
        """Return the obsolete version directories, which no new reader will open."""
        num_commits = self._log.count()
        active_paths = {version.path for version in self.current()}
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, child_names(self._spark, self.path)
        )
        candidate_paths = (
            f"{self.path}/{match[0]}"
            for match in matches
            if match and int(match[1]) <= num_commits
        )
        return [path for path in candidate_paths if path not in active_paths]

    def due_for_merge(
        self, compact_every: int = COMPACTION_INTERVAL
    ) -> tuple[list[Version], list[Version]]:
        """Split the current versions into those to keep and the latest ones to compact, if any.

        A delta is skipped while it is larger than all later deltas combined. A row is therefore
        rewritten only a logarithmic number of times, and small batches never rewrite a large table.
        """
        versions = self.current()
        sizes = [version.size_bytes for version in versions]
        if len(versions) <= compact_every:
            return versions, []
        if sum(sizes[1:]) >= COMPACT_FROM_SHARE * sizes[0]:
            return [], versions
        candidate_indices = (
            i for i in range(1, len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        split_index = next(candidate_indices, len(sizes) - 2)
        return (
            (versions[:split_index], versions[split_index:])
            if split_index
            else (versions, [])
        )

    @contextmanager
    def new_version(
        self, base_versions: Sequence[Version] = (), label: str | None = None
    ) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds.

        The version is a delta on `base_versions` if given, or else a snapshot replacing all others.
        """
        path = f"{self.path}/{self._log.count() + 1:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        written_version = Version(path, get_disk_usage(self._spark, path).size_bytes)
        sizes = {
            version.path.rpartition("/")[2]: version.size_bytes
            for version in (*base_versions, written_version)
        }
        self._log.append({"versions": sizes, "label": label or self.label()})

    def retire(self) -> None:
        """Mark all versions as superseded by appending an empty commit."""
        self._log.append({})


def replace_output(
    spark: SparkSession, output_dir: str, name: str
) -> AbstractContextManager[str]:
    """Return a context manager yielding a new path that replaces the output `name` on success."""
    return VersionedFolder(spark, f"{output_dir}/{name}").new_version()


def get_current_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the directory containing the current version of the output `name`."""
    versions = VersionedFolder(spark, f"{output_dir}/{name}").current()
    if not versions:
        raise FileNotFoundError(
            f"No output named {name} has been written to {output_dir}."
        )
    return versions[0].path
