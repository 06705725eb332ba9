"""A commit log whose latest record describes the current state of a directory.

Records are numbered consecutively, so the latest is found by binary search without listing files.
Assumes a single writer at a time.
"""

import json

from pyspark.sql import SparkSession

from folioflow.sources.filesystem import exists, read_text, write_text


class CommitLog:
    """An append-only log of JSON records in the `_commits` subdirectory of `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._count = 0

    def count(self) -> int:
        """Return the number of commit records."""
        step = 1
        while exists(self._spark, self._path(self._count + step)):
            self._count += step
            step *= 2
        while step := step // 2:
            self._count += step * exists(self._spark, self._path(self._count + step))
        return self._count

    def latest(self) -> dict:
        """Return the latest commit record, or an empty dict if there is none."""
        count = self.count()
        return json.loads(read_text(self._spark, self._path(count))) if count else {}

    def append(self, record: dict) -> None:
        """Append a commit record atomically."""
        write_text(self._spark, self._path(self.count() + 1), json.dumps(record))

    def _path(self, commit_number: int) -> str:
        return f"{self._folder}/_commits/{commit_number:010d}.json"
