"""A commit log of small, sequentially numbered JSON files, each written atomically."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwatch.sources import files


@dataclass(frozen=True)
class VersionLog:
    """A log of table manifests or job progress. Two writers cannot commit the same version."""

    spark: SparkSession
    folder: str

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the log is empty."""
        # A stream commits thousands of versions a day, so use exponential search instead of listing files.
        high = 1
        while self.has(high):
            high *= 2
        low = high // 2
        return low + bisect_left(
            range(low + 1, high), True, key=lambda v: not self.has(v)
        )

    def has(self, version: int) -> bool:
        return files.exists(self.spark, self._path(version))

    def read(self, version: int | None = None) -> dict:
        """Read the entry for ``version``, defaulting to the latest. Version 0 returns an empty dict."""
        version = self.version if version is None else version
        return (
            json.loads(files.read_text(self.spark, self._path(version)))
            if version
            else {}
        )

    def publish(self, entry: dict, version: int | None = None) -> None:
        files.create_text(
            self.spark, self._path(version or self.version + 1), json.dumps(entry)
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
