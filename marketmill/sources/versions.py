"""Publish each write to a new version folder instead of overwriting existing data.

A version is committed once its ``_FINISHED`` marker exists, which is written last. A job that fails midway
leaves the previous version active, and readers of that version are unaffected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from marketmill.sources.filesystem import Folder

FINISHED_MARKER = "_FINISHED"

_VERSION_FOLDER_PATTERN = re.compile(
    r"v(\d{10})-(?:full|(change)(\d{10})?)-[0-9a-f]{8}"
)


@dataclass(frozen=True)
class Version:
    """A folder holding the delta for versions ``since`` to ``number``, or a full snapshot if ``since`` is -1."""

    number: int
    since: int
    path: str

    @property
    def is_full(self) -> bool:
        return self.since < 0


class Versions:
    """The version folders under one path. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.path = self._folder.uri

    def _newest_first(self) -> list[Version]:
        """List all versions, committed or not, newest first. On ties, the widest version range comes first."""
        versions = []
        for match in filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._folder.names())
        ):
            number, is_delta, since = match.groups()
            versions.append(
                Version(
                    int(number),
                    int(since or number) if is_delta else -1,
                    self._folder / match[0],
                )
            )
        return sorted(
            versions, key=lambda version: (-version.number, version.since, version.path)
        )

    def last_begun(self) -> int:
        """Return the highest version number, committed or not, or -1 if there are no versions."""
        return max((version.number for version in self._newest_first()), default=-1)

    def in_force(self, before: int | None = None) -> list[Version]:
        """Return the active versions: the latest committed snapshot and subsequent deltas, newest first.

        With ``before``, only earlier versions are considered. Retried and compacted writes are included only once.
        """
        active_versions = []
        for version in self._newest_first():
            is_before_cutoff = before is None or version.number < before
            if is_before_cutoff and self._folder.has(
                f"{version.path.rpartition('/')[2]}/{FINISHED_MARKER}"
            ):
                active_versions.append(version)
                before = version.since
        return active_versions

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.in_force()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published under {self.path}")
        return versions[0]

    def superseded(self, before: int | None = None) -> list[str]:
        """List the folders superseded by a later active version."""
        covered_ranges = [
            range(version.since, version.number) for version in self.in_force(before)
        ]
        return [
            version.path
            for version in self._newest_first()
            if any(version.number in span for span in covered_ranges)
        ]

    @contextmanager
    def publish(
        self, number: int | None = None, since: int | None = None
    ) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the ``with`` block exits without error.

        The version is a full snapshot, or a delta starting at version ``since`` if that is given.
        """
        if number is None:
            number = self.last_begun() + 1
        kind = "full" if since is None else f"change{since:010d}"
        folder_name = f"v{number:010d}-{kind}-{uuid4().hex[:8]}"
        yield self._folder / folder_name
        self._folder.touch(f"{folder_name}/{FINISHED_MARKER}")


def find_superseded_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the superseded folders of all tables under ``path``, except those needed to replay the last write."""
    versions = Versions(spark, path)
    if versions.last_begun() >= 0:
        yield from versions.superseded(before=versions.last_begun())
        return
    for name in Folder(spark, path).names():
        if not name.startswith(("_", ".")):
            yield from find_superseded_folders(spark, f"{path}/{name}")
