"""Versioned outputs with atomic commits on any file system or object store.

An output is a folder of numbered versions. Each version is written to its own folder and committed
by creating an empty marker of the same name under ``_committed``. An interrupted job leaves the
previous version current, and earlier versions are never modified or deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from cutline.storage import join_uri, list_names, touch, generate_unique_token

_COMMIT_MARKER_DIR = "_committed"
_MARKERS_PER_FOLDER = 1000
_FULL, _CHANGES = "full", "changes"


class Version(NamedTuple):
    """A committed version: a full snapshot that supersedes all earlier versions, or a delta."""

    number: int
    is_full: bool
    folder: str


@dataclass(frozen=True)
class VersionLog:
    """The commit log of the output at ``uri``. Concurrent writers are not supported."""

    spark: SparkSession
    uri: str

    def _newest_first(self) -> Iterator[Version]:
        """Yield versions newest first. Markers are sharded to avoid listing the full history."""
        markers_uri = join_uri(self.uri, _COMMIT_MARKER_DIR)
        for folder in reversed(list_names(self.spark, markers_uri)):
            for name in reversed(list_names(self.spark, join_uri(markers_uri, folder))):
                number, kind, _ = name.split("-")
                yield Version(int(number), kind == _FULL, join_uri(self.uri, name))

    def live(self) -> list[Version]:
        """Return the live versions, oldest first: the latest full snapshot and any later deltas."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.is_full:
                break
        return versions[::-1]

    def superseded(self) -> list[str]:
        """Return the folders that predate the latest full snapshot and can be cleaned up."""
        min_live = min((version.number for version in self.live()), default=0)
        names = [name for name in list_names(self.spark, self.uri) if name[0].isdigit()]
        return [
            join_uri(self.uri, name)
            for name in names
            if int(name.partition("-")[0]) < min_live
        ]

    def next_number(self) -> int:
        """Return the last committed version number plus one, or 0 for a new output."""
        return next((version.number + 1 for version in self._newest_first()), 0)

    @contextmanager
    def writing(self, number: int, is_full: bool) -> Iterator[str]:
        """Yield a new folder URI, and commit it as a version if the block succeeds."""
        name = (
            f"{number:010d}-{_FULL if is_full else _CHANGES}-{generate_unique_token()}"
        )
        yield join_uri(self.uri, name)
        touch(
            self.spark,
            join_uri(
                self.uri,
                _COMMIT_MARKER_DIR,
                f"{number // _MARKERS_PER_FOLDER:07d}",
                name,
            ),
        )
