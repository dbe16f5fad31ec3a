"""Versioned storage for job outputs: tables, reports and models.

Nothing is overwritten in place. Each write goes to a new numbered directory and becomes visible only once its
commit marker exists, so a failed job leaves readers on the last committed state, and rerunning it does not
duplicate data. Each table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flatgauge.frames import create_local_dataframe
from flatgauge.sources import files
from flatgauge.sources.scratch import new_shared_path

COMMIT_MARKER = "_COMPLETE"
MERGE_WIDTH = 32
_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS


class Version(NamedTuple):
    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, label = path.rpartition("/")[2].split("_", 1)
        return cls(int(number), label, path)


class VersionStore:
    """Version directories named ``<number>_<label>`` under a base path. The label defaults to the run ID."""

    def __init__(self, spark: SparkSession, path: str, run_id: str) -> None:
        self.spark = spark
        self.path = path
        self.run_id = run_id
        self._made: list[files.OwnedDirectory] = []

    def newest_first(self, label: str = "*") -> Iterator[Version]:
        """Iterate over committed versions, newest first, optionally filtered by label."""
        markers = files.glob_descending(
            self.spark, f"{self.path}/{_VERSION_GLOB}_{label}/{COMMIT_MARKER}"
        )
        return (Version.at(marker.rpartition("/")[0]) for marker in markers)

    def complete(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self.newest_first())

    def exists(self, label: str = "*") -> bool:
        return any(self.newest_first(label))

    def current(self) -> str:
        """Return the path of this run's latest version, falling back to the latest version from any run."""
        version = next(self.newest_first(self.run_id), None) or next(
            self.newest_first(), None
        )
        if version is None:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return version.path

    @contextmanager
    def new(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        last_attempt = next(
            files.glob_descending(self.spark, f"{self.path}/{_VERSION_GLOB}_*"), None
        )
        number = Version.at(last_attempt).number + 1 if last_attempt else 1
        name = f"{number:0{_VERSION_DIGITS}d}_{label or self.run_id}"
        version_dir = files.OwnedDirectory(self.spark, f"{self.path}/{name}")
        yield version_dir.path
        files.write_text(self.spark, f"{version_dir.path}/{COMMIT_MARKER}", "")
        self._made.append(version_dir)

    def retire_own_versions(self, keep: int = 2) -> None:
        """Delete all but the last ``keep`` versions written by this instance. Earlier runs' versions are retained."""
        while len(self._made) > keep:
            self._made.pop(0).remove()

    def _read(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )


class SnapshotTable(VersionStore):
    """A Parquet table in which each version is a full snapshot."""

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` as a new snapshot and return the stored data."""
        with self.new() as version_dir:
            rows.write.parquet(version_dir, mode="append", partitionBy=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(version_dir)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self._read([self.current()], schema)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return self._read([self.current()] if self.exists() else [], schema)


class AppendTable(VersionStore):
    """A Parquet table built by appending labelled parts. A part supersedes any earlier one with the same label."""

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` as one part and return the stored data."""
        with self.new(label) as version_dir:
            rows.write.parquet(version_dir, mode="append")
        return self._read([version_dir], rows.schema)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all live parts. ``schema`` is required if the table has none."""
        paths = [version.path for version in self._live()]
        if not paths and not schema:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return self._read(paths, schema)

    def _live(self) -> list[Version]:
        return list({version.label: version for version in self.complete()}.values())


class CompactingTable(AppendTable):
    """An ``AppendTable`` for long-running writers. Its directory count grows logarithmically with the appends.

    ``MERGE_WIDTH`` parts of one tier are compacted into one part of the next tier, which supersedes them. Superseded
    parts written by this instance are deleted at its next compaction, when no reader should still have them open.
    The latest part is never compacted, so a restarted writer can still find its label.
    """

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` as one part and return the stored data. If the label exists, return that part unchanged."""
        if existing := next(self.newest_first(label or self.run_id), None):
            return self._read([existing.path], rows.schema)
        stored = super().append(rows, label)
        for tier in count():
            parts = [
                version
                for version in self._live()
                if _parse_part_metadata(version).tier == tier
            ]
            if len(parts) <= MERGE_WIDTH:
                return stored
            if tier == 0:
                self._remove_hidden()
            parts = parts[:MERGE_WIDTH]
            with self.new(
                f"merged{tier + 1}-{_parse_part_metadata(parts[0]).first}-{_parse_part_metadata(parts[-1]).last}"
            ) as version_dir:
                merged = self._read([part.path for part in parts], rows.schema)
                merged.hint("rebalance").write.parquet(version_dir, mode="append")

    def _live(self) -> list[Version]:
        live_versions = []
        for version in sorted(
            self.complete(),
            key=lambda v: (
                _parse_part_metadata(v).first,
                -_parse_part_metadata(v).tier,
            ),
        ):
            if (
                not live_versions
                or _parse_part_metadata(version).first
                > _parse_part_metadata(live_versions[-1]).last
            ):
                live_versions.append(version)
        return live_versions

    def _remove_hidden(self) -> None:
        live_numbers = {version.number for version in self._live()}
        for version_dir in [
            version_dir
            for version_dir in self._made
            if Version.at(version_dir.path).number not in live_numbers
        ]:
            self._made.remove(version_dir)
            version_dir.remove()


class _PartMetadata(NamedTuple):
    """A part's compaction tier and the version numbers of the first and last appends it contains."""

    tier: int
    first: int
    last: int


def _parse_part_metadata(version: Version) -> _PartMetadata:
    match = re.fullmatch(r"merged(\d+)-(\d+)-(\d+)", version.label)
    return (
        _PartMetadata(*map(int, match.groups()))
        if match
        else _PartMetadata(0, version.number, version.number)
    )


class Workspace:
    """An output directory bound to a run ID. ``root`` defaults to a new path under the checkpoint directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root) if root else new_shared_path(spark, "outputs")
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
        )
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.run_id):
            raise ValueError(
                f"A run id may hold only letters, digits, '_' and '-': {self.run_id!r}"
            )

    def versions(self, name: str) -> VersionStore:
        """Return a version store for an artifact that is not a single Parquet table, such as a model."""
        return VersionStore(self.spark, f"{self.root}/{name}", self.run_id)

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/tables/{name}", self.run_id)

    def append_table(self, name: str) -> CompactingTable:
        return CompactingTable(self.spark, f"{self.root}/tables/{name}", self.run_id)

    def reports(self, name: str) -> AppendTable:
        """Return the named report's table, which covers all runs and identifies each by its ``run_id`` column."""
        return AppendTable(self.spark, f"{self.root}/reports/{name}", self.run_id)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Append a report under this run's ID and return the stored data."""
        return (
            self.reports(name)
            .append(rows.withColumn("run_id", lit(self.run_id)))
            .drop("run_id")
        )
