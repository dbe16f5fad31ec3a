"""Versioned tables that ingest new captures incrementally, without a full rewrite on each update.

Captures have an ``origin`` ("scrape" or "feed") and an ``origin_seq``, their sequence number within that origin.
Updates are idempotent, and each appends one version containing only the changes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, struct, when

from flatgauge.columns import RETAINED_COLUMNS, DEDUP_KEYS, ROW_ID
from flatgauge.frames import create_local_dataframe
from flatgauge.operators.cleaning import deduplicate_by_key
from flatgauge.operators.groups import null_safe_join
from flatgauge.session import run_concurrently
from flatgauge.sources.schemas import LISTING_FEED_SCHEMA, SCRAPED_SCHEMA, to_ddl
from flatgauge.sources.scratch import scratch_scope, stage
from flatgauge.sources.workspace import Version, VersionStore

CAPTURE_ID = ("origin", "origin_seq")

# At this many live versions, they are compacted into one, labelled COMPACTED, that supersedes all earlier versions.
MAX_LIVE_VERSIONS = 500
COMPACTED = "compacted"

_TYPES = {
    "origin": "string",
    "origin_seq": "bigint",
    "n_captures": "bigint",
    **LISTING_FEED_SCHEMA,
}


def scrape_to_captures(listings: DataFrame) -> DataFrame:
    metadata_cols = {
        "origin": lit("scrape"),
        "received_at": lit(None).cast("timestamp"),
    }
    return listings.withColumnRenamed("seq", "origin_seq").withColumns(metadata_cols)


def feed_to_captures(feed: DataFrame) -> DataFrame:
    return feed.withColumnRenamed("feed_seq", "origin_seq").withColumn(
        "origin", lit("feed")
    )


def with_row_id(captures: DataFrame) -> DataFrame:
    """Add a row id that is unique across origins. Each origin has its own sequence, so feed ids are made negative."""
    origin_seq = col("origin_seq")
    return captures.withColumn(
        ROW_ID, when(col("origin") == "feed", -1 - origin_seq).otherwise(origin_seq)
    )


def _anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    return null_safe_join(rows, keys_df, keys_df.columns, "left_anti")


class _IncrementalTable:
    """A set of Parquet datasets that are versioned together. ``PARTS`` maps each dataset name to its columns."""

    PARTS: dict[str, Sequence[str]]

    def __init__(self, version_store: VersionStore) -> None:
        self._versions = version_store
        self._spark = version_store.spark

    def is_empty(self) -> bool:
        return not self._versions.exists()

    def _live_versions(self) -> list[Version]:
        live_versions = []
        for version in self._versions.newest_first():
            live_versions.append(version)
            if version.label == COMPACTED:
                break
        return live_versions

    def _read(self, part: str) -> DataFrame:
        schema = to_ddl({name: _TYPES[name] for name in self.PARTS[part]})
        paths = [f"{version.path}/{part}" for version in self._live_versions()]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], schema)
        )

    def _stored_for(
        self, part: str, captures: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the stored rows whose key matches an incoming capture.

        Staging the keys gives the planner their size. If they can be broadcast, history is scanned without a shuffle.
        """
        if self.is_empty():
            return self._read(part)
        return null_safe_join(
            self._read(part),
            stage(captures.select(*keys).distinct()),
            keys,
            "left_semi",
        )

    def _known_keys(
        self, part: str, captures: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        existing_keys = self._stored_for(part, captures, keys).select(*keys)
        return existing_keys if self.is_empty() else stage(existing_keys)

    def _add(self, **parts: DataFrame) -> None:
        self._write(parts, "changes")
        if len(self._live_versions()) >= MAX_LIVE_VERSIONS:
            self._write(self._whole_parts(), COMPACTED)

    def _whole_parts(self) -> dict[str, DataFrame]:
        return {part: self._read(part) for part in self.PARTS}

    def _write(self, parts: dict[str, DataFrame], label: str) -> None:
        with self._versions.new(label) as version_dir:
            writers = {
                name: df.select(*self.PARTS[name]).write for name, df in parts.items()
            }
            run_concurrently(
                self._spark,
                [
                    partial(writers[name].parquet, f"{version_dir}/{name}")
                    for name in parts
                ],
            )


class FirstCaptures(_IncrementalTable):
    """Deduplicated listings. Merging consecutive batches is equivalent to deduplicating all captures at once.

    The table also tracks every listing number seen, because a listing dropped as a URL duplicate must stay
    excluded if it reappears under a new URL.
    """

    PARTS = {
        "rows": (*CAPTURE_ID, "received_at", *DEDUP_KEYS, *RETAINED_COLUMNS),
        "numbers": ("ilan_no",),
    }

    def merge(self, captures: DataFrame) -> None:
        """Insert captures whose listing number and URL are both new. All captures must have the same origin."""
        with scratch_scope(self._spark):
            existing_numbers, existing_urls = run_concurrently(
                self._spark,
                [
                    partial(self._known_keys, "numbers", captures, ["ilan_no"]),
                    partial(self._known_keys, "rows", captures, ["url"]),
                ],
            )
            first_captures = deduplicate_by_key(
                captures.select(*self.PARTS["rows"]), "ilan_no", ["origin_seq"]
            )
            new_listings = stage(_anti_join(first_captures, existing_numbers))
            inserts = _anti_join(
                deduplicate_by_key(new_listings, "url", ["origin_seq"]), existing_urls
            )
            self._add(rows=inserts, numbers=new_listings)

    def read(self) -> DataFrame:
        return self._read("rows")


class LatestCaptures(_IncrementalTable):
    """The latest capture and capture count for each listing, regardless of arrival order.

    Stores the updated state of the listings affected by each upsert, the ids of all applied captures to prevent
    double counting, and a quarantine of captures without a listing number.
    """

    PARTS = {
        "states": ("ilan_no", *CAPTURE_ID, "tarih", "n_captures", *RETAINED_COLUMNS),
        "applied": CAPTURE_ID,
        "quarantine": (*CAPTURE_ID, *SCRAPED_SCHEMA),
    }

    def upsert(self, captures: DataFrame) -> None:
        """Upsert captures, skipping any already applied. Capture ids must be unique within the batch."""
        has_listing_number = col("ilan_no").isNotNull()
        capture = struct(*CAPTURE_ID, "tarih", *RETAINED_COLUMNS)
        # Null timestamps sort first. Ties are broken in favour of the feed, then the higher sequence number.
        recency = struct("tarih", col("origin") == "feed", "origin_seq")
        with scratch_scope(self._spark):
            new_captures = _anti_join(
                captures, self._known_keys("applied", captures, CAPTURE_ID)
            )
            existing = self._current(
                self._stored_for("states", new_captures, ["ilan_no"])
            )
            updates = (
                new_captures.filter(has_listing_number)
                .withColumn("n_captures", lit(1))
                .select(existing.columns)
            )
            states = (
                updates.unionByName(existing)
                .groupBy("ilan_no")
                .agg(
                    max_by(capture, recency).alias("capture"),
                    F.sum("n_captures").alias("n_captures"),
                )
                .select("ilan_no", "n_captures", "capture.*")
            )
            self._add(
                states=states,
                applied=new_captures,
                quarantine=new_captures.filter(~has_listing_number),
            )

    def read(self) -> DataFrame:
        return self._current(self._read("states"))

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def _whole_parts(self) -> dict[str, DataFrame]:
        return {**super()._whole_parts(), "states": self.read()}

    @staticmethod
    def _current(states: DataFrame) -> DataFrame:
        """Return each listing's current state. Every update increases ``n_captures``, so the highest is the latest."""
        return deduplicate_by_key(states, "ilan_no", [desc("n_captures")])
