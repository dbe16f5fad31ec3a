from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from flatgauge.columns import RETAINED_COLUMNS
from flatgauge.operators import incremental
from flatgauge.operators.incremental import (
    CAPTURE_ID,
    FirstCaptures,
    LatestCaptures,
    feed_to_captures,
    scrape_to_captures,
)
from flatgauge.plans import cleaning_sql
from flatgauge.sources import workspace
from flatgauge.sources.scratch import scratch_scope, get_shared_dir, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples


def test_failed_write_preserves_last_complete_version(spark, tmp_path):
    Workspace(spark, tmp_path).table("t").replace(spark.range(2))
    with pytest.raises(KeyboardInterrupt), Workspace(spark, tmp_path).table(
        "t"
    ).new() as version_dir:
        spark.range(5, 9).write.parquet(version_dir, mode="append")
        raise KeyboardInterrupt
    assert_same_rows(Workspace(spark, tmp_path).table("t").read(), [(0,), (1,)])
    Workspace(spark, tmp_path).table("t").replace(spark.range(1))
    assert_same_rows(Workspace(spark, tmp_path).table("t").read(), [(0,)])


def test_run_reads_its_own_table_version(spark, tmp_path):
    for size, run_id in enumerate(["first", "second"], 1):
        Workspace(spark, tmp_path, run_id).table("t").replace(spark.range(size))
    assert [
        Workspace(spark, tmp_path, run_id).table("t").read().count()
        for run_id in ("first", "third")
    ] == [1, 2]


def test_rerun_overwrites_only_its_own_report(spark, tmp_path):
    for start, run_id in enumerate(["a", "b", "a"]):
        Workspace(spark, tmp_path, run_id).report("r", spark.range(start, start + 1))
    assert_same_rows(
        Workspace(spark, tmp_path).reports("r").read(), [(2, "a"), (1, "b")]
    )


def test_retention_removes_only_current_run_versions(spark, tmp_path):
    earlier, current = (
        Workspace(spark, tmp_path, run_id).versions("v")
        for run_id in ("earlier", "current")
    )
    for versions in [earlier] + [current] * 4:
        with versions.new():
            versions.retire_own_versions(keep=1)
    assert [version.number for version in current.complete()] == [1, 4, 5]


def test_appends_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "MERGE_WIDTH", 2)
    Workspace(spark, tmp_path, "earlier").append_table("t").append(spark.range(1))
    table = Workspace(spark, tmp_path).append_table("t")
    for batch in range(1, 16):
        for attempt in range(2):
            table.append(
                spark.range(batch, batch + 1 + attempt, numPartitions=1),
                f"batch-{batch}",
            )
    assert_same_rows(
        Workspace(spark, tmp_path).append_table("t").read(),
        [(batch,) for batch in range(16)],
    )
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 6
    assert (
        table.exists("earlier")
        and table.exists("batch-15")
        and not table.exists("batch-1")
    )


def test_staged_files_exist_in_shared_dir_until_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(stage(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            get_shared_dir(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.fixture(autouse=True)
def early_compaction(monkeypatch):
    monkeypatch.setattr(incremental, "MAX_LIVE_VERSIONS", 3)


@pytest.fixture
def feed_pieces(spark, odd_dir):
    """Return two overlapping batches of feed captures in sequence order."""
    feed_df = stage(read_table(spark, odd_dir, "listing_feed").distinct())
    ids = sorted(feed_seq for (feed_seq,) in to_tuples(feed_df.select("feed_seq")))
    return [
        feed_to_captures(feed_df.filter(predicate))
        for predicate in (col("feed_seq") < ids[250], col("feed_seq") > ids[100])
    ]


def test_incremental_merge_with_replay_matches_full_refresh(
    spark, odd_dir, feed_pieces, tmp_path
):
    table = FirstCaptures(Workspace(spark, tmp_path).versions("t"))
    for captures_df in [
        scrape_to_captures(read_table(spark, odd_dir, "listings")),
        *feed_pieces,
        feed_pieces[0],
    ]:
        table.merge(captures_df)
    assert_matches_sql(
        table.read().select(*CAPTURE_ID, "ilan_no", *RETAINED_COLUMNS),
        odd_dir,
        cleaning_sql.FIRST_CAPTURES,
    )


def test_upserts_are_order_independent(spark, odd_dir, feed_pieces, tmp_path):
    table = LatestCaptures(Workspace(spark, tmp_path).versions("t"))
    listings_df = read_table(spark, odd_dir, "listings")
    for captures_df in [feed_pieces[1], scrape_to_captures(listings_df), *feed_pieces]:
        table.upsert(captures_df)
    assert_matches_sql(table.read(), odd_dir, cleaning_sql.LATEST_CAPTURES)
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "00000004_compacted",
        "00000005_changes",
    }
    null_key_sql = """
        SELECT 'scrape' AS origin, seq AS origin_seq FROM listings WHERE ilan_no IS NULL
        UNION SELECT 'feed', feed_seq FROM listing_feed WHERE ilan_no IS NULL"""
    assert_matches_sql(table.quarantine().select(*CAPTURE_ID), odd_dir, null_key_sql)
