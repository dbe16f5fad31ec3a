"""Check that streaming results match batch results across micro-batches, redeliveries, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import attrgetter, itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from flatgauge.models.settings import TrainingBudget
from flatgauge.plans import serving, training
from flatgauge.plans.serving_sql import REQUEST_VERDICTS
from flatgauge.sources.workspace import CompactingTable, Workspace
from flatgauge.streaming import feed, feed_sql, refitting, requests, requests_sql
from flatgauge.streaming.horizon import NUM_STATE_GROUPS
from flatgauge.streaming.runtime import Pace
from tests.builders import (
    START_TIME,
    append_parquet_file,
    make_feed_row,
    read_rows,
    make_request_body,
    write_lookups,
)
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples

TINY_BUDGET = TrainingBudget(rounds=2)
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

FEED_SQL = {
    feed.stream_clean_listings: feed_sql.CLEANED_FEED,
    feed.stream_dedup_within_horizon: feed_sql.FRESH_CAPTURES,
    feed.stream_feed_features: feed_sql.FEED_FEATURES,
    feed.stream_daily_prices: feed_sql.DAILY_PRICES,
    feed.stream_null_monitor: feed_sql.DAILY_MISSING_VALUES,
    feed.stream_price_outliers: feed_sql.PRICE_ALERTS,
}


@pytest.fixture
def data_dir(sample_dir, tmp_path):
    """Create an input directory with the sample lookup tables and listings, but no feed or requests."""
    append_parquet_file(
        sample_dir, tmp_path / "in", "listings", read_rows(sample_dir, "listings")
    )
    return write_lookups(sample_dir, tmp_path / "in")


@pytest.fixture
def deliver(sample_dir, data_dir):
    def append_rows(table, rows):
        append_parquet_file(sample_dir, data_dir, table, rows)
        # The file source orders files by modification time, so keep the timestamps distinct.
        time.sleep(0.02)

    return append_rows


@pytest.fixture
def run_in_pieces(spark, odd_dir, data_dir, deliver, tmp_path):
    def run_job(job, table, sort_key, **options):
        rows = sorted(read_rows(odd_dir, table), key=itemgetter(sort_key))
        deliver(table, rows[:120])
        job(spark, data_dir, tmp_path / "out", ONE_FILE_PER_BATCH, **options)
        # Delete the commit log entry to simulate a failure after the sink write, so Spark replays the batch.
        for commit in (tmp_path / "out").glob("streams/*/commits/*0*"):
            commit.unlink()
        deliver(table, rows[120:300] + rows[:10])
        deliver(table, rows[300:] + rows[100:300])
        return job(spark, data_dir, tmp_path / "out", ONE_FILE_PER_BATCH, **options)

    return run_job


@pytest.mark.parametrize("job", FEED_SQL, ids=attrgetter("__name__"))
def test_feed_jobs_resume_without_data_loss_or_duplicates(run_in_pieces, data_dir, job):
    assert_matches_sql(
        run_in_pieces(job, "listing_feed", "feed_seq"), data_dir, FEED_SQL[job]
    )


def test_daily_prices_include_late_arriving_records(spark, data_dir, deliver, tmp_path):
    rows = [make_feed_row(day, hours=24 * day) for day in range(0, 1000, 100)]
    deliver("listing_feed", rows[2:])
    deliver("listing_feed", rows)
    daily_prices_df = feed.stream_daily_prices(
        spark, data_dir, tmp_path, ONE_FILE_PER_BATCH
    )
    assert_matches_sql(daily_prices_df, data_dir, feed_sql.DAILY_PRICES)


def test_request_outcomes_resume_from_checkpointed_state(
    spark, run_in_pieces, data_dir, tmp_path
):
    counts_df = run_in_pieces(
        requests.stream_request_outcomes, "price_requests", "request_id"
    )
    assert_matches_sql(counts_df, data_dir, requests_sql.HOURLY_REQUEST_OUTCOMES)
    assert any((tmp_path / "out").glob("streams/*/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_scoring_matches_batch_scoring(
    spark, run_in_pieces, data_dir, tmp_path
):
    training.refit_production_model(spark, data_dir, tmp_path / "out", TINY_BUDGET)
    streamed_df = run_in_pieces(
        requests.stream_score_requests, "price_requests", "request_id"
    )
    assert_same_rows(
        streamed_df.drop("received_at"),
        serving.score_requests(spark, data_dir, tmp_path / "out"),
    )


def test_sliding_dedup_window_evicts_state_and_recovers_from_failure(
    spark, data_dir, deliver, tmp_path, monkeypatch
):
    def fail_append(*_):
        raise OSError("lost the file system")

    deliver(
        "listing_feed",
        [
            make_feed_row(1, 0, ilan_no=1),
            make_feed_row(2, 0, ilan_no=2),
            make_feed_row(3, 100, ilan_no=1),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the file system"
    ):
        patch.setattr(CompactingTable, "append", fail_append)
        feed.stream_dedup_within_horizon(spark, data_dir, tmp_path)
    deliver(
        "listing_feed",
        [make_feed_row(4, 268, ilan_no=1), make_feed_row(5, 436.5, ilan_no=1)],
    )
    deliver(
        "listing_feed", [make_feed_row(2, 0, ilan_no=2), make_feed_row(6, 1, ilan_no=3)]
    )

    deduplicated_df = feed.stream_dedup_within_horizon(
        spark, data_dir, tmp_path, ONE_FILE_PER_BATCH
    )
    assert_same_rows(deduplicated_df.select("feed_seq"), [(1,), (2,), (5,)])
    assert_same_rows(
        Workspace(spark, tmp_path)
        .append_table("late_captures")
        .read()
        .select("feed_seq"),
        [(2,), (6,)],
    )
    state_df = spark.read.load(str(tmp_path / "streams/fresh_captures"), "statestore")
    assert to_tuples(state_df.select("key.ilan_no")) == [(1,)]


def test_listings_in_same_state_group_are_deduplicated_and_evicted_independently(
    spark, data_dir, deliver, tmp_path
):
    active_id, reappearing_id, expired_id = (
        (2**50 + offset) * NUM_STATE_GROUPS for offset in range(3)
    )
    first_batch = [
        (0, active_id),
        (0, reappearing_id),
        (0, expired_id),
        (0, 0),
        (0, None),
        (100, active_id),
        (100, None),
    ]
    second_batch = [
        (200, active_id),
        (200, 0),
        (200, None),
        (250, reappearing_id),
        (260, active_id),
    ]
    rows = [
        make_feed_row(seq, hours, ilan_no=listing_id)
        for seq, (hours, listing_id) in enumerate(
            [*first_batch, *second_batch, (400, 1)]
        )
    ]
    for batch in (rows[:7], rows[7:-1], rows[-1:]):
        deliver("listing_feed", batch)

    deduplicated_df = feed.stream_dedup_within_horizon(
        spark, data_dir, tmp_path, ONE_FILE_PER_BATCH
    )
    assert_matches_sql(deduplicated_df, data_dir, feed_sql.FRESH_CAPTURES)
    state_df = spark.read.load(str(tmp_path / "streams/fresh_captures"), "statestore")
    assert state_df.count() == 2
    retained_ids = [
        sorted(listings)
        for (listings,) in state_df.select("value.groupState.listings").collect()
    ]
    assert sorted(retained_ids) == [[1], [active_id, reappearing_id]]


def test_backlog_is_scored_with_point_in_time_model_versions(spark, sample_dir):
    responses_df = refitting.stream_refit_while_scoring(
        spark, sample_dir, budget=TINY_BUDGET
    )
    assert_matches_sql(
        responses_df.select("request_id", "accepted", "violations"),
        sample_dir,
        REQUEST_VERDICTS,
    )
    scored = responses_df.where("accepted").toPandas().sort_values("received_at")
    assert (
        scored.model_version.is_monotonic_increasing
        and scored.model_version.nunique() >= 3
    )
    assert (scored.predicted_price > 0).all()


def wait_until(condition, future):
    deadline = time.monotonic() + 180
    while not condition():
        assert not future.done(), future.result()
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_scoring_switches_to_a_refitted_model_without_a_restart(
    spark, data_dir, deliver, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    body = make_request_body(bina_yasi=1, kat_sayisi=2, isinma="Elektrik / Klima")
    scored_table = workspace.append_table("rolling_requests_scored")
    model_versions = workspace.versions("models/rolling")
    deliver("listing_feed", [])
    deliver(
        "price_requests",
        [{"request_id": 1, "received_at": START_TIME, "body_json": body}],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            refitting.stream_refit_while_scoring,
            spark,
            data_dir,
            tmp_path,
            Pace("0 seconds"),
            TINY_BUDGET,
            timedelta(days=1),
        )
        try:
            wait_until(lambda: scored_table.exists("batch-0"), future)
            expensive_listings = [
                make_feed_row(seq, mahalle="Özbürbağı", fiyat=900_000)
                for seq in range(500)
            ]
            deliver("listing_feed", [*expensive_listings, make_feed_row(500, hours=25)])
            wait_until(lambda: len(model_versions.complete()) == 2, future)
            deliver(
                "price_requests",
                [
                    {
                        "request_id": 2,
                        "received_at": START_TIME + timedelta(days=2),
                        "body_json": body,
                    }
                ],
            )
            wait_until(
                lambda: workspace.append_table("rolling_requests_rejected").exists(
                    "batch-1"
                ),
                future,
            )
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    before, after = sorted(future.result().collect())
    assert (before.model_version, after.model_version) == (1, 2)
    assert after.predicted_price > 2 * before.predicted_price
