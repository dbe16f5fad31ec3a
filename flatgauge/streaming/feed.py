"""Streaming jobs that consume the capture feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    unix_micros,
    when,
)

from flatgauge.columns import DUMMY_COLUMNS, RETAINED_COLUMNS, PRICE, DEDUP_KEYS
from flatgauge.functions import stats
from flatgauge.functions.text import is_missing_token
from flatgauge.functions.time import to_microseconds, utc_day
from flatgauge.operators.distribution import Distribution
from flatgauge.operators.encoding import add_features, encode
from flatgauge.operators.one_hot import OneHotLayout
from flatgauge.plans.features import store_categories
from flatgauge.plans.inputs import load_cleaned_listings, load_encoded_listings
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.schemas import SCRAPED_SCHEMA
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.workspace import Workspace
from flatgauge.streaming.horizon import fresh_captures
from flatgauge.streaming.runtime import AVAILABLE_NOW, Pace, Stream, deduplicate_stream

DEDUP_HORIZON = timedelta(days=7)
LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)


def _read_deduplicated_feed(
    stream: Stream, data_dir: str, *columns: Column | str
) -> DataFrame:
    return stream.first_deliveries(
        stream.read_feed(data_dir).select("feed_seq", "received_at", *columns),
        "feed_seq",
    )


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate captures by listing number and by URL, appending first occurrences to ``cleaned_feed``."""
    stream = Stream(Workspace(spark, out_dir), "cleaned_feed", pace)
    captures = stream.read_feed(data_dir).select(
        "feed_seq", *DEDUP_KEYS, *RETAINED_COLUMNS
    )
    for key in DEDUP_KEYS:
        captures = deduplicate_stream(captures, key, "feed_seq")
    return stream.append(captures.drop("url"))


def stream_dedup_within_horizon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    horizon: timedelta = DEDUP_HORIZON,
) -> DataFrame:
    """Append a capture to ``fresh_captures`` only if its listing is new or was not seen within ``horizon``.

    Captures that arrive too late to be deduplicated are quarantined in ``late_captures``.
    """
    workspace = Workspace(spark, out_dir)
    fresh_table = workspace.append_table("fresh_captures")
    late_table = workspace.append_table("late_captures")

    def route_batch(batch: DataFrame, label: str) -> None:
        staged = stage(batch)
        for table, is_late in ((fresh_table, False), (late_table, True)):
            table.append(
                staged.filter(col("is_late") == is_late).drop("is_late"), label
            )

    stream = Stream(workspace, "fresh_captures", pace)
    captures = stream.read_feed(data_dir).select(
        "feed_seq", "ilan_no", "received_at", "tarih", "mahalle", PRICE
    )
    stream.for_each_batch(fresh_captures(captures, horizon), route_batch)
    return fresh_table.read(captures.schema)


@leaves_no_scratch
def stream_feed_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new capture's features to ``feed_features``, using the one-hot categories from training."""
    workspace = Workspace(spark, out_dir)
    categories = workspace.table("one_hot_categories")
    if not categories.exists():
        store_categories(
            workspace, load_encoded_listings(spark, data_dir, DUMMY_COLUMNS)
        )
    layout = OneHotLayout.of_categories(categories.read())
    stream = Stream(workspace, "feed_features", pace)
    captures = _read_deduplicated_feed(stream, data_dir, "ilan_no", *RETAINED_COLUMNS)
    encoded = encode(captures, Lookups(spark, data_dir), keep=["feed_seq", "ilan_no"])
    return stream.append(add_features(layout.forget_unseen(encoded)))


def stream_daily_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain rent statistics per capture day and neighbourhood in ``daily_prices``, counting late rows separately.

    Lateness is derived from each row's capture and arrival times, not a watermark, so it is independent of batching.
    """
    stream = Stream(Workspace(spark, out_dir), "daily_prices", pace)
    non_null_captures = (
        stream.read_feed(data_dir)
        .select("feed_seq", "received_at", "tarih", "mahalle", PRICE)
        .dropna()
    )
    captures = stream.first_deliveries(non_null_captures, "feed_seq")
    is_late = unix_micros("received_at") - unix_micros("tarih") > to_microseconds(
        LATE_ARRIVAL_THRESHOLD
    )
    rent = when(~is_late, col(PRICE))
    aggregations = {
        "n": count(rent),
        "n_late": count_if(is_late),
        "mean_price": avg(rent),
        "std_price": stats.sample_std(rent),
        "min_price": F.min(rent),
        "max_price": F.max(rent),
    }
    grouped = captures.groupBy(utc_day(col("tarih")).alias("capture_day"), "mahalle")
    return stream.keep_current(grouped.agg(*stats.alias_columns(aggregations)))


def stream_null_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain missing-value counts per arrival day and column in ``missing_values`` to detect scraper failures."""
    stream = Stream(Workspace(spark, out_dir), "missing_values", pace)
    # Reduce each column to a flag before the shuffle: null for null, true for a missing-value token, otherwise false.
    missing_flags = {
        name: (
            is_missing_token(col(name))
            if type_name == "string"
            else when(col(name).isNotNull(), False)
        )
        for name, type_name in SCRAPED_SCHEMA.items()
    }
    arrival_day = utc_day(col("received_at")).alias("arrival_day")
    flagged = _read_deduplicated_feed(
        stream, data_dir, *stats.alias_columns(missing_flags)
    )
    counts = [
        expr(
            f"struct('{name}' column_name, count_if({name} is null) n_null, count_if({name}) n_token)"
        )
        for name in SCRAPED_SCHEMA
    ]
    daily_counts = flagged.groupBy(arrival_day).agg(
        count("*").alias("n_rows"), array(*counts).alias("columns")
    )
    missing_pct = stats.percent(col("n_null") + col("n_token"), col("n_rows")).alias(
        "missing_pct"
    )
    column_counts = daily_counts.select("arrival_day", "n_rows", inline("columns"))
    return stream.keep_current(
        column_counts.select(
            "arrival_day", "column_name", "n_rows", "n_null", "n_token", missing_pct
        )
    )


@leaves_no_scratch
def stream_price_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert to ``price_alerts`` for each capture whose rent is an outlier for its neighbourhood.

    Outlier fences are computed from the listings and stored in ``price_fences``, so they are stable across restarts.
    Unknown neighbourhoods fall back to the global fences, stored in that table under a null neighbourhood.
    """
    workspace = Workspace(spark, out_dir)
    fences_table = workspace.table("price_fences")
    fences = (
        fences_table.read()
        if fences_table.exists()
        else fences_table.replace(
            _compute_rent_fences(load_cleaned_listings(spark, data_dir))
        )
    )
    global_fences = fences.filter(col("mahalle").isNull()).first()

    stream = Stream(workspace, "price_alerts", pace)
    rent = col(PRICE)
    captures = stream.read_feed(data_dir).join(fences, "mahalle", "left")
    with_fences = captures.select(
        "feed_seq",
        "received_at",
        "ilan_no",
        "mahalle",
        rent,
        when(col("lower_fence").isNotNull(), "mahalle")
        .otherwise("all")
        .alias("fence_scope"),
        *(
            coalesce(name, lit(global_fences and global_fences[name])).alias(name)
            for name in ("lower_fence", "upper_fence")
        ),
    )
    side = when(rent < col("lower_fence"), "low").otherwise("high")
    # Deduplicate after filtering, so the state store holds only alert IDs.
    alerts = with_fences.filter(stats.is_outlier(rent)).withColumn("side", side)
    return stream.append(
        stream.first_deliveries(alerts, "feed_seq").drop("received_at")
    )


def _compute_rent_fences(listings: DataFrame) -> DataFrame:
    neighbourhood_dist = Distribution.of(listings, ["mahalle"], col(PRICE))
    pooled = neighbourhood_dist.table.withColumn("mahalle", lit(None).cast("string"))
    global_dist = Distribution.of(pooled, ["mahalle"], col("value"), col("weight"))
    return neighbourhood_dist.fences().dropna().unionByName(global_dist.fences())


JOBS = (
    stream_clean_listings,
    stream_dedup_within_horizon,
    stream_feed_features,
    stream_daily_prices,
    stream_null_monitor,
    stream_price_outliers,
)
