"""Streaming jobs that consume the rent estimate request log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from flatgauge.functions.time import utc_hour
from flatgauge.operators.requests import parse_bodies, validate
from flatgauge.plans import serving
from flatgauge.plans.training import PRODUCTION_MODEL, load_model
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.workspace import Workspace
from flatgauge.streaming.runtime import AVAILABLE_NOW, Pace, Stream, wait_for


def _read_validated_requests(
    stream: Stream, data_dir: str, options_path: str | None = None
) -> DataFrame:
    requests = stream.first_deliveries(stream.read_requests(data_dir), "request_id")
    return validate(
        parse_bodies(requests),
        Lookups(stream.spark, data_dir, options_path).offered_labels,
    )


def start_prediction_stream(
    stream: Stream,
    data_dir: str,
    estimate: Callable[[DataFrame], DataFrame],
    options_path: str | None = None,
) -> StreamingQuery:
    """Start a query that appends to the ``ServingTables`` named after the stream.

    ``estimate`` takes a micro-batch of validated requests and returns the accepted ones with their predicted rents.
    """
    serving_tables = serving.ServingTables(stream.workspace, stream.name)

    def score_batch(batch_df: DataFrame, batch_label: str) -> None:
        validated_df = serving.stage_validation_results(batch_df)
        serving_tables.add(
            estimate(validated_df), serving.select_rejected(validated_df), batch_label
        )

    return stream.start(
        stream.batch_writer(
            _read_validated_requests(stream, data_dir, options_path), score_batch
        )
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    pace: Pace = AVAILABLE_NOW,
    options_path: str | None = None,
) -> DataFrame:
    """Score each request once as it arrives, using the production model loaded from ``out_dir`` at startup."""
    workspace = Workspace(spark, out_dir)
    model = load_model(workspace, PRODUCTION_MODEL)
    stream = Stream(workspace, "live_requests", pace)
    wait_for(
        start_prediction_stream(
            stream, data_dir, lambda df: serving.estimates(df, model), options_path
        )
    )
    return serving.ServingTables(workspace, stream.name).read()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of accepted requests and of each rejection reason in ``request_outcomes``."""
    stream = Stream(Workspace(spark, out_dir), "request_outcomes", pace)
    outcome = explode(
        when(col("accepted"), lit(["accepted"])).otherwise(col("violations"))
    )
    hour = utc_hour(col("received_at"))
    outcomes = _read_validated_requests(stream, data_dir).select(
        hour.alias("hour_start"), outcome.alias("outcome")
    )
    return stream.keep_current(
        outcomes.groupBy("hour_start", "outcome").agg(count("*").alias("n_requests"))
    )


JOBS = (stream_score_requests, stream_request_outcomes)
