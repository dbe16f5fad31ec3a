"""Refit the model from the feed without interrupting request scoring."""

from collections.abc import Sequence
from datetime import timedelta
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_seconds

from flatgauge.columns import ROW_ID
from flatgauge.frames import collect_bounded, union_all
from flatgauge.models.rent_model import RentModel
from flatgauge.models.settings import (
    FULL_BUDGET,
    TUNED_SETTINGS,
    GBTSettings,
    TrainingBudget,
)
from flatgauge.operators.encoding import add_features, encode
from flatgauge.operators.incremental import (
    FirstCaptures,
    feed_to_captures,
    scrape_to_captures,
    with_row_id,
)
from flatgauge.plans import serving
from flatgauge.plans.training import fit_on_priced
from flatgauge.session import run_concurrently
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.scratch import scratch_scope, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Version, Workspace
from flatgauge.streaming.requests import start_prediction_stream
from flatgauge.streaming.runtime import AVAILABLE_NOW, Pace, Stream, wait_for

REFIT_INTERVAL = timedelta(days=14)
# Fail if one batch closes more periods than this, as it indicates a misconfigured period or bad timestamps.
MAX_PERIODS_BEHIND = 1_000

# Label of the model fitted on the scrape alone. Later models are labelled with their cutoff in Unix seconds.
INITIAL_MODEL_LABEL = "scrape"


class RollingModels:
    """A series of models, each fitted on the cleaned listings received before its cutoff.

    Cutoffs are multiples of ``period``. Each request is scored by the latest saved model whose cutoff is at or
    before the request time, which prevents data leakage from future listings.
    """

    def __init__(
        self,
        workspace: Workspace,
        lookups: Lookups,
        settings: GBTSettings,
        period: timedelta,
    ) -> None:
        self.spark = workspace.spark
        self.listings = FirstCaptures(workspace.versions("tables/rolling_listings"))
        self.models = workspace.versions("models/rolling")
        self.lookups = lookups
        self.settings = settings
        self.period = int(period.total_seconds())
        self._load = lru_cache(maxsize=2)(partial(RentModel.load, self.spark))

    def begin(self, scrape: DataFrame) -> None:
        """Store the cleaned scrape and the initial model, unless they exist from an earlier run."""
        if self.listings.is_empty():
            self.listings.merge(scrape_to_captures(scrape))
        if not self.models.exists():
            self._save(INITIAL_MODEL_LABEL, *self._fit([None]))

    def absorb(self, batch: DataFrame, _: str) -> None:
        """Merge a feed micro-batch and fit a model for each period closed by its new listings."""
        self.listings.merge(feed_to_captures(batch))
        last_cutoff = _parse_cutoff(self.models.complete()[-1])
        received = unix_seconds("received_at")
        recent_listings = self.listings.read().filter(
            received.isNotNull() if last_cutoff is None else received >= last_cutoff
        )
        period_ends = recent_listings.select(
            received - pmod(received, lit(self.period)) + self.period
        ).distinct()
        # Exclude the latest period, which is still open.
        cutoffs = sorted(
            end
            for (end,) in collect_bounded(
                period_ends, MAX_PERIODS_BEHIND, "periods to refit"
            )
        )[:-1]
        for cutoff, model in zip(cutoffs, self._fit(cutoffs), strict=True):
            self._save(str(cutoff), model)

    def estimate(self, validated_requests: DataFrame) -> DataFrame:
        """Score the accepted requests, adding ``predicted_price`` and the ``model_version`` used."""
        versions = self.models.complete()
        cutoff_flags = [
            (unix_seconds("received_at") >= _parse_cutoff(version)).cast("int")
            for version in versions[1:]
        ]
        routed = validated_requests.withColumn(
            "model_version", sum(cutoff_flags, lit(1))
        )

        def score_with_version(version_no: int) -> DataFrame:
            requests = routed.filter(col("model_version") == version_no)
            model = self._load(versions[version_no - 1].path)
            return serving.estimates(requests, model).withColumn(
                "model_version", lit(version_no)
            )

        required_versions = sorted(
            version_no
            for (version_no,) in routed.select("model_version").distinct().collect()
        )
        return union_all(map(score_with_version, required_versions or [len(versions)]))

    def _fit(self, cutoffs: Sequence[int | None]) -> list[RentModel]:
        """Fit one model per cutoff, encoding the listings only once. ``cutoffs`` must be in ascending order."""
        if not cutoffs:
            return []
        training_listings = with_row_id(
            _filter_before_cutoff(self.listings.read(), cutoffs[-1])
        )
        with scratch_scope(self.spark):
            features = stage(
                add_features(
                    encode(
                        training_listings,
                        self.lookups,
                        keep=[ROW_ID, "origin", "received_at"],
                    )
                )
            )
            fit_tasks = [
                partial(
                    fit_on_priced,
                    _filter_before_cutoff(features, cutoff),
                    self.settings,
                )
                for cutoff in cutoffs
            ]
            return run_concurrently(self.spark, fit_tasks)

    def _save(self, label: str, model: RentModel) -> None:
        with self.models.new(label) as version_dir:
            model.save(self.spark, version_dir)


def _filter_before_cutoff(listings: DataFrame, cutoff: int | None) -> DataFrame:
    return listings.filter(
        (col("origin") != "feed") | (unix_seconds("received_at") < lit(cutoff))
    )


def _parse_cutoff(version: Version) -> int | None:
    return None if version.label == INITIAL_MODEL_LABEL else int(version.label)


def stream_refit_while_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    budget: TrainingBudget = FULL_BUDGET,
    refit_every: timedelta = REFIT_INTERVAL,
) -> DataFrame:
    """Refit the model as the feed adds listings, and switch request scoring to each new model without downtime.

    If ``pace`` has a trigger interval, the two streams run concurrently, so refitting never blocks scoring.
    Otherwise the feed backlog is processed first, so each request is scored by the model in effect at its timestamp.
    """
    workspace = Workspace(spark, out_dir)
    models = RollingModels(
        workspace, Lookups(spark, data_dir), budget.limit(TUNED_SETTINGS), refit_every
    )
    models.begin(read_table(spark, data_dir, "listings"))

    feed_stream = Stream(workspace, "rolling_refit", pace)
    request_stream = Stream(workspace, "rolling_requests", pace)
    refit_query = feed_stream.start(
        feed_stream.batch_writer(feed_stream.read_feed(data_dir), models.absorb)
    )
    if pace.interval:
        wait_for(
            refit_query,
            start_prediction_stream(request_stream, data_dir, models.estimate),
        )
    else:
        wait_for(refit_query)
        wait_for(start_prediction_stream(request_stream, data_dir, models.estimate))
    return serving.ServingTables(workspace, request_stream.name).read(
        model_version="int"
    )


JOBS = (stream_refit_while_scoring,)
