"""Test refitting models for multiple periods in one batch. All listings are synthetic."""

from datetime import timedelta

from flatgauge.models.settings import GBTSettings
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace
from flatgauge.streaming import refitting
from tests.builders import make_feed_row, make_listing, write_tables
from tests.test_boosting import spy_on_calls


def test_batch_is_encoded_once_and_each_period_trains_only_on_prior_data(
    spark, sample_dir, tmp_path, monkeypatch
):
    feed = [make_feed_row(100 + day, hours=24 * day + 1) for day in range(4)]
    data_dir = write_tables(
        sample_dir,
        tmp_path,
        listings=[make_listing(seq) for seq in range(5)],
        listing_feed=feed,
    )
    workspace = Workspace(spark, tmp_path / "out")
    settings = GBTSettings(1, tree_depth=1)
    rolling_models = refitting.RollingModels(
        workspace, Lookups(spark, data_dir), settings, timedelta(days=1)
    )
    rolling_models.begin(read_table(spark, data_dir, "listings"))
    encoding_calls = spy_on_calls(monkeypatch, refitting, "add_features")
    rolling_models.absorb(read_table(spark, data_dir, "listing_feed"), "batch-0")
    models = [
        refitting.RentModel.load(spark, version.path)
        for version in rolling_models.models.complete()
    ]
    assert [model.n_fit for model in models] == [5, 6, 7, 8]
    assert len(encoding_calls) == 1
