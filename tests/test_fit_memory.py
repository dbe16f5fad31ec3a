"""Test that concurrent fits share the executor cache without evicting each other's data."""

import time
from threading import Event
from types import SimpleNamespace

import pytest

from flatgauge.models.memory import reserved_cache
from flatgauge.models.settings import GBTSettings, ForestSettings
from flatgauge.models.training import TrainingSet
from flatgauge.session import cache_capacity, run_concurrently


@pytest.mark.parametrize(
    "settings",
    [GBTSettings(rounds=2), ForestSettings(trees=2, max_depth=3)],
    ids=["boosted", "forest"],
)
@pytest.mark.parametrize(("cache_share", "at_once"), [(0.01, 5), (0.3, 2), (3, 1)])
def test_fit_concurrency_is_limited_by_cache_capacity(
    spark, monkeypatch, settings, cache_share, at_once
):
    active_fits = []
    active_counts = []
    limit_reached = Event()

    def fake_fit(df):
        active_fits.append(df)
        active_counts.append(len(active_fits))
        if len(active_fits) >= at_once:
            limit_reached.set()
        assert limit_reached.wait(30)
        time.sleep(0.2)
        active_fits.pop()

    monkeypatch.setattr(
        type(settings), "estimator", lambda _: SimpleNamespace(fit=fake_fit)
    )
    n_fit = cache_share * cache_capacity(spark) / settings.cached_bytes(1, 1)
    training_set = TrainingSet(
        spark.range(1, 6).toDF("fold"), ["net_m2"], int(n_fit * 5 / 4), 0
    )
    run_concurrently(spark, training_set.fold_tasks(settings, lambda *_: None))
    assert (len(active_counts), max(active_counts)) == (5, at_once)


def test_failed_fit_releases_cache_reservation(spark, monkeypatch):
    monkeypatch.setattr(
        "flatgauge.models.memory.cache_capacity",
        lambda _: pytest.fail("Bytes are still reserved"),
    )
    for _ in range(2):
        with pytest.raises(OSError, match="lost an executor"), reserved_cache(spark, 1):
            raise OSError("lost an executor")
