"""Test cross-validation overhead outside the training passes over packed rows. All rows are synthetic."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT

from flatgauge.models import sampling, training, trees
from flatgauge.models.settings import GBTSettings
from tests.test_boosting import spy_on_calls, make_features_df


def test_candidate_thresholds_avoid_per_row_vector_deserialization(spark, monkeypatch):
    vectors = [
        Vectors.dense(1, -2, 0),
        Vectors.sparse(3, {0: 3}),
        Vectors.sparse(3, {}),
        Vectors.dense(1, 4, 0),
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], ["features"])
    monkeypatch.setattr(
        VectorUDT, "deserialize", lambda *_: pytest.fail("A vector was unpickled")
    )
    thresholds = sampling.candidate_thresholds(df, len(vectors), 64, 42)
    assert list(map(np.ndarray.tolist, thresholds)) == [[0.5, 2], [-1, 2], []]


def test_models_are_scored_in_one_scan_per_fold(spark, monkeypatch):
    training_set = make_features_df(spark, 500)
    monkeypatch.setattr(trees, "LARGE_ROWS", 0)
    metrics_calls = spy_on_calls(monkeypatch, training, "metrics_by")
    metrics_df = training.cross_validate(
        {
            str(depth): (training_set, GBTSettings(1, tree_depth=depth))
            for depth in (1, 2)
        }
    )
    assert [row.n_valid for row in metrics_df.collect()] == [100] * 10
    assert len(metrics_calls) == 5
