"""Tests for encoding labels and vectors as bins and codes. All rows are synthetic."""

import numpy as np
from pyspark.sql.functions import col, format_string, raise_error

from flatgauge.functions import encoding
from flatgauge.models import blocks


def test_packing_one_hot_features_counts_each_row_at_most_once(monkeypatch):
    bins = (np.arange(2_000) % 51 == np.arange(50)[:, None]).astype(np.uint8)
    input_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda pairs, **kwargs: input_sizes.append(len(pairs))
        or bincount(pairs, **kwargs),
    )
    (codes,), (goes_left,) = blocks._encode_bins(bins, [np.array([0.5])] * 50)
    assert (goes_left[codes].T == (bins == 0)).all() and len(goes_left) == 51
    assert sum(input_sizes) <= 2_000


def test_unpadded_floor_numbers_skip_whitespace_stripping(spark, monkeypatch):
    def collect_floor_codes(label):
        return (
            spark.range(1, 30)
            .select(encoding.encode_floor(label, {"7": 99}, 2))
            .collect()
        )

    expected = collect_floor_codes(format_string(" %d", "id"))
    monkeypatch.setattr(encoding, "strip_white_space", raise_error)
    assert collect_floor_codes(col("id").cast("string")) == expected
