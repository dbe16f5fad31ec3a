"""Test feature vector assembly. All listings are synthetic."""

from flatgauge.columns import SCALAR_FEATURES
from flatgauge.models.rent_model import (
    MISSING_SENTINEL,
    feature_values,
    with_feature_vector,
)
from tests.test_query_plans import get_query_plan


def test_vectors_contain_all_features_in_order_without_expanding_one_hot_columns(spark):
    scalar_exprs = [
        f"nullif((id + {index}) % 5, 3) AS {name}"
        for index, name in enumerate(SCALAR_FEATURES)
    ]
    heating_expr = "try_element_at(array('isinma_Soba', 'isinma_soba', 'isinma_a.b'), int(id % 4 + 1)) AS isinma_dummy"
    df = spark.range(70).selectExpr(
        *scalar_exprs,
        heating_expr,
        "concat('mahalle_', nullif(id, 9)) AS mahalle_dummy",
    )
    neighbourhoods = [f"mahalle_{index}" for index in range(60)]
    features = [
        neighbourhoods[0],
        *SCALAR_FEATURES[:4],
        "isinma_soba",
        "isinma_a.b",
        *neighbourhoods[1:],
        *SCALAR_FEATURES[4:],
    ]
    feature_rows = df.select(*feature_values(features).values()).collect()
    expected = [
        [MISSING_SENTINEL if value is None else value for value in row]
        for row in feature_rows
    ]

    actual_df = with_feature_vector(df, features)
    assert actual_df.columns == [*df.columns, "features"]
    assert [row.features.toArray().tolist() for row in actual_df.collect()] == expected
    assert get_query_plan(actual_df).count("mahalle_dummy") < len(neighbourhoods)
