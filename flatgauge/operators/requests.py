"""Parse and validate rent estimate requests. All functions support batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    forall,
    greatest,
    lit,
    size,
    struct,
    when,
)

from flatgauge.columns import DERIVED_FEATURES, ONE_HOT_FAMILIES, ROW_ID
from flatgauge.frames import prevent_filter_pushdown
from flatgauge.functions.features import derived_features
from flatgauge.operators.encoding import add_features
from flatgauge.operators.json_objects import with_json_members
from flatgauge.operators.one_hot import category_column
from flatgauge.sources.schemas import REQUEST_FIELDS, columns_of_type

NUMBER_FIELDS = columns_of_type(REQUEST_FIELDS, "double", "bigint")

# Maximum code available on the request form for each ordinal field.
MAX_ORDINAL_CODES = {"bina_yasi": 6, "bulundugu_kat": 9, "kat_sayisi": 6}

# Relative tolerance for training/serving feature parity checks.
PARITY_TOLERANCE = 1e-9


def parse_bodies(requests_df: DataFrame) -> DataFrame:
    """Parse ``body_json`` into typed request fields and a ``well_formed`` flag. Fields that fail coercion are null."""
    return with_json_members(requests_df, "body_json", REQUEST_FIELDS)


def validate(
    parsed_df: DataFrame,
    allowed_categories: Mapping[str, Sequence[str]],
    enforce_max_codes: bool = False,
) -> DataFrame:
    """Add ``violations`` and ``accepted``. ``allowed_categories`` lists the valid heating groups and neighbourhoods.

    A malformed body reports only ``malformed``. Otherwise every invalid field is listed, and cross-field rules
    apply only if all fields are valid. ``enforce_max_codes`` also rejects codes above ``MAX_ORDINAL_CODES``.
    """
    rules = {name: col(name).isNotNull() for name in REQUEST_FIELDS}
    rules |= {name: col(name) >= 0 for name in NUMBER_FIELDS}
    rules |= {"net_m2": col("net_m2") > 0}
    rules |= {
        name: col(name).isin(*allowed_categories[name]) for name in ONE_HOT_FAMILIES
    }
    if enforce_max_codes:
        rules |= {
            name: col(name).between(0, max_code)
            for name, max_code in MAX_ORDINAL_CODES.items()
        }

    field_violations = col("violations")
    violations = (
        when(~col("well_formed"), lit(["malformed"]))
        .when(size(field_violations) > 0, field_violations)
        .when(col("bulundugu_kat") > col("kat_sayisi"), lit(["floor_above_total"]))
        .when(_total_rooms() <= 0, lit(["no_rooms"]))
        .otherwise(field_violations)
    )
    validated_df = parsed_df.withColumn(
        "violations", _failed_check_names(rules)
    ).withColumn("violations", violations)
    return prevent_filter_pushdown(validated_df).withColumn(
        "accepted", size("violations") == 0
    )


def add_serving_features(parsed_df: DataFrame) -> DataFrame:
    """Add the derived features and dummy columns required for model inference."""
    dummies = {
        f"{family}_dummy": concat(lit(f"{family}_"), family)
        for family in ONE_HOT_FAMILIES
    }
    with_rooms_df = parsed_df.withColumn("toplam_oda", _total_rooms())
    return with_rooms_df.withColumns(
        {**derived_features(zero_if_undefined=True), **dummies}
    )


def replay_as_requests(
    encoded_df: DataFrame, allowed_categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Validate encoded listings as requests and list features with training/serving skew in ``differing``."""
    feature_names = ("toplam_oda", *DERIVED_FEATURES)
    requests_df = add_features(encoded_df).withColumns(
        {
            "_trained": struct(*feature_names),
            "well_formed": lit(True),
            **{family: category_column(family) for family in ONE_HOT_FAMILIES},
        }
    )
    parity_checks = {
        name: _nearly_equal(col(name), col("_trained")[name]) for name in feature_names
    }
    has_all_numeric_fields = forall(
        array(*NUMBER_FIELDS), lambda value: value.isNotNull()
    )
    mismatched_features = when(
        has_all_numeric_fields, _failed_check_names(parity_checks)
    )
    serving_df = add_serving_features(validate(requests_df, allowed_categories))
    return serving_df.select(
        ROW_ID, "accepted", "violations", mismatched_features.alias("differing")
    )


def _total_rooms() -> Column:
    return col("oda_sayisi") + col("salon_sayisi")


def _failed_check_names(checks: dict[str, Column]) -> Column:
    """Return the sorted names of the checks that evaluate to false or null."""
    return array_compact(
        array(*(when(checks[name], None).otherwise(name) for name in sorted(checks)))
    )


def _nearly_equal(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | (
        F.abs(a - b) <= greatest(F.abs(a), F.abs(b)) * PARITY_TOLERANCE
    )
