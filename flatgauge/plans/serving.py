"""Jobs that validate and score rent estimate requests, and monitor training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, lit, try_divide, when

from flatgauge.columns import (
    DERIVED_FEATURES,
    DUMMY_COLUMNS,
    RETAINED_COLUMNS,
    ONE_HOT_FAMILIES,
    ORDINAL_COLUMNS,
    SCALAR_FEATURES,
    PRICE,
)
from flatgauge.frames import explode_records
from flatgauge.functions import stats
from flatgauge.functions.features import derived_features
from flatgauge.models.rent_model import RentModel, feature_values, model_features
from flatgauge.operators.encoding import encode
from flatgauge.operators.one_hot import (
    OneHotLayout,
    category_column,
    to_case_sensitive_session,
)
from flatgauge.operators.profile import basic_statistics
from flatgauge.operators.requests import (
    parse_bodies,
    replay_as_requests,
    add_serving_features,
    validate,
)
from flatgauge.plans import inputs
from flatgauge.plans.training import PRODUCTION_MODEL, load_model
from flatgauge.session import run_concurrently
from flatgauge.sources.lookups import Lookups
from flatgauge.sources.schemas import REQUEST_FIELDS, to_ddl
from flatgauge.sources.scratch import leaves_no_scratch, stage
from flatgauge.sources.tables import read_table
from flatgauge.sources.workspace import Workspace

QUARANTINE_COLUMNS = ("request_id", "received_at", "body_json", "violations")
ACCEPTED_COLUMNS = ("request_id", "received_at", *REQUEST_FIELDS)


def stage_validation_results(validated_df: DataFrame) -> DataFrame:
    """Stage the results so parsing and validation run once for all outputs. Only rejected requests keep their body."""
    return stage(
        validated_df.withColumn("body_json", when(~col("accepted"), col("body_json")))
    )


def select_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(~col("accepted")).select(*QUARANTINE_COLUMNS)


def estimates(validated_df: DataFrame, model: RentModel) -> DataFrame:
    return model.price(add_serving_features(validated_df.filter("accepted"))).select(
        *ACCEPTED_COLUMNS, "predicted_price"
    )


class ServingTables:
    """The append-only tables ``<name>_scored`` and ``<name>_rejected``."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self.scored = workspace.append_table(f"{name}_scored")
        self.rejected = workspace.append_table(f"{name}_rejected")

    def add(self, scored_df: DataFrame, rejected_df: DataFrame, label: str) -> None:
        """Append to both tables idempotently. Results already written under this label are left unchanged."""
        self.scored.append(scored_df, label)
        self.rejected.append(rejected_df, label)

    def read(self, **extra_types: str) -> DataFrame:
        """Union both tables into one row per request, including the scored table's columns named in ``extra_types``."""
        request_types = {"request_id": "bigint", "received_at": "timestamp"}
        scored_df = self.scored.read(
            to_ddl({**request_types, "predicted_price": "bigint", **extra_types})
        )
        rejected_df = self.rejected.read(
            to_ddl({**request_types, "violations": "array<string>"})
        )
        return scored_df.unionByName(rejected_df, allowMissingColumns=True).select(
            *request_types,
            col("violations").isNull().alias("accepted"),
            coalesce("violations", array()).alias("violations"),
            "predicted_price",
            *extra_types,
        )


def _load_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_serving_features(
        inputs.load_validated_requests(spark, data_dir).filter("accepted")
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's JSON body into typed fields, without range validation."""
    requests_df = inputs.read_deduplicated(
        spark, data_dir, "price_requests", ["request_id", "body_json"]
    )
    return parse_bodies(requests_df).drop("body_json")


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options_path: str | None = None,
) -> DataFrame:
    """Split requests into the ``accepted_requests`` and ``rejected_requests`` tables, listing any violations."""
    workspace = Workspace(spark, out_dir)
    validated_df = stage_validation_results(
        inputs.load_validated_requests(spark, data_dir, options_path)
    )
    workspace.table("accepted_requests").replace(
        validated_df.filter("accepted").select(*ACCEPTED_COLUMNS)
    )
    workspace.table("rejected_requests").replace(select_rejected(validated_df))
    return validated_df.select("request_id", "accepted", "violations")


def request_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive features for accepted requests, and write them to ``request_features`` in the model's column order."""
    layout, requests_df = run_concurrently(
        spark,
        [
            lambda: OneHotLayout.fit(
                inputs.load_encoded_listings(spark, data_dir, DUMMY_COLUMNS)
            ),
            lambda: stage(
                _load_accepted_requests(spark, data_dir).select(
                    "request_id", *SCALAR_FEATURES, *DUMMY_COLUMNS
                )
            ),
        ],
    )
    aligned_df = to_case_sensitive_session(requests_df).select(
        "request_id", *stats.alias_columns(feature_values(model_features(layout)))
    )
    Workspace(spark, out_dir).table("request_features").replace(aligned_df)
    positions = {
        f"{family}_position": layout.position(family) for family in ONE_HOT_FAMILIES
    }
    return requests_df.select(
        "request_id", "toplam_oda", *DERIVED_FEATURES, *stats.alias_columns(positions)
    )


@leaves_no_scratch
def score_requests(
    spark: SparkSession, data_dir: str, out_dir: str, options_path: str | None = None
) -> DataFrame:
    """Process each request once, writing predictions to ``requests_scored`` and violations to ``requests_rejected``.

    ``out_dir`` must contain a production model. Later runs on the same directory process only new requests.
    """
    workspace = Workspace(spark, out_dir)
    model = load_model(workspace, PRODUCTION_MODEL)
    serving_tables = ServingTables(workspace, "requests")
    pending_df = inputs.read_deduplicated(spark, data_dir, "price_requests").join(
        serving_tables.read(), "request_id", "left_anti"
    )
    validated_df = stage_validation_results(
        validate(
            parse_bodies(pending_df),
            Lookups(spark, data_dir, options_path).offered_labels,
        )
    )
    serving_tables.add(
        estimates(validated_df, model), select_rejected(validated_df), workspace.run_id
    )
    return serving_tables.read().drop("received_at")


def estimate_rents(spark: SparkSession, requests_path: str, out_dir: str) -> DataFrame:
    """Score requests from JSON Lines files with the production model saved in ``out_dir``.

    No input tables are needed: heating groups and neighbourhoods are validated against the model's categories.
    """
    model = load_model(Workspace(spark, out_dir), PRODUCTION_MODEL)
    bodies_df = spark.read.text(requests_path).toDF("body_json")
    scored_df = model.price(
        add_serving_features(validate(parse_bodies(bodies_df), model.categories))
    )
    price = when(col("accepted"), col("predicted_price")).alias("predicted_price")
    return scored_df.select("body_json", "accepted", "violations", price)


def score_feed_listings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compare asking rents in the feed with the saved production model's predictions, and write ``scored_listings``."""
    workspace = Workspace(spark, out_dir)
    feed_df = inputs.read_deduplicated(
        spark, data_dir, "listing_feed", ["feed_seq", "ilan_no", *RETAINED_COLUMNS]
    )
    features_df = encode(
        feed_df, Lookups(spark, data_dir), keep=["feed_seq", "ilan_no"]
    ).withColumns(derived_features())
    asking_price = col(PRICE)
    predicted_price = col("predicted_price")
    gap_pct = when(
        (asking_price > 0) & (predicted_price > 0),
        stats.percent(asking_price - predicted_price, predicted_price),
    )
    scored_df = load_model(workspace, PRODUCTION_MODEL).price(features_df)
    return workspace.table("scored_listings").replace(
        scored_df.select(
            "feed_seq",
            "ilan_no",
            asking_price,
            predicted_price,
            gap_pct.alias("gap_pct"),
        )
    )


def train_serve_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training listings that fail request validation or whose features differ between training and serving."""
    return replay_as_requests(
        inputs.load_encoded_listings(spark, data_dir),
        Lookups(spark, data_dir).offered_labels,
    )


def form_option_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and requests per form option to find options missing from the training data."""

    def count_options(df: DataFrame, name: str) -> DataFrame:
        option_columns = {field: col(field).cast("string") for field in ORDINAL_COLUMNS}
        option_columns |= {
            family: category_column(family) for family in ONE_HOT_FAMILIES
        }
        options_df = df.select(
            explode_records(
                {"field_name": lit(field), "sent": value}
                for field, value in option_columns.items()
            )
        )
        return options_df.groupBy("field_name", "sent").agg(count("*").alias(name))

    listings_df = inputs.load_encoded_listings(
        spark, data_dir, [*ORDINAL_COLUMNS, *DUMMY_COLUMNS]
    )
    ordinal_code = when(
        col("field_name").isin(*ORDINAL_COLUMNS), col("ordinal_code").cast("string")
    )
    return (
        read_table(spark, data_dir, "form_options")
        .withColumn("sent", ordinal_code.otherwise(col("option_label")))
        .join(count_options(listings_df, "n_listings"), ["field_name", "sent"], "left")
        .join(
            count_options(_load_accepted_requests(spark, data_dir), "n_requests"),
            ["field_name", "sent"],
            "left",
        )
        .fillna({"n_listings": 0, "n_requests": 0})
        .withColumn("is_untrained", (col("n_requests") > 0) & (col("n_listings") == 0))
        .drop("sent")
    )


def request_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each feature's mean from training data to requests, in training standard deviations."""

    def compute_feature_stats(df: DataFrame, name: str) -> DataFrame:
        stat_columns = [
            col(stat).alias(f"{name}_{stat}") for stat in ("n", "mean", "std")
        ]
        return basic_statistics(df, SCALAR_FEATURES).select("feature", *stat_columns)

    train_stats_df = compute_feature_stats(
        inputs.filter_priced(
            inputs.load_engineered_listings(spark, data_dir, inputs.NON_DUMMY_COLUMNS)
        ),
        "train",
    )
    mean_shift = try_divide(col("request_mean") - col("train_mean"), "train_std")
    return train_stats_df.join(
        compute_feature_stats(_load_accepted_requests(spark, data_dir), "request"),
        "feature",
    ).withColumn("mean_shift", mean_shift)


JOBS = (
    parse_requests,
    validate_requests,
    request_features,
    score_requests,
    estimate_rents,
    score_feed_listings,
    train_serve_parity,
    form_option_coverage,
    request_feature_shift,
)
