"""Model training and cross-validation. Every fit is distributed, and independent fits run concurrently."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial
from threading import Lock
from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, bit_xor, col, count, posexplode, xxhash64

from flatgauge.columns import ROW_ID, TARGET
from flatgauge.frames import create_local_dataframe, union_all
from flatgauge.models import trees
from flatgauge.models.boosting import fit_gbt_models
from flatgauge.models.memory import reserved_cache
from flatgauge.models.rent_model import RentModel, with_feature_vector
from flatgauge.models.settings import GBTSettings, ModelSettings
from flatgauge.operators.evaluation import metrics_by
from flatgauge.operators.splitting import FOLDS, fold_sizes, with_folds
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import checkpoint

# Use small partitions until there are enough to keep a few cores busy, then grow them to full size.
SMALL_PARTITION_ROWS = 20_000
FULL_PARTITION_ROWS = 500_000
MAX_SMALL_PARTITIONS = 32

# MLlib holds a model in driver memory during training, so fits that can exceed this node count run one at a time.
MAX_CONCURRENT_NODES = 2_000_000
_LARGE_FIT_LOCK = Lock()

FOLD_METRICS_SCHEMA = "model_name string, fold int, n_fit bigint, n_valid bigint, rmse double, mae double, r2 double"


def _choose_num_partitions(n_rows: int) -> int:
    n_small_partitions = min(
        math.ceil(n_rows / SMALL_PARTITION_ROWS), MAX_SMALL_PARTITIONS
    )
    return max(2, n_small_partitions, math.ceil(n_rows / FULL_PARTITION_ROWS))


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data (seq, label, features and, for cross-validation, fold) shared across fits.

    A set with a subset of the features references the ``source`` that it was sliced from.
    """

    rows: DataFrame
    features: Sequence[str]
    n_rows: int
    digest: int
    source: "TrainingSet | None" = None

    def fit(self, settings: ModelSettings) -> RentModel:
        model = self._grow(settings, self.rows, self.n_rows)
        return RentModel(
            model, self.features, asdict(settings), self.n_rows, self.digest
        )

    @contextmanager
    def _room_for(
        self, model_settings: Sequence[ModelSettings], n_rows: int
    ) -> Iterator[None]:
        n_nodes = sum(settings.most_nodes(self.n_rows) for settings in model_settings)
        n_bytes = sum(
            settings.cached_bytes(n_rows, len(self.features))
            for settings in model_settings
        )
        with (
            _LARGE_FIT_LOCK if n_nodes > MAX_CONCURRENT_NODES else nullcontext(),
            reserved_cache(self.rows.sparkSession, n_bytes),
        ):
            yield

    def _grow(self, settings: ModelSettings, rows: DataFrame, n_rows: int) -> Model:
        with self._room_for([settings], n_rows):
            return settings.estimator().fit(rows)

    def n_outside(self, fold: int) -> int:
        return self.n_rows - fold_sizes(self.n_rows)[fold - 1]

    def boost_outside(
        self,
        fold: int,
        model_settings: Sequence[GBTSettings],
        features: Sequence[Sequence[str]],
    ) -> list[Model]:
        """Fit a batch of GBT models on all folds except ``fold``, each with its own features."""
        train_df = self.rows.filter(col("fold") != fold)
        n_fit = self.n_outside(fold)
        feature_indices = [self._indices(names) for names in features]
        with self._room_for(model_settings, n_fit):
            return fit_gbt_models(
                train_df,
                n_fit,
                [settings.estimator() for settings in model_settings],
                feature_indices,
            )

    def predict_inside(
        self, fold: int, models: Sequence[Model], features: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Score one fold with all models in a single scan, returning (y_true, model_no, y_pred)."""
        df = self.rows.filter(col("fold") == fold).withColumnRenamed(
            "features", "all_features"
        )
        pred_cols = [f"_prediction_{index}" for index in range(len(models))]
        for model, names, pred_col in zip(models, features, pred_cols, strict=True):
            df = (
                model.transform(self._sliced(df, names))
                .withColumnRenamed("prediction", pred_col)
                .drop("features")
            )
        return df.select(
            col("label").alias("y_true"),
            posexplode(array(*pred_cols)).alias("model_no", "y_pred"),
        )

    def without(self, excluded: Sequence[str]) -> "TrainingSet":
        """Return a training set with the same rows and folds, minus the excluded features."""
        remaining = [name for name in self.features if name not in excluded]
        df = self._sliced(
            self.rows.withColumnRenamed("features", "all_features"), remaining
        ).drop("all_features")
        return replace(self, rows=df, features=remaining, source=self.source or self)

    def _indices(self, names: Sequence[str]) -> list[int]:
        index_by_name = {name: index for index, name in enumerate(self.features)}
        return [index_by_name[name] for name in names]

    def _sliced(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add a ``features`` vector containing the named subset of ``all_features``."""
        if names == self.features:
            return rows.withColumn("features", col("all_features"))
        return VectorSlicer(
            inputCol="all_features", outputCol="features", indices=self._indices(names)
        ).transform(rows)

    def fold_tasks(
        self,
        settings: ModelSettings,
        callback: Callable[[Model, DataFrame, DataFrame], Any],
    ) -> list[Callable]:
        """Build one task per fold that fits on the other folds and returns ``callback(model, train, held_out)``."""

        def run_fold(fold: int) -> Any:
            is_held_out = col("fold") == fold
            train_df = self.rows.filter(~is_held_out)
            n_fit = self.n_outside(fold)
            return callback(
                self._grow(settings, train_df, n_fit),
                train_df,
                self.rows.filter(is_held_out),
            )

        return [partial(run_fold, fold) for fold in range(1, FOLDS + 1)]


def count_and_digest(features_df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent digest of the row ids and targets."""
    return tuple(features_df.agg(count("*"), bit_xor(xxhash64(ROW_ID, TARGET))).first())


def build_training_set(
    features_df: DataFrame, features: Sequence[str], folds: bool = True
) -> TrainingSet:
    """Build a checkpointed training set from stored feature rows.

    MLlib seeds its sampling per partition, so partitioning and sort order depend only on the row ids and count. The
    same rows then give the same model regardless of file layout or cluster size. Checkpointing preserves that layout
    after executor loss, and keeps the wide feature plan out of the thousands of tasks that a fit launches.
    """
    n_rows, digest = count_and_digest(features_df)
    if n_rows < (FOLDS if folds else 1):
        raise ValueError(f"Too few priced listings to train on: {n_rows}")
    id_cols = [ROW_ID, "fold"] if folds else [ROW_ID]
    input_df = with_folds(features_df) if folds else features_df
    partitioned_df = input_df.repartition(
        _choose_num_partitions(n_rows), ROW_ID
    ).sortWithinPartitions(ROW_ID)
    train_df = with_feature_vector(partitioned_df, features).select(
        *id_cols, col(TARGET).alias("label"), "features"
    )
    return TrainingSet(checkpoint(train_df), features, n_rows, digest)


def _predict_held_out(
    model: Model, _: DataFrame | None, held_out: DataFrame
) -> DataFrame:
    return (
        model.transform(held_out)
        .withColumnsRenamed({"label": "y_true", "prediction": "y_pred"})
        .drop("features")
    )


def cross_validate(
    candidates: Mapping[str, tuple[TrainingSet, ModelSettings]],
) -> DataFrame:
    """Cross-validate the candidates, returning (model_name, fold, n_fit, n_valid, rmse, mae, r2).

    Each fold's model is discarded after scoring. GBT candidates on the same large table share each fold's packed
    rows and every pass over them.
    """

    def to_record(name: str, fold: int, metrics: Row) -> tuple:
        return (
            name,
            fold,
            candidates[name][0].n_rows - metrics.n,
            metrics.n,
            metrics.rmse,
            metrics.mae,
            metrics.r2,
        )

    def score_model(
        name: str, model: Model, _: DataFrame, held_out: DataFrame
    ) -> list[tuple]:
        (metrics,) = metrics_by(
            _predict_held_out(model, None, held_out), ["fold"]
        ).collect()
        return [to_record(name, metrics.fold, metrics)]

    def score_batch(names: Sequence[str], fold: int) -> list[tuple]:
        datasets, model_settings = zip(
            *(candidates[name] for name in names), strict=True
        )
        source = datasets[0].source or datasets[0]
        features = [data.features for data in datasets]
        predictions_df = source.predict_inside(
            fold, source.boost_outside(fold, model_settings, features), features
        )
        return [
            to_record(names[row.model_no], fold, row)
            for row in metrics_by(predictions_df, ["model_no"]).collect()
        ]

    spark, single_tasks, names_by_source = (
        next(iter(candidates.values()))[0].rows.sparkSession,
        [],
        defaultdict(list),
    )
    for name, (data, settings) in candidates.items():
        if isinstance(settings, GBTSettings) and data.n_outside(1) >= trees.LARGE_ROWS:
            names_by_source[id(data.source or data)].append(name)
        else:
            single_tasks += data.fold_tasks(settings, partial(score_model, name))
    batch_tasks = [
        partial(score_batch, names, fold)
        for names in names_by_source.values()
        for fold in range(1, FOLDS + 1)
    ]
    records = {
        record[:2]: record
        for result in run_concurrently(spark, batch_tasks + single_tasks)
        for record in result
    }
    ordered_records = [
        records[name, fold] for name in candidates for fold in range(1, FOLDS + 1)
    ]
    return create_local_dataframe(spark, ordered_records, FOLD_METRICS_SCHEMA)


def predict_out_of_fold(data: TrainingSet, settings: ModelSettings) -> DataFrame:
    """Return (seq, fold, y_true, y_pred), with each row predicted by the model trained on the other folds."""
    return union_all(
        run_concurrently(
            data.rows.sparkSession, data.fold_tasks(settings, _predict_held_out)
        )
    )


def compute_learning_curve(data: TrainingSet, settings: GBTSettings) -> DataFrame:
    """Return training and validation RMSE per boosting round, averaged across folds, with the best round flagged."""

    def evaluate_rounds(
        model: Model, train_df: DataFrame, held_out: DataFrame
    ) -> list[list[float]]:
        train_errors = getattr(
            model, "fit_errors", None
        ) or model.evaluateEachIteration(train_df, "squared")
        return [train_errors, model.evaluateEachIteration(held_out, "squared")]

    spark = data.rows.sparkSession
    fit_rmse, valid_rmse = (
        np.sqrt(run_concurrently(spark, data.fold_tasks(settings, evaluate_rounds)))
        .mean(axis=0)
        .tolist()
    )
    best_index = valid_rmse.index(min(valid_rmse))
    records = [
        (i + 1, data.n_rows, fit_rmse[i], valid_rmse[i], i == best_index)
        for i in range(len(valid_rmse))
    ]
    return create_local_dataframe(
        spark,
        records,
        "round_no int, n_rows bigint, fit_rmse double, valid_rmse double, is_best boolean",
    )
