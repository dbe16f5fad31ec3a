"""A fitted model together with the list of features that it expects."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from flatgauge.columns import ONE_HOT_FAMILIES, SCALAR_FEATURES
from flatgauge.functions.features import inverse_log_price
from flatgauge.operators.one_hot import OneHotLayout, one_hot_value
from flatgauge.sources import files

# MLlib trees do not accept nulls. Impute a sentinel below all real values so that a split can isolate it.
MISSING_SENTINEL = -1e9

_TREE_MODELS = {
    model_cls.__name__: model_cls
    for model_cls in (GBTRegressionModel, RandomForestRegressionModel)
}


def model_features(layout: OneHotLayout) -> list[str]:
    return [*SCALAR_FEATURES, *layout.names]


def feature_values(features: Sequence[str]) -> dict[str, Column]:
    """Return a double column per feature, in the given order. Other columns and unlisted categories are ignored."""
    return {
        name: (col(name) if name in SCALAR_FEATURES else one_hot_value(name)).cast(
            "double"
        )
        for name in features
    }


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column. Shared by training and all scoring paths.

    Consecutive one-hot features of a family are encoded from a single category index. One column per category would
    make the per-row cost grow with cardinality and the generated code too large for the JVM to compile.
    """
    temp_cols, encoded_cols, input_cols = {}, {}, []
    for family, group in groupby(
        features,
        lambda name: None if name in SCALAR_FEATURES else name.partition("_")[0],
    ):
        names, group_col = list(group), f"_feature_{len(input_cols)}"
        if family is None:
            values = {
                f"{group_col}_{name}": value
                for name, value in feature_values(names).items()
            }
            temp_cols |= {
                name: coalesce(value, lit(MISSING_SENTINEL)).alias(name)
                for name, value in values.items()
            }
            input_cols += values
        else:
            # The last index means "no matching category", and the encoder drops it.
            category_index = coalesce(
                OneHotLayout({family: names}).position(family), lit(len(names))
            )
            temp_cols[group_col] = category_index.alias(
                group_col,
                metadata={"ml_attr": {"type": "nominal", "num_vals": len(names) + 1}},
            )
            encoded_cols[group_col] = f"{group_col}_vector"
            input_cols.append(encoded_cols[group_col])
    df = df.select("*", *temp_cols.values())
    if encoded_cols:
        df = (
            OneHotEncoder(
                inputCols=list(encoded_cols), outputCols=list(encoded_cols.values())
            )
            .fit(df)
            .transform(df)
        )
    assembled_df = (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop(*temp_cols, *encoded_cols.values())
    )
    # Replace the assembler's per-feature metadata, which would otherwise be serialized with every task.
    return assembled_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": len(features)}}
    )


@dataclass(frozen=True)
class RentModel:
    """A fitted tree ensemble with its feature names, hyperparameters, and training row count and digest."""

    trees: GBTRegressionModel | RandomForestRegressionModel
    features: Sequence[str]
    settings: Mapping[str, float] | None = None
    n_fit: int | None = None
    rows_digest: int | None = None

    @property
    def size(self) -> int:
        """The number of trees or boosting rounds."""
        return self.trees.getNumTrees

    @property
    def categories(self) -> dict[str, list[str]]:
        """The heating groups and neighbourhoods that the model was trained on."""
        parts = [
            name.partition("_") for name in self.features if name not in SCALAR_FEATURES
        ]
        return {
            family: [label for prefix, _, label in parts if prefix == family]
            for family in ONE_HOT_FAMILIES
        }

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred``, the predicted log rent, to a DataFrame with the scalar and one-hot features."""
        predictions_df = self.trees.transform(with_feature_vector(df, self.features))
        return predictions_df.withColumnRenamed("prediction", "y_pred").drop("features")

    def price(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, the predicted rent as a whole number."""
        return (
            self.predict(df)
            .withColumn("predicted_price", inverse_log_price(col("y_pred")))
            .drop("y_pred")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the reduction in squared error."""
        return dict(
            zip(
                self.features,
                self.trees.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.write().session(spark).save(f"{path}/trees")
        metadata = {"kind": type(self.trees).__name__, "features": list(self.features)}
        metadata |= {
            "settings": self.settings,
            "n_fit": self.n_fit,
            "rows_digest": self.rows_digest,
        }
        files.write_text(
            spark,
            f"{path}/features.json",
            json.dumps(metadata, ensure_ascii=False, indent=1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RentModel":
        metadata = json.loads(files.read_text(spark, f"{path}/features.json"))
        trees = (
            _TREE_MODELS[metadata.pop("kind")]
            .read()
            .session(spark)
            .load(f"{path}/trees")
        )
        return cls(trees, **metadata)
