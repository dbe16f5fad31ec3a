"""One-hot encoding of heating group and neighbourhood.

Intermediate rows store only the name of each family's active column, in ``<family>_dummy``. They are expanded
to boolean columns only for storage or model input, which keeps shuffled rows small.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, substr, when

from flatgauge.columns import ONE_HOT_FAMILIES
from flatgauge.frames import explode_records, collect_bounded
from flatgauge.functions import stats
from flatgauge.functions.encoding import map_label
from flatgauge.functions.text import column_named
from flatgauge.operators.groups import with_rank

# Each category becomes a column. Above this cardinality, the labels need cleaning rather than encoding.
MAX_ONE_HOT_COLUMNS = 10_000

_CASE_SENSITIVE = "spark.sql.caseSensitive"


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a session with case-sensitive column names, for use with wide tables.

    It inherits the config of ``spark``, which is left unmodified because other threads and streams share it.
    """
    if spark.conf.get(_CASE_SENSITIVE) == "true":
        return spark
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {_CASE_SENSITIVE: "true"}
    ).items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith("spark.flatgauge."):
            session.conf.set(key, value)
    return session


def to_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to a ``case_sensitive_session``."""
    session = case_sensitive_session(df.sparkSession)
    view_name = f"rows_{uuid.uuid4().hex}"
    if session is df.sparkSession:
        return df
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def dummy_column(family: str) -> Column:
    return col(f"{family}_dummy")


def category_column(family: str) -> Column:
    """Return the category label by stripping the family prefix from the dummy value."""
    return substr(dummy_column(family), lit(len(family) + 2))


def one_hot_value(column_name: str) -> Column:
    """Return the boolean expression for the named one-hot column."""
    return dummy_column(column_name.partition("_")[0]).eqNullSafe(column_name)


def one_hot_names(wide_df: DataFrame, family: str) -> list[str]:
    """Return the names of the family's one-hot columns in a wide table."""
    return [
        name
        for name, type_name in wide_df.dtypes
        if name.startswith(f"{family}_") and type_name == "boolean"
    ]


def explode_categories(
    encoded_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one (family, category) row per active one-hot value, for the families present in the input."""
    families = [
        family for family in ONE_HOT_FAMILIES if f"{family}_dummy" in encoded_df.columns
    ]
    pairs = explode_records(
        {"family": lit(family), "category": category_column(family)}
        for family in families
    )
    return encoded_df.select(*keep_cols, pairs).dropna(subset=["category"])


def build_category_table(encoded_df: DataFrame) -> DataFrame:
    """Return each observed category with its one-hot column name, index within the family and row count."""
    counts = (
        explode_categories(encoded_df)
        .groupBy("family", "category")
        .agg(count("*").alias("n_rows"))
    )
    return with_rank(counts, ["family"], ["category"]).select(
        "family",
        "category",
        concat_ws("_", "family", "category").alias("column_name"),
        (col("rank_no") - 1).alias("position_no"),
        "n_rows",
    )


@dataclass(frozen=True)
class OneHotLayout:
    """The names of each family's one-hot columns, in code-point order."""

    families: Mapping[str, Sequence[str]]

    @classmethod
    def of_categories(cls, categories: DataFrame) -> "OneHotLayout":
        """Build a layout from distinct (family, category) rows, such as stored ``build_category_table`` output."""
        category_rows = collect_bounded(
            categories.select("family", "category"), MAX_ONE_HOT_COLUMNS, "categories"
        )
        return cls(
            {
                family: sorted(
                    f"{family}_{row.category}"
                    for row in category_rows
                    if row.family == family
                )
                for family in ONE_HOT_FAMILIES
            }
        )

    @classmethod
    def fit(cls, encoded_df: DataFrame) -> "OneHotLayout":
        return cls.of_categories(explode_categories(encoded_df).distinct())

    @property
    def names(self) -> list[str]:
        return [name for names in self.families.values() for name in names]

    def expand(self, encoded_df: DataFrame) -> DataFrame:
        """Append the one-hot columns. A null or unseen category sets every column in its family to false."""
        collisions = set(self.names) & set(encoded_df.columns)
        if collisions:
            raise ValueError(
                f"One-hot columns would hide existing columns: {', '.join(sorted(collisions))}"
            )
        return to_case_sensitive_session(encoded_df).select(
            "*", *(one_hot_value(name).alias(name) for name in self.names)
        )

    def position(self, family: str) -> Column:
        """Return the zero-based index of the family's active column, or null if there is none."""
        return map_label(
            dummy_column(family),
            {name: index for index, name in enumerate(self.families[family])},
            "int",
        )

    def forget_unseen(self, encoded_df: DataFrame) -> DataFrame:
        """Set dummy values to null for categories that are not in this layout."""
        known_dummies = {
            family: when(dummy_column(family).isin(*names), dummy_column(family))
            for family, names in self.families.items()
        }
        return encoded_df.withColumns(
            {f"{family}_dummy": value for family, value in known_dummies.items()}
        )


def decode(
    wide_df: DataFrame,
    family: str,
    keep_cols: Sequence[str],
    default_to_first: bool = False,
) -> DataFrame:
    """Decode the first true one-hot column into ``decoded_<family>`` and flag ``all_false`` rows.

    All-false rows decode to null or, with ``default_to_first``, to the first column's label, matching argmax.
    """
    names = one_hot_names(wide_df, family)
    labels = [name.removeprefix(f"{family}_") for name in names]
    null_label = lit(None).cast("string")
    label = coalesce(
        *(
            when(column_named(name), text)
            for name, text in zip(names, labels, strict=True)
        ),
        null_label,
    )
    fallback = lit(labels[0]) if default_to_first and labels else null_label
    decoded_columns = {
        f"decoded_{family}": coalesce(label, fallback),
        "all_false": label.isNull(),
    }
    return to_case_sensitive_session(wide_df).select(
        *keep_cols, *stats.alias_columns(decoded_columns)
    )
