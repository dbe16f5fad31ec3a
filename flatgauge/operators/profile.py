"""Data profiling for arbitrary tables. Each pass processes all columns at once."""

from collections.abc import Sequence
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    unix_micros,
    when,
)

from flatgauge.frames import (
    aggregate_columns,
    melt,
    numeric_columns,
    create_local_dataframe,
    text_columns,
)
from flatgauge.functions import stats
from flatgauge.functions.encoding import map_label
from flatgauge.functions.text import column_named
from flatgauge.operators import distribution as dist
from flatgauge.operators.correlation import correlate_pairs
from flatgauge.operators.groups import with_rank, with_running_totals
from flatgauge.operators.reports import Section, build_long_report
from flatgauge.session import run_concurrently


def _count_row_nulls(columns: Sequence[str]) -> Column:
    return sum((column_named(name).isNull().cast("int") for name in columns), lit(0))


def null_report(rows: DataFrame) -> DataFrame:
    """Return null counts per column, per row and overall, as (section, item, n_found, n_total, pct).

    A single scan groups rows by their null count, producing at most ``len(columns) + 1`` groups.
    All three sections are derived from those groups.
    """
    columns = rows.columns
    non_null_counts = array(*(count(column_named(name)) for name in columns))
    by_null_count = rows.groupBy(_count_row_nulls(columns).alias("nulls"))
    groups = by_null_count.agg(
        count("*").alias("n"), non_null_counts.alias("filled")
    ).collect()

    n_rows = sum(group.n for group in groups)
    nulls_by_column = {
        name: n_rows - sum(group.filled[index] for group in groups)
        for index, name in enumerate(columns)
    }
    rows_by_null_count = {group.nulls: group.n for group in groups if group.nulls}
    n_incomplete = sum(rows_by_null_count.values())
    records = [
        *(
            ("column", name, n_nulls, n_rows)
            for name, n_nulls in nulls_by_column.items()
            if n_nulls
        ),
        *(
            ("row", str(n_nulls), rows_by_null_count[n_nulls], n_rows)
            for n_nulls in sorted(rows_by_null_count)
        ),
        ("summary", "null_cells", sum(nulls_by_column.values()), n_rows * len(columns)),
        ("summary", "rows_with_nulls", n_incomplete, n_rows),
        ("summary", "complete_rows", n_rows - n_incomplete, n_rows),
        (
            "summary",
            "columns_with_nulls",
            sum(n_nulls > 0 for n_nulls in nulls_by_column.values()),
            len(columns),
        ),
    ]
    report_df = create_local_dataframe(
        rows.sparkSession,
        records,
        "section string, item string, n_found bigint, n_total bigint",
    )
    return report_df.withColumn("pct", stats.percent(col("n_found"), col("n_total")))


def basic_statistics(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute n, mean, std, min_value, max_value and n_null for each numeric or boolean column (``feature``)."""

    def build_aggregations(value: Column) -> dict[str, Column]:
        return {
            "n": count(value),
            "mean": avg(value),
            "std": stats.sample_std(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "n_null": count_if(value.isNull()),
        }

    numeric_df = rows.select(*(column_named(name).cast("double") for name in columns))
    return aggregate_columns(numeric_df, columns, build_aggregations, label="feature")


class Profile:
    """Statistics for all columns of a table. Number columns are profiled as numeric, strings as categorical.

    ``price`` optionally names a column to summarise by category. Frequency tables are computed lazily
    and reused by all results derived from them.
    """

    def __init__(self, rows: DataFrame, price: str | None = None) -> None:
        self.rows = rows
        self.numeric = numeric_columns(rows)
        self.categorical = text_columns(rows)
        self.price = price if price in self.numeric and self.categorical else None

    @cached_property
    def _numbers(self) -> dist.Distribution:
        long_df = melt(
            self.rows, {name: column_named(name) for name in self.numeric}, "double"
        )
        return dist.Distribution.of(
            long_df, ["column_name"], col("value"), col("weight")
        )

    @cached_property
    def _prices_by_category(self) -> dist.Distribution:
        category_columns = {name: column_named(name) for name in self.categorical}
        long_df = melt(
            self.rows.withColumn("_price", column_named(self.price)),
            category_columns,
            "string",
            keep=["_price"],
        )
        long_df = long_df.withColumnRenamed("value", "category")
        return dist.Distribution.of(
            long_df, ["column_name", "category"], col("_price"), col("weight")
        )

    def _frequencies(self, columns: Sequence[str]) -> DataFrame:
        """Return value counts as (column_name, category, n) rows, including nulls."""
        dtypes = dict(self.rows.dtypes)
        long_df = melt(
            self.rows,
            {name: _canonicalize_column(name, dtypes[name]) for name in columns},
            "string",
        )
        return long_df.groupBy("column_name", col("value").alias("category")).agg(
            F.sum("weight").alias("n")
        )

    def _category_frequencies(self) -> DataFrame:
        if self.price:
            return self._prices_by_category.summarise(n=dist.n_rows())
        return self._frequencies(self.categorical)

    def overview(self) -> DataFrame:
        """Return each column's data type, kind, non-null count, null percentage and exact distinct count."""
        if self.price:
            other_columns = [
                name
                for name in self.rows.columns
                if name not in (*self.categorical, *self.numeric)
            ]
            numeric_frequencies = self._numbers.table.select(
                "column_name", col("value").cast("string"), "weight"
            )
            frequencies = self._category_frequencies().union(numeric_frequencies)
            if other_columns:
                frequencies = frequencies.unionByName(self._frequencies(other_columns))
        else:
            frequencies = self._frequencies(self.rows.columns)
        name = col("column_name")
        is_null = col("category").isNull()
        column_kinds = {
            **dict.fromkeys(self.numeric, "numeric"),
            **dict.fromkeys(self.categorical, "categorical"),
        }
        return frequencies.groupBy(name).agg(
            map_label(name, dict(self.rows.dtypes), "string").alias("data_type"),
            coalesce(map_label(name, column_kinds, "string"), lit("other")).alias(
                "kind"
            ),
            stats.total(when(~is_null, col("n"))).alias("n_filled"),
            stats.percent(F.sum(when(is_null, col("n"))), F.sum("n")).alias("null_pct"),
            count("category").alias("n_distinct"),
        )

    def summary(self) -> DataFrame:
        """Return one row with the table's dimensions and counts of column kinds, null cells and duplicate rows."""
        columns = self.rows.columns
        occurrences = col("_copies")
        distinct_df = self.rows.groupBy(*map(column_named, columns)).agg(
            count("*").alias("_copies")
        )
        return distinct_df.agg(
            stats.total(occurrences).alias("n_rows"),
            lit(len(columns)).alias("n_columns"),
            lit(len(self.numeric)).alias("n_numeric"),
            lit(len(self.categorical)).alias("n_categorical"),
            stats.total(occurrences * _count_row_nulls(columns)).alias("null_cells"),
            stats.total(occurrences - 1).alias("duplicate_rows"),
        )

    def describe(self) -> DataFrame:
        """Return count, mean, std, min, max, quartiles and bias-corrected skewness and kurtosis per numeric column."""
        n = dist.count_values()
        quartiles = dist.quartiles()
        return self._numbers.summarise(
            n=n,
            mean=dist.mean(),
            std=dist.sample_std(),
            min_value=F.min("value"),
            **quartiles,
            max_value=F.max("value"),
            iqr=quartiles["q3"] - quartiles["q1"],
            skewness=stats.corrected_skewness(dist.skewness(), n),
            kurtosis=stats.corrected_kurtosis(dist.kurtosis(), n),
        )

    def percentiles(self) -> DataFrame:
        return self._numbers.percentiles()

    def outliers(self) -> DataFrame:
        """Return the IQR fences and an outlier summary for each numeric column."""
        outlier_pct = stats.percent(col("n_outliers"), col("n_rows")).alias(
            "outlier_pct"
        )
        return self._numbers.outliers().select(
            "column_name",
            "lower_fence",
            "upper_fence",
            "n_outliers",
            outlier_pct,
            "outlier_values",
        )

    def value_counts(self) -> DataFrame:
        """Return each category's row count, percentage of all rows and frequency rank within its column."""
        is_not_null = col("category").isNotNull()
        measures = {"rows": col("n"), "values": is_not_null.cast("int")}
        order_by = [desc("n"), "category"]
        max_rows = self._prices_by_category.size if self.price else None
        ranked_df = with_running_totals(
            self._category_frequencies(), ["column_name"], order_by, measures, max_rows
        )
        return ranked_df.filter(is_not_null).select(
            "column_name",
            "category",
            "n",
            stats.percent(col("n"), col("rows_total")).alias("pct"),
            (col("values_before") + 1).cast("int").alias("rank_no"),
        )

    def price_impact(self) -> DataFrame:
        """Return each category's mean and median price, ranked by mean within its column."""
        impact_df = self._prices_by_category.summarise(
            n_priced=dist.count_values(),
            mean_price=dist.mean(),
            median_price=dist.percentile(50),
        )
        order_by = [desc_nulls_last("mean_price"), "category"]
        return with_rank(
            impact_df.dropna(subset=["category"]),
            ["column_name"],
            order_by,
            self._prices_by_category.size,
        )

    def correlations(self) -> DataFrame:
        """Return the full correlation matrix of the numeric columns, flagging highly correlated pairs."""
        matrix = correlate_pairs(self.rows, list(product(self.numeric, repeat=2)))
        off_diagonal = col("column_a") != col("column_b")
        return matrix.withColumn(
            "is_high", off_diagonal & stats.is_high_correlation(col("r"))
        )

    def report(self) -> DataFrame:
        """Combine all numeric metrics into one long-format report, skipping sections with no applicable columns."""
        spark = self.rows.sparkSession
        column_keys = ["column_name"]
        category_keys = ["column_name", "category"]
        precompute_tasks = []
        sections = {
            "column_overview": Section(self.overview, column_keys),
            "dataset_summary": Section(self.summary),
        }
        if self.numeric:
            precompute_tasks.append(lambda: self._numbers)
            sections["describe_numeric"] = Section(self.describe, column_keys)
            sections["numeric_percentiles"] = Section(
                self.percentiles, ["column_name", "pct"]
            )
            sections["iqr_outlier_summary"] = Section(self.outliers, column_keys)
            sections["correlation_matrix"] = Section(
                self.correlations, ["column_a", "column_b"]
            )
        if self.categorical:
            sections["category_value_counts"] = Section(
                self.value_counts, category_keys
            )
        if self.price:
            precompute_tasks.append(lambda: self._prices_by_category)
            sections["category_price_impact"] = Section(
                self.price_impact, category_keys
            )
        run_concurrently(spark, precompute_tasks)
        return (
            build_long_report(spark, sections)
            .dropna(subset=["metric_value"])
            .drop("verdict")
        )


def _canonicalize_column(name: str, type_name: str) -> Column:
    """Normalise a column so that its string representations match if and only if the values are equal."""
    column = column_named(name)
    if type_name == "timestamp":
        return unix_micros(column)
    # Adding zero normalises -0.0 to 0.0.
    return column + 0.0 if type_name in ("float", "double") else column
