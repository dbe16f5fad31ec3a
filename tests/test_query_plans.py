"""Test the physical plan properties that jobs rely on to handle large, skewed data."""

import io
import re
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from flatgauge.operators import distribution as dist
from flatgauge.operators.evaluation import compute_error_bounds
from flatgauge.operators.groups import with_group_minimum
from flatgauge.operators.splitting import stratified_split, with_folds
from flatgauge.plans import diagnostics, exploration, inputs
from flatgauge.session import ROWS_PER_TASK_KEY, scoped_settings
from flatgauge.sources.tables import read_table

SHUFFLE_JOIN_CONF = {
    ROWS_PER_TASK_KEY: "10000",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_query_plan(df, mode="simple"):
    full_plan_settings = scoped_settings(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}
    )
    with full_plan_settings, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_partial_window_group_limit_precedes_each_shuffle(spark, sample_dir):
    limit_pattern = r"Exchange hashpartitioning\((\w+).*\n.*WindowGroupLimit.*Partial"
    assert re.findall(
        limit_pattern,
        get_query_plan(
            inputs.filter_priced(inputs.load_engineered_listings(spark, sample_dir))
        ),
    ) == [
        "url",
        "ilan_no",
    ]
    assert re.findall(
        limit_pattern,
        get_query_plan(diagnostics.worst_oof_residuals(spark, sample_dir)),
    ) == ["run_id"]


def test_correlation_matrix_uses_single_scan_with_column_pruning(spark, sample_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_query_plan(exploration.correlation_matrix(spark, sample_dir)),
    )
    assert re.findall(r"(\w+)#", columns) == [
        "seq",
        "fiyat",
        "ilan_no",
        "net_m2",
        "banyo_sayisi",
        "url",
    ]


def test_encoding_uses_no_joins_or_python_udfs(spark, sample_dir):
    assert not re.search(
        "Join|Python|Arrow",
        get_query_plan(inputs.load_engineered_listings(spark, sample_dir)),
    )


def test_request_json_is_parsed_once_when_filtered(spark, sample_dir):
    accepted_df = inputs.load_validated_requests(spark, sample_dir).where("accepted")
    assert get_query_plan(accepted_df, "formatted").count("from_json(") == 1


def test_split_and_fold_assignment_avoids_shuffle(spark, sample_dir):
    assigned_df = with_folds(
        stratified_split(read_table(spark, sample_dir, "listings"), col("mahalle"))
    )
    assert "Exchange" not in get_query_plan(assigned_df)


def test_skewed_join_key_is_balanced_across_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 6))
    )
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        partition_counts = (
            with_group_minimum(df, "key", "id", "first")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_counts) < 1.5 * 30_000 / 8


def test_holdout_rows_of_large_run_are_balanced_across_partitions(spark):
    run_id_expr = "if(id % 3 = 0, -1, id % 997) AS run_id"
    eval_set_expr = "if(id % 2 = 0, 'oof', 'test') AS eval_set"
    df = spark.range(60_000).selectExpr(
        run_id_expr,
        "'m' AS model_name",
        "id AS row_no",
        eval_set_expr,
        "sin(id) AS miss",
    )
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        _, test_df = compute_error_bounds(df, ["run_id", "model_name"], 5, 95)
        partition_sizes = [
            size for _, size in test_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.5 * 30_000 / 8


def test_percentiles_of_continuous_values_are_exact_without_full_sort(spark):
    df = spark.range(90_000).selectExpr(
        "least(id div 2001, 2) AS part", "if(id = 7, null, tan(id)) AS x"
    )
    distribution = dist.Distribution.around(df, ["part"], col("x"), [5, 50, 100])
    summary_df = distribution.summarise(
        n=dist.count_values(),
        **{f"p{pct}": dist.percentile(pct) for pct in (5, 50, 100)},
    )
    grouped_values = df.toPandas().dropna().groupby("part").x
    for group_key, n, *percentiles in summary_df.collect():
        group = grouped_values.get_group(group_key)
        assert n == len(group) and percentiles == pytest.approx(
            np.percentile(group, [5, 50, 100]), rel=1e-9
        )
    assert distribution.size < 3000
