"""DuckDB reference queries for the exact exploration jobs."""

from flatgauge.plans.inputs_sql import (
    CATEGORY_COLUMNS,
    CLEANED,
    KEPT_COLUMNS,
    SCRAPED_COLUMNS,
    unpivot_outer_sql,
    unpivot_sql,
    correlation,
    render_per_column,
    fences,
)

_NUMERIC_COLUMNS = "fiyat, net_m2, banyo_sayisi"
_NUMBERS = unpivot_outer_sql(CLEANED, _NUMERIC_COLUMNS, "DOUBLE")
_LABELS = unpivot_sql(CLEANED, CATEGORY_COLUMNS, "VARCHAR", "fiyat")

NULL_ANALYSIS = f"""
WITH per_row AS (SELECT {render_per_column(SCRAPED_COLUMNS, "(@ IS NULL)::INT", " + ")} AS k FROM listings),
per_column AS (
    SELECT column_name, count(*) AS k FROM ({unpivot_sql("FROM listings", SCRAPED_COLUMNS, "VARCHAR")})
    WHERE v IS NULL GROUP BY column_name),
size AS (SELECT count(*) FROM listings),
lines(section, item, n_found, n_total) AS (
    SELECT 'column', column_name, k, (FROM size) FROM per_column
    UNION ALL SELECT 'row', k::VARCHAR, count(*), (FROM size) FROM per_row WHERE k > 0 GROUP BY k
    UNION ALL SELECT 'summary', 'null_cells', coalesce(sum(k), 0)::BIGINT, 28 * count(*) FROM per_row
    UNION ALL SELECT 'summary', 'rows_with_nulls', count(*) FILTER (k > 0), count(*) FROM per_row
    UNION ALL SELECT 'summary', 'complete_rows', count(*) FILTER (k = 0), count(*) FROM per_row
    UNION ALL SELECT 'summary', 'columns_with_nulls', count(*), 28 FROM per_column)
SELECT *, 100 * n_found / nullif(n_total, 0) AS pct FROM lines
"""

COLUMN_OVERVIEW = f"""
SELECT column_name,
       CASE WHEN column_name IN ('fiyat', 'net_m2') THEN 'bigint' WHEN column_name = 'banyo_sayisi' THEN 'double'
            ELSE 'string' END AS data_type,
       CASE data_type WHEN 'string' THEN 'categorical' ELSE 'numeric' END AS kind, count(v) AS n_filled,
       100 * (count(present) - count(v)) / nullif(count(present), 0) AS null_pct, count(DISTINCT v) AS n_distinct
{unpivot_outer_sql(CLEANED, KEPT_COLUMNS, "VARCHAR")} GROUP BY column_name
"""

DATASET_SUMMARY = f"""
WITH kept AS (SELECT {KEPT_COLUMNS} FROM ({CLEANED}))
SELECT count(*) AS n_rows, 16 AS n_columns, 3 AS n_numeric, 13 AS n_categorical,
       {render_per_column(KEPT_COLUMNS, "count(*) - count(@)", " + ")} AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept)) AS duplicate_rows
FROM kept
"""

NUMERIC_DESCRIPTION = f"""
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value, q3 - q1 AS iqr,
       CASE WHEN n < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE kurtosis(v) END AS kurtosis
{_NUMBERS} GROUP BY column_name
"""

NUMERIC_PERCENTILES = f"""
SELECT column_name, unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS pct,
       unnest(quantile_cont(v, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) AS percentile_value
{_NUMBERS} GROUP BY column_name
"""

IQR_OUTLIERS = f"""
WITH numbers AS ({_NUMBERS}),
marked AS (
    SELECT *, v < lower_fence OR v > upper_fence AS outside
    FROM numbers JOIN (SELECT column_name, {fences("v")} FROM numbers GROUP BY column_name) USING (column_name))
SELECT column_name, lower_fence, upper_fence, count(*) FILTER (outside) AS n_outliers,
       100 * n_outliers / nullif(count(present), 0) AS outlier_pct,
       CASE WHEN n_outliers BETWEEN 1 AND 10 THEN list_sort(list(DISTINCT v) FILTER (outside)) END AS outlier_values
FROM marked GROUP BY column_name, lower_fence, upper_fence
"""

CATEGORY_VALUE_COUNTS = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category))::INT AS rank_no
FROM (SELECT column_name, v AS category, count(*) AS n,
             100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
      FROM ({_LABELS}) GROUP BY column_name, v)
WHERE category IS NOT NULL
"""

CATEGORY_PRICE_IMPACT = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY mean_price DESC NULLS LAST, category))::INT AS rank_no
FROM (SELECT column_name, v AS category, count(fiyat) AS n_priced, avg(fiyat) AS mean_price,
             median(fiyat::DOUBLE) AS median_price
      FROM ({_LABELS}) WHERE v IS NOT NULL GROUP BY column_name, v)
"""

CORRELATION_MATRIX = f"WITH cleaned AS ({CLEANED}) " + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count({a}::DOUBLE + {b}) AS n, {correlation(a, b)} AS r,
           (column_a <> column_b AND abs(r) > 0.7) IS TRUE AS is_high
    FROM cleaned"""
    for a in _NUMERIC_COLUMNS.split(", ")
    for b in _NUMERIC_COLUMNS.split(", ")
)


def report_section_sql(
    name: str,
    source: str,
    subject: str,
    item: str,
    numeric_cols: str,
    text_cols: str = "",
) -> str:
    """Build a query that unpivots a result's non-null values into long format."""
    select = f"SELECT '{name}' AS section, subject, item, column_name AS metric"
    keys = f"{subject}::VARCHAR AS subject, {item}::VARCHAR AS item"
    queries = [
        f"{select}, v AS metric_value, NULL::VARCHAR AS verdict FROM ({unpivot_sql(source, numeric_cols, 'DOUBLE', keys)})"
    ]
    if text_cols:
        queries.append(
            f"{select}, NULL, v FROM ({unpivot_sql(source, text_cols, 'VARCHAR', keys)})"
        )
    return " UNION ALL ".join(f"{query} WHERE v IS NOT NULL" for query in queries)


_SUMMARY_METRICS = (
    "n_rows, n_columns, n_numeric, n_categorical, null_cells, duplicate_rows"
)
_DESCRIPTION_METRICS = (
    "n, mean, std, min_value, q1, median, q3, max_value, iqr, skewness, kurtosis"
)
_IMPACT_METRICS = "n_priced, mean_price, median_price, rank_no"
_SECTIONS = [
    (
        "column_overview",
        COLUMN_OVERVIEW,
        "column_name",
        "''",
        "n_filled, null_pct, n_distinct",
    ),
    ("dataset_summary", DATASET_SUMMARY, "''", "''", _SUMMARY_METRICS),
    (
        "describe_numeric",
        NUMERIC_DESCRIPTION,
        "column_name",
        "''",
        _DESCRIPTION_METRICS,
    ),
    (
        "numeric_percentiles",
        NUMERIC_PERCENTILES,
        "column_name",
        "pct",
        "percentile_value",
    ),
    (
        "iqr_outlier_summary",
        IQR_OUTLIERS,
        "column_name",
        "''",
        "lower_fence, upper_fence, n_outliers, outlier_pct",
    ),
    (
        "category_value_counts",
        CATEGORY_VALUE_COUNTS,
        "column_name",
        "category",
        "n, pct, rank_no",
    ),
    (
        "category_price_impact",
        CATEGORY_PRICE_IMPACT,
        "column_name",
        "category",
        _IMPACT_METRICS,
    ),
    ("correlation_matrix", CORRELATION_MATRIX, "column_a", "column_b", "n, r"),
]

EDA_REPORT = f"SELECT * EXCLUDE (verdict) FROM ({' UNION ALL '.join(report_section_sql(*section) for section in _SECTIONS)})"
