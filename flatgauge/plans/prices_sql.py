"""DuckDB reference queries for the rent analysis jobs."""

from flatgauge.plans.exploration_sql import NUMERIC_PERCENTILES, report_section_sql
from flatgauge.plans.inputs_sql import (
    CLEANED,
    ENCODED_NUMERIC_COLUMNS,
    TRANSFORMED,
    correlation,
    render_per_column,
    fences,
)

PRICE_LOG_EVALUATION = f"""
WITH prices AS (SELECT fiyat, CASE WHEN fiyat >= 0 THEN ln(1 + fiyat::DOUBLE) END AS logged FROM ({CLEANED})),
centred AS (SELECT *, fiyat - avg(fiyat) OVER () AS d, logged - avg(logged) OVER () AS e FROM prices)
SELECT count(fiyat) AS n, avg(fiyat) AS mean_price, median(fiyat::DOUBLE) AS median_price,
       stddev_samp(fiyat) AS std_price, min(fiyat) AS min_price, max(fiyat) AS max_price,
       max_price - min_price AS price_range,
       CASE WHEN price_range > 0 THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
       CASE WHEN price_range > 0 THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis,
       CASE WHEN skewness > 0 THEN 'right' WHEN skewness <= 0 THEN 'left' END AS skew_side,
       CASE WHEN kurtosis > 0 THEN 'heavy' WHEN kurtosis <= 0 THEN 'light' END AS tail_weight,
       CASE WHEN min(logged) < max(logged) THEN avg(e ** 3) / avg(e ** 2) ** 1.5 END AS log_skewness,
       CASE WHEN min(logged) < max(logged) THEN avg(e ** 4) / avg(e ** 2) ** 2 - 3 END AS log_kurtosis,
       abs(skewness) - abs(log_skewness) AS skew_gain, abs(kurtosis) - abs(log_kurtosis) AS kurtosis_gain,
       skew_gain > 0 AS log_recommended
FROM centred
"""

_PRICE_CORRELATION_TEMPLATE = f"SELECT '@' AS feature, count(@::DOUBLE + fiyat) AS n, {correlation('@', 'fiyat')} AS r FROM encoded"

PRICE_CORRELATION_SIGNAL = f"""
WITH encoded AS ({TRANSFORMED})
SELECT *,
       CASE WHEN abs(r) > 0.7 THEN 'strong' WHEN abs(r) > 0.4 THEN 'moderate' WHEN abs(r) > 0.2 THEN 'weak'
            WHEN r IS NOT NULL THEN 'very_weak' END AS strength,
       CASE WHEN abs(r) > 0.4 THEN 'strong' WHEN abs(r) > 0.2 THEN 'moderate' WHEN abs(r) > 0.1 THEN 'weak'
            WHEN r IS NOT NULL THEN 'noise' END AS signal_class,
       (row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature))::INT AS rank_no
FROM ({render_per_column(ENCODED_NUMERIC_COLUMNS, _PRICE_CORRELATION_TEMPLATE, " UNION ALL ")})
"""

DUMMY_PRICE_IMPACT = f"""
WITH members AS (
    SELECT unnest(['mahalle', 'isinma']) AS family, unnest([mahalle, heating_group]) AS category, fiyat
    FROM ({CLEANED}) LEFT JOIN heating_groups ON raw_label = isinma)
SELECT family, category, count(*) AS n_rows, avg(fiyat) AS mean_price, median(fiyat::DOUBLE) AS median_price,
       (row_number() OVER (PARTITION BY family ORDER BY avg(fiyat) DESC NULLS LAST, category))::INT AS rank_no
FROM members WHERE category IS NOT NULL GROUP BY family, category
"""

DUMMY_PRICE_SPREAD = f"""
SELECT family, count(*) AS n_categories,
       first(category ORDER BY mean_price DESC, category) AS highest_category, max(mean_price) AS highest_mean,
       first(category ORDER BY mean_price, category) AS lowest_category, min(mean_price) AS lowest_mean,
       highest_mean - lowest_mean AS mean_range, highest_mean / nullif(lowest_mean, 0) AS mean_ratio
FROM ({DUMMY_PRICE_IMPACT}) WHERE mean_price IS NOT NULL GROUP BY family
"""

_OUTLIER_COMPARISON_TEMPLATE = """
SELECT '@' AS feature, avg(@) FILTER (outside) AS outlier_mean, avg(@) FILTER (NOT outside) AS normal_mean,
       100 * (outlier_mean - normal_mean) / nullif(normal_mean, 0) AS diff_pct,
       count(*) FILTER (outside) AS n_outliers, 100 * n_outliers / nullif(count(*), 0) AS outlier_pct,
       min(fiyat) FILTER (outside) AS outlier_min_price, max(fiyat) FILTER (outside) AS outlier_max_price,
       avg(fiyat) AS mean_price_all, avg(fiyat) FILTER (NOT outside) AS mean_price_normal,
       CASE WHEN outlier_pct > 10 THEN 'high' WHEN outlier_pct > 5 THEN 'moderate' ELSE 'low' END AS verdict
FROM marked
"""

PRICE_OUTLIER_IMPACT = f"""
WITH encoded AS ({TRANSFORMED}), limits AS (SELECT {fences("fiyat")} FROM encoded),
marked AS (
    SELECT *, (fiyat < (SELECT lower_fence FROM limits) OR fiyat > (SELECT upper_fence FROM limits)) IS TRUE AS outside
    FROM encoded)
{render_per_column("net_m2, toplam_oda, banyo_sayisi", _OUTLIER_COMPARISON_TEMPLATE, " UNION ALL ")}
"""

_NEIGHBOURHOOD_PRICES = f"SELECT mahalle, fiyat, net_m2 FROM ({CLEANED}) WHERE mahalle IS NOT NULL AND fiyat IS NOT NULL"

NEIGHBOURHOOD_PRICE_PROFILE = f"""
WITH located AS ({_NEIGHBOURHOOD_PRICES}),
marked AS (
    SELECT *, fiyat < lower_fence OR fiyat > upper_fence AS outside
    FROM located JOIN (SELECT mahalle, {fences("fiyat")} FROM located GROUP BY mahalle) USING (mahalle))
SELECT mahalle, count(*) AS n, quantile_cont(fiyat::DOUBLE, 0.25) AS q1, quantile_cont(fiyat::DOUBLE, 0.5) AS median,
       quantile_cont(fiyat::DOUBLE, 0.75) AS q3, lower_fence, upper_fence, count(*) FILTER (outside) AS n_outliers,
       CASE WHEN n_outliers BETWEEN 1 AND 10 THEN list_sort(list(DISTINCT fiyat) FILTER (outside)) END
           AS outlier_values,
       quantile_cont(fiyat / net_m2, 0.5) FILTER (net_m2 > 0) AS median_per_m2,
       {correlation("fiyat", "net_m2")} AS r_area
FROM marked GROUP BY mahalle, lower_fence, upper_fence
"""

TRIMMED_PRICE_RANGES = f"""
WITH RECURSIVE passes(mahalle, fiyat, n_rounds) AS (
    SELECT mahalle, fiyat, 0 FROM ({_NEIGHBOURHOOD_PRICES})
    UNION ALL
    SELECT mahalle, fiyat, n_rounds + 1 FROM (
        SELECT *, fiyat BETWEEN lower_fence AND upper_fence AS inside
        FROM passes JOIN (SELECT mahalle, {fences("fiyat")} FROM passes GROUP BY mahalle) USING (mahalle))
    QUALIFY inside AND NOT bool_and(inside) OVER (PARTITION BY mahalle))
SELECT mahalle, max(count(*)) OVER (PARTITION BY mahalle) AS n_in, count(*) AS n_kept, n_rounds, {fences("fiyat")},
       avg(fiyat) AS mean_price, min(fiyat) AS min_price, max(fiyat) AS max_price
FROM passes GROUP BY mahalle, n_rounds QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY mahalle)
"""

RENT_CHANGES = f"""
WITH newest AS (
    SELECT ilan_no, fiyat AS new_price FROM listing_feed WHERE fiyat > 0
    QUALIFY row_number() OVER (PARTITION BY ilan_no ORDER BY tarih DESC NULLS LAST, feed_seq DESC) = 1)
SELECT mahalle, count(*) AS n_seen_again, count(*) FILTER (new_price > fiyat) AS n_raised,
       count(*) FILTER (new_price < fiyat) AS n_lowered,
       median((new_price - fiyat)::DOUBLE * 100 / fiyat) AS median_change_pct
FROM ({CLEANED}) JOIN newest USING (ilan_no) WHERE fiyat > 0 AND mahalle IS NOT NULL GROUP BY mahalle
"""

PRICE_REPORT = " UNION ALL ".join(
    [
        report_section_sql(
            "price_log_evaluation",
            PRICE_LOG_EVALUATION,
            "''",
            "''",
            "n, mean_price, median_price, std_price, min_price, max_price, price_range, skewness, kurtosis, "
            "log_skewness, log_kurtosis, skew_gain, kurtosis_gain",
            "skew_side, tail_weight, log_recommended",
        ),
        report_section_sql(
            "numeric_percentiles",
            f"FROM ({NUMERIC_PERCENTILES}) WHERE column_name = 'fiyat'",
            "column_name",
            "pct",
            "percentile_value",
        ),
        report_section_sql(
            "price_correlation_signal",
            PRICE_CORRELATION_SIGNAL,
            "feature",
            "''",
            "n, r, rank_no",
            "strength, signal_class",
        ),
        report_section_sql(
            "dummy_price_impact",
            DUMMY_PRICE_IMPACT,
            "family",
            "category",
            "n_rows, mean_price, median_price, rank_no",
        ),
        report_section_sql(
            "dummy_price_spread",
            DUMMY_PRICE_SPREAD,
            "family",
            "''",
            "n_categories, highest_mean, lowest_mean, mean_range, mean_ratio",
            "highest_category, lowest_category",
        ),
        report_section_sql(
            "price_outlier_impact",
            PRICE_OUTLIER_IMPACT,
            "feature",
            "''",
            "outlier_mean, normal_mean, diff_pct, n_outliers, outlier_pct, outlier_min_price, outlier_max_price, "
            "mean_price_all, mean_price_normal",
            "verdict",
        ),
    ]
)
