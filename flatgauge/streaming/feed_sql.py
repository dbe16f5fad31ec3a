"""DuckDB SQL queries equivalent to the final outputs of the feed jobs."""

from flatgauge.plans.features_sql import ONE_HOT_CATEGORIES
from flatgauge.plans.inputs_sql import (
    CLEANED,
    FEED,
    KEPT_COLUMNS,
    MISSING_TOKENS,
    SCRAPED_COLUMNS,
    unpivot_sql,
    render_per_column,
    engineer_features_sql,
    fences,
    transform_sql,
    deduplicate_sql,
)
from flatgauge.plans.prices_sql import NEIGHBOURHOOD_PRICE_PROFILE

CLEANED_FEED = f"SELECT feed_seq, ilan_no, {KEPT_COLUMNS} FROM ({deduplicate_sql(FEED, 'feed_seq')})"

FRESH_CAPTURES = f"""
SELECT feed_seq, ilan_no, received_at, tarih, mahalle, fiyat FROM ({FEED})
QUALIFY (received_at - INTERVAL 168 HOUR > lag(received_at) OVER (PARTITION BY ilan_no ORDER BY received_at, feed_seq))
        IS NOT FALSE
"""

FEED_FEATURES = f"""
WITH known AS (SELECT column_name FROM ({ONE_HOT_CATEGORIES}))
SELECT * REPLACE ({render_per_column("isinma_dummy, mahalle_dummy", "CASE WHEN @ IN (FROM known) THEN @ END AS @")})
FROM ({engineer_features_sql(transform_sql(FEED, "feed_seq, ilan_no"))})
"""

DAILY_PRICES = f"""
SELECT (tarih AT TIME ZONE 'UTC')::DATE AS capture_day, mahalle, count(rent) AS n, count(*) - count(rent) AS n_late,
       avg(rent) AS mean_price, stddev_samp(rent) AS std_price, min(rent) AS min_price, max(rent) AS max_price
FROM (SELECT *, CASE WHEN received_at <= tarih + INTERVAL 48 HOUR THEN fiyat END AS rent FROM ({FEED}))
WHERE tarih IS NOT NULL AND mahalle IS NOT NULL AND fiyat IS NOT NULL GROUP BY capture_day, mahalle
"""

DAILY_MISSING_VALUES = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day, column_name, count(*) AS n_rows,
       count(*) - count(v) AS n_null, count(*) FILTER (v IN {MISSING_TOKENS}) AS n_token,
       100 * (n_null + n_token) / n_rows AS missing_pct
FROM ({unpivot_sql(FEED, SCRAPED_COLUMNS, "VARCHAR", "received_at")}) GROUP BY arrival_day, column_name
"""

PRICE_ALERTS = f"""
WITH overall AS (SELECT {fences("fiyat")} FROM ({CLEANED})),
judged AS (
    SELECT feed_seq, ilan_no, mahalle, fiyat, CASE WHEN n IS NULL THEN 'all' ELSE 'mahalle' END AS fence_scope,
           {render_per_column("lower_fence, upper_fence", "coalesce(profile.@, (SELECT @ FROM overall)) AS @")}
    FROM ({FEED}) LEFT JOIN ({NEIGHBOURHOOD_PRICE_PROFILE}) profile USING (mahalle))
SELECT *, CASE WHEN fiyat < lower_fence THEN 'low' ELSE 'high' END AS side
FROM judged WHERE fiyat < lower_fence OR fiyat > upper_fence
"""
