"""DuckDB reference queries for the cleaning jobs."""

from flatgauge.plans.inputs_sql import (
    CLEANED,
    FEED,
    KEPT_COLUMNS,
    MISSING_TOKENS,
    SCRAPED_COLUMNS,
    TEXT_COLUMNS,
    unpivot_outer_sql,
    correlation,
    render_per_column,
    fences,
    deduplicate_sql,
)

CLEANED_LISTINGS = f"SELECT seq, {KEPT_COLUMNS} FROM ({CLEANED})"

CLEANING_REPORT = f"""
SELECT rows_in, rows_in - numbers AS removed_by_ilan_no, numbers - rows_out AS removed_by_url, rows_out,
       ['baslik', 'brut_m2', 'emlak_tipi', 'evin_durumu', 'il', 'ilan_no', 'ilan_sahibi', 'ilce', 'tarih',
        'telefon_cep', 'telefon_is', 'url'] AS dropped_columns
FROM (SELECT (SELECT count(*) FROM listings) AS rows_in,
             (SELECT count(*) FROM (SELECT DISTINCT ilan_no FROM listings)) AS numbers,
             (SELECT count(*) FROM ({CLEANED})) AS rows_out)
"""

STRICT_OUTCOMES = f"""
WITH by_number AS (SELECT *, min(seq) OVER (PARTITION BY ilan_no) AS number_winner FROM listings),
by_url AS (SELECT *, min(seq) FILTER (seq = number_winner) OVER (PARTITION BY url) AS url_winner FROM by_number),
judged AS (
    SELECT seq, fiyat,
           CASE WHEN seq <> number_winner THEN number_winner WHEN seq <> url_winner THEN url_winner END AS duplicate_of,
           CASE WHEN seq <> number_winner THEN 'duplicate_ilan_no'
                WHEN seq <> url_winner THEN 'duplicate_url'
                WHEN (fiyat > 0 AND net_m2 > 0) IS NOT TRUE OR oda_sayisi IS NULL OR mahalle IS NULL
                THEN 'missing_field' END AS reason
    FROM by_url),
limits AS (SELECT {fences("fiyat")} FROM judged WHERE reason IS NULL)
SELECT seq, coalesce(reason, CASE WHEN fiyat BETWEEN (SELECT lower_fence FROM limits)
                                   AND (SELECT upper_fence FROM limits) THEN 'kept' END, 'price_outlier') AS outcome,
       duplicate_of
FROM judged
"""

DUPLICATE_LISTING_GROUPS = f"""
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows, mahalle, fiyat, net_m2
FROM ({CLEANED}) GROUP BY {KEPT_COLUMNS} HAVING count(*) > 1
"""

LINKED_LISTING_GROUPS = """
WITH RECURSIVE links AS (
    SELECT seq AS a, min(seq) OVER (PARTITION BY ilan_no) AS b FROM listings WHERE ilan_no IS NOT NULL
    UNION SELECT seq, min(seq) OVER (PARTITION BY url) FROM listings WHERE url IS NOT NULL),
edges AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached(seq, start) AS (
    SELECT seq, seq FROM listings WHERE seq NOT IN (SELECT a FROM edges WHERE b < a)
    UNION SELECT b, start FROM reached JOIN edges ON a = seq WHERE b > start),
groups AS (SELECT seq, min(start) AS group_seq FROM reached GROUP BY seq)
SELECT *, count(*) OVER (PARTITION BY group_seq) AS group_rows, seq = group_seq AS is_first FROM groups
"""

DROPPABLE_COLUMNS = f"""
WITH cleaned AS ({CLEANED}),
counted AS (
    SELECT column_name, count(DISTINCT v) AS n_distinct,
           CASE column_name WHEN 'brut_m2' THEN (SELECT {correlation("brut_m2", "net_m2")} FROM cleaned)
                WHEN 'banyo_sayisi' THEN (SELECT {correlation("banyo_sayisi", "net_m2")} FROM cleaned) END AS r_net_m2
    {unpivot_outer_sql("FROM cleaned", SCRAPED_COLUMNS, "VARCHAR")} GROUP BY column_name)
SELECT *, CASE WHEN column_name IN ('baslik', 'ilan_no', 'ilan_sahibi', 'telefon_is', 'telefon_cep', 'url', 'tarih')
               THEN 'metadata' WHEN column_name = 'fiyat' THEN 'target' WHEN n_distinct <= 1 THEN 'constant'
               WHEN abs(r_net_m2) > 0.7 THEN 'correlated' ELSE 'keep' END AS verdict
FROM counted
"""

NORMALIZED_FEED = f"""
SELECT * REPLACE ({render_per_column(TEXT_COLUMNS, f"CASE WHEN feed.@ NOT IN {MISSING_TOKENS} THEN feed.@ END AS @")}),
       {render_per_column(TEXT_COLUMNS, f"((feed.@ IN {MISSING_TOKENS}) IS TRUE)::INT", " + ")} AS n_replaced
FROM ({FEED}) feed
"""

_CAPTURES = f"""
SELECT 'scrape' AS origin, seq AS origin_seq, {SCRAPED_COLUMNS} FROM listings
UNION ALL SELECT 'feed', feed_seq, {SCRAPED_COLUMNS} FROM ({FEED})
"""

FIRST_CAPTURES = f"""
SELECT origin, origin_seq, ilan_no, {KEPT_COLUMNS} FROM ({deduplicate_sql(_CAPTURES, "origin DESC, origin_seq")})
"""

LATEST_CAPTURES = f"""
SELECT ilan_no, origin, origin_seq, tarih, count(*) OVER (PARTITION BY ilan_no) AS n_captures, {KEPT_COLUMNS}
FROM ({_CAPTURES}) WHERE ilan_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ilan_no ORDER BY tarih DESC NULLS LAST, origin, origin_seq DESC) = 1
"""
