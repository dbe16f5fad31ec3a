"""DuckDB reference queries for the encoding and feature jobs."""

from flatgauge.plans.inputs_sql import (
    AMENITIES,
    CATEGORY_COLUMNS,
    CLEANED,
    DERIVED_FEATURES,
    ENGINEERED,
    FEED,
    PLAIN_FEATURES,
    PRICED,
    TRANSFORMED,
    unpivot_outer_sql,
    unpivot_sql,
    correlation,
    render_per_column,
    strip_sql,
    transform_sql,
    deduplicate_sql,
)
from flatgauge.plans.prices_sql import DUMMY_PRICE_IMPACT

TRANSFORMED_LISTINGS = TRANSFORMED
ENGINEERED_LISTINGS = ENGINEERED

ONE_HOT_CATEGORIES = f"""
SELECT family, category, family || '_' || category AS column_name,
       (row_number() OVER (PARTITION BY family ORDER BY category) - 1)::INT AS position_no, n_rows
FROM ({DUMMY_PRICE_IMPACT})
"""

_MAPPED_COLUMNS = (
    f"oda_sayisi, isinma, bina_yasi, kat_sayisi, bulundugu_kat, {AMENITIES}"
)

UNMAPPED_VALUES = f"""
SELECT column_name, raw.v AS raw_value, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_nulls
FROM ({unpivot_sql(CLEANED, _MAPPED_COLUMNS, "VARCHAR", "seq")}) raw
JOIN ({unpivot_sql(f"SELECT *, isinma_dummy AS isinma FROM ({TRANSFORMED})", _MAPPED_COLUMNS, "VARCHAR", "seq")}) encoded
     USING (seq, column_name)
WHERE encoded.v IS NULL GROUP BY column_name, raw.v QUALIFY raw.v IS NOT NULL
"""

SPELLING_VARIANTS = f"""
SELECT column_name, v AS raw_value, count(*) AS n, first(v) OVER alike AS usual_value,
       first(count(*)) OVER alike AS n_usual
FROM ({unpivot_sql(CLEANED, CATEGORY_COLUMNS, "VARCHAR")}) WHERE v IS NOT NULL GROUP BY column_name, v
WINDOW alike AS (PARTITION BY column_name, lower(translate(nfc_normalize({strip_sql("v")}), 'Iİ', 'ıi'))
                 ORDER BY count(*) DESC, v)
QUALIFY v <> usual_value
"""

ROOM_NOTATION = rf"""
WITH notation AS (
    SELECT seq, oda_sayisi AS raw_label, regexp_replace(oda_sayisi, '^Stüdyo \((.*)\)$', '\1') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9][0-9]?(\.5)?\+[0-9][0-9]?') THEN split(bare, '+') END AS parts
    FROM ({CLEANED}))
SELECT seq, raw_label, parts[1]::DOUBLE AS oda_sayisi, parts[2]::INT AS salon_sayisi,
       oda_sayisi + salon_sayisi AS toplam_oda, (raw_label IN (SELECT raw_label FROM room_layouts)) IS TRUE AS is_known
FROM notation
"""

CORRECTED_FLOOR_FEATURES = f"""
WITH floors AS (
    SELECT old.*, CASE WHEN {strip_sql("raw.bulundugu_kat")} = '30 ve üzeri' THEN 8 ELSE old.bulundugu_kat END AS code
    FROM ({ENGINEERED}) old JOIN listings raw USING (seq))
SELECT seq, code AS bulundugu_kat, kat_sayisi, code / nullif(kat_sayisi, 0) AS floor_ratio,
       ((code = kat_sayisi) IS TRUE)::INT AS is_top_floor, ((code = 1) IS TRUE)::INT AS is_ground_floor,
       code IS DISTINCT FROM floors.bulundugu_kat OR ((code = 1) IS TRUE)::INT <> floors.is_ground_floor AS changed
FROM floors
"""

NEW_FEATURE_STATS = f"""
SELECT column_name AS feature, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, max(v) AS max_value,
       count(present) - count(v) AS n_null
{unpivot_outer_sql(ENGINEERED, f"fiyat_log, {DERIVED_FEATURES}", "DOUBLE")} GROUP BY column_name
"""

STACKED_ONE_HOT_COUNTS = f"""
WITH stack AS (
    SELECT 'scrape' AS side, * FROM ({TRANSFORMED})
    UNION ALL SELECT 'feed', * FROM ({transform_sql(deduplicate_sql(FEED, "feed_seq"), "feed_seq")})),
per_side AS (
    SELECT column_name, side, count(*) AS n, min(side_rows) AS side_rows
    FROM (SELECT side, side_rows, unnest([isinma_dummy, mahalle_dummy]) AS column_name
          FROM (SELECT *, count(*) OVER (PARTITION BY side) AS side_rows FROM stack))
    WHERE column_name IS NOT NULL GROUP BY column_name, side)
SELECT column_name, CASE count(*) WHEN 2 THEN 'both' ELSE min(side) END AS found_in, sum(n)::BIGINT AS n_true,
       sum(side_rows - n)::BIGINT AS n_false, ((SELECT count(*) FROM stack) - sum(side_rows))::BIGINT AS n_null
FROM per_side GROUP BY column_name
"""

_CORRELATION_COLUMNS = f"fiyat_log, {PLAIN_FEATURES}"

FEATURE_CORRELATIONS = f"""
WITH one_hot AS (SELECT coalesce(list(column_name), []) AS names FROM ({ONE_HOT_CATEGORIES})),
names AS (SELECT unnest([{render_per_column(_CORRELATION_COLUMNS, "'@'")}] || names) AS name FROM one_hot),
numbers AS (
    SELECT seq, unnest([{render_per_column(_CORRELATION_COLUMNS, "'@'")}] || names) AS name,
           unnest([{render_per_column(_CORRELATION_COLUMNS, "@::DOUBLE")}]
                  || [((x IN (isinma_dummy, mahalle_dummy)) IS TRUE)::DOUBLE FOR x IN names]) AS v
    FROM (SELECT *, (FROM one_hot) AS names FROM ({PRICED}))),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n, {correlation("a.v", "b.v")} AS r
    FROM numbers a JOIN numbers b ON a.seq = b.seq AND a.name < b.name GROUP BY a.name, b.name)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, r, (abs(r) > 0.7) IS TRUE AS is_high
FROM names a JOIN names b ON a.name < b.name LEFT JOIN measured ON column_a = a.name AND column_b = b.name
"""
