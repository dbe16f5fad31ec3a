"""DuckDB SQL reference queries for the request jobs that do not require a model."""

from flatgauge.plans.features_sql import ONE_HOT_CATEGORIES
from flatgauge.plans.inputs_sql import (
    AMENITIES,
    DERIVED_FEATURES,
    ENGINEERED,
    FLOOR_AND_AGE_FEATURES,
    PLAIN_FEATURES,
    PRICED,
    TRANSFORMED,
    unpivot_outer_sql,
    unpivot_sql,
    render_per_column,
    strip_sql,
)

_CODE_COLUMNS = "bina_yasi, bulundugu_kat, kat_sayisi"
_INTEGER_COLUMNS = f"oda_sayisi, salon_sayisi, banyo_sayisi, {_CODE_COLUMNS}"
_MEMBER_TEXT = strip_sql("(body ->> '@')")
_NUMBER = rf"""
    CASE WHEN json_type(body, '@') = 'BOOLEAN' THEN (body ->> '@')::BOOLEAN::INT::VARCHAR
         WHEN regexp_full_match({_MEMBER_TEXT}, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN {_MEMBER_TEXT} END AS @"""
_DOUBLE = (
    "CASE WHEN isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END AS @"
)
_BIGINT = "CASE WHEN try_cast(@ AS DOUBLE) % 1 = 0 THEN try_cast(@ AS BIGINT) END AS @"
_BOOLEAN = """
    CASE WHEN json_type(body, '@') IN ('BOOLEAN', 'VARCHAR')
         THEN CASE WHEN lower(body ->> '@') IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                   WHEN lower(body ->> '@') IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END
         ELSE CASE try_cast(body ->> '@' AS DOUBLE) WHEN 1 THEN true WHEN 0 THEN false END END AS @"""
_STRING = "CASE WHEN json_type(body, '@') = 'VARCHAR' THEN body ->> '@' END AS @"

PARSED_REQUESTS = f"""
WITH bodies AS (
    SELECT request_id,
           CASE WHEN json_valid(body_json) AND ltrim(body_json, E' \\t\\r\\n')[1] = '{{' THEN body_json END AS body
    FROM (SELECT DISTINCT * FROM price_requests))
SELECT request_id, body IS NOT NULL AS well_formed, {render_per_column("net_m2, oda_sayisi", _DOUBLE)},
       {render_per_column("salon_sayisi", _BIGINT)}, {render_per_column("banyo_sayisi", _DOUBLE)}, {render_per_column(_CODE_COLUMNS, _BIGINT)},
       {render_per_column(AMENITIES, _BOOLEAN)}, {render_per_column("isinma, mahalle", _STRING)}
FROM (SELECT *, {render_per_column(f"net_m2, {_INTEGER_COLUMNS}", _NUMBER)} FROM bodies)
"""

_IS_OFFERED = "(@ IN (SELECT option_label FROM form_options WHERE field_name = '@'))"


def _validate_sql(source: str) -> str:
    return f"""
        SELECT * EXCLUDE (failed),
               CASE WHEN NOT well_formed THEN ['malformed'] WHEN len(failed) > 0 THEN failed
                    WHEN bulundugu_kat > kat_sayisi THEN ['floor_above_total']
                    WHEN oda_sayisi + salon_sayisi <= 0 THEN ['no_rooms'] ELSE [] END AS violations,
               len(violations) = 0 AS accepted
        FROM (SELECT *, list_sort(list_distinct([
                     CASE WHEN (net_m2 > 0) IS NOT TRUE THEN 'net_m2' END,
                     {render_per_column(_INTEGER_COLUMNS, "CASE WHEN (@ >= 0) IS NOT TRUE THEN '@' END")},
                     {render_per_column(AMENITIES, "CASE WHEN @ IS NULL THEN '@' END")},
                     {render_per_column("isinma, mahalle", f"CASE WHEN {_IS_OFFERED} IS NOT TRUE THEN '@' END")}])) AS failed
              FROM ({source}))"""


def _serving_features_sql(source: str) -> str:
    return f"""
        SELECT *, oda_sayisi + salon_sayisi AS toplam_oda,
               CASE WHEN toplam_oda > 0 THEN net_m2 / toplam_oda ELSE 0 END AS m2_per_room,
               CASE WHEN net_m2 > 0 THEN toplam_oda / net_m2 ELSE 0 END AS room_density,
               CASE WHEN toplam_oda > 0 THEN banyo_sayisi / toplam_oda ELSE 0 END AS bath_per_room,
               {FLOOR_AND_AGE_FEATURES}
        FROM ({source})"""


_ACCEPTED = _serving_features_sql(
    f"FROM ({_validate_sql(PARSED_REQUESTS)}) WHERE accepted"
)
_LISTINGS_AS_REQUESTS = f"""
SELECT * EXCLUDE (toplam_oda), true AS well_formed, isinma_dummy[8:] AS isinma, mahalle_dummy[9:] AS mahalle
FROM ({TRANSFORMED})
"""

REQUEST_VERDICTS = (
    f"SELECT request_id, accepted, violations FROM ({_validate_sql(PARSED_REQUESTS)})"
)

REQUEST_FEATURES = f"""
WITH categories AS ({ONE_HOT_CATEGORIES})
SELECT request_id, toplam_oda, {DERIVED_FEATURES},
       {render_per_column("isinma, mahalle", "(SELECT position_no FROM categories WHERE column_name = '@_' || @) AS @_position")}
FROM ({_ACCEPTED})
"""

_MISMATCH_TEMPLATE = """
    CASE WHEN (served.@ IS NOT DISTINCT FROM trained.@ OR abs(served.@ - trained.@) <= 1e-9 * abs(trained.@))
              IS NOT TRUE THEN '@' END"""

TRAIN_SERVE_PARITY = f"""
SELECT seq, accepted, violations,
       CASE WHEN {render_per_column(f"net_m2, {_INTEGER_COLUMNS}", "served.@ IS NOT NULL", " AND ")}
            THEN list_sort(list_distinct([{render_per_column(f"toplam_oda, {DERIVED_FEATURES}", _MISMATCH_TEMPLATE)}])) END AS differing
FROM ({_serving_features_sql(_validate_sql(_LISTINGS_AS_REQUESTS))}) served JOIN ({ENGINEERED}) trained USING (seq)
"""


def _option_count_sql(source: str) -> str:
    return f"""
        SELECT count(*) FROM ({unpivot_sql(source, f"{_CODE_COLUMNS}, isinma, mahalle", "VARCHAR")})
        WHERE column_name = field_name
          AND v = CASE WHEN field_name IN ('isinma', 'mahalle') THEN option_label ELSE ordinal_code::VARCHAR END"""


FORM_OPTION_COVERAGE = f"""
SELECT *, n_requests > 0 AND n_listings = 0 AS is_untrained
FROM (SELECT *, ({_option_count_sql(_LISTINGS_AS_REQUESTS)}) AS n_listings,
             ({_option_count_sql(_ACCEPTED)}) AS n_requests
      FROM form_options)
"""


def _feature_moments_sql(source: str, prefix: str) -> str:
    return f"""
        SELECT column_name AS feature, count(v) AS {prefix}_n, avg(v) AS {prefix}_mean, stddev_samp(v) AS {prefix}_std
        {unpivot_outer_sql(source, PLAIN_FEATURES, "DOUBLE")} GROUP BY column_name"""


REQUEST_FEATURE_SHIFT = f"""
SELECT *, (request_mean - train_mean) / nullif(train_std, 0) AS mean_shift
FROM ({_feature_moments_sql(PRICED, "train")}) JOIN ({_feature_moments_sql(_ACCEPTED, "request")}) USING (feature)
"""
