"""DuckDB reference SQL for the final output of the request monitoring stream."""

from flatgauge.plans.serving_sql import REQUEST_VERDICTS

HOURLY_REQUEST_OUTCOMES = f"""
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, outcome,
       count(*) AS n_requests
FROM (SELECT received_at, unnest(CASE WHEN accepted THEN ['accepted'] ELSE violations END) AS outcome
      FROM ({REQUEST_VERDICTS}) JOIN (SELECT DISTINCT request_id, received_at FROM price_requests) USING (request_id))
GROUP BY hour_start, outcome
"""
