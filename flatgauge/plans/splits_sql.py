"""DuckDB SQL reference query for the expected train/test split sizes."""

from flatgauge.plans.inputs_sql import CLEANED

SPLIT_BALANCE = f"""
WITH strata AS (
    SELECT stratum, count(*) AS m, (sum(count(*)) OVER ())::BIGINT AS n, n - (n + 4) // 5 AS t
    FROM (SELECT coalesce(mahalle, min(mahalle) OVER ()) AS stratum FROM ({CLEANED}) WHERE fiyat >= 0)
    GROUP BY stratum),
quotas AS (
    SELECT *, m * t // n + (row_number() OVER (ORDER BY m * t % n DESC, stratum) <= t - sum(m * t // n) OVER ())::INT
              AS n_train
    FROM strata)
SELECT stratum, m AS n_all, n_train, m - n_train AS n_test, 100 * m / n AS all_pct,
       100 * n_train / nullif(t, 0) AS train_pct, 100 * n_test / nullif(n - t, 0) AS test_pct
FROM quotas
"""
