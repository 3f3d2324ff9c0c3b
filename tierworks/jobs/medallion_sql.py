"""DuckDB SQL reference queries for the ``medallion`` jobs."""

from tierworks.jobs.terms_sql import (
    VALIDATED_DEVICE_LINES,
    VALIDATED_SUBSCRIPTION_LINES,
    VALID_DEVICES,
    VALID_SUBSCRIPTIONS,
    IN_BRONZE,
    LANDING_CUTOFF,
    build_valid_lines_sql,
    wide_table,
)

TABLE_SIZES = f"""
WITH device_checks AS {VALIDATED_DEVICE_LINES}, subscription_checks AS {VALIDATED_SUBSCRIPTION_LINES},
    devices AS {build_valid_lines_sql("device_checks")}, subscriptions AS {build_valid_lines_sql("subscription_checks")}
SELECT 'silver' AS layer, 'devices' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS users
    FROM devices
UNION ALL SELECT 'silver', 'subscriptions', count(*), count(DISTINCT user_id) FROM subscriptions
UNION ALL SELECT 'bronze', 'devices', count(*), NULL FROM device_checks WHERE {IN_BRONZE}
UNION ALL SELECT 'bronze', 'subscriptions', count(*), NULL FROM subscription_checks WHERE {IN_BRONZE}
UNION ALL SELECT 'quarantine', 'devices', count(*), NULL
    FROM device_checks WHERE verdict IN ('malformed', 'bad_time')
UNION ALL SELECT 'quarantine', 'subscriptions', count(*), NULL
    FROM subscription_checks WHERE verdict IN ('malformed', 'bad_time')
UNION ALL SELECT 'gold', 'obt', count(*), count(DISTINCT user_id)
    FROM {wide_table("devices", "subscriptions")}
UNION ALL SELECT 'gold', 'partnerships', count(*), NULL
    FROM (SELECT DISTINCT payment_method FROM subscriptions)
UNION ALL SELECT 'gold', 'devices_count_by_users', count(*), count(user_id)
    FROM (SELECT DISTINCT user_id FROM devices)
UNION ALL SELECT 'gold', 'devices', count(*), count(DISTINCT user_id) FROM devices
"""

SIZES_AFTER_EACH_RUN = f"""
WITH devices AS (
    SELECT user_id, 0 AS run FROM device_records
    UNION ALL SELECT user_id, if(arrived_at < {LANDING_CUTOFF}, 1, 2) FROM {VALID_DEVICES}
), subscriptions AS (
    SELECT user_id, payment_method, 0 AS run FROM subscription_records
    UNION ALL SELECT user_id, payment_method, if(arrived_at < {LANDING_CUTOFF}, 1, 2)
    FROM {VALID_SUBSCRIPTIONS}
)
SELECT run_no,
    (SELECT count(*) FROM devices WHERE run = run_no) AS devices_added,
    (SELECT count(*) FROM subscriptions WHERE run = run_no) AS subscriptions_added,
    (SELECT count(*) FROM devices d JOIN subscriptions s USING (user_id)
        WHERE greatest(d.run, s.run) <= run_no) AS obt_rows,
    (SELECT count(DISTINCT [payment_method]) FROM subscriptions WHERE run <= run_no) AS partnership_rows,
    (SELECT count(DISTINCT [user_id]) FROM devices WHERE run <= run_no) AS rank_rows,
    (SELECT count(*) FROM devices WHERE run <= run_no) AS device_rows
FROM (VALUES (1), (2), (3)) runs(run_no)
"""

WIDE_TABLE_OF_LANDING = (
    f"SELECT * FROM {wide_table(VALID_DEVICES, VALID_SUBSCRIPTIONS)}"
)
