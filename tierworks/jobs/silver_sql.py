"""DuckDB SQL for the expected results of the ``silver`` jobs."""

from tierworks.jobs.terms_sql import (
    ALL_RECORDS,
    DEVICE_FIELDS,
    VALID_DEVICES,
    VALID_SUBSCRIPTIONS,
    SUBSCRIPTION_FIELDS,
    build_latest_first_ordering,
)

DEDUPLICATED_DEVICE_LOADS = """
SELECT * FROM device_records
QUALIFY silver_ingestion_time = min(silver_ingestion_time) OVER (PARTITION BY bronze_ingestion_time)
"""

UNCHANGED_SUBSCRIPTIONS = "SELECT * FROM subscription_records"

MERGED_DEVICES = f"""
SELECT {DEVICE_FIELDS}, false AS inserted FROM device_records
UNION ALL
SELECT *, true FROM (
    SELECT {DEVICE_FIELDS} FROM {VALID_DEVICES} EXCEPT SELECT {DEVICE_FIELDS} FROM device_records)
"""

CURRENT_SUBSCRIPTIONS = f"""
SELECT * FROM (
    SELECT {SUBSCRIPTION_FIELDS} FROM subscription_records
    UNION ALL SELECT {SUBSCRIPTION_FIELDS} FROM {VALID_SUBSCRIPTIONS})
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {build_latest_first_ordering(SUBSCRIPTION_FIELDS)}) = 1
"""

STATUS_PERIODS = """
WITH reports AS (
    SELECT uid, plan, status, dt_current_timestamp AS valid_from_ms FROM subscription_records
    WHERE uid IS NOT NULL AND dt_current_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid, dt_current_timestamp
        ORDER BY id DESC NULLS LAST, plan DESC NULLS LAST, status DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM reports WINDOW history AS (PARTITION BY uid ORDER BY valid_from_ms)
    QUALIFY row_number() OVER history = 1 OR plan IS DISTINCT FROM lag(plan) OVER history
        OR status IS DISTINCT FROM lag(status) OVER history
)
SELECT uid, (row_number() OVER history)::INT AS period_no, plan, status, valid_from_ms,
    lead(valid_from_ms) OVER history AS valid_to_ms, lead(valid_from_ms) OVER history IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY uid ORDER BY valid_from_ms)
"""

USER_KEYS = f"""
SELECT user_id, row_number() OVER (ORDER BY min(silver_ingestion_time), user_id) AS user_key,
    min(silver_ingestion_time) AS first_seen
FROM {ALL_RECORDS} WHERE user_id IS NOT NULL GROUP BY user_id
"""
