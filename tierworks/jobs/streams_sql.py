"""DuckDB SQL for the expected results of the ``streams`` jobs. Results are independent of batch boundaries."""

from tierworks.jobs.terms_sql import (
    DATED_DEVICES,
    DEVICE_FIELDS,
    VALID_DEVICES,
    VALID_SUBSCRIPTIONS,
    RECORD_DAY,
    build_device_ranking_sql,
    build_latest_first_ordering,
    wide_table,
)

VALID_DEVICE_LINES = f"SELECT {DEVICE_FIELDS} FROM {VALID_DEVICES}"

LANDED_PURCHASES = f"""
SELECT payment_method, count(*) AS purchases_per_user_id FROM {VALID_SUBSCRIPTIONS} GROUP BY payment_method
"""

DEVICE_RANKING = f"SELECT * FROM {build_device_ranking_sql('device_records')}"

DEVICES_BY_DAY = f"SELECT * FROM {DATED_DEVICES}"

WIDE_TABLE = f"SELECT * FROM {wide_table('device_records', 'subscription_records')}"

DAILY_COUNTS = f"""
SELECT {RECORD_DAY} AS dt_current, platform, count(*) AS records,
    count(DISTINCT id) + count(*) FILTER (id IS NULL) AS unique_records
FROM device_records GROUP BY ALL
"""

CURRENT_DEVICES = f"""
SELECT {DEVICE_FIELDS}, count(*) OVER (PARTITION BY uid) AS reports FROM device_records WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {build_latest_first_ordering(DEVICE_FIELDS)}) = 1
"""

PURCHASES_BY_METHOD = """
SELECT payment_method, count(*) AS purchases_per_user_id FROM subscription_records GROUP BY payment_method
"""
