"""DuckDB SQL reference queries for the ``gold`` jobs."""

from tierworks.jobs.terms_sql import (
    DATED_DEVICES,
    VALID_SUBSCRIPTIONS,
    RUN_TIME,
    SILVER_CUTOFF,
    WIDE_COLUMNS,
    build_device_ranking_sql,
    wide_table,
)

_AUDIT_COLUMNS = f"{RUN_TIME} AS gold_ingestion_time, DATE '2024-03-05' AS date"
_DEVICES_BEFORE_CUTOFF = (
    f"(SELECT * FROM device_records WHERE silver_ingestion_time < {SILVER_CUTOFF})"
)

WIDE_TABLE = f"SELECT *, {_AUDIT_COLUMNS} FROM {wide_table('device_records', 'subscription_records')}"

PURCHASES_BY_METHOD = f"""
SELECT count(*) AS purchases_per_user_id, payment_method, {_AUDIT_COLUMNS}
FROM subscription_records GROUP BY payment_method
"""

DEVICE_RANKING = (
    f"SELECT *, {_AUDIT_COLUMNS} FROM {build_device_ranking_sql('device_records')}"
)

DEVICES_BY_DAY = f"SELECT *, {RUN_TIME} AS gold_ingestion_time FROM {DATED_DEVICES}"

TOP_METHODS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, payment_method NULLS LAST))::INT AS position,
    payment_method, count(*) AS purchases_per_user_id
FROM subscription_records GROUP BY payment_method QUALIFY position <= 20
"""

DEVICES_IN_RANGE = f"SELECT * FROM {DATED_DEVICES} WHERE dt_current BETWEEN '2023-12-25' AND '2024-01-07'"

PARTITION_SIZES = f"""
SELECT table_name, partition_date, count(*) AS row_count FROM (
    SELECT 'obt' AS table_name, date AS partition_date FROM ({WIDE_TABLE})
    UNION ALL SELECT 'partnerships', date FROM ({PURCHASES_BY_METHOD})
    UNION ALL SELECT 'devices_count_by_users', date FROM ({DEVICE_RANKING})
    UNION ALL SELECT 'devices', dt_current FROM {DATED_DEVICES})
GROUP BY ALL
"""

RANK_CHANGES = f"""
SELECT latest.user_id, earlier.device_count AS old_device_count, earlier.rank AS old_rank,
    latest.device_count, latest.rank, earlier.rank - latest.rank AS rank_gain
FROM {build_device_ranking_sql("device_records")} latest
LEFT JOIN {build_device_ranking_sql(_DEVICES_BEFORE_CUTOFF)} earlier ON latest.user_id IS NOT DISTINCT FROM earlier.user_id
"""

RETAINED_SNAPSHOTS = """
WITH purchases AS (
    SELECT payment_method, timezone('UTC', silver_ingestion_time)::DATE AS loaded FROM subscription_records
), kept AS (
    SELECT DISTINCT loaded AS date FROM purchases WHERE loaded >= (SELECT max(loaded) - 29 FROM purchases)
)
SELECT date, payment_method, count(*) AS purchases_per_user_id
FROM kept JOIN purchases ON loaded <= date GROUP BY ALL
"""

REFRESHED_DAYS = f"""
SELECT dt_current, count(*) FILTER (silver_ingestion_time < {SILVER_CUTOFF}) AS rows_before,
    count(*) AS rows_after, rows_after > rows_before AS refreshed
FROM {DATED_DEVICES} GROUP BY dt_current
"""

PAIRS_BY_REFRESH = f"""
SELECT {WIDE_COLUMNS},
    if(greatest(d.silver_ingestion_time, s.silver_ingestion_time) < {SILVER_CUTOFF}, 1, 2) AS refresh_no
FROM device_records d JOIN subscription_records s USING (user_id)
"""

MERGED_PURCHASE_COUNTS = f"""
SELECT payment_method, count(*) AS purchases_per_user_id, count(*) FILTER (landed) AS added FROM (
    SELECT payment_method, false AS landed FROM subscription_records
    UNION ALL SELECT payment_method, true FROM {VALID_SUBSCRIPTIONS})
GROUP BY payment_method
"""

_IS_BEFORE_CUTOFF = f"silver_ingestion_time < {SILVER_CUTOFF}"

FRESHNESS = "\nUNION ALL\n".join(
    f"""SELECT '{table_name}' AS table_name, coalesce(sum(due), 0)::BIGINT AS silver_total,
    coalesce(sum(held), 0)::BIGINT AS gold_total, count(*) AS group_count,
    count(*) FILTER (held < due) AS stale_groups
    FROM (SELECT count(*) AS due, count(*) FILTER ({is_published}) AS held FROM {relation} GROUP BY {group_key})"""
    for table_name, relation, group_key, is_published in [
        ("obt", f"({PAIRS_BY_REFRESH})", "user_id", "refresh_no = 1"),
        ("partnerships", "subscription_records", "payment_method", _IS_BEFORE_CUTOFF),
        ("devices_count_by_users", "device_records", "user_id", _IS_BEFORE_CUTOFF),
        ("devices", DATED_DEVICES, "dt_current", _IS_BEFORE_CUTOFF),
    ]
)
