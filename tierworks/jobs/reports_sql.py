"""DuckDB SQL for the expected results of the ``reports`` jobs."""

from tierworks.jobs.terms_sql import (
    ALL_RECORDS,
    DATED_DEVICES,
    RECORD_DAY,
    build_device_ranking_sql,
    wide_table,
)

FANOUT_BY_USER = f"""
SELECT *, obt_rows / nullif(sum(obt_rows) OVER (), 0) AS obt_share FROM (
    SELECT user_id, count(*) FILTER (source = 'device') AS device_rows,
        count(*) FILTER (source = 'subscription') AS subscription_rows,
        device_rows * subscription_rows AS obt_rows
    FROM {ALL_RECORDS} WHERE user_id IS NOT NULL GROUP BY user_id)
"""

UNMATCHED_RECORDS = f"""
SELECT source, id, uid, user_id, dt_current_timestamp, if(user_id IS NULL, 'null_user', 'no_match') AS reason
FROM {ALL_RECORDS} own
WHERE NOT EXISTS (
    SELECT 1 FROM {ALL_RECORDS} other WHERE other.user_id = own.user_id AND other.source != own.source)
"""

SEGMENT_COUNTS = f"""
SELECT manufacturer, plan, count(*) AS obt_rows, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (status = 'Active') AS active_users
FROM {wide_table("device_records", "subscription_records")} GROUP BY ALL
"""

USER_SUMMARIES = """
WITH fleets AS (
    SELECT user_id, count(*) AS device_rows, count(DISTINCT uid) AS devices, max(version) AS max_version
    FROM device_records GROUP BY user_id
), platforms AS (
    SELECT user_id, platform AS top_platform FROM device_records WHERE platform IS NOT NULL
    GROUP BY user_id, platform
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, platform) = 1
), purchases AS (
    SELECT user_id, count(*) AS subscription_rows, count(DISTINCT uid) AS subscriptions,
        count(DISTINCT payment_method) AS payment_methods,
        count(*) FILTER (status = 'Active') / count(*) AS active_share
    FROM subscription_records GROUP BY user_id
)
SELECT * FROM fleets LEFT JOIN platforms USING (user_id) JOIN purchases USING (user_id)
"""

SUBSCRIPTION_AT_DEVICE_TIME = """
SELECT d.id AS device_id, d.user_id, platform, serial_number, d.dt_current_timestamp AS device_time_ms,
    s.id AS subscription_id, s.dt_current_timestamp AS subscription_time_ms, plan, status, payment_method
FROM (SELECT *, row_number() OVER () AS record FROM device_records) d
LEFT JOIN subscription_records s ON d.user_id = s.user_id AND s.dt_current_timestamp <= d.dt_current_timestamp
QUALIFY row_number() OVER (
    PARTITION BY record
    ORDER BY s.dt_current_timestamp DESC, s.id DESC NULLS LAST, plan DESC NULLS LAST, status DESC NULLS LAST,
        payment_method DESC NULLS LAST) = 1
"""

TOP_USERS_BY_PLATFORM = """
SELECT platform, user_id, count(*) AS device_count,
    (rank() OVER (PARTITION BY platform ORDER BY count(*) DESC))::INT AS rank
FROM device_records GROUP BY platform, user_id QUALIFY rank <= 10
"""

USERS_BY_DEVICE_COUNT = f"""
SELECT device_count, count(*) AS users, rank,
    sum(count(*)) OVER (ORDER BY rank) / sum(count(*)) OVER () AS top_user_share,
    sum(sum(device_count)) OVER (ORDER BY rank) / sum(sum(device_count)) OVER () AS top_record_share
FROM {build_device_ranking_sql("device_records")} GROUP BY device_count, rank
"""

DAILY_ACTIVITY = f"""
WITH dated AS (SELECT user_id, dt_current FROM {DATED_DEVICES} WHERE dt_current IS NOT NULL),
    firsts AS (SELECT user_id, min(dt_current) AS first_day FROM dated GROUP BY user_id)
SELECT dt_current, count(*) AS records, count(DISTINCT user_id) AS users,
    (SELECT count(user_id) FROM firsts WHERE first_day = today.dt_current) AS new_users,
    (SELECT count(DISTINCT user_id) FROM dated
        WHERE dated.dt_current BETWEEN today.dt_current - 6 AND today.dt_current) AS users_7d
FROM dated today GROUP BY dt_current
"""

ACCOUNT_GROUPS = """
WITH RECURSIVE users AS (
    SELECT user_id, count(*) AS device_rows FROM device_records WHERE user_id IS NOT NULL GROUP BY user_id
), serials AS (
    SELECT DISTINCT user_id, serial_number FROM device_records
    WHERE user_id IS NOT NULL AND serial_number NOT IN ('', 'UNKNOWN', '00000000000000')
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM serials a JOIN serials b USING (serial_number)
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM users
    UNION SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users,
    (sum(device_rows) OVER (PARTITION BY group_id))::BIGINT AS group_device_rows
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id) JOIN users USING (user_id)
"""

MONTHLY_PURCHASES = f"""
WITH counts AS (
    SELECT date_trunc('month', {RECORD_DAY})::DATE AS month_start, payment_method, count(*) AS purchases
    FROM subscription_records WHERE month_start IS NOT NULL GROUP BY ALL
)
SELECT c.*, c.purchases / sum(c.purchases) OVER (PARTITION BY c.month_start) AS share,
    (rank() OVER (PARTITION BY c.month_start ORDER BY c.purchases DESC))::INT AS rank,
    c.purchases - coalesce(earlier.purchases, 0) AS purchases_change
FROM counts c LEFT JOIN counts earlier ON earlier.payment_method IS NOT DISTINCT FROM c.payment_method
    AND earlier.month_start + INTERVAL 1 MONTH = c.month_start
"""

PURCHASES_PER_USER = """
SELECT payment_method, sum(bought)::BIGINT AS purchases, count(*) AS users, avg(bought) AS purchases_per_user,
    count(*) FILTER (bought >= 2) AS repeat_users, max(bought) AS max_purchases
FROM (
    SELECT payment_method, user_id, count(*) AS bought FROM subscription_records
    WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY payment_method
"""


def _build_state_changes_sql(
    relation: str, key_column: str, *state_columns: str
) -> str:
    dedup_ordering = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("id", *state_columns)
    )
    return f"""(
    SELECT *, row_number() OVER history AS report_no,
        {", ".join(f"lag({name}) OVER history AS old_{name}" for name in state_columns)}
    FROM (
        SELECT *, {RECORD_DAY} AS change_date FROM {relation} WHERE {key_column} IS NOT NULL AND change_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key_column}, dt_current_timestamp ORDER BY {dedup_ordering}) = 1)
    WINDOW history AS (PARTITION BY {key_column} ORDER BY dt_current_timestamp)
    QUALIFY report_no = 1 OR {" OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in state_columns)})"""


STATUS_TRANSITIONS = f"""
SELECT date_trunc('month', change_date)::DATE AS month_start, old_status AS from_status, status AS to_status,
    count(*) AS transitions, count(DISTINCT uid) AS subscriptions
FROM {_build_state_changes_sql("subscription_records", "uid", "status")} WHERE report_no > 1 GROUP BY ALL
"""

ACTIVE_SUBSCRIPTIONS = f"""
WITH periods AS (
    SELECT plan, status, change_date AS first_day,
        lead(change_date) OVER (PARTITION BY uid ORDER BY dt_current_timestamp) AS last_day
    FROM {_build_state_changes_sql("subscription_records", "uid", "plan", "status")} QUALIFY status = 'Active'
), days AS (SELECT plan, first_day AS day FROM periods UNION SELECT plan, last_day FROM periods)
SELECT days.plan, day AS change_date, count(*) FILTER (first_day = day) AS started,
    count(*) FILTER (last_day = day) AS ended,
    count(*) FILTER (last_day > day OR last_day IS NULL) AS active_subscriptions
FROM days JOIN periods ON days.plan IS NOT DISTINCT FROM periods.plan AND first_day <= day GROUP BY ALL
"""

_OWNED_DEVICES = """(
    SELECT * FROM device_records
    WHERE user_id IS NOT NULL AND serial_number NOT IN ('', 'UNKNOWN', '00000000000000'))"""

OWNER_CHANGES = f"""
SELECT serial_number, dt_current_timestamp AS changed_at_ms, old_user_id AS from_user_id, user_id AS to_user_id
FROM {_build_state_changes_sql(_OWNED_DEVICES, "serial_number", "user_id")} WHERE report_no > 1
"""
