"""DuckDB SQL for the expected results of the ``upkeep`` jobs."""

from tierworks.jobs.terms_sql import (
    ALL_VALIDATED_LINES,
    ALL_RECORDS,
    IN_BRONZE,
    LANDING_CUTOFF,
    SILVER_CUTOFF,
)

_SILVER_COLUMNS = "source, user_id, payment_method"
_CORRECTION_TIME = "TIMESTAMPTZ '2024-03-06 06:00:00+00'"


def _build_table_sizes_sql(validated_lines: str, silver_rows: str) -> str:
    """Build SQL for the row and user counts of all ten tables, given the validated lines and silver rows."""
    return f"""(
    WITH loaded AS (FROM {validated_lines} WHERE {IN_BRONZE}), held AS (FROM {silver_rows}),
        sources(name) AS (VALUES ('device'), ('subscription')),
        d AS (FROM held WHERE source = 'device'), s AS (FROM held WHERE source = 'subscription')
    SELECT 'silver' AS layer, name || 's' AS table_name, count(source) AS row_count, count(DISTINCT user_id) AS users
        FROM sources LEFT JOIN held ON source = name GROUP BY name
    UNION ALL SELECT 'bronze', name || 's', count(source), NULL
        FROM sources LEFT JOIN loaded ON source = name GROUP BY name
    UNION ALL SELECT 'quarantine', name || 's', count(*) FILTER (verdict != 'good'), NULL
        FROM sources LEFT JOIN loaded ON source = name GROUP BY name
    UNION ALL SELECT 'gold', 'obt', count(*), count(DISTINCT user_id) FROM d JOIN s USING (user_id)
    UNION ALL SELECT 'gold', 'partnerships', count(DISTINCT [payment_method]), NULL FROM s
    UNION ALL SELECT 'gold', 'devices_count_by_users', count(DISTINCT [user_id]), count(DISTINCT user_id) FROM d
    UNION ALL SELECT 'gold', 'devices', count(*), count(DISTINCT user_id) FROM d)"""


def _build_valid_rows_sql(validated_lines: str) -> str:
    return f"(SELECT {_SILVER_COLUMNS} FROM {validated_lines} WHERE verdict = 'good')"


LOADS_SEEN_BY_READERS = f"""
SELECT stage_no, source, reader, silver_ingestion_time, count(*) AS records, count(DISTINCT user_id) AS users
FROM {ALL_RECORDS}, (VALUES (1), (2), (3), (4)) stages(stage_no), (VALUES ('table'), ('stream')) readers(reader)
WHERE stage_no >= 3 OR silver_ingestion_time < {SILVER_CUTOFF} GROUP BY ALL
"""

SIZES_DURING_MAINTENANCE = f"""
WITH lines AS {ALL_VALIDATED_LINES},
    early AS (FROM lines WHERE arrived_at < {LANDING_CUTOFF}),
    late AS (FROM lines WHERE arrived_at >= {LANDING_CUTOFF}),
    appended AS (
        SELECT {_SILVER_COLUMNS}, bronze_ingestion_time, silver_ingestion_time FROM {ALL_RECORDS}
        UNION ALL SELECT *, {LANDING_CUTOFF}, {LANDING_CUTOFF} FROM {_build_valid_rows_sql("early")}),
    repaired AS (
        SELECT {_SILVER_COLUMNS} FROM appended
        QUALIFY silver_ingestion_time = min(silver_ingestion_time) OVER (PARTITION BY source, bronze_ingestion_time))
SELECT 1 AS stage_no, * FROM {_build_table_sizes_sql("early", "appended")}
UNION ALL SELECT unnest([2, 3]), * FROM {_build_table_sizes_sql("early", "repaired")}
UNION ALL SELECT 4, * FROM {_build_table_sizes_sql("lines", f"(FROM repaired UNION ALL FROM {_build_valid_rows_sql('late')})")}
"""

SIZES_AROUND_ROLLBACK = f"""
WITH lines AS {ALL_VALIDATED_LINES}, remaining AS (
    SELECT *, epoch_us(max(arrived_at) OVER (PARTITION BY source, file_name)) - epoch_us({LANDING_CUTOFF}) AS lead
    FROM lines QUALIFY lead < -86400000000 OR lead >= 0)
SELECT layer, table_name, whole.row_count AS rows_before, rest.row_count AS rows_after, whole.row_count AS rows_reloaded
FROM {_build_table_sizes_sql("lines", _build_valid_rows_sql("lines"))} whole
JOIN {_build_table_sizes_sql("remaining", _build_valid_rows_sql("remaining"))} rest USING (layer, table_name)
"""

VALIDATION_RESULTS_AFTER_BACKFILL = rf"""
WITH lines AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS day, day BETWEEN '2024-03-03' AND '2024-03-04' AS again,
        CASE WHEN regexp_full_match(dt_current_timestamp, '-?[0-9]+|[0-9]+\.[0-9]{{3}}')
            THEN TRY_CAST(replace(dt_current_timestamp, '.', '') AS BIGINT) END AS millis
    FROM {ALL_VALIDATED_LINES} WHERE {IN_BRONZE}
), judged AS (
    SELECT * REPLACE (CASE WHEN NOT again OR verdict = 'malformed' THEN verdict
        WHEN dt_current_timestamp IS NULL OR millis BETWEEN 1577836800000 AND epoch_ms({_CORRECTION_TIME}) THEN 'good'
        ELSE 'bad_time' END AS verdict), day + INTERVAL 6 HOUR AS bronze_ingestion_time
    FROM lines)
SELECT source, verdict, bronze_ingestion_time, id, uid, user_id, millis AS dt_current_timestamp,
    if(again, make_timestamp(epoch_us({_CORRECTION_TIME})), bronze_ingestion_time) AS silver_ingestion_time
FROM judged WHERE verdict = 'good'
UNION ALL BY NAME SELECT source, verdict, bronze_ingestion_time FROM judged WHERE verdict != 'good'
"""

SIZES_AROUND_ERASURE = f"""
WITH lines AS {ALL_VALIDATED_LINES}, erased AS (SELECT user_id AS gone FROM erasure_requests),
    silver AS (SELECT {_SILVER_COLUMNS} FROM {ALL_RECORDS} UNION ALL FROM {_build_valid_rows_sql("lines")}),
    other_silver AS (FROM silver ANTI JOIN erased ON user_id = gone),
    other_lines AS (FROM lines WHERE NOT list_has_any(
        if(verdict = 'malformed', regexp_extract_all(raw_line, '"user_id" *: *"?(-?[0-9]+)', 1), [user_id::VARCHAR]),
        (SELECT coalesce(list(gone::VARCHAR), []) FROM erased WHERE gone IS NOT NULL)))
SELECT layer, table_name, whole.row_count AS rows_before, rest.row_count AS rows_after, CASE table_name
    WHEN 'partnerships' THEN (SELECT count(*) FROM other_silver WHERE source = 'subscription')
    WHEN 'devices_count_by_users' THEN (SELECT coalesce(sum(place), 0)::BIGINT FROM (
        SELECT rank() OVER (ORDER BY count(*) DESC) AS place
        FROM other_silver WHERE source = 'device' GROUP BY user_id))
    END AS total_after
FROM {_build_table_sizes_sql("lines", "silver")} whole JOIN {_build_table_sizes_sql("other_lines", "other_silver")} rest USING (layer, table_name)
"""
