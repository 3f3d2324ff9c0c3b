"""DuckDB SQL reference queries for the ``loading`` jobs."""

from tierworks.jobs.terms_sql import (
    ALL_VALIDATED_LINES,
    VALIDATED_DEVICE_LINES,
    VALIDATED_SUBSCRIPTION_LINES,
    DEVICE_FIELDS,
    VALID_DEVICES,
    IN_BRONZE,
    LANDING_CUTOFF,
    RUN_TIME,
    SUBSCRIPTION_FIELDS,
    build_line_validation_sql,
    build_valid_lines_sql,
    build_strict_json_sql,
)
from tierworks.schemas import DEVICE, SUBSCRIPTION, Source


def _build_bronze_audit_sql(validated_lines: str, source: Source, run_time: str) -> str:
    observed_fields = (
        f"flatten(list(DISTINCT json_keys(doc)) OVER (PARTITION BY {run_time}))"
    )
    undeclared_fields = f"""[
        ',{{"metadata":{{}},"name":' || to_json(name) || ',"nullable":true,"type":"variant"}}'
        FOR name IN list_sort(list_distinct({observed_fields})) IF name NOT IN {tuple(source.fields)}]"""
    schema_prefix, bracket, schema_suffix = source.landing_schema.json().rpartition("]")
    return f"""(
    SELECT *, {run_time} AS bronze_ingestion_time, 'demo_users' AS bronze_source_system,
        concat('{schema_prefix}', array_to_string({undeclared_fields}, ''), '{bracket}{schema_suffix}') AS bronze_schema,
        'loader' AS bronze_user_name,
        count(*) OVER (PARTITION BY {run_time}) AS bronze_rows_written, 'json' AS bronze_base_format
    FROM {validated_lines} WHERE {IN_BRONZE})"""


def _build_bronze_sql(validated_lines: str, source: Source, fields: str) -> str:
    run_time = f"if(arrived_at < {LANDING_CUTOFF}, {LANDING_CUTOFF}, {RUN_TIME})"
    return f"""
    SELECT {fields}, if(verdict = 'malformed', raw_line, NULL) AS corrupt_record, COLUMNS('^bronze_')
    FROM {_build_bronze_audit_sql(validated_lines, source, run_time)}"""


def _build_silver_sql(validated_lines: str, source: Source, fields: str) -> str:
    return f"""
    SELECT {fields}, COLUMNS('^bronze_'), {RUN_TIME} AS silver_ingestion_time
    FROM {build_valid_lines_sql(_build_bronze_audit_sql(validated_lines, source, RUN_TIME))}"""


BRONZE_DEVICES = _build_bronze_sql(VALIDATED_DEVICE_LINES, DEVICE, DEVICE_FIELDS)
BRONZE_SUBSCRIPTIONS = _build_bronze_sql(
    VALIDATED_SUBSCRIPTION_LINES, SUBSCRIPTION, SUBSCRIPTION_FIELDS
)
SILVER_DEVICES = _build_silver_sql(VALIDATED_DEVICE_LINES, DEVICE, DEVICE_FIELDS)
SILVER_SUBSCRIPTIONS = _build_silver_sql(
    VALIDATED_SUBSCRIPTION_LINES, SUBSCRIPTION, SUBSCRIPTION_FIELDS
)

NEW_DEVICE_FIELDS = f"""
SELECT if(arrived_at < {LANDING_CUTOFF}, 1, 2) AS run_no, id, uid, user_id,
    json_extract_string(doc, '$.carrier') AS carrier,
    CASE WHEN json_type(doc, '$.battery_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(doc, '$.battery_pct')::DOUBLE END AS battery_pct,
    CASE WHEN json_type(doc, '$.rooted') = 'BOOLEAN'
        THEN json_extract_string(doc, '$.rooted')::BOOLEAN END AS rooted,
    CASE WHEN json_type(doc, '$.storage_gb') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(doc, '$.storage_gb') AS BIGINT) END AS storage_gb
FROM {VALID_DEVICES}
"""

VALID_EXPORT_RECORDS = f"""
WITH files AS (
    SELECT file_name, {build_strict_json_sql("raw_text")} AS whole,
        CASE json_type(whole) WHEN 'ARRAY' THEN json_extract(whole, '$[*]') WHEN 'OBJECT' THEN [json(whole)]
        END AS items
    FROM device_arrays
), elements AS (
    SELECT file_name, generate_subscripts(items, 1)::INT AS line_no, unnest(items)::VARCHAR AS raw_line
    FROM files
)
SELECT file_name, line_no AS element_no, {DEVICE_FIELDS} FROM {build_valid_lines_sql(build_line_validation_sql("elements", DEVICE_FIELDS))}
"""

REJECTED_LINES = f"""
SELECT source, file_name, line_no, raw_line, verdict AS reason
FROM {ALL_VALIDATED_LINES} WHERE verdict IN ('malformed', 'bad_time')
"""

REPAIRED_SUBSCRIPTIONS = rf"""
SELECT file_name, line_no, {SUBSCRIPTION_FIELDS} FROM (
    SELECT * REPLACE (
        epoch_ms(try_strptime(dt_current_timestamp, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ']))
        AS dt_current_timestamp)
    FROM {VALIDATED_SUBSCRIPTION_LINES}
    WHERE verdict = 'bad_time' AND dt_current_timestamp NOT LIKE '0000%'
        AND regexp_full_match(dt_current_timestamp, '\d\d\d\d-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?'))
WHERE dt_current_timestamp IS NOT NULL
"""

LINE_COUNTS_BY_STATUS = f"""
SELECT source, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS landing_lines,
    count(*) FILTER (verdict = 'ignored') AS ignored_lines,
    count(*) FILTER (verdict = 'blank') AS blank_lines,
    count(*) FILTER ({IN_BRONZE}) AS bronze_rows,
    count(*) FILTER (verdict = 'malformed') AS malformed_rows,
    count(*) FILTER (verdict = 'bad_time') AS bad_time_rows,
    count(*) FILTER (verdict = 'good') AS silver_rows
FROM {ALL_VALIDATED_LINES} GROUP BY ALL
"""

FILE_LOCATIONS = f"""
SELECT source, file_name,
    if(ends_with(file_name, '.json') AND max(arrived_at) < {LANDING_CUTOFF}, 'history', 'landing')
        AS location,
    count(*) AS line_count,
    if(location = 'history', count(*) FILTER ({IN_BRONZE}), 0) AS bronze_rows
FROM {ALL_VALIDATED_LINES} GROUP BY source, file_name
"""
