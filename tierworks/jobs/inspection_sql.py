"""DuckDB SQL reference queries for the ``inspection`` jobs."""

from tierworks.jobs.terms_sql import (
    ALL_LINES,
    ALL_RECORDS,
    RECORD_DAY,
    RECORD_SECOND,
    build_strict_json_sql,
)
from tierworks.schemas import DEVICE, SOURCES, SUBSCRIPTION

_JSON_OBJECTS = f"""(
    SELECT source, file_name, {build_strict_json_sql("raw_line")} AS doc FROM {ALL_LINES}
    WHERE ends_with(file_name, '.json') AND json_type(doc) = 'OBJECT')"""

INFERRED_FIELDS = f"""
WITH members AS (
    SELECT source, field,
        json_extract(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value,
        if(regexp_full_match(value::VARCHAR, '-?[0-9]+'), 'INTEGER', nullif(json_type(value), 'NULL')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field FROM {_JSON_OBJECTS})
)
SELECT source, field,
    CASE WHEN bool_and(kind = 'INTEGER') THEN 'integer'
        WHEN bool_and(kind IN ('INTEGER', 'DOUBLE')) THEN 'number'
        WHEN min(kind) = max(kind) AND min(kind) IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(min(kind))
        ELSE 'string' END AS inferred_type,
    count(*) AS present, count(kind) AS non_null
FROM members GROUP BY source, field
"""

SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT source, file_name, json_keys(doc) AS names,
        if(source = 'device', {DEVICE.fields}, {SUBSCRIPTION.fields}) AS declared
    FROM {_JSON_OBJECTS}
), fields AS (SELECT DISTINCT source, file_name, unnest(names || declared) AS field FROM objects)
SELECT source, file_name, field, if(list_contains(declared, field), 'missing', 'extra') AS drift,
    count(*) AS file_objects, count(*) FILTER (list_contains(names, field)) AS objects_with_field
FROM objects JOIN fields USING (source, file_name)
GROUP BY ALL HAVING drift = 'extra' OR objects_with_field = 0
"""

DUPLICATE_FILES = f"""
SELECT source, file_name,
    first(file_name) OVER (PARTITION BY source, content ORDER BY arrival, file_name) AS original_file,
    len(content) AS line_count
FROM (
    SELECT source, file_name, list(raw_line ORDER BY line_no) AS content, min(arrived_at) AS arrival
    FROM {ALL_LINES} WHERE ends_with(file_name, '.json') GROUP BY ALL)
QUALIFY file_name != original_file
"""

DEVICE_DAYS = f"SELECT DISTINCT {RECORD_DAY} AS date_time FROM device_records"
SUBSCRIPTION_DAYS = (
    f"SELECT DISTINCT {RECORD_DAY} AS date_time FROM subscription_records"
)

RECORDS_BY_LOCAL_DAY = f"""
SELECT zone, timezone(zone, timezone('UTC', utc))::DATE AS local_date, count(*) AS records,
    count(*) FILTER (timezone(zone, timezone('UTC', utc))::DATE != utc::DATE) AS moved_records
FROM (SELECT {RECORD_SECOND} AS utc, unnest(['UTC', 'America/Sao_Paulo']) AS zone FROM device_records)
GROUP BY ALL
"""

COVERAGE_BY_DAY = f"""
WITH counts AS (
    SELECT {RECORD_DAY} AS record_date, count(*) FILTER (source = 'device') AS devices,
        count(*) FILTER (source = 'subscription') AS subscriptions
    FROM {ALL_RECORDS} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS record_date,
        true AS expected
)
SELECT record_date, coalesce(devices, 0) AS device_rows, coalesce(subscriptions, 0) AS subscription_rows,
    CASE WHEN record_date IS NULL THEN 'undated' WHEN expected IS NULL THEN 'outside'
        WHEN devices > 0 AND subscriptions > 0 THEN 'both' WHEN devices > 0 THEN 'devices_only'
        WHEN subscriptions > 0 THEN 'subscriptions_only' ELSE 'none' END AS coverage
FROM counts FULL JOIN calendar USING (record_date)
"""

COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT '{source.name}' AS source, '{field.name}' AS column_name,
    '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
    count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
    min({field.name})::VARCHAR AS min_value, max({field.name})::VARCHAR AS max_value
    FROM {source.name}_records""" for source in SOURCES for field in source.declared
)

LATENCY_BY_LOAD = f"""
SELECT source, silver_ingestion_time, count(*) AS records,
    count(DISTINCT bronze_ingestion_time) AS bronze_loads,
    max(epoch_us(silver_ingestion_time) - epoch_us(bronze_ingestion_time)) AS max_lag_us,
    count(*) FILTER (delay > 172800000) AS late_records, count(*) FILTER (delay < 0) AS future_records,
    count(*) FILTER (delay IS NULL) AS untimed_records
FROM (
    SELECT *, epoch_us(bronze_ingestion_time) // 1000 - dt_current_timestamp::HUGEINT AS delay
    FROM {ALL_RECORDS})
GROUP BY ALL
"""

VIOLATIONS_BY_RULE = f"""
WITH records AS (
    SELECT *, dt_current_timestamp AS ms, [uid, manufacturer, model, platform, serial_number, plan, status,
        payment_method, payment_term, subscription_term] AS texts
    FROM {ALL_RECORDS}
), checks AS (
    SELECT source, timezone('UTC', silver_ingestion_time)::DATE AS load_date, unnest([
        ('missing_user', user_id IS NULL),
        ('missing_uid', uid IS NULL),
        ('missing_time', ms IS NULL),
        ('time_before_2000', ms < epoch_ms(TIMESTAMP '2000-01-01')),
        ('time_after_arrival', ms > epoch_us(bronze_ingestion_time) // 1000),
        ('empty_text', list_has_any(texts, ['', 'null'])),
        ('padded_text', len([text FOR text IN texts IF text LIKE ' %' OR text LIKE '% ']) > 0),
        if(source = 'device',
            ('placeholder_serial', serial_number IN ('', 'UNKNOWN', '00000000000000')),
            ('unknown_status', status NOT IN ('Active', 'Cancelled', 'Paused', 'Pending', 'Overdue')))]) AS outcome
    FROM records
)
SELECT source, load_date, outcome[1] AS rule, count(*) AS records, count(*) FILTER (outcome[2]) AS violations
FROM checks GROUP BY ALL
"""

_CATEGORY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS source, '{column_name}' AS column_name, {column_name} AS value, count(*) AS records
    FROM {source.name}_records GROUP BY {column_name}"""
    for source in SOURCES
    for column_name in source.categories
)

SPELLING_VARIANTS = f"""
SELECT source, column_name, value,
    first(value) OVER (
        PARTITION BY source, column_name, lower(nfc_normalize(trim(value, ' '))) ORDER BY records DESC, value
    ) AS usual_value,
    records
FROM ({_CATEGORY_COUNTS}) QUALIFY value != usual_value
"""
