"""DuckDB SQL fragments shared across jobs: event dates, line validation and the wide table."""

DEVICE_FIELDS = (
    "id, uid, user_id, manufacturer, model, platform, serial_number, version, build_number, "
    "dt_current_timestamp"
)
SUBSCRIPTION_FIELDS = "id, uid, user_id, plan, status, payment_method, payment_term, subscription_term, dt_current_timestamp"
DEVICE_ATTRIBUTES = (
    "user_id, manufacturer, model, platform, version, build_number, serial_number"
)
WIDE_COLUMNS = f"{DEVICE_ATTRIBUTES}, payment_method, payment_term, plan, status"

RUN_TIME = "TIMESTAMPTZ '2024-03-05 06:00:00+00'"
LANDING_CUTOFF = "TIMESTAMPTZ '2024-03-04 00:00:00+00'"
SILVER_CUTOFF = "TIMESTAMPTZ '2024-02-23 00:00:00+00'"

RECORD_SECOND = """CASE WHEN dt_current_timestamp // 1000 BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp(dt_current_timestamp // 1000 * 1000000) END"""
RECORD_DAY = f"({RECORD_SECOND})::DATE"

ALL_RECORDS = """(
    SELECT 'device' AS source, * FROM device_records
    UNION ALL BY NAME SELECT 'subscription' AS source, * FROM subscription_records)"""
ALL_LINES = """(
    SELECT 'device' AS source, * FROM device_lines
    UNION ALL BY NAME SELECT 'subscription' AS source, * FROM subscription_lines)"""

LINE_TEXT = "if(line_no = 1, ltrim(raw_line, chr(65279)), raw_line)"

_INTEGER_FIELDS = ("id", "user_id", "version", "build_number")


def build_strict_json_sql(text_expr: str) -> str:
    """Build SQL that nulls invalid JSON, including the trailing commas, NaN and Infinity that DuckDB accepts."""
    without_strings = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text_expr}) AND NOT {is_nonstandard} THEN {text_expr} END"


def build_line_validation_sql(lines: str, fields: str) -> str:
    """Build SQL that adds each line's ``verdict``, JSON ``doc`` and declared fields, with the timestamp as a string."""
    field_names = fields.split(", ")
    has_invalid_integer = " OR ".join(
        f"(json_type(doc, '$.{name}') != 'NULL' AND TRY_CAST(json_extract(doc, '$.{name}')::VARCHAR AS BIGINT) IS NULL"
        f" OR json_type(doc, '$.{name}') = 'DOUBLE')"
        for name in field_names
        if name in _INTEGER_FIELDS
    )
    field_exprs = ", ".join(
        f"(CASE WHEN verdict != 'malformed' THEN json_extract_string(doc, '$.{name}') END)"
        f"::{'BIGINT' if name in _INTEGER_FIELDS else 'VARCHAR'} AS {name}"
        for name in field_names
    )
    return rf"""(
    SELECT * EXCLUDE (time), {field_exprs} FROM (
        SELECT *, json_extract_string(doc, '$.dt_current_timestamp') AS time, CASE
            WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN regexp_full_match({LINE_TEXT}, '[ \t\r\n]*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR {has_invalid_integer} THEN 'malformed'
            WHEN time IS NULL THEN 'good'
            WHEN regexp_full_match(time, '-?[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL THEN 'good'
            ELSE 'bad_time' END AS verdict
        FROM (
            SELECT *, CASE WHEN ends_with(file_name, '.json') THEN {build_strict_json_sql(LINE_TEXT)} END AS doc
            FROM {lines})))"""


def build_valid_lines_sql(validated_lines: str) -> str:
    """Build SQL that filters ``build_line_validation_sql`` output to valid lines and casts the timestamp to BIGINT."""
    timestamp_expr = "TRY_CAST(dt_current_timestamp AS BIGINT) AS dt_current_timestamp"
    return f"(SELECT * REPLACE ({timestamp_expr}) FROM {validated_lines} WHERE verdict = 'good')"


def wide_table(devices: str, subscriptions: str) -> str:
    return f"(SELECT {WIDE_COLUMNS} FROM {devices} d JOIN {subscriptions} s USING (user_id))"


def build_device_ranking_sql(devices: str) -> str:
    return f"""(
    SELECT user_id, count(*) AS device_count, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
    FROM {devices} GROUP BY user_id)"""


def build_latest_first_ordering(fields: str) -> str:
    """Build the ORDER BY list that sorts a uid's latest record first, breaking ties on the remaining fields."""
    tiebreakers = [
        name
        for name in fields.split(", ")
        if name not in ("uid", "dt_current_timestamp")
    ]
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in ["dt_current_timestamp", *tiebreakers]
    )


VALIDATED_DEVICE_LINES = build_line_validation_sql("device_lines", DEVICE_FIELDS)
VALIDATED_SUBSCRIPTION_LINES = build_line_validation_sql(
    "subscription_lines", SUBSCRIPTION_FIELDS
)
ALL_VALIDATED_LINES = f"""(
    SELECT 'device' AS source, * FROM {VALIDATED_DEVICE_LINES}
    UNION ALL BY NAME SELECT 'subscription' AS source, * FROM {VALIDATED_SUBSCRIPTION_LINES})"""
VALID_DEVICES = build_valid_lines_sql(VALIDATED_DEVICE_LINES)
VALID_SUBSCRIPTIONS = build_valid_lines_sql(VALIDATED_SUBSCRIPTION_LINES)
IN_BRONZE = "verdict IN ('malformed', 'bad_time', 'good')"

DATED_DEVICES = f"""(
    SELECT {DEVICE_ATTRIBUTES}, {RECORD_DAY} AS dt_current, year(dt_current)::INT AS year,
        month(dt_current)::INT AS month, day(dt_current)::INT AS day,
        bronze_ingestion_time, silver_ingestion_time
    FROM device_records)"""
