"""Tests for landing line validation and epoch-to-date conversion. The corrupted lines are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import AUDIT, collect_multiset, lines, utc
from tierworks import DEVICE, Audit
from tierworks.analytics.landing import find_duplicate_files, infer_fields, schema_drift
from tierworks.functions.dates import epoch_millis_to_date, parse_iso_timestamp
from tierworks.functions.json_text import split_json_records
from tierworks.layers.bronze import (
    get_bronze_column_name,
    parse_lines,
    flatten_undeclared_fields,
    extract_undeclared_value,
)
from tierworks.plans.ingest import append_bronze
from tierworks.sources.lines import Load

DEEPLY_NESTED_JSON = '[{"a":' * 25 + "1.50" + "}]" * 25


def collect_parse_results(spark, raw_lines, column):
    return dict(
        parse_lines(lines(spark, raw_lines), DEVICE)
        .select("raw_line", column)
        .collect()
    )


def test_classifies_parse_errors(spark):
    expected = {
        "{}": None,
        '{"id": null, "unknown": [1, {"id": "x"}]}': None,
        '{"dt_current_timestamp": "-5"}': None,
        '{"dt_current_timestamp": 1e3}': "bad_time",
        '{"dt_current_timestamp": ""}': "bad_time",
        '{"dt_current_timestamp": "١"}': "bad_time",
        '{"dt_current_timestamp": "x", "id": "1"}': "malformed",
        '{"id": 1} {"id": 2}': "malformed",
        '{"id": 1}, {"id": 2}': "malformed",
        '{"id": 1} // remark': "malformed",
        '{"id": 1, "rest": [': "malformed",
        '[{"id": 1}]': "malformed",
        "null": "malformed",
    }
    assert collect_parse_results(spark, expected, "fault") == expected


@pytest.mark.parametrize(
    "written",
    [
        "1709336140.295",
        "1.50",
        "1e3",
        "-0",
        "1E999",
        "[1, 2.0]",
        '{"a" : "}"}',
        DEEPLY_NESTED_JSON,
    ],
)
def test_preserves_raw_timestamp_text(spark, written):
    line = f'{{"x": {{"dt_current_timestamp": 0.5}}, "y": "\\",", "dt_current_timestamp" : {written} , "id": 1}}'
    assert collect_parse_results(spark, [line], "dt_current_timestamp") == {
        line: written
    }


def test_string_fields_preserve_non_string_values_as_text(spark):
    expected = {
        '{"model": 300}': "300",
        '{"model": 12345678.50}': "12345678.50",
        '{"model": "1.50"}': "1.50",
        '{"model": false}': "false",
        '{"model": [1,  "a"]}': '[1,"a"]',
        '{"Model": "other"}': None,
        '{"mod\\u0065l": 12345678.50}': "12345678.50",
        '{"model": 1.0, "model": -2.50e1}': "-2.50e1",
        f'{{"deep": {DEEPLY_NESTED_JSON}, "model": 12345678.5}}': "12345678.5",
    }
    assert collect_parse_results(spark, expected, "model") == expected


def test_parses_long_and_wide_lines_without_truncation(spark):
    long_text = 'quote" ' * 200_000
    wide_line = json.dumps(
        {f"field{i}": [i] for i in range(20_000)} | {"uid": long_text, "model": 1.5}
    )
    assert collect_multiset(
        parse_lines(lines(spark, [wide_line]), DEVICE), "uid", "model"
    ) == {(long_text, "1.5"): 1}
    assert infer_fields(lines(spark, [wide_line, wide_line[:-20]])).count() == 20_002


def test_optimized_plan_parses_each_line_once(spark, tmp_path):
    lines(spark, ["{}"]).write.parquet(str(tmp_path / "lines"))
    valid_df = parse_lines(spark.read.parquet(str(tmp_path / "lines")), DEVICE).where(
        "fault IS NULL AND id > 0"
    )
    assert (
        valid_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count('concat({"items":[')
        == 1
    )


def test_split_json_records_preserves_raw_elements(spark):
    expected = {
        '[\n {"a": 1.50},\n "{}", null ]\n': ['{"a": 1.50}', '"{}"', "null"],
        ' {"a": [1, 2]} ': ['{"a": [1, 2]}'],
        f'[{{"a": {DEEPLY_NESTED_JSON}}}, "{{\\"id\\":7}}", 12345678.5]': [
            f'{{"a": {DEEPLY_NESTED_JSON}}}',
            '"{\\"id\\":7}"',
            "12345678.5",
        ],
        "[]": [],
        '[{"a": 1}, {"a":': None,
        "{}, {}": None,
        "5": None,
    }
    split_df = lines(spark, expected).select(
        "raw_line", split_json_records(F.col("raw_line"))
    )
    assert dict(split_df.collect()) == expected


@pytest.mark.usefixtures("far_from_utc")
def test_converts_epoch_millis_to_date(spark):
    expected = {
        -500: date(1970, 1, 1),
        -1000: date(1969, 12, 31),
        1_617_847_200_000: date(2021, 4, 8),
        -62_135_596_800_999: date(1, 1, 1),
        -62_135_596_801_000: None,
        253_402_300_799_999: date(9999, 12, 31),
        253_402_300_800_000: None,
        -(2**63): None,
    }
    dates_df = spark.range(1).select(
        *(epoch_millis_to_date(F.lit(millis)) for millis in expected)
    )
    assert list(dates_df.first()) == list(expected.values())
    local_date = epoch_millis_to_date(F.lit(1_617_847_200_000), "America/Sao_Paulo")
    assert spark.range(1).select(local_date).first()[0] == date(2021, 4, 7)


@pytest.mark.usefixtures("far_from_utc")
def test_parses_iso_timestamps(spark):
    expected = {
        "1970-01-02": 86_400_000,
        "1969-12-31T23:59:59Z": -1000,
        "2023-02-29": None,
        "2024-01-01\n": None,
    }
    parsed_df = lines(spark, expected).select(
        "raw_line", parse_iso_timestamp(F.col("raw_line"))
    )
    assert dict(parsed_df.collect()) == expected


def test_audit_rejects_timezone_naive_run_time():
    with pytest.raises(ValueError, match="zone"):
        Audit(utc(2024, 1, 1).replace(tzinfo=None))


def test_counts_duplicate_json_keys_once(spark):
    lines_df = lines(spark, ['{"a": "text", "b": 1, "a": 2}'])
    assert collect_multiset(infer_fields(lines_df)) == {
        ("a", "integer", 1, 1): 1,
        ("b", "integer", 1, 1): 1,
    }
    assert collect_multiset(
        schema_drift(lines_df, DEVICE).where("drift = 'extra'"), "objects_with_field"
    ) == {1: 2}


def test_duplicate_file_detection_uses_line_order_not_line_numbers(spark):
    sparse_df = lines(spark, ["x", "y"], "b.json").withColumn(
        "line_no", F.col("line_no") * 10
    )
    lines_df = (
        lines(spark, ["x", "y"])
        .union(sparse_df)
        .union(lines(spark, ["y", "x"], "c.json"))
    )
    assert collect_multiset(find_duplicate_files(lines_df)) == {
        ("b.json", "a.json", 2): 1
    }


def test_bronze_schema_evolution_handles_type_changes_between_loads(spark, lake):
    loads = [
        ['{"id": 1}'],
        ['{"id": 2, "size": 3}'],
        ['{"id": 3, "size": {"w": 9}, "Size": "XL", "fault": 1}'],
    ]
    for raw_lines in loads:
        append_bronze(
            lake, DEVICE, Load.of(lines(spark, raw_lines)), AUDIT, add_columns=True
        )
    bronze_df = lake.bronze(DEVICE).read_all_columns()
    value_cols = [
        extract_undeclared_value(bronze_df, DEVICE, *field)
        for field in (("size", "bigint"), ("Size", "string"))
    ]
    width = F.try_variant_get("size", "$.w", "int")
    assert set(collect_multiset(bronze_df, "id", *value_cols, width)) == {
        (1, None, None, None),
        (2, 3, None, None),
        (3, None, "XL", 9),
    }
    assert collect_multiset(bronze_df, "fault") == {None: 3}
    assert get_bronze_column_name("fault", DEVICE) in bronze_df.columns


@pytest.mark.parametrize("add_columns", [False, True])
def test_bronze_preserves_values_and_schema_of_many_undeclared_fields(
    spark, lake, add_columns
):
    fields = {f"f{i}": i for i in range(600)}
    load = Load.of(lines(spark, [json.dumps(fields), '{"carrier": 1.50}']))
    append_bronze(lake, DEVICE, load, AUDIT, add_columns)
    bronze_df = lake.bronze(DEVICE).read_all_columns()
    assert set(bronze_df.columns) - set(DEVICE.bronze_schema.names) == (
        {*fields, "carrier"} if add_columns else set()
    )
    value_cols = [
        extract_undeclared_value(bronze_df, DEVICE, *field)
        for field in (("f599", "bigint"), ("carrier", "string"))
    ]
    assert collect_multiset(bronze_df, *value_cols) == {
        (599, None): 1,
        (None, "1.50"): 1,
    }
    (schema_json,) = collect_multiset(bronze_df, "bronze_schema")
    assert set(StructType.fromJson(json.loads(schema_json)).names) == {
        *DEVICE.fields,
        *fields,
        "carrier",
    }


def test_flattens_undeclared_fields_with_json_pointer_paths(spark, lake):
    raw_lines = [
        f'{{"model": {{"x": 1}}, "a/~b": [true, null, {{}}, "\\u00e9"], "": 1, "": 1e3, "deep": {DEEPLY_NESTED_JSON}}}'
    ]
    raw_lines += [
        '{"Id": "", "dt_current_timestamp": "soon"}',
        '{"id": "malformed", "lost": 1}',
        "{}",
    ]
    append_bronze(lake, DEVICE, Load.of(lines(spark, raw_lines)), AUDIT)
    assert set(
        collect_multiset(
            flatten_undeclared_fields(lake.bronze(DEVICE).read(), DEVICE),
            "line_no",
            "path",
            "value",
        )
    ) == {
        (1, "/a~1~0b/0", "true"),
        (1, "/a~1~0b/3", "é"),
        (1, "/", "1e3"),
        (1, "/deep" + "/0/a" * 25, "1.50"),
        (2, "/Id", ""),
    }
