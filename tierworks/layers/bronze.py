"""Bronze layer: best-effort parsing of every non-blank landing line, with audit columns added."""

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from tierworks.functions.dates import parse_epoch_millis
from tierworks.functions.json_text import (
    extract_raw_value,
    parse_object,
    parse_variants,
    extract_text_field,
    cast_variant,
)
from tierworks.layers.audit import Audit
from tierworks.schemas import TEXT, TIME_FIELD, Source
from tierworks.sources.lines import Load, raw_line_without_bom

MALFORMED, BAD_TIME = "malformed", "bad_time"


def parse_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse ``raw_line`` into the declared fields (timestamp as a string) and add ``fault``, null for valid lines.

    A line is malformed unless it is exactly one JSON object whose integer fields, except the timestamp, are null
    or unquoted 64-bit integers. All fields of a malformed line are null. A line is flagged ``bad_time`` unless its
    timestamp is null or a 64-bit integer, quoted or not. Missing fields are null, and string fields accept any
    JSON value as text.
    """
    parsed_record, column_exprs = _build_parse_expressions(source)
    # The explode blocks predicate pushdown on the parsed fields, which would otherwise repeat the JSON parsing.
    return (
        lines.withColumn("_record", F.explode(F.array(parsed_record)))
        .withColumns(column_exprs)
        .drop("_record")
    )


def to_bronze(
    load: Load, source: Source, audit: Audit, add_columns: bool = False
) -> DataFrame:
    """Convert a load to bronze rows, preserving ``raw_line`` and listing all observed fields in ``bronze_schema``.

    With ``add_columns``, each undeclared field also becomes a variant column, so it can hold nested values or
    change type between loads. Use this for producers with a stable set of field names, not those that use
    dynamic keys.
    """
    undeclared_fields = find_undeclared_fields(load.lines, source)
    new_columns = {
        field: get_bronze_column_name(field, source)
        for field in undeclared_fields
        if add_columns
    }

    parsed_df = parse_lines(load.lines, source)
    is_malformed = F.col("fault").eqNullSafe(MALFORMED)
    if new_columns:
        variants = F.when(
            ~is_malformed, parse_variants(raw_line_without_bom(), new_columns)
        )
        parsed_df = parsed_df.select("*", F.inline(F.array(variants)))
    label = F.lit(load.label).cast(TEXT)
    parsed_df = parsed_df.withColumns(
        {"corrupt_record": F.when(is_malformed, F.col("raw_line")), "load": label}
    )

    observed_schema = StructType(
        [
            *source.landing_schema,
            *(StructField(field, VariantType()) for field in undeclared_fields),
        ]
    )
    bronze_df = audit.stamp_bronze(parsed_df, observed_schema, load.row_count)
    return bronze_df.select(*source.bronze_schema.names, *new_columns.values())


def find_undeclared_fields(lines: DataFrame, source: Source) -> list[str]:
    """Return the sorted names of top-level JSON fields that are not in the source schema."""
    return sorted(
        name
        for (name,) in lines.select(F.explode(_extract_undeclared_names(source)))
        .distinct()
        .collect()
    )


def get_bronze_column_name(field: str, source: Source) -> str:
    """Return an undeclared field's bronze column name, sanitized and hash-suffixed if it is unsafe or collides.

    Unlike column names, JSON keys are case-sensitive and may contain any character.
    """
    if (
        re.fullmatch(r"[a-z][a-z0-9_]*", field)
        and field not in source.bronze_schema.names
    ):
        return field
    sanitized_name = re.sub(r"[^a-z0-9]+", "_", field.lower())
    return f"field_{sanitized_name}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"


def extract_undeclared_value(
    bronze_df: DataFrame, source: Source, field: str, data_type: str
) -> Column:
    """Extract an undeclared bronze field as ``data_type``, or null if it is missing or has a different type.

    Any value can be read as a string, and numbers keep their original formatting. Falls back to ``raw_line`` for
    loads that did not add a column for the field.
    """
    json_text = F.when(F.isnull("corrupt_record"), raw_line_without_bom())
    column_name = get_bronze_column_name(field, source)
    if data_type == "string":
        return extract_text_field(json_text, field)
    parsed_value = parse_variants(json_text, {field: column_name})[column_name]
    return cast_variant(
        (
            F.coalesce(column_name, parsed_value)
            if column_name in bronze_df.columns
            else parsed_value
        ),
        data_type,
    )


def flatten_undeclared_fields(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Flatten the undeclared fields, which silver drops, into one row per string, number or boolean at any depth.

    Returns ``file_name``, ``line_no``, the value's JSON Pointer as ``path``, and the ``value`` as a string. Numbers
    keep their original formatting. For duplicate keys, the last value is used.
    """
    declared_fields = set(source.fields)

    def iter_leaves(record: dict) -> Iterator[tuple[bytes, bytes]]:
        stack = [
            (
                "",
                {
                    name: value
                    for name, value in record.items()
                    if name not in declared_fields
                },
            )
        ]
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack += (
                    (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", value[key])
                    for key in value
                )
            elif isinstance(value, list):
                stack += ((f"{path}/{index}", item) for index, item in enumerate(value))
            elif value is not None:
                text = json.dumps(value) if isinstance(value, bool) else value
                # A Unicode escape may decode to an unpaired surrogate. Replace it with "?" to match Spark.
                yield path.encode(errors="replace"), text.encode(errors="replace")

    def flatten(json_lines: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        records = (
            decoder.decode(line.decode(errors="replace"))
            for line in json_lines.to_pylist()
        )
        leaf_type = pa.struct({"path": pa.string(), "value": pa.string()})
        return pa.array(
            [list(iter_leaves(record)) for record in records], pa.list_(leaf_type)
        )

    leaves = F.arrow_udf(flatten, "array<struct<path: string, value: string>>")(
        raw_line_without_bom().cast("binary")
    )
    with_undeclared_df = bronze_df.where(
        F.isnull("corrupt_record") & (F.size(_extract_undeclared_names(source)) > 0)
    )
    return with_undeclared_df.select("file_name", "line_no", F.inline(leaves))


def _extract_undeclared_names(source: Source) -> Column:
    return F.array_except(
        F.json_object_keys(raw_line_without_bom()), F.lit(source.fields)
    )


@cache
def _build_parse_expressions(source: Source) -> tuple[Column, dict[str, Column]]:
    """Build the ``raw_line`` parse expression and the columns derived from its result, ``_record``. Cached across loads."""
    raw_line = raw_line_without_bom()
    record = F.col("_record")

    def extract_field(field: StructField) -> Column:
        if field.dataType != TEXT:
            return record[field.name]
        return extract_raw_value(
            raw_line, field.name, record[field.name], nested=field.name == TIME_FIELD
        )

    has_invalid_timestamp = (
        record[TIME_FIELD].isNotNull() & parse_epoch_millis(record[TIME_FIELD]).isNull()
    )
    fault = F.when(record.isNull(), MALFORMED).when(has_invalid_timestamp, BAD_TIME)
    field_exprs = {field.name: extract_field(field) for field in source.landing_schema}
    return parse_object(raw_line, source.landing_schema), field_exprs | {"fault": fault}
