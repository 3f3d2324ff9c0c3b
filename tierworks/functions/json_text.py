"""Strict JSON parsing using Spark's built-in parser.

``from_json`` stops after the first value, so it accepts ``{"id":1} junk`` and two objects on one line. This module
wraps the input in an array between two random sentinels that senders cannot predict. The input is exactly one
value only if the parsed array has three items with a sentinel at each end. The check needs no second parse.
"""

import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tierworks.schemas import TEXT, columns

_SENTINEL = f"s{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _SENTINEL,
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Captures the text from the previous match to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)([\d.eE+-]++)'
# Matches from the previous match through the next bracket, brace or comma outside a string.
_NEXT_DELIMITER_PATTERN = rf'\G(?:[^"\[\]{{}},]++|{_STRING_PATTERN})*+[\[\]{{}},]'

# Matches parser output for numbers that it may have reformatted, such as 1.50, 1e3, -0 and 1e999.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?\d+\.\d|0\z|"-?Infinity"\z)'

# The ``schema_of_variant`` type names that are compatible with each column type.
_VARIANT_TYPE_PATTERNS = {
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "bigint": "^BIGINT",
    "boolean": "^BOOLEAN",
}


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only spaces, tabs and line breaks. Most lines short-circuit the regex."""
    return ~(text.startswith("{") | text.rlike(r"[^ \t\r\n]"))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the text using ``schema``. Return null unless it is exactly one object that matches the field types."""
    return _parse_object_with_sentinel(
        text, StructType([*schema, StructField(_SENTINEL, TEXT)])
    )


def extract_raw_value(
    text: Column, field: str, parsed: Column, nested: bool = False
) -> Column:
    """Extract a field from the object in ``text`` as a string, preserving the original number formatting.

    The parser would turn ``1709336140.295`` into ``1.709336140295E9``. The text is reparsed with all numbers quoted,
    but only for such values. With ``nested``, arrays and objects also keep their original formatting.
    """
    quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    raw_value = F.when(
        parsed.rlike(_REFORMATTED_NUMBER_PATTERN),
        F.from_json(quoted, StructType().add(field, TEXT), _STRICT_JSON_OPTIONS)[field],
    )
    if nested:
        raw_value = raw_value.when(
            parsed.rlike(r"\A[\[{]"), _extract_raw_nested_value(text, field)
        )
    return F.coalesce(raw_value, parsed)


def extract_text_field(text: Column, field: str) -> Column:
    """Extract any top-level field of an object using the same rules as a declared string field."""
    parsed = F.from_json(text, StructType().add(field, TEXT), _STRICT_JSON_OPTIONS)[
        field
    ]
    return _let(parsed, lambda value: extract_raw_value(text, field, value))


def extract_field_names(text: Column) -> Column:
    """Return the top-level field names, including duplicates, or null if the text is not exactly one object."""
    return F.map_keys(_parse_object_with_sentinel(text, MapType(TEXT, TEXT)))


def parse_tagged_members(text: Column) -> Column:
    """Parse the top-level members into a string map. Return null unless the text is exactly one object.

    Keys and string values are prefixed with an apostrophe to distinguish ``"12"`` from ``12``.
    See ``infer_json_type``.
    """
    tagged = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', "\"'$1")
    return _parse_object_with_sentinel(tagged, MapType(TEXT, TEXT))


def infer_json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from ``parse_tagged_members``, or null for JSON null."""
    first_char = tagged_value.substr(1, 1)
    return (
        F.when(first_char == "'", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(tagged_value.contains(".") | tagged_value.contains("Infinity"), "number")
        .when(tagged_value.isNotNull(), "integer")
    )


def split_json_records(text: Column) -> Column:
    """Split a JSON array or single object into raw record strings. Return null for any other document."""
    is_object = text.rlike(r"\A\s*+\{")
    array_text = F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(
        text
    )
    parsed_array = _parse_with_sentinel(
        array_text,
        ArrayType(TEXT),
        f'["{_SENTINEL}"]',
        lambda item: F.get(item, 0) == _SENTINEL,
    )
    is_valid = _let(
        parsed_array,
        lambda parsed: parsed.isNotNull() & (~is_object | (F.size(parsed) == 1)),
    )

    def iter_elements(array: str) -> Iterator[str]:
        depth, start = 0, array.index("[") + 1
        for token in re.finditer(r'"[^"\\]*(?:\\.[^"\\]*)*"|([\[{])|([\]}])|,', array):
            depth += bool(token[1]) - bool(token[2])
            if depth == 0 or depth == 1 and token[0] == ",":
                yield array[start : token.start()].strip()
                start = token.end()

    def split(arrays: pa.Array) -> pa.Array:
        element_lists = [
            array and list(filter(None, iter_elements(array)))
            for array in arrays.to_pylist()
        ]
        return pa.array(element_lists, pa.list_(pa.string()))

    return F.arrow_udf(split, ArrayType(TEXT))(F.when(is_valid, array_text))


def parse_variants(text: Column, field_to_column: dict[str, str]) -> Column:
    """Parse the given top-level fields into a struct of variants, renamed according to ``field_to_column``."""
    source_schema = StructType(
        [StructField(field, VariantType()) for field in field_to_column]
    )
    target_schema = StructType(
        [StructField(column, VariantType()) for column in field_to_column.values()]
    )
    return F.from_json(text, source_schema, _STRICT_JSON_OPTIONS).cast(target_schema)


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to double, bigint or boolean. Return null if its type is incompatible."""
    is_compatible = F.schema_of_variant(value).rlike(_VARIANT_TYPE_PATTERNS[data_type])
    return F.when(is_compatible, F.try_variant_get(value, "$", data_type))


def _extract_raw_nested_value(text: Column, field: str) -> Column:
    """Extract the raw array or object value of ``field`` by tracking bracket depth.

    ``text`` must be a valid JSON object. If the key is duplicated, the last occurrence is used.
    """

    def scan_token(state: Column, token: Column) -> Column:
        delimiter = token.substr(-1, 1)
        end = state["end"] + F.length(token)
        depth = (
            state["depth"]
            + delimiter.isin("[", "{").cast("int")
            - delimiter.isin("]", "}").cast("int")
        )
        is_boundary = (
            (state["depth"] == 0) | (depth == 0) | (depth == 1) & (delimiter == ",")
        )
        offsets = F.when(is_boundary, F.array_append(state["cuts"], end)).otherwise(
            state["cuts"]
        )
        return F.struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def split_members(state: Column) -> Column:
        offsets = state["cuts"]
        next_offsets = F.slice(state["cuts"], 2, F.size(state["cuts"]))
        return F.zip_with(
            offsets,
            next_offsets,
            lambda start, end: text.substr(start + 1, end - start - 1),
        )

    def matches_field(member: Column) -> Column:
        return (
            F.get(F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0)
            == field
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS array<int>))"
    )
    members = F.aggregate(
        F.regexp_extract_all(text, F.lit(_NEXT_DELIMITER_PATTERN), 0),
        initial_state,
        scan_token,
        split_members,
    )
    member = F.try_element_at(F.filter(members, matches_field), F.lit(-1))
    return F.get(
        F.regexp_extract_all(
            member, F.lit(rf"(?s)\A\s*+{_STRING_PATTERN}\s*+:\s*+([\[{{].*[\]}}])")
        ),
        0,
    )


def _parse_object_with_sentinel(text: Column, item_type: DataType) -> Column:
    return _parse_with_sentinel(
        text,
        item_type,
        f'{{"{_SENTINEL}":""}}',
        lambda item: item[_SENTINEL].isNotNull(),
    )


def _parse_with_sentinel(
    text: Column,
    item_type: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    wrapped = F.concat(F.lit(f'{{"items":[{sentinel},'), text, F.lit(f",{sentinel}]}}"))
    schema = StructType(
        [*columns(items=ArrayType(item_type)), StructField(_SENTINEL, TEXT)]
    )

    def extract_payload(parsed: Column) -> Column:
        items = parsed["items"]
        is_single_value = (
            (F.size(items) == 3)
            & is_sentinel(F.get(items, 0))
            & is_sentinel(F.get(items, 2))
        )
        return F.when(parsed[_SENTINEL].isNull() & is_single_value, F.get(items, 1))

    return _let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_payload)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)
