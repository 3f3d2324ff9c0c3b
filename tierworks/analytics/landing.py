"""Profile landing files before ingestion: field inference, schema drift and duplicate file detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.functions.json_text import (
    extract_field_names,
    infer_json_type,
    parse_tagged_members,
)
from tierworks.operators.joins import with_group_totals
from tierworks.operators.timeline import Timeline, position
from tierworks.schemas import Source
from tierworks.sources.lines import is_json_file, lines_to_parse

# Hex digits in each chunk of a line's digest that is summed into the file fingerprint (60 bits).
_DIGEST_DIGITS = 15


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return the inferred type and occurrence counts of each top-level field of the JSON objects in ``lines``.

    A field is ``integer``, ``number``, ``boolean``, ``object`` or ``array`` if all its non-null values are,
    and ``string`` otherwise. If an object has duplicate keys, the last value is used.
    """
    objects_df = lines_to_parse(lines).select(
        parse_tagged_members(F.col("raw_line")).alias("members")
    )
    entries_df = objects_df.select(F.inline(_deduplicate_entries(F.col("members"))))
    type_counts_df = entries_df.groupBy(
        "key", infer_json_type(F.col("value")).alias("kind")
    ).count()

    def has_only_types(*allowed_types: str) -> Column:
        return F.bool_and(F.col("kind").isin(*allowed_types))

    inferred_type = F.when(has_only_types("integer"), "integer").when(
        has_only_types("integer", "number"), "number"
    )
    for json_type in ("boolean", "object", "array"):
        inferred_type = inferred_type.when(has_only_types(json_type), json_type)
    return type_counts_df.groupBy(F.substr("key", F.lit(2)).alias("field")).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.sum("count").alias("present"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "non_null"
        ),
    )


def schema_drift(lines: DataFrame, source: Source) -> DataFrame:
    """For each file, report undeclared fields found in any object and declared fields missing from all objects."""
    # Nearly all objects in a file have the same field names, so aggregate by field list before exploding.
    field_lists_df = (
        lines_to_parse(lines)
        .groupBy("file_name", extract_field_names(F.col("raw_line")).alias("names"))
        .count()
    )
    declared_fields = F.lit(source.fields)
    exploded_df = field_lists_df.withColumn(
        "field", F.explode(F.array_union("names", declared_fields))
    )
    field_counts_df = exploded_df.groupBy("file_name", "field").agg(
        F.expr("sum(count) AS examined"),
        F.expr("sum(if(array_contains(names, field), count, 0)) AS objects_with_field"),
    )
    # Declared fields are checked in every object, so their "examined" count equals the file's object count.
    with_totals_df = with_group_totals(
        field_counts_df, ["file_name"], "field", file_objects=(F.max, "examined")
    )
    drift_type = F.when(~F.col("field").isin(source.fields), "extra").when(
        F.col("objects_with_field") == 0, "missing"
    )
    report_df = with_totals_df.select(
        "file_name",
        "field",
        drift_type.alias("drift"),
        "file_objects",
        "objects_with_field",
    )
    return report_df.dropna(subset="drift")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files whose lines duplicate a file that arrived earlier, along with the original file's name.

    Each file's fingerprint sums 120 bits of the SHA-256 of every line and its position. Sums support partial
    aggregation, so fingerprinting shuffles no raw text and no task needs an entire file.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "raw_line"), 256)
    digests_df = _renumber_lines(lines.where(is_json_file())).withColumn(
        "digest", digest
    )
    digest_chunks = (
        F.conv(F.substring("digest", start, _DIGEST_DIGITS), 16, 10)
        for start in (1, 1 + _DIGEST_DIGITS)
    )
    fingerprints_df = digests_df.groupBy("file_name").agg(
        F.struct(*(F.sum(chunk.cast("decimal(28)")) for chunk in digest_chunks)).alias(
            "fingerprint"
        ),
        F.count("*").alias("line_count"),
        F.min("arrived_at").alias("arrived_at"),
    )
    first_arrival_agg = (F.min, F.struct("arrived_at", "file_name"))
    with_original_df = with_group_totals(
        fingerprints_df,
        ["fingerprint", "line_count"],
        "file_name",
        original=first_arrival_agg,
    )
    files_df = with_original_df.select(
        "file_name", F.col("original.file_name").alias("original_file"), "line_count"
    )
    return files_df.where(F.col("file_name") != F.col("original_file"))


def _deduplicate_entries(map_col: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each key."""
    keys = F.map_keys(map_col)
    entries = F.map_entries(map_col)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively from 1. Skip the sort in the common case where they already are."""
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    if (
        lines.groupBy("file_name")
        .agg(is_contiguous.alias("complete"))
        .where("NOT complete")
        .isEmpty()
    ):
        return lines
    timeline = Timeline(lines, "file_name", "line_no")
    return timeline.scan(timeline.slice(lines), place=position()).withColumn(
        "line_no", F.col("place")
    )
