"""Silver layer: route each bronze row to exactly one of silver or quarantine."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.functions.dates import parse_epoch_millis, parse_iso_timestamp
from tierworks.layers.audit import Audit
from tierworks.layers.bronze import BAD_TIME, MALFORMED, parse_lines
from tierworks.operators.joins import null_safe_join, prefilter_by_key_hash
from tierworks.operators.skew import HASH_ENTRY_BYTES, fits_broadcast
from tierworks.schemas import QUARANTINE_SCHEMA, TIME_FIELD, Source


@dataclass(frozen=True)
class TimestampRule:
    """Validation rule for record timestamps. The defaults match the nightly job: null or any 64-bit integer is valid.

    ``earliest`` and ``latest`` are inclusive. With ``decimal_seconds``, unsigned values with exactly three decimal
    places are parsed as epoch seconds.
    """

    earliest: datetime | None = None
    latest: datetime | None = None
    decimal_seconds: bool = False

    def apply(self, bronze: DataFrame) -> DataFrame:
        """Normalize the timestamp and recompute ``fault`` under this rule. Malformed rows stay flagged as malformed."""
        raw_time = F.col(TIME_FIELD)
        if self.decimal_seconds:
            raw_time = F.regexp_replace(raw_time, r"\A([0-9]+)\.([0-9]{3})\z", "$1$2")
        millis = parse_epoch_millis(raw_time)
        earliest, latest = (
            F.unix_millis(F.lit(bound)) if bound else millis
            for bound in (self.earliest, self.latest)
        )
        is_valid = F.coalesce(millis.between(earliest, latest), raw_time.isNull())
        fault = F.when(F.col("fault") == MALFORMED, MALFORMED).when(~is_valid, BAD_TIME)
        return bronze.withColumns({TIME_FIELD: raw_time, "fault": fault})


def to_silver(bronze: DataFrame, source: Source, audit: Audit) -> DataFrame:
    """Return the valid bronze rows, conformed to the silver schema."""
    valid_df = bronze.where(F.col("fault").isNull()).withColumn(
        TIME_FIELD, F.col(TIME_FIELD).try_cast("bigint")
    )
    return audit.stamp_silver(valid_df).select(*source.silver_schema.names)


def to_quarantine(bronze: DataFrame) -> DataFrame:
    """Return the invalid bronze rows with their landing location, raw text and rejection ``reason``."""
    return (
        bronze.where(F.col("fault").isNotNull())
        .withColumnRenamed("fault", "reason")
        .select(*QUARANTINE_SCHEMA.names)
    )


def conform_imported_records(records: DataFrame, source: Source) -> DataFrame:
    """Conform imported silver records to the schema, preserving their ingestion times. Missing columns are null."""
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in source.silver_schema
        if f.name not in records.columns
    }
    return records.withColumns(missing_columns).select(*source.silver_schema.names)


def repair_iso_timestamps(
    quarantine: DataFrame, source: Source, audit: Audit
) -> tuple[DataFrame, DataFrame]:
    """Repair rows quarantined only for an ISO-formatted timestamp. Return (silver rows, remaining quarantine rows)."""
    repaired_time = F.when(
        F.col("reason") == BAD_TIME, parse_iso_timestamp(F.col(TIME_FIELD))
    )
    parsed_df = parse_lines(quarantine, source).withColumn(TIME_FIELD, repaired_time)
    repaired_df = audit.stamp_silver(parsed_df.where(F.col(TIME_FIELD).isNotNull()))
    unresolved_df = parsed_df.where(F.col(TIME_FIELD).isNull())
    return repaired_df.select(*source.silver_schema.names), unresolved_df.select(
        *QUARANTINE_SCHEMA.names
    )


def find_new_records(
    incoming_df: DataFrame, silver: DataFrame, source: Source
) -> DataFrame:
    """Deduplicate incoming records on all declared fields and return those not already in silver.

    Silver is far larger than a single batch. If the batch's key hashes are small enough to broadcast, they are used
    to prefilter silver, so only the few candidate matches are shuffled for the exact anti-join.
    """
    existing_df = silver.select(*source.fields)
    if fits_broadcast(incoming_df.count(), HASH_ENTRY_BYTES):
        existing_df = prefilter_by_key_hash(existing_df, incoming_df, source.fields)

    metadata = F.struct(
        *(name for name in incoming_df.columns if name not in source.fields)
    )
    deduped_df = incoming_df.groupBy(*source.fields).agg(
        F.min(metadata).alias("_trail")
    )
    return null_safe_join(
        deduped_df, existing_df.distinct(), source.fields, "left_anti"
    ).select(*source.fields, "_trail.*")
