"""Readers for a dataset: a folder of Parquet tables with silver history and a snapshot of pending landing files.

``<source>_records`` holds silver rows, ``<source>_lines`` one row per line of a landing file,
``device_arrays`` one row per export file, and ``erasure_requests`` one row per account erasure request.
"""

from pyspark.sql import DataFrame, SparkSession

from tierworks.schemas import (
    ERASURE_REQUESTS_SCHEMA,
    INGESTION_TIMES_SCHEMA,
    LANDING_DOCUMENTS_SCHEMA,
    LANDING_LINES_SCHEMA,
    SOURCES,
    Source,
    columns,
)


def read_records(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read the records that earlier runs appended to silver, with their declared fields and both ingestion times."""
    schema = columns(source.declared, INGESTION_TIMES_SCHEMA)
    return spark.read.schema(schema).parquet(
        f"{data_dir}/{source.name}_records.parquet"
    )


def read_device_and_subscription_records(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Read the device and subscription records, in that order."""
    return [read_records(spark, data_dir, source) for source in SOURCES]


def read_lines(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read the captured lines of all pending files in the source's landing folder."""
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        f"{data_dir}/{source.name}_lines.parquet"
    )


def read_exports(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read the full text of each of the source's export files."""
    return spark.read.schema(LANDING_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/{source.name}_arrays.parquet"
    )


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ERASURE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/erasure_requests.parquet"
    )
