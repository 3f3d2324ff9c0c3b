"""Read landing files as rows of ``file_name``, ``line_no``, ``arrived_at`` and ``raw_line``.

Spark's text reader provides no line numbers, and a large file may be split across many tasks. Lines are numbered
without shuffling them: one pass counts the lines in each split, and a second adds a per-split offset to each line's
monotonic ID (``serial``). Both passes must see the same splits in the same order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierworks.functions.json_text import split_json_records, is_blank
from tierworks.schemas import BIGINT, LANDING_LINES_SCHEMA, TEXT, columns
from tierworks.session import materialize
from tierworks.sources.storage import Storage

SPLITS_SCHEMA = columns(
    file_path=TEXT,
    split_start=BIGINT,
    file_name=TEXT,
    line_shift=BIGINT,
    filled_lines=BIGINT,
)
BYTE_ORDER_MARK = "\ufeff"

# A large file may arrive as chunks with the same file name, each in a folder whose name gives its line offset.
CHUNK_DIR_PREFIX = "after-line-"


def is_json_file() -> Column:
    """Check whether ``file_name`` ends in ``.json``. Anything else, such as ``x.json.tmp``, is an incomplete upload."""
    return F.col("file_name").endswith(".json")


def raw_line_without_bom() -> Column:
    """Strip any byte-order mark from a file's first ``raw_line``. Spark's line reader does this automatically."""
    return F.when(
        F.col("line_no") == 1, F.ltrim("raw_line", F.lit(BYTE_ORDER_MARK))
    ).otherwise(F.col("raw_line"))


def is_loadable() -> Column:
    """Check whether a line should be loaded into bronze: it is in a ``*.json`` file and is not blank."""
    return is_json_file() & ~is_blank(raw_line_without_bom())


def lines_to_parse(lines_df: DataFrame) -> DataFrame:
    """Return the loadable lines with byte-order marks stripped, ready for validation."""
    return lines_df.where(is_loadable()).withColumn("raw_line", raw_line_without_bom())


@dataclass(frozen=True)
class Load:
    """A batch of non-blank landing lines to ingest into bronze. A load with a ``label`` is ingested only once."""

    lines: DataFrame
    row_count: int
    label: str | None = None

    @classmethod
    def of(cls, lines_df: DataFrame, label: str | None = None) -> "Load":
        """Build a load from landing lines, keeping only the non-blank lines of ``*.json`` files."""
        loadable_df = lines_df.where(is_loadable())
        return cls(loadable_df, loadable_df.count(), label)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each row from Spark's text reader as ``raw_line``, with its file path, split offset and modification time."""
    return text_df.selectExpr(
        "value AS raw_line",
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS arrived_at",
    )


def with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn("serial", F.monotonically_increasing_id())


def compute_split_stats(lines_df: DataFrame) -> DataFrame:
    """Compute each split's non-blank line count and the offset that converts ``serial`` to a line number in its file."""
    split_stats = lines_df.groupBy("file_path", "split_start").agg(
        F.count("*").alias("lines"),
        F.count_if(~is_blank(F.col("raw_line"))).alias("filled_lines"),
        F.max("serial").alias("last_serial"),
    )
    chunk_offset = F.regexp_extract(
        "file_path", rf"/{CHUNK_DIR_PREFIX}(\d+)/[^/]*\z", 1
    ).try_cast("bigint")
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    line_offset = (
        F.coalesce(chunk_offset, F.lit(0)) + last_line_no - F.col("last_serial")
    )
    return split_stats.withColumns(
        {"file_name": url_to_file_name("file_path"), "line_shift": line_offset}
    ).select(*SPLITS_SCHEMA.names)


def number_lines(lines_df: DataFrame, split_stats: DataFrame) -> DataFrame:
    joined_df = lines_df.join(split_stats, ["file_path", "split_start"], "left")
    return joined_df.selectExpr(
        "file_name", "serial + line_shift AS line_no", "arrived_at", "raw_line"
    )


def capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the lines of all files currently under ``folder``, regardless of extension."""
    lines_df = materialize(with_monotonic_id(_read_texts(spark, folder)))
    return number_lines(lines_df, compute_split_stats(lines_df))


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``line_count`` for each ``file_name`` under ``folder``, regardless of extension."""
    counts_by_path = _read_texts(spark, folder).groupBy("file_path").count()
    return counts_by_path.groupBy(url_to_file_name("file_path").alias("file_name")).agg(
        F.sum("count").alias("line_count")
    )


def split_documents(documents_df: DataFrame) -> DataFrame:
    """Explode the JSON documents in ``raw_text`` into landing lines, one per array element, numbered from 1.

    A top-level object counts as one element. Any other file is kept whole as line 0, which then fails validation.
    """
    records_df = documents_df.withColumn(
        "records", split_json_records(F.ltrim("raw_text", F.lit(BYTE_ORDER_MARK)))
    )
    exploded_df = records_df.selectExpr(
        "file_name",
        "arrived_at",
        "bigint(records IS NOT NULL) AS first_no",
        "coalesce(records, array(raw_text)) AS texts",
    ).selectExpr(
        "file_name", "arrived_at", "first_no", "posexplode(texts) AS (place, raw_line)"
    )
    return exploded_df.withColumn("line_no", F.col("first_no") + F.col("place")).select(
        *LANDING_LINES_SCHEMA.names
    )


def url_to_path(url: Column | str) -> Column:
    """Decode a file URL, such as ``_metadata.file_path``, to a plain path."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def url_to_file_name(url: Column | str) -> Column:
    return url_to_path(F.substring_index(url, "/", -1))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    paths = [folder] if Storage(spark, folder).exists(folder) else []
    return with_file_metadata(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    )
