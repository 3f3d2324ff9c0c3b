"""Audit columns that record run metadata on the rows of each layer."""

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Audit:
    """Audit metadata for a pipeline run: run time, user and source system."""

    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    user_name: str = "loader"
    source_system: str = "demo_users"

    def __post_init__(self) -> None:
        if self.run_time.utcoffset() is None:
            raise ValueError("run_time needs a time zone")

    def stamp_bronze(
        self, df: DataFrame, landing_schema: StructType, row_count: int
    ) -> DataFrame:
        """Add the six bronze audit columns. ``row_count`` covers the entire load, including malformed lines."""
        return df.withColumns(
            {
                "bronze_ingestion_time": F.lit(self.run_time),
                "bronze_source_system": F.lit(self.source_system),
                "bronze_schema": F.lit(landing_schema.json()),
                "bronze_user_name": F.lit(self.user_name),
                "bronze_rows_written": F.lit(row_count).cast("bigint"),
                "bronze_base_format": F.lit("json"),
            }
        )

    def stamp_silver(self, df: DataFrame) -> DataFrame:
        return df.withColumn("silver_ingestion_time", F.lit(self.run_time))

    def stamp_gold(self, df: DataFrame) -> DataFrame:
        return df.withColumn("gold_ingestion_time", F.lit(self.run_time))
