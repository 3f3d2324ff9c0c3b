"""Gold layer: the four tables consumed by analysts and data scientists."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierworks.functions.dates import record_day, utc_date
from tierworks.layers.audit import Audit
from tierworks.operators.frames import alike_together
from tierworks.operators.joins import fanout_join
from tierworks.operators.ranking import rank_by_count
from tierworks.schemas import (
    BIGINT,
    DATE,
    INGESTION_TIMES_SCHEMA,
    INT,
    TEXT,
    TIMESTAMP,
    columns,
)

DEVICE_ATTRIBUTES = columns(
    user_id=BIGINT,
    manufacturer=TEXT,
    model=TEXT,
    platform=TEXT,
    version=BIGINT,
    build_number=BIGINT,
    serial_number=TEXT,
)
SUBSCRIPTION_ATTRIBUTES = columns(
    payment_method=TEXT, payment_term=TEXT, plan=TEXT, status=TEXT
)

_AUDIT_COLUMNS = columns(gold_ingestion_time=TIMESTAMP, date=DATE)
_RECORD_DATE_COLUMNS = columns(dt_current=DATE, year=INT, month=INT, day=INT)
_PRODUCT_COLUMNS = ("manufacturer", "model", "platform")


@dataclass(frozen=True)
class GoldSpec:
    """The name, schema and partition columns of a gold table."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ("date",)

    def stamp(self, df: DataFrame, audit: Audit) -> DataFrame:
        """Add the run's ingestion time and the ``date`` derived from it, then select the table's columns."""
        return (
            audit.stamp_gold(df)
            .withColumn("date", utc_date("gold_ingestion_time"))
            .select(*self.schema.names)
        )


OBT = GoldSpec(
    "obt", columns(DEVICE_ATTRIBUTES, SUBSCRIPTION_ATTRIBUTES, _AUDIT_COLUMNS)
)
PARTNERSHIPS = GoldSpec(
    "partnerships",
    columns(columns(purchases_per_user_id=BIGINT, payment_method=TEXT), _AUDIT_COLUMNS),
)
DEVICE_RANKING = GoldSpec(
    "devices_count_by_users",
    columns(columns(user_id=BIGINT, device_count=BIGINT, rank=INT), _AUDIT_COLUMNS),
)
DEVICES = GoldSpec(
    "devices",
    columns(
        DEVICE_ATTRIBUTES,
        _RECORD_DATE_COLUMNS,
        INGESTION_TIMES_SCHEMA,
        gold_ingestion_time=TIMESTAMP,
    ),
    partition_by=("year", "month", "day"),
)
GOLD_TABLES = (OBT, PARTNERSHIPS, DEVICE_RANKING, DEVICES)


def wide_table(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build the one big table (OBT): a many-to-many join of devices and subscriptions on ``user_id``."""
    device_side = devices.select(*DEVICE_ATTRIBUTES.names)
    subscription_side = subscriptions.select("user_id", *SUBSCRIPTION_ATTRIBUTES.names)
    return fanout_join(
        device_side,
        subscription_side,
        "user_id",
        (_PRODUCT_COLUMNS, SUBSCRIPTION_ATTRIBUTES.names),
    )


def purchases_by_method(subscriptions: DataFrame) -> DataFrame:
    """Count subscription records per payment method. Despite the legacy column name, the count is not per user."""
    return subscriptions.groupBy("payment_method").agg(
        F.count("*").alias("purchases_per_user_id")
    )


def count_devices_by_user(devices: DataFrame) -> DataFrame:
    """Count device records per user. Records with a null ``user_id`` form one group."""
    return devices.groupBy("user_id").agg(F.count("*").alias("device_count"))


def device_ranking(devices: DataFrame) -> DataFrame:
    """Rank all users by device count. Ties share a rank and leave a gap."""
    return rank_by_count(count_devices_by_user(devices), "device_count")


def add_date_columns(devices: DataFrame) -> DataFrame:
    """Add the record date and its year, month and day. All four are null for a record without a date."""
    dated_df = devices.select(
        *DEVICE_ATTRIBUTES.names,
        record_day().alias("dt_current"),
        *INGESTION_TIMES_SCHEMA.names
    )
    date_parts = {
        "year": F.year("dt_current"),
        "month": F.month("dt_current"),
        "day": F.day("dt_current"),
    }
    return dated_df.withColumns(date_parts)


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by date partition to avoid small files. Large partitions are split and small ones coalesced."""
    return alike_together(df, [*_PRODUCT_COLUMNS, *INGESTION_TIMES_SCHEMA.names]).hint(
        "rebalance", *DEVICES.partition_by
    )


def devices_by_day(devices: DataFrame) -> DataFrame:
    """Build the unaggregated devices table for analysts, ready for a write partitioned by day."""
    return rebalance_by_day(add_date_columns(devices))


def partition_day() -> Column:
    """Derive a gold devices row's date from its partition columns only, so filters on it get partition pruning."""
    return F.make_date("year", "month", "day")


def filter_date_range(gold_devices: DataFrame, first: date, last: date) -> DataFrame:
    """Return rows dated from ``first`` to ``last`` inclusive, reading only the matching partitions."""
    return gold_devices.where(partition_day().between(first, last))
