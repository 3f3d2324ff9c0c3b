"""Definitions of the two record sources and their schemas in each layer."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

TIME_FIELD = "dt_current_timestamp"

# Valid subscription statuses.
ACTIVE_STATUS = "Active"
STATUSES = (ACTIVE_STATUS, "Cancelled", "Paused", "Pending", "Overdue")

# Placeholder values that producers send when a device has no serial number.
PLACEHOLDER_SERIALS = ("", "UNKNOWN", "00000000000000")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns, all nullable."""
    new_fields = [
        StructField(name, data_type) for name, data_type in column_types.items()
    ]
    return StructType(
        [field for schema in base_schemas for field in schema] + new_fields
    )


# Lineage columns that trace a row to its landing file. Propagated through bronze, silver and quarantine.
LINEAGE_SCHEMA = columns(file_name=TEXT, line_no=BIGINT, arrived_at=TIMESTAMP)

LANDING_LINES_SCHEMA = columns(LINEAGE_SCHEMA, raw_line=TEXT)
LANDING_DOCUMENTS_SCHEMA = columns(file_name=TEXT, arrived_at=TIMESTAMP, raw_text=TEXT)
ERASURE_REQUESTS_SCHEMA = columns(
    request_id=BIGINT, user_id=BIGINT, requested_at=TIMESTAMP
)

BRONZE_AUDIT_SCHEMA = columns(
    bronze_ingestion_time=TIMESTAMP,
    bronze_source_system=TEXT,
    bronze_schema=TEXT,
    bronze_user_name=TEXT,
    bronze_rows_written=BIGINT,
    bronze_base_format=TEXT,
)
INGESTION_TIMES_SCHEMA = columns(
    bronze_ingestion_time=TIMESTAMP, silver_ingestion_time=TIMESTAMP
)

QUARANTINE_SCHEMA = columns(
    LANDING_LINES_SCHEMA, columns(reason=TEXT), BRONZE_AUDIT_SCHEMA
)


@dataclass(frozen=True)
class Source:
    """A source system that produces JSON records: its landing folder, table name, SQL view and declared schema.

    ``categories`` lists the low-cardinality string columns that reports group by.
    """

    name: str
    table: str
    view: str
    declared: StructType
    categories: tuple[str, ...]

    @property
    def fields(self) -> list[str]:
        return self.declared.fieldNames()

    @property
    def landing_schema(self) -> StructType:
        """The declared schema with the timestamp as a string, since it may arrive unquoted, quoted or malformed."""
        return columns(
            **{
                f.name: TEXT if f.name == TIME_FIELD else f.dataType
                for f in self.declared
            }
        )

    @property
    def bronze_columns(self) -> StructType:
        """The bronze columns exposed to readers: source fields, corrupt record text and audit columns."""
        return columns(
            self.landing_schema, columns(corrupt_record=TEXT), BRONZE_AUDIT_SCHEMA
        )

    @property
    def bronze_schema(self) -> StructType:
        """The bronze storage schema. ``raw_line`` preserves the full raw input, and ``load`` is the load's label."""
        return columns(self.bronze_columns, LANDING_LINES_SCHEMA, fault=TEXT, load=TEXT)

    @property
    def silver_columns(self) -> StructType:
        """The silver columns exposed to readers: typed fields and audit columns."""
        return columns(
            self.declared, BRONZE_AUDIT_SCHEMA, silver_ingestion_time=TIMESTAMP
        )

    @property
    def silver_schema(self) -> StructType:
        """The silver storage schema."""
        return columns(self.silver_columns, LINEAGE_SCHEMA)


DEVICE = Source(
    name="device",
    table="devices",
    view="vw_devices",
    declared=columns(
        id=BIGINT,
        uid=TEXT,
        user_id=BIGINT,
        manufacturer=TEXT,
        model=TEXT,
        platform=TEXT,
        serial_number=TEXT,
        version=BIGINT,
        build_number=BIGINT,
        dt_current_timestamp=BIGINT,
    ),
    categories=("manufacturer", "model", "platform"),
)

SUBSCRIPTION = Source(
    name="subscription",
    table="subscriptions",
    view="vw_subscription",
    declared=columns(
        id=BIGINT,
        uid=TEXT,
        user_id=BIGINT,
        plan=TEXT,
        status=TEXT,
        payment_method=TEXT,
        payment_term=TEXT,
        subscription_term=TEXT,
        dt_current_timestamp=BIGINT,
    ),
    categories=(
        "plan",
        "status",
        "payment_method",
        "payment_term",
        "subscription_term",
    ),
)

SOURCES = (DEVICE, SUBSCRIPTION)
