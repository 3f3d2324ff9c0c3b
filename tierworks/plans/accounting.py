"""Row counts and reconciliation checks to verify that no data was lost or duplicated between landing and gold."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.functions.dates import record_day, utc_date
from tierworks.functions.json_text import is_blank
from tierworks.layers import gold
from tierworks.layers.bronze import BAD_TIME, MALFORMED
from tierworks.operators.frames import create_local_df, union_all, union_tagged
from tierworks.operators.joins import count_rows_per_key
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import BOOLEAN, INT, TEXT, Source, columns
from tierworks.session import materialize
from tierworks.sources.lines import is_json_file, raw_line_without_bom


class ReconciliationError(Exception):
    """Raised when the row counts of the layers do not match the lines delivered to landing."""


def get_table_stats(lake: Lakehouse) -> DataFrame:
    """Return each stored table's row count and, where ``user_id`` is validated, its distinct user count."""
    return compute_table_stats(
        {table_key: entry.read() for table_key, entry in lake.catalog_entries().items()}
    )


def compute_table_stats(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Compute row counts, plus distinct user counts in silver and gold, for tables keyed by (layer, name)."""
    metadata_rows, user_ids = [], {}
    for table_id, ((layer, name), df) in enumerate(tables.items()):
        has_users = layer in ("silver", "gold") and "user_id" in df.columns
        metadata_rows.append((table_id, layer, name, has_users))
        user_ids[table_id] = df.selectExpr(
            "user_id" if has_users else "bigint(NULL) AS user_id"
        )
    user_counts = union_tagged("number", user_ids).groupBy("number", "user_id").count()
    table_counts = user_counts.groupBy("number").agg(
        F.sum("count").alias("rows"), F.count("user_id").alias("users")
    )
    metadata_schema = columns(
        number=INT, layer=TEXT, table_name=TEXT, has_users=BOOLEAN
    )
    metadata_df = create_local_df(
        table_counts.sparkSession, metadata_rows, metadata_schema
    )
    return metadata_df.join(table_counts, "number", "left").selectExpr(
        "layer",
        "table_name",
        "coalesce(rows, 0) AS row_count",
        "if(has_users, coalesce(users, 0), NULL) AS users",
    )


def count_gold_partition_rows(lake: Lakehouse) -> DataFrame:
    """Count the rows in each partition of each gold table, reading through the catalog."""

    def read_partition_dates(spec: gold.GoldSpec) -> DataFrame:
        partition_date = gold.partition_day() if spec is gold.DEVICES else F.col("date")
        return lake.gold(spec).read().select(partition_date.alias("partition_date"))

    dates_df = union_tagged(
        "table_name",
        {spec.name: read_partition_dates(spec) for spec in gold.GOLD_TABLES},
    )
    return dates_df.groupBy("table_name", "partition_date").agg(
        F.count("*").alias("row_count")
    )


def gold_freshness(
    lake: Lakehouse, devices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Report how stale each gold table is relative to the given silver records, without rebuilding it.

    Both sides are aggregated to a count per group: pairs per user, purchases per method, devices per user and
    devices per day. A table is up to date if none of its groups is stale.
    """
    gold_dfs = {spec: lake.gold(spec).read() for spec in gold.GOLD_TABLES}
    user_counts = count_rows_per_key(devices, subscriptions, "user_id").where(
        "left_rows > 0 AND right_rows > 0"
    )
    one = F.lit(1)

    def compare_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
        counts = expected.toDF("key", "expected").unionByName(
            actual.toDF("key", "held"), allowMissingColumns=True
        )
        group_totals = counts.groupBy("key").agg(
            F.sum("expected").alias("expected"), F.sum("held").alias("held")
        )
        return group_totals.selectExpr(
            "coalesce(sum(expected), 0) AS silver_total",
            "coalesce(sum(held), 0) AS gold_total",
            "count(*) AS group_count",
            "count_if(NOT expected <=> held) AS stale_groups",
        )

    checks = {
        gold.OBT: (
            user_counts.selectExpr("user_id", "left_rows * right_rows"),
            ["user_id", one],
        ),
        gold.PARTNERSHIPS: (
            subscriptions.select("payment_method", one),
            ["payment_method", "purchases_per_user_id"],
        ),
        gold.DEVICE_RANKING: (
            devices.select("user_id", one),
            ["user_id", "device_count"],
        ),
        gold.DEVICES: (devices.select(record_day(), one), [gold.partition_day(), one]),
    }
    reports = {
        spec.name: compare_counts(expected, gold_dfs[spec].select(cols))
        for spec, (expected, cols) in checks.items()
    }
    return union_tagged("table_name", reports)


def reconcile(lake: Lakehouse, source: Source, landing_df: DataFrame) -> DataFrame:
    """Reconcile landing lines with the stored layers and return the counts per arrival date.

    Every line must be ignored, blank or in bronze, and every bronze row must be in quarantine or silver.
    Raises ``ReconciliationError`` if the counts do not match.
    """
    line_category = (
        F.when(~is_json_file(), "ignored")
        .when(is_blank(raw_line_without_bom()), "blank")
        .otherwise("filled")
    )
    inputs = [
        (landing_df, line_category),
        (lake.bronze(source).read(), F.lit("bronze")),
        (lake.quarantine(source).read(), F.col("reason")),
        (lake.silver(source).read(), F.lit("silver")),
    ]
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    categorized_df = union_all(
        df.select(arrival_date, category.alias("place")) for df, category in inputs
    )

    def count_rows_in(*categories: str) -> Column:
        return F.count_if(F.col("place").isin(*categories))

    daily_counts = materialize(
        categorized_df.groupBy("arrival_date").agg(
            count_rows_in("ignored", "blank", "filled").alias("landing_lines"),
            count_rows_in("ignored").alias("ignored_lines"),
            count_rows_in("blank").alias("blank_lines"),
            count_rows_in("bronze").alias("bronze_rows"),
            count_rows_in(MALFORMED).alias("malformed_rows"),
            count_rows_in(BAD_TIME).alias("bad_time_rows"),
            count_rows_in("silver").alias("silver_rows"),
        )
    )
    mismatches = daily_counts.where(
        "landing_lines != ignored_lines + blank_lines + bronze_rows "
        "OR bronze_rows != malformed_rows + bad_time_rows + silver_rows"
    )
    if first_mismatch := mismatches.orderBy("arrival_date").first():
        raise ReconciliationError(
            f"the {source.name} layers do not balance, first on {first_mismatch.asDict()}"
        )
    return daily_counts
