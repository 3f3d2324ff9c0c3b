"""Expose silver data as SQL views and publish gold tables from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierworks.functions.dates import record_day
from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import LINEAGE_SCHEMA, SOURCES, Source
from tierworks.session import run_concurrently
from tierworks.sources.table import OVERWRITE, Commit


def register_silver_view(silver_df: DataFrame, source: Source) -> None:
    """Register silver rows, without lineage columns, as the source's temporary view."""
    silver_df.drop(*LINEAGE_SCHEMA.names).createOrReplaceTempView(source.view)


def get_distinct_view_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct record dates in the source's SQL view, including null."""
    return spark.table(source.view).select(record_day().alias("date_time")).distinct()


def publish(
    lake: Lakehouse,
    spec: gold.GoldSpec,
    df: DataFrame,
    audit: Audit,
    label: str | None = None,
) -> Commit:
    """Add audit columns to ``df`` and overwrite a gold table with it, creating the table if needed."""
    return lake.gold(spec).publish(spec.stamp(df, audit), label)


def publish_gold(
    lake: Lakehouse, devices: DataFrame, subscriptions: DataFrame, audit: Audit
) -> dict[str, int]:
    """Overwrite the four gold tables concurrently and return their new versions, keyed by table name.

    All four are staged before any is committed, so a failed write leaves them all at their previous version.
    """
    builders = {
        gold.OBT: partial(gold.wide_table, devices, subscriptions),
        gold.PARTNERSHIPS: partial(gold.purchases_by_method, subscriptions),
        gold.DEVICE_RANKING: partial(gold.device_ranking, devices),
        gold.DEVICES: partial(gold.devices_by_day, devices),
    }

    def stage(spec: gold.GoldSpec) -> Commit:
        return lake.gold(spec).versions.stage(
            OVERWRITE, spec.stamp(builders[spec](), audit)
        )

    staged = zip(
        builders,
        run_concurrently(lake.spark, [partial(stage, spec) for spec in builders]),
        strict=True,
    )
    versions = {
        spec.name: lake.gold(spec).versions.finish(commit).number
        for spec, commit in staged
    }
    register_gold(lake)
    return versions


def rebuild_gold(lake: Lakehouse, audit: Audit) -> dict[str, int]:
    """Rebuild the four gold tables from the lakehouse's silver tables."""
    return publish_gold(
        lake, *(lake.silver(source).read() for source in SOURCES), audit
    )


def register_gold(lake: Lakehouse) -> None:
    """Register the stored gold tables in the catalog, creating any missing entries."""
    for spec in gold.GOLD_TABLES:
        lake.gold(spec).register()


def register_tables(lake: Lakehouse) -> None:
    """Register the stored tables of all layers in the catalog, creating any missing entries."""
    for entry in lake.catalog_entries().values():
        entry.register()
