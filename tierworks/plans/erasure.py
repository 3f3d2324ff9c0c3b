"""Erase user records from bronze, silver, quarantine and gold."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.layers.bronze import MALFORMED, parse_lines
from tierworks.operators.joins import lookup_join
from tierworks.operators.skew import HASH_ENTRY_BYTES, fits_broadcast
from tierworks.plans.ingest import promote_to_silver
from tierworks.plans.lakehouse import Lakehouse
from tierworks.plans.publish import publish, register_tables
from tierworks.schemas import DEVICE, SOURCES, SUBSCRIPTION, Source
from tierworks.session import materialize, run_concurrently, tuned
from tierworks.sources.table import Table

# Extracts user IDs from lines that could not be parsed as records.
_USER_ID_PATTERN = r'"user_id" *: *"?(0|-?[1-9][0-9]*+)(?![0-9])'
_ROW_POSITION_COLUMNS = ["_file", "_row"]
# Conservative estimate of the broadcast size of one row position, including its file name.
_ROW_POSITION_BYTES = 1000
# Each task reads only a few files, each from a single partition. Keeping a writer open for each avoids a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 40}


def erase_users(lake: Lakehouse, requests: DataFrame, audit: Audit) -> list[str]:
    """Delete all rows for each non-null ``user_id`` in ``requests`` from the ten tables, and update counts and ranks.

    Malformed lines are deleted if their text references a requested user. Only files containing deleted rows are
    rewritten, and the two aggregate tables only if they change. An interrupted erasure can be completed by rerunning it.

    Replaced files and old versions are removed if this run wrote them; otherwise their paths are returned. The erasure
    is complete only once the storage owner has removed those paths and the archived landing files.
    """
    user_ids = materialize(requests.select("user_id").dropna().distinct())
    can_broadcast = fits_broadcast(user_ids.count(), HASH_ENTRY_BYTES)

    def find_user_rows(df: DataFrame) -> DataFrame:
        keys = df.select("user_id", *_ROW_POSITION_COLUMNS).dropna()
        return (
            keys.join(F.broadcast(user_ids), "user_id")
            if can_broadcast
            else lookup_join(keys, user_ids, "user_id")
        )

    def find_user_lines(lines_df: DataFrame) -> DataFrame:
        extracted_ids = F.regexp_extract_all(
            "raw_line", F.lit(_USER_ID_PATTERN)
        ).try_cast("array<bigint>")
        referenced_ids = F.when(F.col("fault") == MALFORMED, extracted_ids).otherwise(
            F.array("user_id")
        )
        return find_user_rows(lines_df.withColumn("user_id", F.explode(referenced_ids)))

    delete = partial(_delete_rows, few_users=user_ids if can_broadcast else None)

    def erase_source(source: Source) -> None:
        promote_to_silver(lake, source, audit)
        delete(lake.silver(source), find_user_rows)
        delete(lake.bronze(source), find_user_lines)
        _delete_rows(
            lake.quarantine(source),
            lambda lines_df: find_user_lines(parse_lines(lines_df, source)),
        )

    gold_deletes = [
        partial(delete, lake.gold(spec).versions, find_user_rows)
        for spec in (gold.OBT, gold.DEVICES)
    ]
    with tuned(lake.spark, _CONCURRENT_WRITERS_CONF):
        run_concurrently(
            lake.spark,
            [*gold_deletes, *(partial(erase_source, source) for source in SOURCES)],
        )
    _republish_if_changed(
        lake,
        gold.PARTNERSHIPS,
        gold.purchases_by_method(lake.silver(SUBSCRIPTION).read()),
        audit,
    )
    _republish_if_changed(
        lake,
        gold.DEVICE_RANKING,
        gold.device_ranking(lake.silver(DEVICE).read()),
        audit,
    )
    register_tables(lake)
    return [
        path
        for entry in lake.catalog_entries().values()
        for path in entry.versions.discard_obsolete()
    ]


def _delete_rows(
    table: Table,
    choose: Callable[[DataFrame], DataFrame],
    few_users: DataFrame | None = None,
) -> None:
    """Delete the rows selected by ``choose`` by rewriting the files that contain them (copy-on-write).

    ``few_users`` is an optional broadcastable set of user IDs, all of whose rows ``choose`` must select. Those rows
    are deleted by ``user_id`` regardless of their count, and any others by row position. The retained rows are
    shuffled only if there are too many positions to broadcast.
    """
    if not table.commits():
        return
    affected_files = choose(_with_row_position(table.read())).select("_file").distinct()
    if not (
        paths := [f"{table.location}/{file}" for (file,) in affected_files.collect()]
    ):
        return
    retained_df = _with_row_position(table.read_paths(paths))
    if few_users is not None:
        retained_df = retained_df.join(F.broadcast(few_users), "user_id", "anti")
    delete_positions = materialize(choose(retained_df).select(*_ROW_POSITION_COLUMNS))
    if not fits_broadcast(
        delete_count := delete_positions.count(), _ROW_POSITION_BYTES
    ):
        retained_df = retained_df.join(delete_positions, _ROW_POSITION_COLUMNS, "anti")
        if table.partition_by:
            retained_df = retained_df.hint(
                "rebalance", *table.partition_by
            ).sortWithinPartitions(*table.partition_by)
    elif delete_count:
        retained_df = retained_df.join(
            F.broadcast(delete_positions), _ROW_POSITION_COLUMNS, "anti"
        )
    table.replace(paths, retained_df.select(*table.schema.names))


def _republish_if_changed(
    lake: Lakehouse, spec: gold.GoldSpec, counts_df: DataFrame, audit: Audit
) -> None:
    counts_df = materialize(counts_df)
    existing_df = lake.gold(spec).versions.read().select(*counts_df.columns)
    if (
        not existing_df.exceptAll(counts_df)
        .union(counts_df.exceptAll(existing_df))
        .isEmpty()
    ):
        publish(lake, spec, counts_df, audit)


def _with_row_position(df: DataFrame) -> DataFrame:
    relative_path = F.regexp_extract("_metadata.file_path", r".*/(commit-.*)", 1)
    return df.select(
        "*", relative_path.alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
