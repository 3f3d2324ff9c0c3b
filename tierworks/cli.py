"""Command-line interface. Run with ``python -m tierworks <command>`` or through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from tierworks import Audit, Lakehouse, build_session, run_medallion
from tierworks.analytics.landing import find_duplicate_files, infer_fields, schema_drift
from tierworks.analytics.quality import count_rule_violations, get_standard_rules
from tierworks.jobs.listing import get_available_jobs
from tierworks.layers.gold import PARTNERSHIPS
from tierworks.layers.silver import TimestampRule
from tierworks.operators.frames import union_tagged
from tierworks.plans import corrections, ingest, upkeep
from tierworks.plans.accounting import gold_freshness, get_table_stats
from tierworks.plans.erasure import erase_users
from tierworks.plans.medallion import STOPS, RunStopped
from tierworks.plans.publish import register_silver_view, register_tables
from tierworks.plans.snapshots import PartnershipSnapshots
from tierworks.schemas import SOURCES, Source
from tierworks.session import run_concurrently
from tierworks.sources.lines import capture_lines
from tierworks.streaming.tables import build_streaming_tables

_LANDING_REPORTS = {
    "fields": lambda lines, _: infer_fields(lines),
    "drift": schema_drift,
    "copies": lambda lines, _: find_duplicate_files(lines),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_available_jobs().items():
            print(f"{name}: {getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tierworks").setLevel(logging.INFO)
    options.action(build_session(), options)


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    audit = Audit(user_name=options.user_name, source_system=options.source_system)
    try:
        report = run_medallion(
            spark,
            options.landing,
            options.lakehouse,
            replace(audit, run_time=options.run_time or audit.run_time),
            database=options.database,
            archive=not options.keep_files,
            only_unseen=options.only_unseen,
            add_columns=options.add_columns,
            files_per_load=options.files_per_load,
            stop_after=options.stop_after,
        )
    except RunStopped as exc:
        print(json.dumps({"stopped_after": str(exc)}))
    else:
        print(json.dumps(asdict(report), default=str))


def _cmd_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = build_streaming_tables(
        Lakehouse(spark, options.lakehouse, options.database), Audit()
    )
    if unknown := set(options.tables) - set(tables):
        raise SystemExit(
            f"unknown tables: {', '.join(sorted(unknown))}; choose from {', '.join(tables)}"
        )
    selected = [name for name in tables if name in options.tables or not options.tables]
    run_concurrently(spark, [tables[name].catch_up for name in selected])
    print(json.dumps({"up_to_date": selected}))


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lakehouse(spark, options.lakehouse, options.database)
    register_tables(lake)
    for source in SOURCES:
        register_silver_view(lake.silver(source).read(), source)
    for name, table in build_streaming_tables(lake, Audit()).items():
        table.read().createOrReplaceTempView(name)
    spark.catalog.setCurrentDatabase(lake.database)
    _write_or_show(spark.sql(options.query), options)


def _cmd_inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    def build_report(source: Source) -> DataFrame:
        lines = capture_lines(spark, f"{options.landing}/{source.name}")
        return _LANDING_REPORTS[options.report](lines, source)

    _write_or_show(
        union_tagged(
            "source", {source.name: build_report(source) for source in SOURCES}
        ),
        options,
    )


def _cmd_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lakehouse(spark, options.lakehouse, options.database)
    silver = {source: lake.silver(source).read() for source in SOURCES}
    if options.report == "sizes":
        report = get_table_stats(lake)
    elif options.report == "freshness":
        report = gold_freshness(lake, *silver.values())
    else:
        violations = {
            source.name: count_rule_violations(df, get_standard_rules(source))
            for source, df in silver.items()
        }
        report = union_tagged("source", violations).where("violations > 0")
    _write_or_show(report, options)


def _cmd_tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lakehouse(spark, options.lakehouse, options.database)
    audit = Audit()
    summary = {
        source.name: {
            "records_recovered": ingest.replay_quarantine(lake, source, audit).count(),
            "compacted": upkeep.compact(
                lake.silver(source), options.file_megabytes << 20
            )
            is not None,
        }
        for source in SOURCES
    }
    snapshots = PartnershipSnapshots(lake)
    snapshots.write(lake.gold(PARTNERSHIPS).versions.read())
    expired_paths = snapshots.expire(options.keep_days)
    obsolete_paths = upkeep.obsolete_paths(
        lake, audit.run_time - timedelta(days=options.keep_days)
    )
    summary["obsolete_paths"] = list(dict.fromkeys(expired_paths + obsolete_paths))
    print(json.dumps(summary))


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lakehouse(spark, options.lakehouse, options.database)
    audit = Audit()
    rule = TimestampRule(options.earliest, options.latest, options.decimal_seconds)
    for source in SOURCES:
        corrections.backfill(lake, source, options.start, options.end, rule, audit)


def _cmd_withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lakehouse(spark, options.lakehouse, options.database)
    print(
        json.dumps(
            {
                "files_returned": corrections.rollback_run(
                    lake, options.landing, options.run_time, Audit()
                )
            }
        )
    )


def _cmd_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lakehouse(spark, options.lakehouse, options.database)
    print(
        json.dumps(
            {
                "paths_to_remove": erase_users(
                    lake, spark.read.parquet(options.requests), Audit()
                )
            }
        )
    )


def _cmd_job(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(get_available_jobs()[options.name](spark, options.data_dir), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        help="the rows to print if there is no output folder",
    )
    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument("--database", help="the catalog database of the tables")

    parser = argparse.ArgumentParser(
        prog="tierworks", description="A bronze, silver and gold lakehouse on PySpark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", parents=[catalog], help="load new landing files and publish gold"
    )
    run.add_argument("landing", help="the folder that holds device/ and subscription/")
    run.add_argument("lakehouse")
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="an ISO time with its offset; now by default",
    )
    run.add_argument("--user-name", default=Audit.user_name)
    run.add_argument("--source-system", default=Audit.source_system)
    run.add_argument(
        "--keep-files", action="store_true", help="leave loaded files in landing"
    )
    run.add_argument(
        "--only-unseen",
        action="store_true",
        help="skip records that silver holds already",
    )
    run.add_argument(
        "--add-columns",
        action="store_true",
        help="give each undeclared field a column of bronze",
    )
    run.add_argument(
        "--files-per-load",
        type=int,
        help="divide a large backlog into loads of this many files",
    )
    run.add_argument("--stop-after", choices=STOPS)
    run.set_defaults(action=_cmd_run)

    follow = commands.add_parser(
        "follow", parents=[catalog], help="stream new silver rows into derived tables"
    )
    follow.add_argument("lakehouse")
    follow.add_argument(
        "tables", nargs="*", help="the tables to bring up to date; all by default"
    )
    follow.set_defaults(action=_cmd_follow)

    sql = commands.add_parser(
        "sql", parents=[catalog, output], help="query the tables of all layers by name"
    )
    sql.add_argument("lakehouse")
    sql.add_argument("query")
    sql.set_defaults(action=_cmd_sql)

    inspect = commands.add_parser(
        "inspect", parents=[output], help="report on the files that wait in landing"
    )
    inspect.add_argument("report", choices=_LANDING_REPORTS)
    inspect.add_argument("landing")
    inspect.set_defaults(action=_cmd_inspect)

    audit = commands.add_parser(
        "audit", parents=[catalog, output], help="report on the stored tables"
    )
    audit.add_argument("report", choices=("sizes", "freshness", "rules"))
    audit.add_argument("lakehouse")
    audit.set_defaults(action=_cmd_audit)

    tidy = commands.add_parser(
        "tidy",
        parents=[catalog],
        help="replay quarantine, compact, snapshot, list old files",
    )
    tidy.add_argument("lakehouse")
    tidy.add_argument(
        "--file-megabytes", type=int, default=upkeep.TARGET_FILE_BYTES >> 20
    )
    tidy.add_argument(
        "--keep-days",
        type=int,
        default=30,
        help="how long snapshots and earlier versions are kept",
    )
    tidy.set_defaults(action=_cmd_tidy)

    backfill = commands.add_parser(
        "backfill",
        parents=[catalog],
        help="derive loads from bronze under a new time rule",
    )
    backfill.add_argument("lakehouse")
    backfill.add_argument(
        "start", type=datetime.fromisoformat, help="the first run time to derive again"
    )
    backfill.add_argument(
        "end", type=datetime.fromisoformat, help="the first run time to leave alone"
    )
    backfill.add_argument(
        "--earliest",
        type=datetime.fromisoformat,
        help="reject record times before this",
    )
    backfill.add_argument(
        "--latest", type=datetime.fromisoformat, help="reject record times after this"
    )
    backfill.add_argument(
        "--decimal-seconds",
        action="store_true",
        help="accept times like 1709336140.295",
    )
    backfill.set_defaults(action=_cmd_backfill)

    withdraw = commands.add_parser(
        "withdraw",
        parents=[catalog],
        help="undo one run and return its files to landing",
    )
    withdraw.add_argument("landing")
    withdraw.add_argument("lakehouse")
    withdraw.add_argument(
        "run_time", type=datetime.fromisoformat, help="the run's bronze_ingestion_time"
    )
    withdraw.set_defaults(action=_cmd_withdraw)

    erase = commands.add_parser(
        "erase", parents=[catalog], help="take users out of all layers"
    )
    erase.add_argument("lakehouse")
    erase.add_argument("requests", help="a Parquet table with the column user_id")
    erase.set_defaults(action=_cmd_erase)

    job = commands.add_parser(
        "job", parents=[output], help="run a ready-made job on a dataset"
    )
    job.add_argument("name", choices=get_available_jobs(), metavar="name")
    job.add_argument("data_dir")
    job.set_defaults(action=_cmd_job)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser
