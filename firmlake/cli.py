"""Refresh the warehouse, keep it current from the change feeds, or run any ready-made job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from firmlake.catalog import AREAS, all_jobs, jobs_of
from firmlake.changes.merge import update_gold
from firmlake.operators.relational import preview
from firmlake.plans.bronze import ExtractedDelivery, ZippedDelivery
from firmlake.plans.gold import DEFAULT_RULES, BusinessRules, preview_gold
from firmlake.plans.refresh import refresh
from firmlake.plans.serving import advance_gold, sync_gold
from firmlake.plans.warehouse import GOLD_TABLE, DeltaWarehouse, Warehouse
from firmlake.quality.landing import audit_folder
from firmlake.registry import DATASETS
from firmlake.scratch import cleanup_scratch
from firmlake.sources.archives import Archives
from firmlake.sources.jdbc import POSTGRES_VARIABLES, URL_VARIABLE, Database
from firmlake.sources.landing import download_files
from firmlake.sources.tables import Table
from firmlake.streaming.watch import watch_feeds


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark application. Exceptions propagate, so failures exit with a non-zero status."""
    arguments = parse_arguments(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"firmlake {arguments.command}").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        try:
            arguments.run(spark, arguments)
        finally:
            cleanup_scratch(spark)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Every subcommand except ``list`` sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    landing = _build_landing_parser()
    gold = _build_gold_parser()
    feeds = _build_feed_parser()

    command = commands.add_parser(
        "audit", parents=[landing], help="show damaged and duplicate downloads"
    )
    command.set_defaults(run=_run_audit)

    command = commands.add_parser(
        "unpack", parents=[landing], help="extract the archives of a landing folder"
    )
    command.add_argument("--into", required=True, help="folder for the extracted files")
    command.set_defaults(run=_run_unpack)

    command = commands.add_parser(
        "refresh",
        parents=[landing, gold],
        help="rebuild every layer from a landing folder",
    )
    command.add_argument(
        "--download",
        nargs="+",
        default=[],
        metavar="URL",
        help="fetch these into it first",
    )
    command.add_argument(
        "--extracted",
        action="store_true",
        help="the folder holds text files instead of archives",
    )
    command.add_argument(
        "--encoding", help="default: ISO-8859-1 in archives, UTF-8 in text files"
    )
    command.add_argument(
        "--escape",
        help='what escapes a quote; default: " in archives, \\ in text files',
    )
    command.add_argument(
        "--run-id",
        help="repeat the id of a run that stopped to skip the tables that it finished",
    )
    command.add_argument(
        "--delta", action="store_true", help="store the layers as Delta Lake tables"
    )
    command.set_defaults(run=_run_refresh)

    command = commands.add_parser(
        "update",
        parents=[gold, feeds],
        help="apply a batch of changes to silver and gold",
    )
    command.add_argument(
        "--repair",
        action="store_true",
        help="compare with the database's rows, to undo manual edits",
    )
    command.set_defaults(run=_run_update)

    command = commands.add_parser(
        "watch", parents=[feeds], help="update the live tables from new feed files"
    )
    command.add_argument("--warehouse", required=True, help="folder of the live tables")
    command.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )
    command.set_defaults(run=_run_watch)

    command = commands.add_parser(
        "run", help="run a ready-made job over a folder of extracts"
    )
    command.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from 'firmlake list'"
    )
    command.add_argument(
        "--extracts", required=True, help="folder of NAME.parquet tables"
    )
    command.add_argument(
        "--warehouse",
        help="keep the tables that the job stores here instead of in scratch",
    )
    command.add_argument(
        "--output",
        help="store the result as a table here instead of showing its first rows",
    )
    command.set_defaults(run=_run_job)

    command = commands.add_parser(
        "expired", help="print the folders of a table that only its old versions need"
    )
    command.add_argument("table", help="folder of a stored table")
    command.add_argument(
        "--keep-versions", type=int, default=10, help="default: %(default)s"
    )
    command.set_defaults(run=_print_expired)

    commands.add_parser("list", help="list the ready-made jobs")
    return parser.parse_args(argv)


def _build_landing_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--landing", required=True, help="folder of *.zip files")
    return parser


def _build_gold_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder of the bronze, silver and gold tables",
    )
    parser.add_argument(
        "--publish",
        action="store_true",
        help="also write gold to the database in the environment",
    )
    parser.add_argument(
        "--database-table", default=GOLD_TABLE, help="default: %(default)s"
    )
    parser.add_argument(
        "--size-code",
        default=DEFAULT_RULES.size_code,
        help="size of a target (default: %(default)s)",
    )
    parser.add_argument(
        "--more-than",
        type=int,
        default=DEFAULT_RULES.more_than,
        help="partners to exceed (default: %(default)s)",
    )
    return parser


def _build_feed_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--company-changes",
        required=True,
        help="folder of Parquet files of the company feed",
    )
    parser.add_argument(
        "--partner-changes",
        required=True,
        help="folder of Parquet files of the partner feed",
    )
    return parser


def _run_audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    audit_folder(spark, arguments.landing).where(
        "NOT readable OR copy_of IS NOT NULL"
    ).show(truncate=False)


def _run_unpack(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Archives(spark, arguments.landing).unpack(arguments.into).show(truncate=False)


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    database = _get_database(spark, arguments)
    warehouse = (DeltaWarehouse if arguments.delta else Warehouse)(
        spark, arguments.warehouse
    )
    delivery = (ExtractedDelivery if arguments.extracted else ZippedDelivery)(
        arguments.landing
    )
    overrides = {
        name: getattr(arguments, name)
        for name in ("encoding", "escape")
        if getattr(arguments, name)
    }
    delivery = replace(delivery, dialect=replace(delivery.dialect, **overrides))
    if arguments.download:
        download_files(spark, arguments.download, arguments.landing)
    gold_df = refresh(
        warehouse,
        delivery,
        database,
        database_table=arguments.database_table,
        rules=_build_rules(arguments),
        run_id=arguments.run_id,
    )
    for dataset in DATASETS:
        preview(warehouse.silver(dataset).read(), 5).show()
    preview_gold(gold_df).show(truncate=False)


def _run_update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    database = _get_database(spark, arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    feeds = spark.read.parquet(arguments.company_changes), spark.read.parquet(
        arguments.partner_changes
    )
    update_gold(warehouse, *feeds, _build_rules(arguments))
    if database is not None and arguments.repair:
        sync_gold(database, warehouse.gold.read(), arguments.database_table)
    elif database is not None:
        advance_gold(database, warehouse.gold, arguments.database_table)


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    watch_feeds(
        warehouse, arguments.company_changes, arguments.partner_changes, arguments.every
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    writes_tables = "warehouse_dir" in inspect.signature(job).parameters
    result = (
        job(spark, arguments.extracts, arguments.warehouse)
        if writes_tables
        else job(spark, arguments.extracts)
    )
    if arguments.output:
        print(Table(spark, arguments.output).replace(result).files_folder())
    else:
        result.show()


def _print_expired(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in Table(spark, arguments.table).expired_folders(
        arguments.keep_versions
    ):
        print(folder)


def _list_jobs() -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, job in jobs_of(area).items():
            print(f"  {name:<31}{inspect.getdoc(job).splitlines()[0]}")


def _build_rules(arguments: argparse.Namespace) -> BusinessRules:
    return BusinessRules(size_code=arguments.size_code, more_than=arguments.more_than)


def _get_database(
    spark: SparkSession, arguments: argparse.Namespace
) -> Database | None:
    """Return the target database, or None without ``--publish``. Fail fast if connection settings are missing."""
    if not arguments.publish:
        return None
    database = Database.from_environment(spark)
    if database is None:
        raise ValueError(
            f"--publish needs {URL_VARIABLE}, or {', '.join(POSTGRES_VARIABLES)}"
        )
    return database
