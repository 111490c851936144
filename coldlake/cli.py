"""Run the lakehouse jobs from the command line.

The cluster, the catalog and the database's address and credentials are Spark settings, given to
spark-submit or in spark-defaults.conf.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from coldlake.declared import DEFAULT_DATABASE, NIGHTLY_DAYS_BACK, SOURCE_SCHEMA
from coldlake.functions.times import trailing_days, to_utc
from coldlake.lake import Lake
from coldlake.lake.compaction import compact
from coldlake.lake.storage import storage_report
from coldlake.operators.text import cast_to_strings
from coldlake.plans.api_logs import load_api_logs
from coldlake.plans.audits import audit_logs, audit_source
from coldlake.plans.history import HistorySettings, refresh_history
from coldlake.plans.live import update_live_tables
from coldlake.plans.loads import load_tables, build_load_plan
from coldlake.plans.nightly import RunSettings, build_table_inventory, run_nightly
from coldlake.plans.registrations import drop_retired_with_report, register_folders
from coldlake.plans.reloads import reload_rewritten
from coldlake.plans.reports import REPORTS, publish_reports, compute_published_totals
from coldlake.plans.snapshots import get_column_rules
from coldlake.query_index import QUERIES
from coldlake.runtime import create_report_df
from coldlake.sources.changes import Source
from coldlake.sources.database import DatabaseSource
from coldlake.sources.export import Export
from coldlake.sources.landing import Landing, LandingFolder, LandingTable
from coldlake.sources.streams import read_parquet_stream
from coldlake.streaming.live_tables import merge_extracts
from coldlake.streaming.packing import pack_landing
from coldlake.streaming.store_syncs import SAMPLE_DAY

_ROWS_PER_PAGE = 1000


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coldlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"coldlake {args.command}").getOrCreate()
    result = args.run(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        _print_all_rows(result)


def _print_all_rows(df: DataFrame) -> None:
    """Print all rows in aligned pages, fetching one partition at a time."""
    rows = cast_to_strings(df).fillna("NULL").toLocalIterator()
    pages = batched(rows, _ROWS_PER_PAGE)
    for page in chain([next(pages, ())], pages):
        lines = [df.columns, *page]
        widths = [max(map(len, cells)) for cells in zip(*lines)]
        for cells in lines:
            print("  ".join(map(str.ljust, cells, widths)).rstrip())


def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop retired tables, load the source tables and refresh the recommendation history."""
    settings = RunSettings(
        run_time=args.run_time,
        days_back=args.days_back,
        tables=args.tables,
        local_shipment_times=args.local_shipment_times,
        history=_build_history_settings(args),
    )
    return run_nightly(
        _build_lake(spark, args),
        _build_source(spark, args),
        _build_landing(spark, args),
        settings,
    )


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which tables a load would copy and merge, without reading any."""
    return build_load_plan(_build_source(spark, args), args.database)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the source tables into bronze, by snapshot or upsert."""
    return load_tables(
        _build_lake(spark, args),
        _build_source(spark, args),
        args.run_time.date(),
        args.tables,
        args.days_back,
        get_column_rules(args.local_shipment_times),
        repair=args.repair,
    )


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new request logs and bring the recommendation history up to date."""
    lake = _build_lake(spark, args)
    refresh_history(
        lake, _build_landing(spark, args), args.run_time, _build_history_settings(args)
    )
    return build_table_inventory(lake)


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the rows of request files that were overwritten after they had been loaded."""
    settings = HistorySettings(any_root=args.any_root)
    return reload_rewritten(
        _build_lake(spark, args), _build_landing(spark, args), args.run_time, settings
    )


def _api_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the shipment-info, store-sync, session and failure logs."""
    lake = _build_lake(spark, args)
    landing = _build_landing(spark, args)
    return load_api_logs(
        lake, landing, args.run_time.date(), args.backfill, args.sample_day
    )


def _extracts(spark: SparkSession, args: Namespace) -> None:
    """Merge newly arrived extracts of a source table into its bronze table."""
    merge_extracts(
        _build_lake(spark, args).table(args.table),
        read_parquet_stream(spark, args.folder),
    )


def _live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update hourly requests, best recommendations and failure counts."""
    return update_live_tables(
        _build_lake(spark, args), _build_landing(spark, args), args.any_root
    )


def _audit_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the upserted tables with the source, and check its referential integrity."""
    lake = _build_lake(spark, args)
    source = _build_source(spark, args)
    return audit_source(lake, source, args.run_time.date(), args.days_back)


def _audit_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the landing zone and quarantine records that never reach silver."""
    return audit_logs(_build_lake(spark, args), _build_landing(spark, args))


def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the gold tables from bronze and silver."""
    lake = _build_lake(spark, args)
    cutoff = args.cutoff or args.run_time.date().replace(day=1)
    counts = publish_reports(lake, cutoff, args.only, args.any_root)
    return (
        compute_published_totals(lake, args.only or list(REPORTS))
        if args.totals
        else counts
    )


def _register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register an existing Parquet folder as a table, unless the name is taken."""
    return register_folders(_build_lake(spark, args), [(args.table, args.folder)])


def _drop_retired(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the retired tables from the catalog, keeping their files."""
    return drop_retired_with_report(_build_lake(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite a table's small files into large ones."""
    result = compact(_build_lake(spark, args).table(args.table), args.file_bytes)
    return create_report_df(
        spark, [result], "table_name string, files_before int, files_after int"
    )


def _storage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the size of each table and its superseded versions."""
    return storage_report(_build_lake(spark, args))


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Pack newly landed files into a landing table."""
    folder = LandingFolder(spark, args.folder, known_as=args.known_as)
    pack_landing(folder, LandingTable(spark, args.table))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one job or report on an export, in a scratch lake."""
    return QUERIES[args.name](spark, args.export)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.export:
        return Export(spark, args.export, args.schema)
    partition_columns = dict(pair.split("=", 1) for pair in args.split_on)
    return DatabaseSource(
        spark, args.jdbc_catalog, args.schema, args.connections, partition_columns
    )


def _build_landing(spark: SparkSession, args: Namespace) -> Landing:
    if args.landing_table:
        return LandingTable(spark, args.landing_table)
    days = trailing_days(args.run_time.date(), args.list_days)
    return LandingFolder(spark, args.landing, listed_days=days, known_as=args.known_as)


def _build_history_settings(args: Namespace) -> HistorySettings:
    return HistorySettings(
        any_root=args.any_root,
        incremental=args.incremental,
        target_file_bytes=args.file_bytes,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="coldlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", help="write the result to this new folder, not the screen"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run_options = (_add_lake_options, _add_run_time_option)
    history_options = (
        _add_landing_options,
        _add_incremental_option,
        _add_root_option,
        _add_file_size_option,
    )
    load_options = (_add_source_options, _add_lookback_option, _add_load_options)
    add_command("nightly", _nightly, *run_options, *load_options, *history_options)
    add_command("history", _history, *run_options, *history_options)
    add_command("reload", _reload, *run_options, _add_landing_options, _add_root_option)
    add_command("plan", _plan, _add_database_option, _add_source_options)

    add_arg = add_command("load", _load, *run_options, *load_options).add_argument
    add_arg(
        "--repair", action="store_true", help="upsert all rows that differ, however old"
    )

    add_arg = add_command(
        "api-logs", _api_logs, *run_options, _add_landing_options
    ).add_argument
    add_arg(
        "--backfill", action="store_true", help="read shipment-info logs of all days"
    )
    add_arg(
        "--sample-day",
        type=date.fromisoformat,
        default=SAMPLE_DAY,
        help="of store-sync logs",
    )

    add_arg = add_command("extracts", _extracts, _add_lake_options).add_argument
    add_arg("table", help="the bronze table")
    add_arg(
        "folder",
        help="where its extracts arrive, as Parquet with an extract_time column",
    )

    add_command("live", _live, *run_options, _add_landing_options, _add_root_option)
    add_command(
        "audit-source",
        _audit_source,
        *run_options,
        _add_source_options,
        _add_lookback_option,
    )
    add_command("audit-logs", _audit_logs, *run_options, _add_landing_options)

    add_arg = add_command(
        "reports", _reports, *run_options, _add_root_option
    ).add_argument
    add_arg(
        "--only", nargs="+", choices=REPORTS, metavar="NAME", help="from: %(choices)s"
    )
    add_arg(
        "--totals", action="store_true", help="show control totals for every column"
    )
    add_arg(
        "--cutoff", type=date.fromisoformat, help="the first day that the models score"
    )

    add_arg = add_command("register", _register, _add_lake_options).add_argument
    add_arg("table", help="the name to give")
    add_arg("folder", help="where its files are")

    add_command("drop-retired", _drop_retired, _add_lake_options)
    add_command(
        "compact", _compact, _add_lake_options, _add_file_size_option
    ).add_argument("table")
    add_command("storage", _storage, _add_lake_options)

    add_arg = add_command("pack", _pack, _add_alias_option).add_argument
    add_arg("folder", help="the landing root")
    add_arg("table", help="the folder of the landing table")

    add_arg = add_command("query", _query).add_argument
    add_arg("name", choices=QUERIES, metavar="name", help="one of: %(choices)s")
    add_arg("export", help="a folder of Parquet tables")
    return parser


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lake", required=True, help="the root folder of the lake")
    _add_database_option(parser)


def _add_database_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="default: %(default)s"
    )


def _add_run_time_option(parser: ArgumentParser) -> None:
    def parse_timestamp(text: str) -> datetime:
        return to_utc(datetime.fromisoformat(text))

    parser.add_argument(
        "--run-time",
        type=parse_timestamp,
        default=datetime.now(UTC),
        help="default: now",
    )


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-catalog", help="NAME in the setting spark.sql.catalog.NAME.url"
    )
    source_group.add_argument(
        "--export", help="a folder of Parquet tables, in place of the database"
    )
    add_arg = parser.add_argument
    add_arg("--schema", default=SOURCE_SCHEMA, help="default: %(default)s")
    add_arg(
        "--connections", type=int, default=8, help="per table; default: %(default)s"
    )
    add_arg(
        "--split-on",
        nargs="+",
        default=[],
        metavar="TABLE=COLUMN",
        help="if it has no id",
    )


def _add_lookback_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days-back", type=int, default=NIGHTLY_DAYS_BACK, help="for upserts"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--tables", nargs="+", help="load these instead of all that the source lists"
    )
    add_arg(
        "--local-shipment-times",
        action="store_true",
        help="drop offsets, keep wall clocks",
    )


def _add_landing_options(parser: ArgumentParser) -> None:
    landing_group = parser.add_mutually_exclusive_group(required=True)
    landing_group.add_argument("--landing", help="the root folder of the JSON logs")
    landing_group.add_argument(
        "--landing-table", help="the same files, packed into a Parquet table"
    )
    parser.add_argument(
        "--list-days",
        type=int,
        default=0,
        help="streams list only the last so many day folders",
    )
    _add_alias_option(parser)


def _add_alias_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--known-as", help="what stored paths start with, if not the landing root"
    )


def _add_incremental_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--incremental", action="store_true", help="extend silver, do not rebuild"
    )


def _add_root_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--any-root", action="store_true", help="for a landing root of any depth"
    )


def _add_file_size_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--file-bytes", type=int, help="the file size that compaction aims for"
    )
