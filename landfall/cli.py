"""Load, check and query a warehouse of travel arrivals."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from landfall import catalog, schemas
from landfall.errors import LandfallError
from landfall.plans.cleaning.airports import DEFAULT_AIRPORT_FILTERS
from landfall.plans.cleaning.immigration import clean_immigration
from landfall.plans.cleaning.labels import SHEET_TO_TABLE
from landfall.plans.cleaning.temperatures import DEFAULT_COUNTRY
from landfall.plans.deliveries import inspection
from landfall.plans.deliveries.queries import SOURCES_WITH_HEADER
from landfall.plans.loading import external, loads, run, star
from landfall.plans.quality import integrity
from landfall.plans.records import merge, summaries
from landfall.session import build_session
from landfall.sources import compaction, country_folders, csv_files, database, readers
from landfall.sources.deliveries import read_delivery
from landfall.sources.warehouse import WRITE_MODES, Warehouse
from landfall.streaming import loads as streaming_loads
from landfall.streaming import monitors
from landfall.streaming.landing import Landing

TABLES = {
    table.name: table
    for table in (
        *schemas.WAREHOUSE_TABLES,
        *star.STAR_TABLES,
        merge.CURRENT_RECORDS,
        summaries.MONTHLY_SUMMARY.table,
        monitors.DAILY_PORT_COUNTS,
        monitors.ORPHAN_CODES,
        loads.REJECTED_LABELS,
        *map(loads.rejected_lines, SOURCES_WITH_HEADER),
    )
}
DATASETS = {table.dataset: table for table in SOURCES_WITH_HEADER}
STREAMS = ("arrivals", "current-records", "temperatures", "port-counts", "orphan-codes")
SAVE_MODES = ("errorifexists", "append", "overwrite")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.handler(spark, args)
    except LandfallError as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 1
    return 0


def _list_queries() -> None:
    for subject in catalog.QUERY_PACKAGES:
        print(subject)
        for name, query in catalog.discover_queries(subject).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of raw tables."""
    result = catalog.get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_result(result, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load any of the five sources, and bring the star model up to date."""
    choices = run.Choices(
        airport_filters=(
            DEFAULT_AIRPORT_FILTERS
            if args.airports_with is None
            else dict(args.airports_with)
        ),
        country=args.country,
        split_into=args.split_into,
        sheet_tables=dict(args.sheet) or SHEET_TO_TABLE,
    )
    report = run.load_warehouse(
        _build_warehouse(spark, args),
        run.Sources(*(getattr(args, source.name) for source in fields(run.Sources))),
        args.mode,
        choices,
        statements=args.sql,
        run_id=args.run_id,
    )
    for table, rows in report.rows_stored.items():
        print(f"{table:24}{rows:>16,}")
    _show_result(report.result, args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of arrivals into the current records and their summaries."""
    warehouse = _build_warehouse(spark, args)
    delivery = clean_immigration(
        loads.read_raw(warehouse, args.source, schemas.RAW_IMMIGRATION)
    )
    changes = merge.upsert_delivery(warehouse, delivery, _build_summaries(args))
    _show_result(changes.frame.groupBy("action").count(), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a landing folder."""
    target = (
        _build_warehouse(spark, args),
        Landing(args.landing, args.files_per_batch, args.interval),
    )
    match args.job:
        case "arrivals":
            job = streaming_loads.stream_arrivals(*target)
        case "current-records":
            job = streaming_loads.stream_current_records(
                *target, _build_summaries(args)
            )
        case "temperatures":
            job = streaming_loads.stream_temperatures(*target, args.country)
        case "port-counts":
            job = monitors.stream_daily_port_counts(
                *target, loads.read_stored_labels(target[0])
            )
        case _:
            job = monitors.stream_orphan_codes(
                *target, loads.read_stored_labels(target[0])
            )
    job.awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the warehouse's tables."""
    warehouse = _build_warehouse(spark, args)
    warehouse.attach(
        [*TABLES.values(), *(summary.table for summary in _build_summaries(args))]
    )
    _show_result(run.run_statements(warehouse, args.statement), args)


def _check_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the stored tables' repeated keys and orphaned codes."""
    warehouse = _build_warehouse(spark, args)
    tables = {
        table.name: warehouse.read(table)
        for table in schemas.WAREHOUSE_TABLES
        if table not in schemas.LABEL_TABLES
    }
    _show_result(
        integrity.find_key_violations(tables, loads.read_stored_labels(warehouse)), args
    )
    _show_result(
        integrity.orphan_keys(tables, loads.read_stored_labels(warehouse)), args
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table as CSV files with a header."""
    warehouse = _build_warehouse(spark, args)
    csv_files.require_disjoint_paths(spark, warehouse.root, args.target)
    csv_files.write_csv(
        warehouse.read(TABLES[args.table]), args.target, args.mode, args.separator
    )


def _push(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append tables to the SQL database named by spark.landfall.jdbc.url."""
    warehouse = _build_warehouse(spark, args)
    target = database.get_configured_database(spark)
    tables = [TABLES[name] for name in args.table] or schemas.WAREHOUSE_TABLES
    external.push_tables(
        warehouse,
        target,
        tables,
        with_ids=not args.without_ids,
        batch_size=args.batch_size,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files that many loads have left in a table."""
    compaction.compact(
        _build_warehouse(spark, args), TABLES[args.table], args.file_bytes
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's folders that no completed load uses any more, for a retention job."""
    for folder in _build_warehouse(spark, args).unused_folders(TABLES[args.table]):
        print(folder)


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the ten warehouse tables with their rows, and create them anew."""
    warehouse = _build_warehouse(spark, args)
    run.drop_tables(warehouse)
    run.create_tables(warehouse)


def _check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a folder of delivered CSV files, and infer the types of their columns."""
    delivery = read_delivery(spark, args.folder, DATASETS[args.dataset])
    _show_result(inspection.check_files(delivery), args)
    _show_result(inspection.infer_types(delivery), args)


def _split_temperatures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the worldwide temperatures into a folder per country."""
    country_folders.split_by_country(spark, args.source, args.root, args.mode)


def _inspect_temperatures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the filled counts and first rows of one country's folder, without loading it."""
    _show_result(inspection.inspect_country(spark, args.root, args.country), args)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_summaries(args: argparse.Namespace) -> list[summaries.Summary]:
    return [summaries.MONTHLY_SUMMARY, *map(summaries.open_stays, args.open_stays)]


def _show_result(result: DataFrame | None, args: argparse.Namespace) -> None:
    if result is not None and result.columns:
        result.show(args.rows, truncate=False)


def _source(text: str) -> readers.Source:
    prefix, _, path = text.partition("=")
    if path and prefix in readers.FORMATS:
        return readers.Source(path, prefix)
    return readers.Source(text)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landfall",
        description=__doc__,
        epilog=f"A source is a Parquet path, or FORMAT=PATH with {', '.join(readers.FORMATS)}.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf", type=_pair, action="append", default=[], help="Spark setting"
    )
    parser.add_argument("--rows", type=int, default=40, help="rows of a result to show")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="the warehouse's root folder")
    stored.add_argument("--database", help="its name in the Spark catalog")
    of_table = argparse.ArgumentParser(add_help=False)
    of_table.add_argument("table", choices=list(TABLES), metavar="table")
    of_country = argparse.ArgumentParser(add_help=False)
    of_country.add_argument(
        "--country", default=DEFAULT_COUNTRY, help="whose temperatures to take"
    )
    saved = argparse.ArgumentParser(add_help=False)
    saved.add_argument("--mode", choices=SAVE_MODES, default="errorifexists")
    summarised = argparse.ArgumentParser(add_help=False)
    summarised.add_argument(
        "--open-stays",
        type=datetime.date.fromisoformat,
        action="append",
        default=[],
        metavar="DATE",
        help="include the summary of stays that are open, and overdue by this date",
    )

    def command(handler: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = handler.__name__.strip("_").replace("_", "-")
        about = handler.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=about, description=about
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    commands.add_parser("list", help="List the named queries.")

    add = command(_query)
    add("name", choices=list(catalog.get_all_queries()), metavar="name")
    add(
        "data_dir",
        help="the folder with raw_immigration.parquet and the other raw tables",
    )
    add("--output", help="write the result to this new Parquet folder")

    add = command(_load, stored, of_country)
    for source in fields(run.Sources):
        add(f"--{source.name}", type=_source, metavar="SOURCE")
    add("--mode", choices=WRITE_MODES, required=True)
    add(
        "--airports-with",
        type=_pair,
        nargs="*",
        metavar="COLUMN=VALUE",
        help="none keeps all",
    )
    add(
        "--split-into",
        metavar="FOLDER",
        help="first split the temperatures by country, to here",
    )
    add(
        "--sheet",
        type=_pair,
        action="append",
        default=[],
        help="SHEET=TABLE; by default all six",
    )
    add("--sql", action="append", default=[], help="a statement to run at the end")
    add("--run-id", help="repeat the id of a stopped run to resume it")

    add = command(_merge, stored, summarised)
    add("source", type=_source)

    add = command(_stream, stored, of_country, summarised)
    add("job", choices=STREAMS)
    add("landing", help="the folder in which files land")
    add("--interval", help='keep watching, such as every "5 minutes"')
    add("--files-per-batch", type=int)

    add = command(_sql, stored, summarised)
    add("statement", nargs="+")

    command(_check_keys, stored)

    add = command(_export, stored, of_table, saved)
    add("target")
    add("--separator", default=",")

    add = command(_push, stored)
    add(
        "--table",
        choices=list(TABLES),
        action="append",
        default=[],
        help="by default all ten",
    )
    add("--batch-size", type=int, default=database.BATCH_SIZE)
    add(
        "--without-ids",
        action="store_true",
        help="for tables that number their own rows",
    )

    add = command(_compact, stored, of_table)
    add(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size to aim at",
    )

    command(_unused, stored, of_table)
    command(_reset, stored)

    add = command(_check_files)
    add("dataset", choices=list(DATASETS))
    add("folder")

    add = command(_split_temperatures, saved)
    add("source", type=_source)
    add("root")

    add = command(_inspect_temperatures, of_country)
    add(
        "root",
        type=_source,
        help="delivered country folders, or folders=PATH after a split",
    )
    return parser
