"""Load landed files into warehouse tables and replicate them to serving stores.

A TABLE is a folder, view:NAME=FOLDER for a folder published as a named SQL view,
catalog:NAME for a Spark catalog table, or connector:FORMAT?OPTION=VALUE&... for any Spark
data source. A STORE is a TABLE or database:NAME. The database connection is configured with
spark.loadbay.jdbc.url, spark.loadbay.jdbc.user and related settings.
"""

import argparse
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, replace
from pyspark.sql.types import StructType

from loadbay import employees, queries
from loadbay.errors import LoadbayError, SetupError
from loadbay.operators.limits import StoreSpec
from loadbay.operators.records import Layout
from loadbay.operators.transforms import json_transform, lenient_transform
from loadbay.plans import copies, line_loads, loads, replication, syncs
from loadbay.plans.erasure import erase_ids
from loadbay.plans.exports import export_csv
from loadbay.plans.redrive import redrive_quarantine
from loadbay.plans.replication import Journal, Replication, Target
from loadbay.plans.staffing import snapshot_by_day
from loadbay.plans.store_edits import import_edits
from loadbay.session import build_session
from loadbay.sources.dataset import FILES_PER_BATCH, TABLE_SCHEMAS
from loadbay.sources.external import CatalogTable, ConnectorTable
from loadbay.sources.jdbc import Database, JdbcStore
from loadbay.sources.line_tables import read_line_table
from loadbay.sources.published import PublishedTable
from loadbay.sources.schemas import read_descriptor
from loadbay.sources.stores import Store, TableStore
from loadbay.sources.tables import ParquetTable, Table
from loadbay.sources.text import digits_of_name
from loadbay.streaming import syncs as streaming_syncs
from loadbay.streaming.batches import Schedule, await_all

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def open_table(spark: SparkSession, address: str) -> Table:
    """Resolve a TABLE command-line argument to a table."""
    scheme, _, location = address.partition(":")
    if scheme == "catalog":
        return CatalogTable(spark, location)
    if scheme == "connector":
        source_format, _, options = location.partition("?")
        return ConnectorTable(spark, source_format, dict(parse_qsl(options)))
    if scheme == "view":
        name, _, folder = location.partition("=")
        return PublishedTable(spark, folder, name)
    return ParquetTable(spark, address)


def open_store(spark: SparkSession, address: str, spec: StoreSpec) -> Store:
    """Resolve a STORE command-line argument to a serving store."""
    scheme, _, table_name = address.partition(":")
    if scheme == "database":
        return JdbcStore(Database.from_settings(spark), table_name, spec)
    return TableStore(open_table(spark, address), spec)


def get_named_queries() -> dict[str, Query]:
    """Return the public ``loadbay.queries`` functions that take ``(spark, data_dir)``, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def land_text(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the raw lines of text files and a load timestamp."""
    loads.land_text(args.files, open_table(spark, args.target), args.staging)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table from CSV files with a header; invalid values become nulls."""
    schema = (
        read_descriptor(spark, args.schema) if args.schema else employees.SCHEMA_32_BIT
    )
    loads.load_csv(args.files, open_table(spark, args.target), args.staging, schema)


def load_strict(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table from delimited files; any invalid integer fails the run."""
    loads.load_strict(
        args.files, open_table(spark, args.target), _build_layout(spark, args)
    )


def load_lenient(spark: SparkSession, args: Namespace) -> None:
    """Append delimited files to a table using a schema file; malformed lines never fail the run."""
    if args.transform:
        transform = json_transform(pkgutil.resolve_name(args.transform))
    else:
        transform = lenient_transform(_build_layout(spark, args))
    loads.load_transformed(
        args.files, args.schema, open_table(spark, args.target), transform
    )


def load_with_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load lines that pass strict parsing, and quarantine the rest with a rejection reason."""
    tables = open_table(spark, args.target), open_table(spark, args.quarantine)
    lines_df = read_line_table(spark, args.files)
    line_loads.load_with_quarantine(lines_df, *tables, _build_layout(spark, args))


def load_by_header(spark: SparkSession, args: Namespace) -> None:
    """Load files by mapping header names to columns, which may be reordered, added or missing."""
    tables = open_table(spark, args.target), open_table(spark, args.quarantine)
    lines_df = read_line_table(spark, args.files)
    layout = _build_layout(spark, args)
    line_loads.load_by_header(lines_df, *tables, layout, markers=layout.names[:2])


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Move repairable lines from a quarantine folder to the target table's folder."""
    tables = ParquetTable(spark, args.quarantine), ParquetTable(spark, args.target)
    redrive_quarantine(*tables, _build_layout(spark, args))


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialise a table folder from existing Parquet data, without copying or modifying it."""
    ParquetTable(spark, args.target).adopt(
        args.files, spark.read.parquet(args.files).schema
    )


def copy(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the target table with a full copy of the source, and show its row count."""
    summary_df = copies.copy_table(
        open_table(spark, args.source), open_table(spark, args.target)
    )
    summary_df.show(truncate=False)


def refill(spark: SparkSession, args: Namespace) -> None:
    """Recreate the target table as an empty clone of the source, then insert all source rows."""
    copies.clone_and_refill(
        open_table(spark, args.source), open_table(spark, args.target)
    )


def sync_table(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest row for each key into a keyed table."""
    source = open_table(spark, args.source)
    target = open_table(spark, args.target)
    quarantine = open_table(spark, args.quarantine) if args.quarantine else None
    syncs.sync_to_table(
        source, target, args.key, quarantine, columns=args.columns, order=args.order
    )


def sync_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest row for each employee into a database table in a single commit."""
    source = open_table(spark, args.source)
    database = Database.from_settings(spark)
    quarantine = open_table(spark, args.quarantine) if args.quarantine else None
    syncs.sync_to_database(
        source, database, args.database_table, quarantine, order=args.order
    )


def patch(spark: SparkSession, args: Namespace) -> None:
    """Upsert selected columns of each key's latest row into a store with a custom spec."""
    source_df = open_table(spark, args.source).read()
    selected_schema = source_df.select(
        *dict.fromkeys([*args.key, *args.columns])
    ).schema
    schema = StructType.fromDDL(args.types) if args.types else selected_schema
    store = open_store(
        spark, args.store, StoreSpec(schema, tuple(args.key), args.max_text_length)
    )
    quarantine = open_table(spark, args.quarantine) if args.quarantine else None
    syncs.patch(source_df, args.key, args.columns, store, quarantine, args.order)


def import_store_edits(spark: SparkSession, args: Namespace) -> None:
    """Append manual edits from the stores to a warehouse table, and quarantine conflicts."""
    tables = open_table(spark, args.target), open_table(spark, args.quarantine)
    import_edits(_open_stores(spark, args), *tables)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a warehouse table to CSV files by load day, with a schema file and a manifest."""
    export_csv(open_table(spark, args.source), args.columns, args.folder)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with headcount, payroll and staff moves per department and load day."""
    snapshot_by_day(
        open_table(spark, args.source).read(), open_table(spark, args.target)
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the ids listed in the source table from the given table folders and show a summary."""
    tables = {address: _open_parquet_table(spark, address) for address in args.folders}
    erase_ids(open_table(spark, args.source).read(), tables).show(
        len(tables), truncate=False
    )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the given tables' superseded data folders, which can be deleted."""
    for address in args.folders:
        for folder in _open_parquet_table(spark, address).superseded_folders():
            print(folder)


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Append employee files to the warehouse, copy it and upsert the copy into the stores."""

    def extract_load_id(path: Column) -> Column:
        if args.load_id:
            path = replace(regexp_extract(path, args.load_id, 0), lit("/"))
        return digits_of_name(path)

    job = Replication(
        file_pattern=args.files,
        schema_file=args.schema,
        warehouse=open_table(spark, args.warehouse or f"{args.home}/warehouse"),
        copy=open_table(spark, args.copy or f"{args.home}/copy"),
        targets=_build_targets(spark, args, args.home),
        load_id=extract_load_id,
        saved_winners=ParquetTable(spark, f"{args.home}/saved_winners"),
    )
    journal = Journal(spark, f"{args.home}/journal")
    replication.replicate(
        job, journal, args.run_id, retry_delay_seconds=args.retry_delay
    )


def replicate_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a line table, appending to the warehouse and upserting into the stores."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["roster_lines"])
    lines_df = reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(
        args.line_table
    )
    # Streamed rows are identified by source line rather than by load, so they use separate tables.
    base_dir = f"{args.home}/stream"
    warehouse = ParquetTable(spark, f"{base_dir}/warehouse")
    schedule = Schedule(f"{base_dir}/checkpoints", args.interval)
    await_all(
        streaming_syncs.replicate(
            lines_df, warehouse, _build_targets(spark, args, base_dir), schedule
        )
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """Show up to 20 rows of a table."""
    open_table(spark, args.source).read().show(loads.PREVIEW_ROWS)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job or report on an employee dataset, and show or save its result."""
    result_df = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        open_table(spark, args.output).replace(result_df)
    else:
        result_df.show(loads.PREVIEW_ROWS)


def _build_layout(spark: SparkSession, args: Namespace) -> Layout:
    schema = read_descriptor(spark, args.schema) if args.schema else employees.SCHEMA
    return Layout(schema, args.delimiter)


def _open_parquet_table(spark: SparkSession, address: str) -> ParquetTable:
    table = open_table(spark, address)
    if not isinstance(table, ParquetTable):
        raise SetupError(f"{table} is not a table in a folder")
    return table


def _open_stores(spark: SparkSession, args: Namespace) -> dict[str, Store]:
    stores = {"keyed": open_store(spark, args.keyed_store, employees.KEYED_STORE)}
    if args.database_table:
        database = Database.from_settings(spark)
        stores["relational"] = JdbcStore(
            database, args.database_table, employees.RELATIONAL_STORE
        )
    return stores


def _build_targets(spark: SparkSession, args: Namespace, base_dir: str) -> list[Target]:
    return [
        Target(name, store, ParquetTable(spark, f"{base_dir}/refused_by_{name}"))
        for name, store in _open_stores(spark, args).items()
    ]


_ARGUMENTS = {
    "files": {"help": "a file, a folder or a glob pattern"},
    "source": {"help": "the TABLE to read"},
    "target": {"help": "the TABLE to write"},
    "quarantine": {"help": "the TABLE for rows that are set aside"},
    "schema": {"help": "a schema descriptor file"},
    "staging": {"help": "a folder in which the rows are prepared"},
    "delimiter": {
        "default": ",",
        "help": "what separates the fields (default: a comma)",
    },
    "transform": {
        "metavar": "MODULE:FUNCTION",
        "help": "maps a line column to a JSON column",
    },
    "key": {"nargs": "+", "default": ["id"], "help": "the key columns"},
    "columns": {
        "nargs": "+",
        "default": employees.COLUMNS,
        "help": "the columns to send",
    },
    "order": {
        "nargs": "*",
        "default": employees.LOAD_ORDER,
        "help": "what makes a row later",
    },
    "database_table": {"help": "the name of the relational store's table"},
    "keyed_store": {"help": "the keyed STORE"},
    "store": {"help": "the STORE to upsert into"},
    "types": {
        "help": "the store's columns, such as 'id int, name string' (default: those sent)"
    },
    "max_text_length": {"type": int, "help": "the longest text that the store takes"},
    "folder": {"help": "the folder to export to"},
    "folders": {"nargs": "+", "help": "table folders, in the order in which rows flow"},
    "load_id": {
        "metavar": "PATTERN",
        "help": "matches the part of a path whose digits are its load id (default: the file name)",
    },
    "home": {
        "help": "a folder for the warehouse tables, the quarantines and the progress"
    },
    "warehouse": {"help": "the TABLE to append to (default: a folder in home)"},
    "copy": {"help": "the TABLE to copy the warehouse to (default: a folder in home)"},
    "run_id": {"help": "give the id of a stopped run to finish it"},
    "retry_delay": {
        "type": float,
        "default": 120,
        "help": "seconds until a task's one retry",
    },
    "line_table": {"help": "a Parquet folder of file_id, line_no and line_text"},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "the folder of a staff dataset"},
    "output": {"help": "the TABLE to save the result to"},
}

_COMMANDS = {
    land_text: "files target --staging",
    load_csv: "files target --schema --staging",
    load_strict: "files target --schema --delimiter",
    load_lenient: "files schema target --delimiter --transform",
    load_with_quarantine: "files target quarantine --schema --delimiter",
    load_by_header: "files target quarantine --schema --delimiter",
    redrive: "quarantine target --schema --delimiter",
    adopt: "files target",
    copy: "source target",
    refill: "source target",
    sync_table: "source target --key --columns --order --quarantine",
    sync_database: "source database_table --order --quarantine",
    patch: "source store --key --columns --types --max-text-length --order --quarantine",
    import_store_edits: "keyed_store target quarantine --database-table",
    export: "source folder --columns",
    snapshot: "source target",
    erase: "source folders",
    unused: "folders",
    replicate: (
        "files schema home keyed_store --database-table --warehouse --copy --load-id --run-id "
        "--retry-delay"
    ),
    replicate_stream: "line_table home keyed_store --database-table --interval",
    show: "source",
    query: "name data_dir --output",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "loadbay",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(
                argument, **_ARGUMENTS[argument.lstrip("-").replace("-", "_")]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``LoadbayError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    settings = {
        name: value for name, _, value in (pair.partition("=") for pair in args.conf)
    }
    try:
        args.run(build_session(settings=settings), args)
    except LoadbayError as error:
        log.error("%s", error)
        return 1
    return 0
