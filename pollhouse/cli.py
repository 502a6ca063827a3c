"""The command line. It exits with 1 on an error in the configuration, a schema, a table or a whole load."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.errors import ConfigurationError, PollhouseError
from pollhouse.feeds.dispatch import raise_for_load_failures
from pollhouse.feeds.registry import FEEDS
from pollhouse.feeds.triage import triage
from pollhouse.functions.tokens import TRUE_WORDS
from pollhouse.plans.loads import run_endpoints
from pollhouse.plans.registry import JOBS
from pollhouse.quality.conform import convert_columns_by_name
from pollhouse.reports.publishing import (
    REPORTS,
    read_published_reports,
    with_display_names,
)
from pollhouse.reports.stored_sql import run_sql
from pollhouse.session import build_session
from pollhouse.sinks.backup import Backup
from pollhouse.sinks.table import StorageMode
from pollhouse.sinks.warehouse import Warehouse
from pollhouse.sources.files import read_json_lines, read_landed_responses
from pollhouse.sources.tables import read_table


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(_session(), arguments.warehouse)


def _run(arguments: Namespace) -> DataFrame:
    """Load the landed runs of one configured endpoint, or of all."""
    runs = run_endpoints(
        _session(),
        arguments.data,
        arguments.warehouse,
        arguments.endpoint,
        arguments.configs,
    )
    raise_for_load_failures(runs, _open_warehouse(arguments))
    totals = runs.groupBy("outcome").agg(
        F.count("*").alias("runs"), F.sum("row_count").alias("rows")
    )
    return totals.orderBy("outcome")


def _job(arguments: Namespace) -> DataFrame:
    """Run one named job."""
    job = JOBS[arguments.name]
    options = dict(arguments.option)
    if arguments.warehouse:
        options["warehouse_dir"] = arguments.warehouse
    parameters = list(inspect.signature(job).parameters.values())[2:]
    kinds = {parameter.name: parameter.annotation for parameter in parameters}
    if unknown := sorted(
        name for name in options if kinds.get(name) not in ("str", "str | None", "bool")
    ):
        raise ConfigurationError(f"{arguments.name} does not take {', '.join(unknown)}")
    flags = {
        name: value.lower() in TRUE_WORDS
        for name, value in options.items()
        if kinds[name] == "bool"
    }
    return job(_session(), arguments.data, **options | flags)


def _jobs(_: Namespace) -> None:
    """List the named jobs."""
    for name, job in JOBS.items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _feeds(_: Namespace) -> None:
    """List the feeds with their endpoint types and table schemas."""
    for feed in FEEDS:
        print(
            f"{feed.name} ({feed.endpoint_type}): {feed.endpoint} -> {feed.table}\n    {' '.join(feed.schema.split())}"
        )


def _report(arguments: Namespace) -> DataFrame:
    """Show a report of the latest publication."""
    return with_display_names(
        read_published_reports(_open_warehouse(arguments))[arguments.name]
    )


def _sql(arguments: Namespace) -> DataFrame:
    """Run a SQL file with named text parameters."""
    by_name = partial(read_table, _session(), arguments.data)
    tables = {alias: by_name(name) for alias, name in arguments.table}
    return run_sql(
        _session(),
        arguments.file.read_text(),
        tables,
        dict(arguments.parameter),
        by_name,
    )


def _triage(arguments: Namespace) -> DataFrame:
    """Sort a folder of landed responses into bodies, errors and malformed payloads."""
    outcomes = triage(
        read_landed_responses(_session(), arguments.folder), _open_warehouse(arguments)
    )
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def _import(arguments: Namespace) -> None:
    """Load a folder of JSON lines into a table, creating it from the detected types."""
    table = _open_warehouse(arguments).table(
        arguments.table, max_rows_per_file=arguments.rows_per_file
    )
    rows = read_json_lines(_session(), arguments.folder)
    table.write(
        convert_columns_by_name(rows) if arguments.convert_times else rows,
        arguments.mode,
    )


def _describe(arguments: Namespace) -> DataFrame:
    """Show the columns of tables."""
    return _open_warehouse(arguments).describe(arguments.tables)


def _drop(arguments: Namespace) -> None:
    """Drop tables. Their files stay, so restore can bring them back."""
    _open_warehouse(arguments).drop(arguments.tables)


def _restore(arguments: Namespace) -> None:
    """Take a table back to an earlier version."""
    _open_warehouse(arguments).table(arguments.table).restore(arguments.version)


def _recover(arguments: Namespace) -> None:
    """Validate a dated backup and restore its tables into an empty warehouse."""
    Backup(_session(), arguments.folder).restore(_open_warehouse(arguments))


def _compact(arguments: Namespace) -> None:
    """Rewrite a table into evenly sized files."""
    _open_warehouse(arguments).table(arguments.table).compact()


def _unused(arguments: Namespace) -> DataFrame:
    """List the files of a table that its latest versions no longer need."""
    return (
        _open_warehouse(arguments).table(arguments.table).unused_files(arguments.keep)
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pollhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    data, warehouse, output = (ArgumentParser(add_help=False) for _ in range(3))
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the written tables"
    )
    output.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    output.add_argument("--show", type=int, default=50, help="rows to print otherwise")
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "NAME=VALUE"}

    def command(handler: Callable, *shared: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__, parents=shared
        )
        added.set_defaults(handler=handler)
        return added

    run = command(_run, data, warehouse, output)
    run.add_argument("--endpoint", help="only this endpoint")
    run.add_argument(
        "--configs",
        help="folder of JSON configuration files, instead of the table collector_configs",
    )
    job = command(_job, data, output)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--warehouse", help="folder of the written tables; scratch space by default"
    )
    job.add_argument(
        "--option",
        help="an argument of the job, such as interval='15 minutes'",
        **pairs,
    )
    command(_jobs)
    command(_feeds)
    command(_report, warehouse, output).add_argument("name", choices=REPORTS)
    sql = command(_sql, data, output)
    sql.add_argument("file", type=Path)
    sql.add_argument(
        "--table", help="the table that IDENTIFIER(:NAME) stands for", **pairs
    )
    sql.add_argument("--parameter", help="the text that :NAME stands for", **pairs)
    command(_triage, warehouse, output).add_argument("folder")
    load = command(_import, warehouse)
    load.add_argument("folder")
    load.add_argument("table")
    load.add_argument(
        "--mode", choices=list(map(str, StorageMode)), default=StorageMode.APPEND
    )
    load.add_argument("--rows-per-file", type=int)
    load.add_argument(
        "--convert-times",
        action="store_true",
        help="read columns named like timestamps as times",
    )
    command(_describe, warehouse, output).add_argument("tables", nargs="+")
    command(_drop, warehouse).add_argument("tables", nargs="+")
    restore = command(_restore, warehouse)
    restore.add_argument("table")
    restore.add_argument("version", type=int)
    command(_recover, warehouse).add_argument("folder")
    command(_compact, warehouse).add_argument("table")
    unused = command(_unused, warehouse, output)
    unused.add_argument("table")
    unused.add_argument(
        "--keep", type=int, default=10, help="versions that must stay readable"
    )
    return parser


def main(command_line: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(command_line)
    try:
        result = arguments.handler(arguments)
    except PollhouseError as error:
        print(f"pollhouse: {error}", file=sys.stderr)
        return 1
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.show, truncate=False)
    return 0
