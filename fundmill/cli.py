"""The command line: run the stages on a delivery, follow a stream, or answer one named query."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from itertools import groupby

from pyspark.sql import DataFrame

from fundmill import plans
from fundmill.errors import MissingColumnsError, MissingInputError, UnreadableInputError
from fundmill.files import exists
from fundmill.plans.inputs import read_raw_funds
from fundmill.session import build_session
from fundmill.sources.tables import write_table
from fundmill.stages.publishing import EXTRA_MARTS, export_extra_marts
from fundmill.stages.runner import STAGES, run_stages
from fundmill.streaming.catalogue import JOBS

_MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the modules in ``fundmill.plans``, by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name not in ("inputs", "sql")
    ]
    return {
        name: function
        for module in (import_module(f"{plans.__name__}.{name}") for name in names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(options: argparse.Namespace) -> None:
    run_stages(
        build_session(options.master), options.input, options.output, options.stage
    )


def _extra_marts(options: argparse.Namespace) -> None:
    export_extra_marts(build_session(options.master), options.output, options.table)


def _stream(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    if not exists(spark, options.landing):
        raise MissingInputError(f"There is no landing folder at {options.landing}.")
    job = JOBS[options.job](spark, options.output, options.interval)
    if options.data:
        job.initialise(read_raw_funds(spark, options.data))
    job.run(job.source(options.landing, options.files_per_batch)).show(
        _MAX_DISPLAY_ROWS, truncate=40
    )


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    folder = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(options.master), options.data, **folder)
    if options.output:
        write_table(result, f"{options.output}/result", options.format)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _list(_: argparse.Namespace) -> None:
    def summary(documented: object) -> str:
        return inspect.getdoc(documented).splitlines()[0]

    lines = []
    for module, queries in groupby(discover_queries().values(), inspect.getmodule):
        lines += [
            summary(module),
            *(f"  {query.__name__:<28}{summary(query)}" for query in queries),
            "",
        ]
    sys.stdout.write("\n".join(lines))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundmill", description="Fund analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run",
        help="go from delivered CSV files to marts and report, resuming an earlier run",
    )
    run.add_argument(
        "--input",
        required=True,
        help="folder of CSV files, .parquet table of their lines, or one .csv",
    )
    run.add_argument(
        "--output", required=True, help="folder for the tables of all stages"
    )
    run.add_argument("--stage", choices=STAGES, help="run or redo only this stage")
    run.set_defaults(command=_run)

    extra = commands.add_parser(
        "extra-marts",
        help="add further dashboard tables from a run's saved scored table",
    )
    extra.add_argument(
        "--output",
        required=True,
        help="output folder of a run that has finished its score stage",
    )
    extra.add_argument("--table", choices=EXTRA_MARTS, help="write only this table")
    extra.set_defaults(command=_extra_marts)

    stream = commands.add_parser(
        "stream",
        help="keep a table current from arriving files, resuming an earlier run",
    )
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder where CSV files, or Parquet files of updates, arrive",
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoints"
    )
    stream.add_argument(
        "--data",
        help="folder with funds_raw, for the first run of a job that starts from the list",
    )
    stream.add_argument(
        "--interval",
        help="keep watching this often, like '1 minute'; else stop when caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )
    stream.set_defaults(command=_stream)

    query = commands.add_parser("query", help="answer one named query")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="folder for the result and any tables written; else the result is shown",
    )
    query.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the result",
    )
    query.set_defaults(command=_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_list
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundmill").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        MissingInputError,
        MissingColumnsError,
        UnreadableInputError,
        FileExistsError,
    ) as problem:
        print(f"fundmill: {problem}", file=sys.stderr)
        return 1
    return 0
