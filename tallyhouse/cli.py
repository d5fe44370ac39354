"""The command line: extract, load, publish, stream, query and maintain a warehouse, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOBS, REPORTS, STREAMS, TABLES, WORKFLOWS
from tallyhouse.config import Config
from tallyhouse.plans import extraction
from tallyhouse.plans.exports import publish_marts
from tallyhouse.plans.validation import FIRST_RUN_DATE
from tallyhouse.plans.warehouse import compute_control_totals, run_warehouse
from tallyhouse.quality.audit import count_constraint_violations
from tallyhouse.runtime import build_session
from tallyhouse.sources.landing import Landing
from tallyhouse.store.warehouse import Warehouse
from tallyhouse.streaming.runner import Pace

Command = Callable[[argparse.Namespace], int]

_OPTIONS = {
    "source": {"help": "the landing folder, with one <feed>.parquet per feed"},
    "warehouse": {"help": "the folder of the stored tables"},
    "config": {
        "help": "a TOML file with the live sources, the tariff and the target database"
    },
    "output": {
        "help": "write all rows as Parquet to this new folder instead of printing some"
    },
    "sweep": {
        "action": "store_true",
        "help": "look at everything since the first load now, not when it is due",
    },
    "as-of": {
        "type": date.fromisoformat,
        "help": "see only what had landed by the start of this day",
    },
    "run-date": {
        "type": date.fromisoformat,
        "default": FIRST_RUN_DATE,
        "help": "a first run stages the deliveries from a week before this day on (default: %(default)s)",
    },
    "set": {
        "action": "append",
        "default": [],
        "help": "a parameter of the job, such as cutoff=2024-05-01",
    },
    "every": {
        "help": "keep running at this interval, such as '15 minutes'; by default stop when caught up"
    },
    "files-per-batch": {
        "type": int,
        "help": "the most files of each feed that one micro-batch reads",
    },
}


def extract(args: argparse.Namespace) -> int:
    """Poll the live sources once, and land what is new in the warehouse's raw layer."""
    config = Config.read(args.config)
    polling = (
        replace(config.polling, sweep_every_days=0) if args.sweep else config.polling
    )
    extraction.extract(
        _open(args), config.sources, datetime.now(UTC).replace(tzinfo=None), polling
    )
    return 0


def load(args: argparse.Namespace) -> int:
    """Carry what is new in --source, or else in the raw layer, through all three layers; print control totals."""
    config = Config.read(args.config) if args.config else Config()
    warehouse = _open(args)
    if args.source:
        landing = Landing(warehouse.spark, args.source, args.as_of)
    else:
        landing = extraction.read_raw_landing(warehouse, args.as_of)
    run_warehouse(warehouse, landing, args.run_date, config.tariff)
    return _output_result(compute_control_totals(warehouse).orderBy("table_name"), args)


def publish(args: argparse.Namespace) -> int:
    """Send what changed in both marts to the configured target database."""
    config = Config.read(args.config)
    if config.database is None:
        raise SystemExit(f"{args.config} names no target_database")
    publish_marts(_open_existing_warehouse(args), config.database, config.table_names)
    return 0


def stream(args: argparse.Namespace) -> int:
    """Keep a table current from the files that arrive in the landing folder."""
    warehouse = _open(args)
    pace = Pace(args.every, args.files_per_batch)
    STREAMS[args.name](
        warehouse, Landing(warehouse.spark, args.source), pace
    ).awaitTermination()
    return 0


def job(args: argparse.Namespace) -> int:
    """Run one job on --source. Without it, a report reads the tables stored in --warehouse."""
    if not args.source and not (args.warehouse and args.name in REPORTS):
        raise SystemExit(
            f"{args.name} needs --source"
            + (" or --warehouse" if args.name in REPORTS else "")
        )
    function = JOBS[args.name]
    config = Config.read(args.config) if args.config else Config()
    export_dir = args.warehouse and f"{args.warehouse}/exports/{args.name}"
    given = _filter_supported_kwargs(
        function, warehouse_dir=args.warehouse, export_dir=export_dir, **vars(config)
    )
    settable = _get_configurable_params(function)
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in settable:
            raise SystemExit(
                f"{args.name} has no parameter {name}; it has: {', '.join(settable) or 'none'}"
            )
        given[name] = _like(settable[name], text)
    return _output_result(
        function(
            _create_session(args),
            args.source or _open_existing_warehouse(args),
            **given,
        ),
        args,
    )


def jobs(_args: argparse.Namespace) -> int:
    """List the jobs, what each is for and its parameters; a star marks the reports."""
    for name, function in JOBS.items():
        parameters = "".join(
            f" [{parameter}]" for parameter in _get_configurable_params(function)
        )
        print(
            f"{name:28} {'*' if name in REPORTS else ' '} {_get_docstring_summary(function)}{parameters}"
        )
    return 0


def show(args: argparse.Namespace) -> int:
    """Print or export a stored table."""
    return _output_result(_open_existing_warehouse(args).read(TABLES[args.name]), args)


def sql(args: argparse.Namespace) -> int:
    """Run a Spark SQL query over the stored tables."""
    warehouse = _open_existing_warehouse(args)
    for name in TABLES.keys() & re.findall(r"\w+", args.query.lower()):
        warehouse.read(TABLES[name]).createOrReplaceTempView(name)
    return _output_result(warehouse.spark.sql(args.query), args)


def status(args: argparse.Namespace) -> int:
    """Print each workflow's last load and its cursors."""
    warehouse = _open_existing_warehouse(args)
    for table in WORKFLOWS.values():
        progress = warehouse.progress(table)
        if progress.load:
            changed = sum(progress.written.values())
            print(
                f"{table.workflow:28} load {progress.load:<6} {changed:>10} rows changed  {progress.cursors}"
            )
    return 0


def audit(args: argparse.Namespace) -> int:
    """Check the stored tables' keys, links and ranges; the exit status is 1 if any constraint is broken."""
    broken = (
        count_constraint_violations(_open_existing_warehouse(args))
        .where("violations > 0")
        .collect()
    )
    for row in broken:
        print(f"{row.table_name}: {row.violations} rows break {row.constraint_name}")
    return int(bool(broken))


def compact(args: argparse.Namespace) -> int:
    """Rewrite all tables in key order, so that later loads can skip files. Do this once after a backfill."""
    warehouse = _open_existing_warehouse(args)
    for table in WORKFLOWS.values():
        warehouse.compact(table)
    return 0


def unused(args: argparse.Namespace) -> int:
    """List the folders of failed and compacted loads that no workflow needs any more. Nothing is deleted."""
    warehouse = _open_existing_warehouse(args)
    followers = [warehouse.progress(table) for table in WORKFLOWS.values()]
    for table in WORKFLOWS.values():
        for folder in warehouse.unused_folders(table, followers):
            print(folder)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="where to run, such as local[*]; by default spark-submit decides",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Command, needs: Sequence[str] = (), takes: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        sub.set_defaults(action=action)
        for option in (*needs, *takes):
            sub.add_argument(
                f"--{option}", required=option in needs, **_OPTIONS[option]
            )
        return sub

    command(extract, ["config", "warehouse"], ["sweep"])
    command(load, ["warehouse"], ["source", "config", "as-of", "run-date", "output"])
    command(publish, ["config", "warehouse"])
    command(stream, ["source", "warehouse"], ["every", "files-per-batch"]).add_argument(
        "name", choices=STREAMS
    )
    command(job, takes=["source", "warehouse", "config", "set", "output"]).add_argument(
        "name", choices=JOBS, metavar="name"
    )
    command(jobs)
    command(show, ["warehouse"], ["output"]).add_argument(
        "name", choices=TABLES, metavar="table"
    )
    command(sql, ["warehouse"], ["output"]).add_argument("query")
    for action in (status, audit, compact, unused):
        command(action, ["warehouse"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return args.action(args)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _open(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(args), args.warehouse)


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    """A mistyped path must not pass for a warehouse with empty, flawless tables."""
    warehouse = _open(args)
    if not any(warehouse.progress(table).load for table in WORKFLOWS.values()):
        raise SystemExit(f"Nothing has been loaded into {args.warehouse}")
    return warehouse


def _output_result(rows: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(50, truncate=40)
    return 0


def _filter_supported_kwargs(
    function: Callable, **options: object
) -> dict[str, object]:
    """Those of `options` that `function` has a parameter for."""
    return {
        name: value
        for name, value in options.items()
        if name in inspect.signature(function).parameters
    }


def _get_configurable_params(function: Callable) -> dict[str, object]:
    """The parameters of a job that `--set` can change, with their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, str | int | float | date | tuple)
    }


def _like(default: object, text: str) -> object:
    """`text` as a value of the default's type; the elements of a tuple are separated by commas."""
    if isinstance(default, tuple):
        return tuple(map(_like, chain(default, repeat(default[-1])), text.split(",")))
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return text.lower() == "true" if isinstance(default, bool) else type(default)(text)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
