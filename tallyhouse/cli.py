"""Command-line interface to run batches and individual jobs, and query or maintain a warehouse."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tallyhouse import plans, streaming
from tallyhouse.batch import DEFAULT_ETL_NR, Batch
from tallyhouse.functions.money import FLAT_GROSS, GENERAL_FAULT, US_FAULT
from tallyhouse.plans.audits.gross import GROSS_CHECK
from tallyhouse.plans.audits.sums import SUM_CHECK
from tallyhouse.plans.runs.batches import FULL_RUN, Step, process_batch, storage_report
from tallyhouse.plans.runs.catalog import run_sql
from tallyhouse.plans.upkeep.balances import balance_marts, reconcile_fact
from tallyhouse.plans.upkeep.erasure import erase_customers
from tallyhouse.plans.upkeep.rebuild import current_sources, rebuild_tables
from tallyhouse.session import build_session, literal_row
from tallyhouse.sources.inputs import read_catalog_feeds, read_feeds
from tallyhouse.sources.tables import Warehouse

GROSS_RULES = {"flat": FLAT_GROSS, "us-fault": US_FAULT, "general-fault": GENERAL_FAULT}
CHECK_NAMES = {"gross": GROSS_CHECK, "sum": SUM_CHECK}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith(".sql"):
                continue
            module = importlib.import_module(module_info.name)
            jobs.update(
                inspect.getmembers(module, lambda obj: _is_job(obj, module.__name__))
            )
    return jobs


def _is_job(obj: object, module_name: str) -> bool:
    if not inspect.isfunction(obj) or obj.__module__ != module_name:
        return False
    signature = inspect.signature(obj)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        not obj.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    def add_warehouse_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description)
        command.set_defaults(command=handler)
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        return command

    batch = add_warehouse_command(
        "batch", _run_batch, "stage, load and audit one batch"
    )
    source_group = batch.add_mutually_exclusive_group()
    source_group.add_argument(
        "--input", help="folder of the four feeds; only the stage step needs them"
    )
    source_group.add_argument("--namespace", help="catalog namespace of the four feeds")
    batch.add_argument("--steps", nargs="+", choices=[step.value for step in Step])
    batch.add_argument("--checks", nargs="+", choices=CHECK_NAMES, help="default: both")

    job = commands.add_parser("job", help="run one job")
    job.set_defaults(command=_run_job)
    job.add_argument("name", help="a name from the list")
    job.add_argument("--input", required=True, help="folder of the input tables")
    job.add_argument(
        "--warehouse", help="folder of the stored tables; default: a new one"
    )

    sql = add_warehouse_command("sql", _run_sql, "query the stored tables by name")
    sql.add_argument("query")
    reconcile = add_warehouse_command(
        "reconcile", _reconcile, "compare the fact with the staged tables"
    )
    balance = add_warehouse_command(
        "balance", _balance, "compare the sales table with the fact"
    )
    rebuild = add_warehouse_command(
        "rebuild", _rebuild, "rebuild incremental tables from scratch"
    )
    rebuild.add_argument(
        "--input", help="folder of the feeds; only staged tables need them"
    )
    rebuild.add_argument(
        "--tables", nargs="+", help="default: the staged tables and both marts"
    )
    erase = add_warehouse_command(
        "erase", _erase, "erase customers' names and email addresses"
    )
    erase.add_argument("customer_ids", nargs="+", type=int)
    add_warehouse_command(
        "superseded", _list_superseded, "list old table files that may expire"
    )

    for command in (job, sql, reconcile, balance):
        command.add_argument(
            "--output", help="new folder for the result; default: show it"
        )
    for command in (batch, job):
        command.add_argument("--etl-nr", type=int, help="batch number")
        command.add_argument(
            "--run-date", type=date.fromisoformat, help="business date of the run"
        )
    for command in (batch, job, rebuild):
        command.add_argument(
            "--gross-rule", choices=GROSS_RULES, help="how gross is computed"
        )
    return parser


def _build_batch(options: argparse.Namespace) -> Batch:
    batch = Batch(options.etl_nr or DEFAULT_ETL_NR)
    return replace(batch, run_date=options.run_date or batch.run_date)


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _list_superseded(options: argparse.Namespace) -> None:
    for path in _open_warehouse(options).superseded():
        print(path)


def _run_batch(options: argparse.Namespace) -> None:
    steps = [Step(name) for name in options.steps] if options.steps else FULL_RUN
    if Step.STAGE in steps and not (options.input or options.namespace):
        raise SystemExit("the stage step needs --input or --namespace")
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    batch = _build_batch(options)
    sources = None
    if options.input:
        sources = read_feeds(spark, options.input)
    elif options.namespace:
        sources = read_catalog_feeds(spark, options.namespace)
    rule = GROSS_RULES[options.gross_rule or "flat"]
    checks = options.checks or CHECK_NAMES
    process_batch(
        sources, warehouse, batch, rule, steps, [CHECK_NAMES[name] for name in checks]
    )
    storage_report(warehouse, batch).show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs().get(options.name)
    if job is None:
        raise SystemExit(f"there is no job {options.name}; see 'tallyhouse list'")
    job_params = inspect.signature(job).parameters
    cli_values = {
        "warehouse_dir": options.warehouse,
        "rule": GROSS_RULES.get(options.gross_rule),
        "batch": None if options.etl_nr is None else _build_batch(options),
        "run_date": options.run_date if options.etl_nr is None else None,
    }
    job_kwargs = {
        name: value for name, value in cli_values.items() if value is not None
    }
    if unsupported_args := sorted(job_kwargs.keys() - job_params.keys()):
        raise SystemExit(f"{options.name} takes no {', '.join(unsupported_args)}")
    _write_or_show(job(build_session(), options.input, **job_kwargs), options)


def _run_sql(options: argparse.Namespace) -> None:
    _write_or_show(run_sql(_open_warehouse(options), options.query), options)


def _reconcile(options: argparse.Namespace) -> None:
    _write_or_show(reconcile_fact(_open_warehouse(options)), options)


def _balance(options: argparse.Namespace) -> None:
    _write_or_show(balance_marts(_open_warehouse(options)), options)


def _rebuild(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    sources = current_sources(warehouse.spark, options.input) if options.input else None
    rule = GROSS_RULES[options.gross_rule or "flat"]
    rebuild_tables(warehouse, sources, options.tables, rule).show(truncate=False)


def _erase(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    ids_df = literal_row(warehouse.spark, ids=options.customer_ids)
    customers_df = ids_df.select(
        explode(col("ids").cast("array<long>")).alias("customer_id")
    )
    if superseded_paths := erase_customers(warehouse, customers_df):
        print(*superseded_paths, sep="\n")
        raise SystemExit(
            "the erasure is complete only once the old files listed above are deleted"
        )


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
