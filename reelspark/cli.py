"""Command-line interface: `python -m reelspark <plan> <data folder> [options]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from reelspark import plans
from reelspark.operators.ordering import ascending, descending
from reelspark.session import build_session, create_literal_df
from reelspark.sources.parquet_files import write_parquet
from reelspark.sources.tables import DataFolder
from reelspark.sources.warehouse import Warehouse
from reelspark.sql_names import register_sql_objects

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the `reelspark.plans` modules, keyed by name."""
    registry = {}
    for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(info.name)
        functions = inspect.getmembers(module, inspect.isfunction)
        registry |= {
            name: plan for name, plan in functions if plan.__module__ == info.name
        }
    return {
        name: registry[name] for name in sorted(registry) if not name.startswith("_")
    }


def show_table(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Show a stored table, or list the warehouse's tables and folders if no table is given."""
    if table:
        return DataFolder(spark, data_dir).table(table, as_stored=True)
    folders = Warehouse(spark, data_dir).folders()
    rows = [
        (name, folder) for name in sorted(folders) for folder in folders[name] or [None]
    ]
    return create_literal_df(spark, rows, "table_name string, folder string")


def run_query(
    spark: SparkSession, data_dir: str, *, query: str = "SHOW VIEWS"
) -> DataFrame:
    """Run a Spark SQL query on the tables, with the library's views and functions registered."""
    data_folder = DataFolder(spark, data_dir)
    register_sql_objects(spark, data_folder.tables(data_folder.names()))
    return spark.sql(query)


def build_parser(offered: Mapping[str, Plan] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan and one option per keyword parameter."""
    offered = offered or discover_plans() | {"show": show_table, "sql": run_query}
    parser = argparse.ArgumentParser(
        prog="reelspark", description="Run a report or a job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan in offered.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.set_defaults(run=plan)
        subparser.add_argument("data_dir", help="the folder to read")
        hints = typing.get_type_hints(plan)
        for parameter, default in (plan.__kwdefaults__ or {}).items():
            flag = f"--{parameter.replace('_', '-')}"
            kwargs = _get_argparse_options(hints[parameter])
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--output", help="write it to this new Parquet folder"
        )
        result_group.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
        result_group.add_argument(
            "--order-by",
            nargs="+",
            metavar="COLUMN[:desc]",
            help="sort it, nulls being highest",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Plan] | None = None
) -> None:
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    run, data_dir, output, show, order_by = (
        options.pop(name) for name in ("run", "data_dir", "output", "show", "order_by")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("reelspark").setLevel(logging.INFO)
    try:
        result = run(build_session(), data_dir, **options)
    except ValueError as error:
        parser.error(str(error))
    if order_by:
        sort_keys = (key.partition(":") for key in order_by)
        result = result.orderBy(
            [
                (descending if order == "desc" else ascending)(name)
                for name, _, order in sort_keys
            ]
        )
    if output:
        write_parquet(result, output)
    else:
        result.show(show, truncate=False)


def _get_argparse_options(hint: type) -> dict[str, object]:
    """Return the `add_argument` keyword arguments for a parameter's type hint."""
    origin = typing.get_origin(hint)
    if origin in (UnionType, typing.Union):
        return _get_argparse_options(
            next(arg for arg in typing.get_args(hint) if arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "*"}
    if origin is Mapping:
        return {"type": partial(json.loads, parse_float=Decimal), "metavar": "JSON"}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": hint.fromisoformat if hint in (date, datetime) else hint}
