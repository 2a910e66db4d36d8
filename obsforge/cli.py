"""CLI entry point: `python -m obsforge <command> --tables <folder> [--output <folder>] ...`.

Each public function in `obsforge.queries` and `obsforge.commands` is a subcommand whose parameters
become options. A failed command writes an error report to the output folder and exits non-zero.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import time
import traceback
import uuid
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from obsforge import commands
from obsforge.errors import DataQualityError
from obsforge.queries import (
    analysis,
    archive,
    cleaning,
    deliveries,
    enrichment,
    modelling,
    statistics,
    store,
    streams,
)
from obsforge.session import build_session
from obsforge.sources.releases import Release
from obsforge.storage import Location

EXIT_BAD_DATA = 1
EXIT_CRASH = 3


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = get_public_functions(
    archive,
    deliveries,
    cleaning,
    statistics,
    enrichment,
    modelling,
    store,
    analysis,
    streams,
)
COMMANDS = QUERIES | get_public_functions(commands)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="obsforge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in offered.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation == "bool":
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=int if parameter.annotation.startswith("int") else str,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--save", help="a new folder for the result, as Parquet"
            )
    return parser


def _output_result(result: DataFrame | Release | None, save_path: str | None) -> None:
    if isinstance(result, Release):
        print(
            json.dumps(
                {"folder": str(result.folder), "report": result.report()}, indent=2
            )
        )
    elif result is None:
        print("PASS")
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show()


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Callable] = COMMANDS,
) -> int:
    """Run one of the `offered` commands and return the exit code."""
    options = vars(_build_parser(offered).parse_args(argv))
    name = options.pop("command")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("obsforge").setLevel(logging.INFO)
    spark = spark or build_session(f"obsforge {name}")
    try:
        _output_result(offered[name](spark, **options), save_path)
    except Exception as error:
        is_bad_data = isinstance(error, DataQualityError)
        message = f"{name} failed: {error}\n" if is_bad_data else traceback.format_exc()
        print(message, file=sys.stderr)
        if options.get("output"):
            failure_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
            (
                Location(spark, options["output"]) / "failures" / f"{failure_id}.txt"
            ).create_text(message)
        return EXIT_BAD_DATA if is_bad_data else EXIT_CRASH
    return 0
