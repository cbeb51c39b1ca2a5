"""Run a lapwise job. Each job's options are the arguments of its function."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwise import plans, streaming
from lapwise.distributed.workspace import scratch_scope
from lapwise.session import build_session

_OPTION_HELP = {
    "data_dir": "folder that holds the input tables",
    "out_dir": "folder for the tables that the job keeps",
    "race_id": "cover this race only: its id, or series/season/event as in 3/2024/Monaco",
    "race": "series/season/event, where the event is a name or a round",
    "wet_race": "the race run in the wet: its id, or series/season/event",
    "dry_race": "the race run in the dry: its id, or series/season/event",
    "session_type": "R for the race, Q for qualifying or S for the sprint",
    "sheet": "Parquet or CSV file of race_id, driver, wet_factor, pace_s and position_change",
    "series_id": "cover this series only",
    "season": "cover this season only",
    "preset": "name of a prediction recipe, such as monaco",
    "loads": "number of steps in which to work off the input",
    "every": "keep running and look for new files at this interval, such as '30 seconds'",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=next(iter(typing.get_args(param.annotation)), param.annotation),
                required=param.default is param.empty,
                default=param.default,
                help=_OPTION_HELP[param.name],
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    show_rows = options.pop("show")
    spark = spark or build_session()
    with scratch_scope():
        result = job(spark, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        if show_rows:
            result.show(show_rows, truncate=False)
