"""Command-line interface: ``python -m cardloom JOB SOURCE_DIR [options]``.

Each job is a subcommand whose options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from cardloom.jobs import JOBS
from cardloom.operators.lookups import FusionError
from cardloom.session import build_session
from cardloom.sources.catalog import MissingSource, UnusableSource


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Parse ``argv`` and run the selected job from ``jobs``."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job, spark_conf, result_path, rows_to_show = (
        options.pop(name) for name in ("job", "conf", "save_result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardloom").setLevel(logging.INFO)

    spark = build_session(
        f"cardloom {job.__name__}",
        dict(setting.split("=", 1) for setting in spark_conf),
    )
    try:
        result_df = job(spark, **options)
    except (MissingSource, UnusableSource, FusionError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    if rows_to_show is None:
        rows_to_show = 0 if result_path or options.get("output_dir") else 20
    if rows_to_show:
        result_df.show(rows_to_show)


def _build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardloom", description="Run a job on a folder of source tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="store the returned rows as a new Parquet table",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print rows; 20 if nothing is stored",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(parameter.default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            flag, type=_get_converter(parameter.annotation), default=parameter.default
        )


def _get_converter(annotation: str) -> Callable[[str], Any]:
    converters = {
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "Mapping": _read_json_file,
    }
    return next(
        (
            converter
            for prefix, converter in converters.items()
            if annotation.startswith(prefix)
        ),
        str,
    )


def _read_json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))
