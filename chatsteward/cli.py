"""Command-line interface: `python -m chatsteward JOB --source FOLDER --config site.toml ...`.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from chatsteward.plans import (
    badges,
    estimates,
    files,
    maintenance,
    predictions,
    previews,
    reports,
    rules,
    schedule,
    snapshots,
    statistics,
)
from chatsteward.session import build_session
from chatsteward.settings import Settings
from chatsteward.streaming import aggregates, intake
from chatsteward.streaming.runner import AVAILABLE_NOW, Pace

_BATCH_JOB_MODULES = (
    maintenance,
    schedule,
    rules,
    files,
    previews,
    statistics,
    reports,
    badges,
    snapshots,
    estimates,
    predictions,
)


def _toml(path: str) -> dict:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "source": dict(help="folder to read"),
    "target": dict(help="folder to publish to"),
    "listing": dict(
        help="folder with the listing of the file store, if that is not in the source"
    ),
    "keep": dict(type=int, help="number of newest versions to keep"),
    "nights": dict(type=int, help="number of nights in a row"),
    "until": dict(
        type=datetime.fromisoformat,
        metavar="TIME",
        help="end of the period, with its zone",
    ),
    "other": dict(help="folder of the newer snapshot"),
    "url": dict(help="JDBC address of the database"),
    "properties": dict(
        type=_toml,
        metavar="TOML",
        help="file with JDBC properties, such as the password",
    ),
    "tables": dict(nargs="+"),
    "slices": dict(type=int, help="parallel reads per table"),
    "examples": dict(type=int, help="labelled posts of each kind to learn from"),
    "rules": dict(nargs="+", help="names or codes"),
    "name": dict(help="name under which the run can be resumed"),
    "first": dict(type=date.fromisoformat, metavar="DATE"),
    "last": dict(type=date.fromisoformat, metavar="DATE"),
    "week": dict(action="store_true", help="add the weekly reports"),
    "dump_format": dict(choices=("csv", "json")),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a `spark` parameter, keyed by name."""
    return {
        name: job_fn
        for module in (*_BATCH_JOB_MODULES, aggregates, intake)
        for name, job_fn in vars(module).items()
        if inspect.isfunction(job_fn) and job_fn.__module__ == module.__name__
        if not name.startswith("_") and "spark" in inspect.signature(job_fn).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatsteward")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in jobs().items():
        description = inspect.getdoc(job_fn)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--show", type=int, default=100, metavar="ROWS", help="result rows to print"
        )
        for option, parameter in inspect.signature(job_fn).parameters.items():
            if option in _OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                required = parameter.default is parameter.empty
                job_parser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
            elif option == "settings":
                job_parser.add_argument(
                    "--config",
                    type=_toml,
                    required=True,
                    metavar="TOML",
                    help="site settings",
                )
                job_parser.add_argument(
                    "--now",
                    help="evaluation time with its zone; by default the present",
                )
                job_parser.add_argument(
                    "--dry-run", action=argparse.BooleanOptionalAction
                )
            elif option == "pace":
                job_parser.add_argument(
                    "--interval",
                    help="keep running, with a batch every so often: '1 minute'",
                )
                job_parser.add_argument(
                    "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_fn = jobs()[options.pop("job")]
    rows_to_show = options.pop("show")
    if "config" in options:
        overrides = {
            name: value
            for name in ("now", "dry_run")
            if (value := options.pop(name)) is not None
        }
        defaults = {"now": datetime.now(UTC).replace(microsecond=0)}
        try:
            options["settings"] = Settings.from_dict(
                defaults | options.pop("config") | overrides
            )
        except ValueError as error:
            parser.error(str(error))
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatsteward").setLevel(logging.INFO)
    job_fn(build_session(), **options).show(rows_to_show, truncate=False)
