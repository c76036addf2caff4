"""Run one of the recommendation jobs, and print or save its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from earworm import errors
from earworm.jobs import JOBS, SAVING_JOBS
from earworm.session import start_session
from earworm.settings import Settings

_MAX_DISPLAY_ROWS = 100
_USER_ERRORS = (
    errors.ChangedInputError,
    errors.MissingColumnError,
    errors.NotTrainedError,
    errors.SettingsError,
    errors.IncompleteOutputError,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earworm", description=__doc__)
    parser.add_argument(
        "job",
        choices=["list", *JOBS],
        metavar="JOB",
        help="the job to run, or 'list' to see all",
    )
    parser.add_argument(
        "--describe",
        action="store_true",
        help="say what the job does and returns, without running it",
    )
    parser.add_argument(
        "--config",
        help="a YAML settings file; whatever it leaves out keeps its default",
    )
    parser.add_argument(
        "--data", help="the folder of the input tables, instead of data.folder"
    )
    parser.add_argument(
        "--output",
        help="the folder for models and reports, instead of data.processed.output_dir",
    )
    parser.add_argument(
        "--result",
        help="a new folder to write the result to as Parquet, instead of printing it",
    )
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_file(args.config) if args.config else Settings()
    output = replace(
        settings.data.processed,
        output_dir=args.output or settings.data.processed.output_dir,
    )
    data = replace(
        settings.data, folder=args.data or settings.data.folder, processed=output
    )
    return replace(settings, data=data)


def _run_job(args: argparse.Namespace) -> None:
    settings = _load_settings(args)
    if args.job in SAVING_JOBS and not settings.data.processed.output_dir:
        raise errors.SettingsError(
            f"{args.job} works on saved tables; name their folder with --output"
        )
    logging.basicConfig(format=settings.logging.format)
    logging.getLogger(__package__).setLevel(settings.logging.level)
    result_df = JOBS[args.job](start_session(settings.spark), settings)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.orderBy(*result_df.columns).show(_MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, job in JOBS.items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
    elif args.describe:
        print(inspect.getdoc(JOBS[args.job]))
    else:
        try:
            _run_job(args)
        except _USER_ERRORS as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
