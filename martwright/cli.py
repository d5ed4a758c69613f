"""Command-line interface: ``martwright JOB SOURCE [--output FOLDER] ...``."""

import argparse
import inspect
from collections.abc import Sequence
from types import ModuleType

from martwright import jobs
from martwright.session import build_session
from martwright.sources.jdbc import Database
from martwright.storage.scratch import remove_spilled

_MAX_DISPLAY_ROWS = 100


def build_parser(offered: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, derived from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog=offered.__package__, description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name in offered.__all__:
        job = getattr(offered, job_name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with this many cores"
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name == "output":
                subparser.add_argument(
                    flag,
                    metavar="FOLDER",
                    required=True,
                    help="where the job keeps its tables",
                )
            elif parameter.annotation == Database | None:
                subparser.add_argument(flag, metavar="JDBC_URL", type=Database)
            elif parameter.annotation == str | None:
                subparser.add_argument(flag)
            elif default is False:
                subparser.add_argument(flag, action="store_true")
            elif isinstance(default, tuple):
                subparser.add_argument(flag, nargs="+", default=default)
            elif isinstance(default, (int, float, str)):
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, offered: ModuleType = jobs) -> None:
    """Run a job and either save its result as Parquet or show the first rows."""
    options = vars(build_parser(offered).parse_args(argv))
    job_name, cores, save_path = (options.pop(key) for key in ("job", "cores", "save"))
    spark = build_session(f"martwright {job_name}", cores)
    try:
        result = getattr(offered, job_name)(spark, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=60)
    finally:
        remove_spilled(spark)
