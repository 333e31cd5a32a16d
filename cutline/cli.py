"""Command-line interface: ``python -m cutline JOB --data DIR [--output URI] [job options]``."""

import argparse
import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cutline.jobs import JOBS
from cutline.session import build_session
from cutline.sinks.destination import Destination
from cutline.sources.web import http_score

TOKEN_ENV_VAR = "CUTLINE_MODEL_TOKEN"

Jobs = Mapping[str, Callable[..., DataFrame]]


def _get_cli_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job parameters that can be exposed as CLI options."""
    parameters = inspect.signature(job).parameters.values()
    return [
        param for param in parameters if isinstance(param.default, (int, float, str))
    ]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword parameters as options."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder or URI of the input tables"
    )
    common.add_argument(
        "--output", help="URI to publish to; without it the run is a trial"
    )
    common.add_argument(
        "--database", help="catalog database or JDBC URL for SQL tables"
    )
    common.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    parser = argparse.ArgumentParser("cutline", description="Run a data job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        subparser.set_defaults(function=job)
        for param in _get_cli_parameters(job):
            flag = "--" + param.name.replace("_", "-")
            param_type = type(param.default)
            subparser.add_argument(
                flag, type=param_type, default=param.default, help="%(default)s"
            )
        if scorer := inspect.signature(job).parameters.get("scorer"):
            subparser.add_argument(
                "--endpoint",
                required=scorer.default is scorer.empty,
                help=f"URL of the model; its bearer token is read from {TOKEN_ENV_VAR}",
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it doesn't publish its own output, publish its result as Parquet."""
    job = args.function
    options = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(job)
    }
    if endpoint := getattr(args, "endpoint", None):
        options.update(
            scorer=partial(http_score, endpoint), token=os.environ.get(TOKEN_ENV_VAR)
        )
    destination = Destination(spark, args.output, args.database)
    if "to" in inspect.signature(job).parameters:
        result = job(spark, args.data, to=destination, **options)
    else:
        with destination.release(args.job) as release:
            result = release.write(job(spark, args.data, **options))
    print(
        f"Published to {destination.released[-1] if destination.released else destination.uri}"
    )
    return result


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job from the command line and print the first rows of its result."""
    args = build_parser(jobs).parse_args(argv)
    run(build_session(f"cutline {args.job}"), args).show(args.show)
