"""Command-line interface: ``python -m threadlens JOB DATA_DIR OUT_DIR``.

Each job is a subcommand, with its remaining parameters exposed as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from threadlens.plans import (
    activity,
    characters,
    direction,
    dump,
    ingest,
    market,
    scores,
    sentiment,
    stages,
    topics,
    updates,
    vectors,
    words,
)
from threadlens.session import build_session
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import SchemaMismatchError
from threadlens.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    dump,
    ingest,
    stages,
    activity,
    words,
    characters,
    topics,
    vectors,
    market,
    direction,
    sentiment,
    scores,
    updates,
    streams,
)
_OPTION_TYPES = {"int": int, "int | None": int, "float": float}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job from ``modules`` and print the first rows of its result.

    Jobs that accept ``out_dir`` write their own output. For all other jobs, the result is written
    to a table named after the job.
    """
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(args.master)
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    job_kwargs["data_dir"] = [*args.prefer, args.data_dir]
    try:
        result_df = job(spark, **job_kwargs)
    except SchemaMismatchError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if "out_dir" not in job_params:
        result_df = OutputStore(spark, args.out_dir).write(args.job, result_df)
    result_df.show(args.show)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each input"
    )
    common.add_argument("out_dir", help="the folder for results, reports and models")
    common.add_argument(
        "--prefer",
        action="append",
        default=[],
        metavar="DIR",
        help="a folder, such as an earlier job's results, whose tables replace those of data_dir",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--show", type=int, default=10, help="the number of rows to print"
    )

    parser = argparse.ArgumentParser(
        "threadlens", description="Discussion analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for param in inspect.signature(job).parameters.values():
            if param.name not in ("spark", "data_dir", "out_dir"):
                _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    arg_type = _OPTION_TYPES.get(param.annotation)
    if param.default is param.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=param.default, help="default %(default)s"
        )
