"""Command-line interface: ``python -m ledgerhawk JOB DATA_DIR [options]``.

Options are generated from each job's keyword parameters. Dataclass parameters, such as
``StreamOptions``, are expanded into one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from ledgerhawk.catalog import Job, get_all_jobs
from ledgerhawk.errors import LedgerhawkError
from ledgerhawk.session import build_session

# Help text for options shared by several jobs.
_OPTION_HELP = {
    "output_dir": "folder for the job's outputs; without it they are temporary",
    "model_dir": "a model package, or a folder with the model tables, instead of data_dir",
    "model_id": "name of the model",
    "classifier_dir": "a saved classifier to use instead of fitting one",
    "topic": "kafka://host:port/topic to send to, instead of a folder of JSON lines",
    "mirror_uri": "mongodb://host/database.collection to copy alerts to",
    "source": "kafka://host:port/topic or a Parquet table to follow, instead of that in data_dir",
    "checkpoint_dir": "folder for the stream's checkpoint, instead of one in the output folder",
    "starting_offsets": "where the first start begins: earliest or latest",
    "max_per_batch": "most Kafka messages, or files of a table, in one micro-batch",
    "live": "keep running instead of stopping once caught up",
    "trigger_seconds": "time between the micro-batches of a live job",
    "skip_lost_offsets": "read on if Kafka has removed unread messages, instead of failing",
    "group_id": "name under which the stream logs its lag",
    "max_depth": "most levels of a random forest's trees",
    "max_bins": "quantiles between which a random forest may split a number",
    "n_trees": "number of trees",
    "max_samples": "rows that each tree is grown on",
    "max_features": "share of the features that each tree may use",
    "contamination": "share of the training rows to flag",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job, show or save its result, and return the exit code."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerhawk").setLevel(logging.INFO)
    try:
        kwargs = get_job_kwargs(args)
        spark = build_session(args.master, dict(args.conf))
        result = args.job(spark, args.data_dir, **kwargs)
    except LedgerhawkError as error:
        print(f"ledgerhawk: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    if args.save_result:
        result.write.parquet(args.save_result)
    else:
        result.show(args.show, truncate=60)
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the payment jobs."""
    parser = argparse.ArgumentParser(
        "ledgerhawk", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        common.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="Spark setting, KEY=VALUE",
        )
        common.add_argument("--show", type=int, default=20, help="result rows to print")
        common.add_argument(
            "--save-result", help="new Parquet folder to write the result to"
        )
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed command-line options to the job's keyword arguments."""
    options, kwargs = vars(args), {}
    for parameter in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(parameter.default):
            settings = {
                name: options[name] for name in dataclasses.asdict(parameter.default)
            }
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **settings)
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if dataclasses.is_dataclass(default):
        for field_name, field_type in typing.get_type_hints(kind).items():
            _add_option(parser, field_name, field_type, getattr(default, field_name))
        return
    if isinstance(kind, types.UnionType):
        kind = typing.get_args(kind)[0]
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Sequence:
        kwargs = {"type": typing.get_args(kind)[0], "nargs": "+"}
    else:
        kwargs = {"type": datetime.fromisoformat if kind is datetime else kind}
    help_text = _OPTION_HELP.get(name, "") + (
        "" if default is None else f" (default: {default})"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return name, value
