"""Command-line interface: `rollbook run JOB ...` for batch jobs and `rollbook stream JOB ...` for streaming jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rollbook.registry import discover_batch_jobs, discover_stream_jobs
from rollbook.session import build_session, build_local_session
from rollbook.sources.tables import Tables

# argparse settings for each optional batch job parameter.
_OPTIONS = {
    "out_dir": {
        "required": True,
        "help": "folder for the tables and documents that the job writes",
    },
    "site_dir": {
        "help": "read the site's files from this folder tree instead of the site_files table"
    },
    "summary_dir": {
        "help": "read the summaries stored in this folder instead of counting afresh"
    },
    "year": {"type": int, "help": "academic year"},
    "assessment": {"type": int, "help": "rebuild only this assessment"},
    "programme": {"type": int, "help": "republish only this programme"},
    "compression": {
        "choices": ["none", "gzip"],
        "help": "of the files; by default gzip beyond 5,000 schools",
    },
    "decisions": {
        "help": "Parquet table of moderators' decisions: story_id, slot, verified"
    },
    "btype": {"type": int, "help": "hierarchy: 1 primary, 2 preschool, 3 high school"},
    "levels": {"nargs": "+", "help": "keep only these levels"},
    "ids": {"type": int, "nargs": "+", "help": "keep only these scope ids"},
    "zoom": {"type": int, "help": "keep only the layers visible at this zoom"},
    "km": {"type": float, "help": "distance limit"},
    "cutoff": {"type": float, "help": "least similarity of a match"},
    "entries": {"type": int, "help": "entries to take from each feed"},
    "groups": {"type": int, "help": "number of groups"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, creating a SparkSession if `spark` is not provided."""
    args = _build_parser().parse_args(argv)
    args.action(
        spark or (build_local_session(args.local) if args.local else build_session()),
        args,
    )


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_batch_jobs()[args.job]
    result = job(
        spark,
        args.data_dir,
        **{param.name: getattr(args, param.name) for param in _get_job_parameters(job)},
    )
    if args.where:
        result = result.where(args.where)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_stream_jobs()[args.job](
        Tables(spark, args.data_dir),
        args.inbox,
        args.out_dir,
        args.files_per_batch,
        args.state_partitions,
    )
    job.start(args.every).awaitTermination()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="School-system analytics on Spark."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine, with settings that suit one",
    )
    subparsers = parser.add_subparsers(required=True)

    batch_parsers = subparsers.add_parser("run", help="run a batch job").add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in discover_batch_jobs().items():
        job_parser = _add_job_parser(batch_parsers, name, job, _run_batch_job)
        for param in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                **_OPTIONS[param.name],
            )
        job_parser.add_argument(
            "--where", help="SQL condition on the result, such as 'sid = 42'"
        )
        job_parser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )

    stream_parsers = subparsers.add_parser(
        "stream", help="run a stream"
    ).add_subparsers(dest="job", required=True)
    for name, job in discover_stream_jobs().items():
        job_parser = _add_job_parser(stream_parsers, name, job, _run_streaming_job)
        job_parser.add_argument(
            "--inbox",
            required=True,
            help=f"folder where Parquet files of {job.source.name} arrive",
        )
        job_parser.add_argument(
            "--out-dir",
            required=True,
            help="folder for the stored result and the progress log",
        )
        job_parser.add_argument(
            "--every",
            help="keep running at an interval ('1 minute'); else stop when caught up",
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, default=job.files_per_batch
        )
        job_parser.add_argument("--state-partitions", type=int)
    return parser


def _add_job_parser(
    subparsers, name: str, job: Callable, action: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    job_parser.add_argument(
        "data_dir", help="folder that holds the source tables as <table>.parquet"
    )
    job_parser.set_defaults(action=action)
    return job_parser
