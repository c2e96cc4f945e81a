"""Command-line interface: `python -m rollbook.llm JOB DATA` runs one corpus job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.llm import jobs
from rollbook.session import build_session, build_local_session

JOBS = (
    jobs.quality_ledger,
    jobs.rule_ablations,
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.license_notices,
    jobs.deduplicated_lines,
    jobs.jaccard_groups,
    jobs.jaccard_pairs,
    jobs.embedding_groups,
    jobs.token_lengths,
    jobs.bpe_round_trip,
    jobs.packed_pieces,
    jobs.training_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, creating a SparkSession if `spark` is not provided."""
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Prepare a text corpus for model training."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine, with settings that suit one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "data_dir", help="folder that holds the tables as <table>.parquet"
        )
        job_parser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result = args.job(
        spark or (build_local_session(args.local) if args.local else build_session()),
        args.data_dir,
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
