"""Run a corpus job and write its output: `python -m parcelspec.llm <job> <source folder> <new output folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from parcelspec.llm import jobs
from parcelspec.session import start_session

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.secret_spans,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.spelling_groups,
    jobs.source_mixture,
    jobs.chat_digests,
    jobs.byte_pair_round_trip,
    jobs.tokenizer_agreement,
    jobs.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="parcelspec.llm", description="Run one corpus job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "source", help="folder of the source tables, each as <table>.parquet"
        )
        job_parser.add_argument("save", help="new folder for the result, as Parquet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(start_session(args.job.__name__), args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
