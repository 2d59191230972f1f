"""Run a corpus job and write its output to the `result` table."""

import argparse
import inspect
from collections.abc import Sequence

from tablestats.llm import jobs
from tablestats.session import build_session
from tablestats.sources.store import Store

JOBS = (
    jobs.quality_report,
    jobs.near_duplicate_report,
    jobs.benchmark_leaks,
    jobs.personal_data_report,
    jobs.secret_report,
    jobs.license_report,
    jobs.language_report,
    jobs.formatted_chats,
    jobs.token_report,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablestats.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the stored result"
        )
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    spark = build_session()
    Store(spark, arguments.output).replace(
        "result", arguments.job(spark, arguments.input)
    ).show()


if __name__ == "__main__":
    main()
