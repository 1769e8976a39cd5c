"""CLI for the text jobs: ``python -m freshet.llm <job> <corpus> [--save FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from freshet.llm import queries
from freshet.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and not name.startswith("_")
    and "folder" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    parser = argparse.ArgumentParser(
        prog="freshet.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.add_argument(
            "corpus", help="folder of documents.parquet and embeddings.parquet"
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
    args = parser.parse_args(argv)

    result_df = JOBS[args.job](build_session(), args.corpus)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
