"""Run a job on a corpus folder, keep its result as Parquet and show its summary."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.llm import jobs
from quotemill.llm.corpus import Corpus
from quotemill.session import build_session

JOBS = {
    "draw": jobs.draw_documents,
    "variants": jobs.list_variants,
    "chats": jobs.window_chats,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter that has a default."""
    parser = argparse.ArgumentParser(
        prog="python -m quotemill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "corpus",
            help="a folder with the Parquet tables documents, benchmark or conversations",
        )
        subparser.add_argument("output", help="where the job's tables go")
        for option, parameter in inspect.signature(job).parameters.items():
            if (default := parameter.default) is not parameter.empty:
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default!r}",
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    corpus = Corpus(spark or build_session(), options.pop("corpus"))
    job(corpus, **options).show()


if __name__ == "__main__":
    main()
