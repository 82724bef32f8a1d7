"""Command-line interface for the corpus operators: `python -m touchcredit.llm <job> --source <folder>`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from touchcredit.llm import queries
from touchcredit.session import get_session

JOBS = (
    queries.main_text,
    queries.url_verdicts,
    queries.secret_spans,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.token_round_trip,
)
# Additional job-specific path options and their help text.
PATH_OPTIONS = {
    queries.url_verdicts: {
        "rules": "Parquet table of rule and verdict, in place of the standard rules",
        "redirects": "Parquet table of url and target, as the crawler saw them",
    },
    queries.secret_spans: {
        "ledger": "folder that remembers scans from run to run; by default a new one"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="touchcredit.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result; by default its first rows are shown",
        )
        for name, help_text in PATH_OPTIONS.get(job, {}).items():
            subparser.add_argument(f"--{name}", help=help_text)
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    paths = {name: getattr(options, name) for name in PATH_OPTIONS.get(options.job, ())}
    result = options.job(get_session(), options.source, **paths)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
