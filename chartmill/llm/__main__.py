"""Command-line interface: ``python -m chartmill.llm QUERY --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from chartmill.llm import queries
from chartmill.session import build_session

QUERIES = (
    queries.page_texts,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.duplicate_classes,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.document_tokens,
    queries.training_mixture,
    queries.chat_examples,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write or show its result."""
    parser = argparse.ArgumentParser(
        "chartmill.llm", description="Prepare text for training language models."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
