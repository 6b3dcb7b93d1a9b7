"""Run a corpus query over a folder of Parquet tables and write its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tickframe.llm import queries
from tickframe.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.similar_documents,
    queries.repeated_bytes,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.formatted_chats,
    queries.source_mix,
    queries.resharded_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m tickframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--corpus", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.query.__name__), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
