"""CLI for the corpus operators: run one job on a directory of tables and write Parquet output."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from tickpane.llm import queries
from tickpane.session import build_session

_JOBS = (
    queries.document_languages,
    queries.quality_verdicts,
    queries.license_report,
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.benchmark_leaks,
    queries.document_perplexities,
    queries.sentence_token_counts,
    queries.packed_pieces,
    queries.conversation_trees,
)


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line into the ``job``, its ``output`` path and its arguments."""
    parser = ArgumentParser(
        "tickpane.llm", description="Training data from text, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the tables")
        subparser.add_argument("output", help="new folder for the result as Parquet")
        if "tokenizers" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizers", help="vocabulary folder, if not TOKENIZER_DIR"
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by ``argv``, which defaults to the process arguments."""
    options = vars(parse(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    job(build_session(job.__name__), **options).write.parquet(output_path)
