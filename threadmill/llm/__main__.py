"""CLI entry point for the corpus jobs: ``python -m threadmill.llm JOB DATA_DIR RESULT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from threadmill.llm import queries
from threadmill.session import build_session

JOBS = (
    queries.document_languages,
    queries.document_token_counts,
    queries.document_pieces,
    queries.embedding_neighbours,
    queries.documents_without_boilerplate,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.page_url_verdicts,
    queries.url_rule_quality,
    queries.stored_token_ids,
    queries.conversation_digests,
    queries.packed_pieces,
    queries.training_sequences,
    queries.document_collocations,
    queries.spelling_variants,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="threadmill.llm", description="Run a corpus job."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("``", "")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "result_dir", help="a new folder for the returned rows, as Parquet"
        )
        if job is queries.stored_token_ids:
            subparser.add_argument("output_dir", help="a new folder for the token ids")
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job, cores, result_dir = (
        options.pop(name) for name in ("job", "local", "result_dir")
    )
    job(build_session(cores), **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
