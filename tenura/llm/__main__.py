"""Command-line entry point: `python -m tenura.llm JOB --input FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from tenura.llm import queries
from tenura.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.language_model_scores,
        queries.document_shards,
        queries.url_verdicts,
        queries.exact_neighbours,
        queries.piece_round_trip,
        queries.simhash_groups,
        queries.source_mix,
        queries.token_file_round_trip,
        queries.approximate_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. An existing output folder is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="tenura.llm",
        description="Corpus preparation on Spark.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of documents, labels, pages and embeddings",
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"tenura.llm {args.job}"), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
