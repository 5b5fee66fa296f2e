"""Run one corpus operator on a folder of tables and write the result as a new Parquet version."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from glucolake.errors import JobError
from glucolake.llm import queries
from glucolake.session import build_session
from glucolake.storage.scratch import short_lived_tables
from glucolake.storage.versioned import VersionedFolder

JOBS = {
    "extract": queries.page_articles,
    "urls": queries.url_verdicts,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "copies": queries.exact_duplicates,
    "near-copies": queries.near_duplicate_classes,
    "repeats": queries.texts_without_repeats,
    "mix": queries.source_mix,
    "tokens": queries.token_ids,
    "neighbours": queries.nearest_embeddings,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    parser = argparse.ArgumentParser(prog="glucolake.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True)
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparsers.add_parser(
            name, parents=[build_common_parser()], help=summary, description=job.__doc__
        ).set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(args.cores)
    try:
        with short_lived_tables(spark), VersionedFolder(
            spark, args.out
        ).new_version() as path:
            args.job(spark, args.tables).write.parquet(path)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"{spark.read.parquet(path).count()} rows in {path}")
    return 0


def build_common_parser() -> argparse.ArgumentParser:
    """Build the parent parser with the options shared by all corpus commands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parser.add_argument("--out", required=True, help="where the result goes")
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the submitted cluster",
    )
    return parser
