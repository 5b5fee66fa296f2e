"""From raw documents to the tokens of a training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input schema. Null text is treated as empty, null or
duplicate ids get no special handling, and empty input produces empty output.

When run as a script, this writes each stage's output under ``--out`` and can resume an interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.llm import mixing, queries
from glucolake.llm.bpe import encode_documents
from glucolake.llm.cli import build_common_parser
from glucolake.llm.exact_dedup import drop_exact_duplicates
from glucolake.llm.jaccard_join import drop_near_duplicates
from glucolake.llm.stages import run_stages
from glucolake.llm.toxicity import drop_toxic
from glucolake.session import build_session
from glucolake.storage.scratch import output_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, queries.fit_default_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs, ignore_case=True, keep_largest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Repeated rows keep their original id."""
    return mixing.apply_mix(
        docs, queries.build_default_mix_plan(mixing.compute_document_sizes(docs))
    )


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, a ``lossless`` round-trip flag and ``n_tokens``."""
    encoded = encode_documents(docs, queries.load_default_vocabulary(spark))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("mixing", mixed),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    *_, tokens = run_stages(
        PIPELINE_STAGES, docs, sf_dir, output_path(spark, "pipeline")
    ).values()
    return tokens


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the results to the output directory and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description=__doc__.splitlines()[0], parents=[build_common_parser()]
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a run on the same tables finished",
    )
    arguments = parser.parse_args(argv)
    docs = queries.read(build_session(arguments.cores), arguments.tables, "documents")
    results = run_stages(
        PIPELINE_STAGES, docs, arguments.tables, arguments.out, arguments.resume
    )
    for name, df in {"documents": docs, **results}.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
