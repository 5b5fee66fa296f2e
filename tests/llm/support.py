"""Helpers for building small test corpora. All texts are synthetic, generated from syllables."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go ku la mé nor pis tal ür ven wo xi yu za".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "group",
    "key",
    "size",
    "copies",
    "score",
    "label",
    "rank",
    "id",
    "digest",
    "a.b",
]


def words(n_words: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def make_documents_df(spark, texts, sources=None) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        "source": pa.array(sources or ["web"] * len(pairs), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in rows(df)}
