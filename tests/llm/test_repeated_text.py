"""Tests that span deduplication keeps only the first occurrence and reports spans covering all removed text."""

from random import Random

import pytest
from pyspark.sql import functions as F

from glucolake.llm.repeated_text import SpanDedupConfig, remove_duplicate_spans
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
)
from tests.support import settings

WHOLE_LINES = SpanDedupConfig(min_words=1, passage_words=None)


def remove_spans(text: str, spans: list[dict]) -> str:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.mark.parametrize(
    "options",
    [{}, {"min_words": 1, "passage_words": None}],
    ids=["defaults", "whole units"],
)
@pytest.mark.parametrize(
    ("kind", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_line_and_paragraph_dedup_matches_sequential_reference(
    spark, kind, separator, options
):
    rng = Random(1)
    seen = set()
    texts = []
    expected = []
    for _ in range(150):
        units = [
            random_text(3, int(rng.expovariate(0.01))) for _ in range(rng.randint(1, 6))
        ]
        whitespace = "\t" if kind == "line" else "\n"
        units = [
            rng.choice([unit, unit.upper(), unit.replace(" ", whitespace)])
            for unit in units
        ]
        texts.append(separator.join(units))
        keys = [tuple(unit.lower().split()) for unit in units]
        expected.append(
            separator.join(
                unit
                for i, unit in enumerate(units)
                if keys[i] not in {*seen, *keys[:i]}
            )
        )
        seen.update(keys)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = collect_by_id(
            remove_duplicate_spans(
                make_documents_df(spark, texts).repartition(3),
                SpanDedupConfig(kind, **options),
            )
        )
    assert [actual[n]["text"] for n in range(150)] == expected
    assert [
        remove_spans(text, actual[n]["removed"]) for n, text in enumerate(texts)
    ] == expected


def test_removes_duplicate_fifty_word_passages_within_lines(spark):
    passages = [random_text(50, seed) for seed in range(40)]
    texts = [
        f"{random_text(30, 100 + n)} {passages[n % 40]} {random_text(30, 200 + n)}\nRead more"
        for n in range(80)
    ]
    actual = collect_by_id(remove_duplicate_spans(make_documents_df(spark, texts)))
    assert actual[0]["text"] == texts[0] and not actual[0]["removed"]
    assert all(
        actual[n]["text"] == texts[n].removesuffix("\nRead more") for n in range(1, 40)
    )
    for n in range(40, 80):
        span, footer = actual[n]["removed"]
        assert (
            texts[n][span["start"] : span["end"]].strip() in texts[n - 40]
            and actual[n]["n_removed_words"] >= 52
        )
        assert texts[n][footer["start"] : footer["end"]] == "\nRead more"
        assert actual[n]["text"] == remove_spans(texts[n], [span, footer])


def test_removes_full_extent_of_passages_duplicated_across_earlier_documents(spark):
    rng = Random(2)
    seen = set()
    texts = []
    expected = []
    for n in range(200):
        # All excerpts of a story share its middle fifty words but have random start and end offsets.
        excerpt = [
            f"s{n % 20}w{i}" for i in range(rng.randint(0, 25), rng.randint(75, 100))
        ]
        words = (
            [f"before{n}"] * rng.randint(0, 3)
            + excerpt
            + [f"after{n}"] * rng.randint(0, 3)
        )
        passages = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed_indices = {
            i + offset
            for i, passage in enumerate(passages)
            if passage in seen
            for offset in range(50)
        }
        texts.append(" ".join(words))
        expected.append(
            (
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
        seen.update(passages)
    for partitioned_df in (
        make_documents_df(spark, texts).coalesce(1),
        make_documents_df(spark, texts).repartition(7),
    ):
        actual = collect_by_id(remove_duplicate_spans(partitioned_df))
        assert [
            (actual[n]["text"], actual[n]["n_removed_words"]) for n in range(200)
        ] == expected
        assert all(
            remove_spans(text, actual[n]["removed"]) == actual[n]["text"]
            for n, text in enumerate(texts)
        )


def test_orders_by_rank_then_id_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark, [(None, "a\nb\nc\nd"), (1, "a\nb\nc"), (2, "a\nb"), (3, "a"), (4, "a")]
    )
    rank = F.when(F.col("doc_id") >= 3, 0).when(F.col("doc_id") == 2, 0.5)
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(5)):
        actual = collect_by_id(
            remove_duplicate_spans(partitioned_df, WHOLE_LINES, rank)
        )
        assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
            None: "d",
            1: "c",
            2: "b",
            3: "a",
            4: "",
        }


def test_handles_edge_case_documents(spark):
    long_text = random_text(200_000, 1)
    pairs = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, long_text),
        (3, long_text),
        (4, f" {long_text}\n"),
        (5, f"😀\n{long_text}"),
    ]
    actual = sorted(
        (row["doc_id"], row["text"])
        for row in rows(
            remove_duplicate_spans(
                with_conflicting_columns(make_documents_df(spark, pairs))
            )
        )
    )
    assert actual == [
        (0, ""),
        (1, ""),
        (2, " \n"),
        (3, long_text),
        (3, long_text),
        (4, ""),
        (5, "😀"),
    ]
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()
