"""Test that chunked BPE encoding matches the token IDs the tokenizers library produces for whole texts."""

import hashlib
import os
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from glucolake.llm import bpe, queries
from glucolake.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

# Strings with context-dependent tokenization: contractions, whitespace variants and the added token.
EDGE_CASE_STRINGS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    " ",
    "\u3000",
    "\x85",
    "\x1c",
    "\ufeff",
    "\0",
]
EDGE_CASE_STRINGS += [
    "<|endoftext|>",
    "<|",
    "the",
    "A",
    "é",
    "é",
    "語",
    "😀",
    "123",
    "٣",
    "...",
    "aaaaaaaa",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "max_shared_bytes"), [(24, 1 << 20), (24, 0), (512, 4000)]
)
def test_encoding_matches_reference_across_chunk_boundaries(
    spark, vocabulary, tokenizer, chunk_bytes, max_shared_bytes
):
    rng = Random(chunk_bytes)
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(600)))
        for _ in range(150)
    ]
    texts += [random_text(5, n) + text for n, text in enumerate(texts[:50])]
    texts += [
        " " * 50_000 + "x",
        "=" * 50_000,
        random_text(20_000, 1).replace(" ", ""),
        random_text(60_000, 2),
    ]
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, texts), vocabulary, chunk_bytes, max_shared_bytes
    )
    actual = collect_by_id(
        encoded_df.withColumn("again", bpe.decode_tokens("ids", vocabulary))
    )
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id]["ids"]
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert actual[doc_id]["again"] == text and actual[doc_id]["lossless"]


def test_flags_lossy_encodings(spark, vocabulary):
    # Deliberately corrupt the vocabulary so that the round trip fails.
    token_bytes = pc.replace_substring(vocabulary.spellings.value, b"x", b"y")
    corrupted_vocabulary = replace(
        vocabulary, spellings=spark.sparkContext.broadcast(token_bytes)
    )
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, ["ba de", "ba xi", "", None]), corrupted_vocabulary
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "lossless") == [
        (0, True),
        (1, False),
        (2, True),
        (3, True),
    ]


def test_character_classes_match_reference_tokenizer(vocabulary, tokenizer):
    # After a letter or digit "'s" is one token; after any other symbol the apostrophe is grouped with that symbol.
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(characters[start : start + 1000])
        for start in range(0, len(characters), 1000)
    ]
    for text, expected in zip(
        texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ):
        assert (
            vocabulary.encode(text.encode()).tolist() == expected.ids
        ), f"from U+{ord(text[0]):X}"


def test_chunk_cache_is_offset_independent_and_respects_size_limit(spark, vocabulary):
    passage = random_text(3000, 1)
    docs_df = make_documents_df(
        spark,
        [
            f"{random_text(40 + n, 10 + n)} {passage} {random_text(40, 20 + n)}"
            for n in range(6)
        ],
    )
    cached_chunks = [
        row["chunk"]
        for row in rows(bpe.build_chunk_cache(docs_df, vocabulary, 128, 1 << 20))
    ]
    assert (
        len(set(cached_chunks)) == len(cached_chunks)
        and 0.9 <= sum(map(len, cached_chunks)) / len(passage.encode()) <= 1.01
    )
    assert (
        0
        < sum(
            len(row["chunk"])
            for row in rows(bpe.build_chunk_cache(docs_df, vocabulary, 128, 5000))
        )
        <= 5000
    )


def test_token_digests_match_reference_on_sample_corpus(spark, small_dir, tokenizer):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        queries.read(spark, small_dir, "documents"), "doc_id", "text"
    ):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(queries.token_digests(spark, small_dir)) == expected


def test_handles_edge_case_rows_and_invalid_token_ids(spark, vocabulary, tokenizer):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (1, None), (2, ""), (3, "a"), (3, "a")])
    )
    expected = [
        (None, [64], True),
        (1, [], True),
        (2, [], True),
        (3, [64], True),
        (3, [64], True),
    ]
    assert collect_sorted_tuples(bpe.encode_documents(docs_df, vocabulary)) == expected
    assert bpe.encode_documents(make_documents_df(spark, []), vocabulary).isEmpty()

    truncated_ids = [*tokenizer.encode("😀").ids[:1], 64, 99_999]
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, truncated_ids), (3, [None, -1, 64])],
        "n int, ids array<int>",
    )
    actual = collect_sorted_tuples(
        token_ids_df.select("n", bpe.decode_tokens("ids", vocabulary).alias("text"))
    )
    assert actual == [(0, ""), (1, ""), (2, tokenizer.decode(truncated_ids)), (3, "a")]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
        )
