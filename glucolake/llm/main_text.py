"""Extract the main text of web pages with a linear-chain conditional random field (CRF) over their leaf blocks.

The CRF scores each block from its ancestor, text and link features and the previous block's label,
and Viterbi decoding finds the most likely label sequence for the page. Training data consists of rows
of ``html`` and ``main_text``, where ``main_text`` holds the article's blocks separated by blank lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import sizes_to_offsets, to_list_array, ragged_indices
from glucolake.llm.chain_crf import ChainModel, Chains, fit_chain_model
from glucolake.llm.corpus import bounded_sample, map_texts, slice_batches, sanitize_text
from glucolake.llm.html_blocks import CONTENT, Page, block_features, parse_page
from glucolake.storage.scratch import materialize

_SEPARATOR = "\n\n"
# Long pages are split into chains of this many blocks to bound the size of the training sample.
_TRAINING_CHAIN_BLOCKS = 128


def extract_main_text(model: ChainModel, column: str = "html") -> Column:
    """Extract the article from each full page as its text blocks in order, joined by blank lines.

    Within a block, character references are decoded and whitespace is collapsed. Scripts, styles,
    comments and hidden elements are always excluded. A null or empty page, or one without an article, yields
    an empty string. Pages are processed independently, so duplicate rows produce the same text.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        pages = [parse_page(html) for html in htmls.to_pylist()]
        chains = _build_chains(
            _extract_features(pages),
            sizes_to_offsets([len(page.blocks) for page in pages]),
        )
        labels = np.split(model.best_labels(chains), chains.bounds[1:-1])
        articles = (
            compress(page.blocks, is_main) for page, is_main in zip(pages, labels)
        )
        return pa.array(
            [_SEPARATOR.join(block.text for block in article) for article in articles],
            pa.string(),
        )

    return map_texts(extract_batch, "string", column)


def fit_extractor(
    labelled: DataFrame,
    max_chains: int = 2_000,
    l2: float = 0.3,
    max_passes: int = 200,
    seed: int = 0,
) -> ChainModel:
    """Train the CRF on at most ``max_chains`` sampled chains: labelled pages, or 128-block chunks of long pages.

    Pages are parsed on the executors; only the sample's features are collected to the driver. A null
    ``main_text`` means the page has no article. With no training examples, the model extracts nothing.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            pages = [parse_page(html) for html in batch["html"].to_pylist()]
            is_main = np.concatenate(
                [
                    _align_blocks(*pair)
                    for pair in zip(pages, batch["main_text"].to_pylist())
                ]
            )
            positions = ragged_indices(np.array([len(page.blocks) for page in pages]))[
                1
            ]
            offsets = np.append(
                np.flatnonzero(positions % _TRAINING_CHAIN_BLOCKS == 0), len(positions)
            )
            yield pa.record_batch(
                {
                    "features": to_list_array(offsets, _extract_features(pages)),
                    "main": to_list_array(offsets, is_main),
                }
            )

    pages = labelled.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    examples = pages.mapInArrow(
        featurize, "features array<array<bigint>>, main array<boolean>"
    )
    examples = materialize(examples.withColumn("key", F.xxhash64("features", "main")))
    sample = bounded_sample(examples, max_chains, seed, "key").toArrow().sort_by("key")
    features, is_main = (sample[name].combine_chunks() for name in ("features", "main"))
    chains = _build_chains(
        features.flatten(), sizes_to_offsets(is_main.value_lengths().to_numpy())
    )
    labels = is_main.flatten().to_numpy(zero_copy_only=False)
    return fit_chain_model(chains, labels, np.unique(chains.features), l2, max_passes)


def label_from_markup(
    pages: DataFrame, max_pages: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_pages`` pages and derive weak labels for those with text in ``article`` or ``main``.

    The main text is the content of these elements, excluding any parts with a boilerplate role.
    """

    def label_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_article_from_markup, htmls.to_pylist()), pa.string()
        )

    sample = bounded_sample(
        pages.select("page_id", sanitize_text("html").alias("html")),
        max_pages,
        seed,
        "page_id",
    )
    labelled = materialize(sample).select(
        "html", map_texts(label_batch, "string", "html").alias("main_text")
    )
    return materialize(labelled).where(F.col("main_text") != "")


def _extract_article_from_markup(html: str) -> str:
    article_blocks = (
        block
        for block in parse_page(html).blocks
        if block.box.tags & {"article", "main"}
    )
    return _SEPARATOR.join(
        block.text for block in article_blocks if block.box.inherited == {CONTENT}
    )


def _extract_features(pages: list[Page]) -> pa.ListArray:
    """Return the feature hashes of each block in the pages, sorted in ascending order."""
    feature_names = list(chain.from_iterable(map(block_features, pages)))
    sizes = np.array([len(names) for names in feature_names], np.int64)
    hashes = pd.util.hash_array(
        np.array(list(chain.from_iterable(feature_names)), object)
    ).view(np.int64)
    return to_list_array(
        sizes_to_offsets(sizes), hashes[np.lexsort((hashes, ragged_indices(sizes)[0]))]
    )


def _build_chains(features: pa.ListArray, offsets: np.ndarray) -> Chains:
    return Chains(
        offsets,
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy().view(np.uint64),
    )


def _align_blocks(page: Page, main_text: str) -> np.ndarray:
    """Return a boolean mask of the blocks that align with the page's labelled main text."""
    target_blocks = [" ".join(block.split()) for block in main_text.split(_SEPARATOR)]
    is_main = np.zeros(len(page.blocks), bool)
    for start, _, length in SequenceMatcher(
        None, [block.text for block in page.blocks], target_blocks
    ).get_matching_blocks():
        is_main[start : start + length] = True
    return is_main
