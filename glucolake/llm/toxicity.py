"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans. When only document-level labels are available,
:func:`spans_from_labels` first infers the spans from those labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucolake.llm.arrays import (
    GOLDEN_RATIO_64,
    pack_leading_bytes,
    to_list_array,
    label_connected_components,
    mix64,
    ragged_indices,
    find_run_offsets,
    sum_segments,
)
from glucolake.llm.chain_crf import ChainModel, Chains, fit_chain_model
from glucolake.llm.corpus import (
    clean_binary_labels,
    bounded_sample,
    map_texts,
    slice_batches,
    sanitize_text,
)
from glucolake.llm.shingles import compute_shingles
from glucolake.llm.words import DIGIT, Words, split_words
from glucolake.operators.relational import broadcast_if_small
from glucolake.storage.scratch import materialize

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_STEM_BYTES = 5
_PASSAGE_WORDS = 32
# Marginals below this are background noise. Excluding them keeps a clean text's score independent of its length.
_BACKGROUND_RATE = 0.05

# A cue is a word that occurs in enough toxic documents and few clean ones. Unless its own evidence is strong,
# it must rank among the top candidates in at least one toxic document, with evidence comparable to the best.
_MIN_CUE_DOCUMENTS = 2
_MIN_CUE_PRECISION = 0.8
_EXPECTED_CUE_PRECISION = 0.95
_CUES_PER_DOCUMENT = 2
_MIN_EVIDENCE_SHARE = 0.25
# At most one word in a million reaches this log-likelihood ratio by chance.
_STRONG_EVIDENCE = math.log(1e6)
# MinHash LSH parameters: texts are near duplicates if their signatures match in at least one band.
_COPY_BANDS = 16
_BAND_HASHES = 4
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic calibration that maps ``log(1 + expected toxic words)`` to a score."""

    tagger: ChainModel
    slope: float = 10.0
    intercept: float = -4.0


def predict_toxicity(model: ToxicityModel, column: str = "text") -> Column:
    """Return a struct of ``score`` (0 to 1), ``toxic_words`` and ``spans`` for each full text.

    ``toxic_words`` is the expected number of toxic words, the sum of their marginals. A span is a run
    of words with marginals of at least 0.5, given as code point offsets ``[start, end)``. A null or empty
    text has no spans and the minimum score. Scores depend only on the text, so duplicates score the same.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts, DIGIT)
        marginals = model.tagger.marginals(_build_chains(words))
        expected = sum_segments(
            np.where(marginals >= _BACKGROUND_RATE, marginals, 0.0), words.bounds
        ).round(9)
        score = _sigmoid(model.slope * np.log1p(expected) + model.intercept)
        columns = [
            pa.array(score),
            pa.array(expected),
            _extract_toxic_spans(words, marginals >= 0.5),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "toxic_words", "spans"])

    return map_texts(
        score_texts,
        f"struct<score: double, toxic_words: double, spans: {_SPANS_TYPE}>",
        column,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all their columns. Requires no shuffle."""
    return docs.where(predict_toxicity(model)["score"] < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_documents: int = 200_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents for a sample of at most ``max_documents`` rows of ``labels`` (``doc_id``, 0 or 1).

    Null and conflicting labels are ignored. Without toxic examples, the model flags nothing as toxic.
    """
    sampled_labels = materialize(
        bounded_sample(
            clean_binary_labels(labels, label_column), max_documents, seed, "doc_id"
        )
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    examples = materialize(
        texts.join(broadcast_if_small(sampled_labels), "doc_id").select("text", "label")
    )
    return _calibrate(
        ToxicityModel(fit_tagger(spans_from_labels(examples), seed=seed)), examples
    )


def fit_tagger(
    annotated: DataFrame,
    max_passages: int = 5_000,
    l2: float = 0.02,
    max_iterations: int = 100,
    seed: int = 0,
) -> ChainModel:
    """Fit the CRF to rows of ``text`` and ``spans`` (``start``, ``end``; null or empty for a clean text).

    Texts are split into 32-word passages. Training samples at most ``max_passages`` passages with a
    toxic word and, up to the same limit, hard negatives: clean passages that share a feature with a toxic
    word. Other clean passages carry no information about the feature weights.
    """
    annotated = annotated.select(
        sanitize_text().alias("text"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )

    def sample_passages(df: DataFrame, toxic_features: np.ndarray | None) -> pa.Table:
        def extract_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _select_passages(batch, toxic_features)
                for batch in slice_batches(batches)
            )

        passages = materialize(
            df.mapInArrow(
                extract_passages, "text string, toxic array<boolean>"
            ).distinct()
        )
        return (
            bounded_sample(passages, max_passages, seed, "text", "toxic")
            .toArrow()
            .sort_by("text")
        )

    def build_labelled_chains(passages: pa.Table) -> tuple[Chains, np.ndarray]:
        is_toxic = (
            passages["toxic"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        return _build_chains(split_words(passages["text"], DIGIT)), is_toxic

    toxic_passages = sample_passages(annotated.where(F.size("spans") > 0), None)
    chains, is_toxic = build_labelled_chains(toxic_passages)
    features, counts = np.unique(
        chains.features[is_toxic[chains.positions]], return_counts=True
    )
    selected_features = features[counts > 1]
    if not len(selected_features):
        return ChainModel(
            selected_features,
            np.zeros(0),
            np.array([[0.0, -30.0], [0.0, -30.0]]),
            converged=True,
        )
    chains, is_toxic = build_labelled_chains(
        pa.concat_tables(
            [toxic_passages, sample_passages(annotated, selected_features)]
        )
    )
    return fit_chain_model(chains, is_toxic, selected_features, l2, max_iterations)


def spans_from_labels(examples: DataFrame) -> DataFrame:
    """Add ``spans`` covering the cue words in the toxic rows of a bounded table of ``text`` and ``label``.

    Every word with strong evidence is a cue, counting exact and near duplicates of a text only once.
    Other words must rank among a document's top candidates. This filters out rare words that occur
    by chance in a few toxic documents, or in many duplicates of one.
    """
    toxic_docs = examples.where("label = 1").select("text")
    clean_docs = examples.where("label = 0").select("text")
    candidates, evidence = _find_candidate_cues(examples)
    first_bands, cluster_ids = _cluster_near_duplicates(toxic_docs)

    def find_cue_occurrences(texts: pa.Array) -> pa.Array:
        words = split_words(texts, DIGIT)
        ranks = pd.Index(candidates).get_indexer(words.hashes())
        text_idx, rank = np.unique(
            [ragged_indices(words.counts)[0][ranks >= 0], ranks[ranks >= 0]], axis=1
        )
        _, rank_in_text = ragged_indices(np.diff(find_run_offsets(text_idx)))
        max_evidence = evidence[rank[np.arange(len(rank)) - rank_in_text]]
        is_top_cue = (rank_in_text < _CUES_PER_DOCUMENT) & (
            evidence[rank] >= _MIN_EVIDENCE_SHARE * max_evidence
        )
        text_clusters = cluster_ids[
            first_bands.searchsorted(_compute_minhash_bands(texts)[:, 0])
        ]
        matches = pa.StructArray.from_arrays(
            [rank, is_top_cue, text_clusters[text_idx]], ["rank", "best", "family"]
        )
        return to_list_array(text_idx.searchsorted(np.arange(len(texts) + 1)), matches)

    occurrences = toxic_docs.select(
        F.inline(
            map_texts(
                find_cue_occurrences,
                "array<struct<rank: bigint, best: boolean, family: bigint>>",
            )
        )
    )
    cue_stats = occurrences.groupBy("rank").agg(
        F.max("best"), F.count_distinct("family") / F.count("*")
    )
    candidate_idx, is_best, distinct_ratio = (
        column.to_numpy() for column in cue_stats.toArrow().columns
    )
    cues = candidates[
        candidate_idx[
            is_best | (evidence[candidate_idx] * distinct_ratio >= _STRONG_EVIDENCE)
        ]
    ]

    def extract_cue_spans(texts: pa.Array) -> pa.Array:
        words = split_words(texts, DIGIT)
        return _extract_toxic_spans(
            words, pd.Index(cues).get_indexer(words.hashes()) >= 0
        )

    annotated = materialize(
        toxic_docs.withColumn("spans", map_texts(extract_cue_spans, _SPANS_TYPE))
    )
    return annotated.unionByName(clean_docs, allowMissingColumns=True)


def _cluster_near_duplicates(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted first MinHash bands of a bounded table's texts and their near-duplicate cluster ids."""

    def compute_band_lists(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * _COPY_BANDS,
            _compute_minhash_bands(texts).ravel(),
        )

    band_lists = (
        examples.select(map_texts(compute_band_lists, "array<bigint>"))
        .toArrow()[0]
        .combine_chunks()
    )
    bands = np.unique(band_lists.flatten().to_numpy().reshape(-1, _COPY_BANDS), axis=0)
    _, first_idx, bucket_idx = np.unique(
        bands.ravel(), return_index=True, return_inverse=True
    )
    signature_idx = np.arange(bands.size) // _COPY_BANDS
    return bands[:, 0].copy(), label_connected_components(
        len(bands), signature_idx, signature_idx[first_idx[bucket_idx]]
    )


def _compute_minhash_bands(texts: pa.Array) -> np.ndarray:
    multipliers = mix64(np.arange(1, _COPY_BANDS * _BAND_HASHES + 1))
    signatures = mix64(compute_shingles(texts, _SHINGLE_WORDS).min_hashes(multipliers))
    return signatures.reshape(-1, _COPY_BANDS, _BAND_HASHES).sum(axis=2).view(np.int64)


def _find_candidate_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of words associated with toxicity and their log-likelihood ratios against chance, highest first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            occurrences = pa.Table.from_batches(
                map(_extract_distinct_words, slice_batches([batch]))
            )
            totals = occurrences.group_by("word", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from totals.select(["word", "label_sum", "label_count"]).to_batches()

    partial_counts = examples.mapInArrow(
        count_words, "word bigint, label_sum bigint, label_count bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("label_sum").alias("toxic"), F.sum("label_count").alias("seen")
    )
    n_toxic, n_examples = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    toxic_count = F.col("toxic")
    clean_count = F.col("seen") - F.col("toxic")
    precision = _EXPECTED_CUE_PRECISION
    evidence = toxic_count * math.log(precision / base_rate) + clean_count * math.log(
        (1 - precision) / (1 - base_rate)
    )
    is_frequent = toxic_count >= _MIN_CUE_DOCUMENTS
    is_precise = toxic_count >= _MIN_CUE_PRECISION * F.col("seen")
    candidates = counts.where(is_frequent & is_precise & (evidence > 0))
    ranked = candidates.select("word", evidence.alias("evidence")).toArrow()
    ranked = ranked.sort_by([("evidence", "descending"), ("word", "ascending")])
    return ranked["word"].to_numpy().view(np.uint64), ranked["evidence"].to_numpy()


def _extract_distinct_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each text's distinct word hashes, paired with its label."""
    words = split_words(batch["text"], DIGIT)
    hashes, (text_idx, _) = words.hashes(), ragged_indices(words.counts)
    is_first = ~pd.Index(hashes + mix64(text_idx)).duplicated()
    return pa.record_batch(
        {
            "word": hashes[is_first].view(np.int64),
            "label": batch["label"].take(text_idx[is_first]),
        }
    )


def _build_chains(words: Words) -> Chains:
    """Build each word's hashed CRF features: unigram, stem, and left and right bigrams."""
    word = words.hashes()
    stem = (
        pack_leading_bytes(
            words.data, words.starts, np.minimum(words.ends - words.starts, _STEM_BYTES)
        )
        * GOLDEN_RATIO_64
    )
    prev_word = np.roll(word, 1)
    next_word = np.roll(word, -1)
    prev_word[words.bounds[:-1][words.counts > 0]] = next_word[
        words.bounds[1:][words.counts > 0] - 1
    ] = 1
    features = np.concatenate(
        [
            word,
            stem,
            word + prev_word * GOLDEN_RATIO_64,
            word - next_word * GOLDEN_RATIO_64,
        ]
    )
    return Chains(words.bounds, np.tile(np.arange(len(word)), 4), features)


def _extract_toxic_spans(words: Words, is_toxic: np.ndarray) -> pa.Array:
    """Return the character ranges of consecutive toxic words in each text."""
    toxic_idx = np.flatnonzero(is_toxic)
    text_idx = words.bounds.searchsorted(toxic_idx, "right") - 1
    run_offsets = find_run_offsets(text_idx, toxic_idx - np.arange(len(toxic_idx)))
    span_text_idx = text_idx[run_offsets[:-1]]
    byte_offsets = (
        words.starts[toxic_idx[run_offsets[:-1]]],
        words.ends[toxic_idx[run_offsets[1:] - 1]],
    )
    spans = pa.StructArray.from_arrays(
        [words.character_offsets(span_text_idx, offsets) for offsets in byte_offsets],
        ["start", "end"],
    )
    return to_list_array(
        span_text_idx.searchsorted(np.arange(len(words.bounds))), spans
    )


def _select_passages(
    batch: pa.RecordBatch, toxic_features: np.ndarray | None
) -> pa.RecordBatch:
    """Return passages with a toxic word or, if ``toxic_features`` is given, clean passages with any such feature."""
    words = split_words(batch["text"], DIGIT)
    text_idx, word_position = ragged_indices(words.counts)
    starts, ends = (
        words.character_offsets(text_idx, offsets)
        for offsets in (words.starts, words.ends)
    )
    is_toxic = np.zeros(len(text_idx), bool)
    for text_start, text_end, spans in zip(
        words.bounds, words.bounds[1:], batch["spans"].to_pylist()
    ):
        for span in spans:
            low = ends[text_start:text_end].searchsorted(span["start"], "right")
            high = starts[text_start:text_end].searchsorted(span["end"])
            is_toxic[text_start + low : text_start + high] = True
    bounds = find_run_offsets(text_idx, word_position // _PASSAGE_WORDS)
    is_selected = sum_segments(is_toxic, bounds) > 0
    if toxic_features is not None:
        is_selected = ~is_selected & (
            np.diff(
                np.sort(_build_chains(words).among(toxic_features)[0]).searchsorted(
                    bounds
                )
            )
            > 0
        )
    ranges = zip(
        words.starts[bounds[:-1][is_selected]], words.ends[bounds[1:][is_selected] - 1]
    )
    passages = pa.array(
        [words.data[start:end].tobytes() for start, end in ranges], pa.string()
    )
    return pa.record_batch(
        {"text": passages, "toxic": to_list_array(bounds, is_toxic).filter(is_selected)}
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the logistic calibration to document labels by Newton's method, with the current values as a weak prior."""
    level = F.round(F.log1p(predict_toxicity(model)["toxic_words"]), 2).alias("level")
    bins = (
        examples.select(level, "label")
        .groupBy("level")
        .agg(F.sum("label"), F.count("*"))
    )
    levels, n_toxic, n_rows = (
        column.to_numpy() for column in bins.toArrow().sort_by("level").columns
    )
    design = np.stack([levels, np.ones(len(levels))], axis=1)
    prior = np.array([model.slope, model.intercept])
    coefficients, l2 = prior.copy(), 0.1
    for _ in range(100):
        fitted = _sigmoid(design @ coefficients)
        gradient = design.T @ (n_rows * fitted - n_toxic) + l2 * (coefficients - prior)
        step = np.linalg.solve(
            design.T * (n_rows * fitted * (1 - fitted)) @ design + l2 * np.eye(2),
            gradient,
        )
        coefficients -= step / max(np.linalg.norm(step), 1.0)
    return replace(
        model,
        slope=max(float(coefficients[0]), 0.0),
        intercept=min(float(coefficients[1]), -1.0),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
