"""The array steps inside tasks agree with plain Python."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glucolake.llm.arrays import rebatch_by_group
from glucolake.llm.chain_crf import ChainModel, Chains, fit_chain_model
from glucolake.llm.multi_index import iter_nearest_cells
from glucolake.llm.quality import fit_isotonic_curve
from glucolake.llm.shingles import compute_shingles
from glucolake.llm.words import split_words

TEXTS = st.lists(st.text("ab é\n\t\0 .語😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_have_the_offsets_and_identity_of_a_plain_split(texts):
    found = split_words(pa.array(texts, pa.string()), lower=False)
    owners = np.repeat(np.arange(len(texts)), found.counts)
    spans = zip(
        owners,
        *(found.character_offsets(owners, edge) for edge in (found.starts, found.ends))
    )
    expected = [word for text in texts for word in text.split()]
    assert [texts[owner][start:end] for owner, start, end in spans] == expected
    assert (
        len(set(zip(expected, found.hashes())))
        == len(set(expected))
        == len(set(found.hashes()))
    )


@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=12), min_size=1, max_size=25),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_overlaps_count_distinct_shared_shingles(texts, width):
    sets = [
        {tuple(text[at : at + width]) for at in range(max(len(text) - width + 1, 1))}
        for text in texts
    ]
    found = compute_shingles(
        pa.array([" ".join(text) for text in texts]), width
    ).overlaps(0, len(texts))
    assert found.tolist() == [[len(a & b) for b in sets] for a in sets]


@pytest.mark.parametrize("lengths", [[], [0], [1], [7, 0, 1, 2], [3, 8, 5]])
def test_marginals_and_best_labels_equal_enumeration(lengths):
    random = np.random.default_rng(len(lengths))
    count = sum(lengths)
    own = np.arange(count, dtype=np.uint64)
    model = ChainModel(
        own,
        3 * random.normal(size=count),
        2 * random.normal(size=(2, 2)),
        converged=True,
    )
    chains = Chains(np.cumsum([0, *lengths]), np.arange(count), own)
    marginals, best = [], []
    for emissions in filter(len, np.split(model.weights, chains.bounds)):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        odds = np.exp(
            paths @ emissions
            + model.transitions[np.insert(paths, 0, 0, axis=1)[:, :-1], paths].sum(
                axis=1
            )
        )
        marginals += list(odds @ paths / odds.sum())
        best += list(paths[odds.argmax()])
    assert model.marginals(chains) == pytest.approx(marginals)
    assert model.best_labels(chains).tolist() == best


def test_training_recovers_labels_that_only_their_neighbours_reveal():
    labels = np.tile(np.repeat([0, 1, 0], 4), 30)
    features = np.tile(np.array([1, 0, 0, 1, 2, 0, 0, 2, 1, 0, 0, 1], np.uint64), 30)
    chains = Chains(np.arange(0, 361, 12), np.arange(360), features)
    model = fit_chain_model(chains, labels, np.unique(features), l2=0.1, max_passes=100)
    assert model.converged and model.best_labels(chains).tolist() == labels.tolist()


def test_cells_are_walked_once_each_by_summed_distance():
    random = np.random.default_rng(0)
    first = random.integers(0, 9, 7).astype(float)
    second = random.random(5)
    walked = list(iter_nearest_cells(first, second))
    assert sorted(walked) == list(range(35))
    assert (np.diff(np.add.outer(first, second).ravel()[walked]) >= 0).all()


def test_violators_are_pooled_by_weight():
    knots, levels = fit_isotonic_curve(
        np.arange(4.0), np.array([0, 3, 0, 2]), np.array([2, 3, 1, 2])
    )
    assert knots.tolist() == [0, 1.25, 3] and levels.tolist() == [0, 0.75, 1]


def test_groups_are_never_cut_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [3, 4])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_group(batches, "key")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4],
    ]
