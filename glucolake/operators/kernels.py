"""The few steps that run in Python inside a task, each on a block whose size its caller has bounded."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions travel with the task, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distance matrices are built this many rows at a time.
_CHUNK_ROWS = 256
_NUM_HYPERPLANES = 62


def label_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label every end of the edges ``a``-``b`` with the lowest node that it reaches in its ``scope``."""
    ends = np.concatenate(
        [edges[["scope", "a"]].to_numpy(), edges[["scope", "b"]].to_numpy()]
    )
    nodes, places = np.unique(ends, axis=0, return_inverse=True)
    a, b = places.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        np.minimum.at(
            label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        )
        while (label[label] != label).any():
            label = label[label]
    return pd.DataFrame(
        {"scope": nodes[:, 0], "node": nodes[:, 1], "component": nodes[label, 1]}
    )


def needed_exports(members: pd.DataFrame) -> pd.DataFrame:
    """Going up by ``export_id``, the exports that are the last chance of a group not yet kept."""
    covered: set[str] = set()
    kept = []
    for export_id, own in members.groupby("export_id", sort=True):
        if not covered.issuperset(own["group"][own["last_export"] == export_id]):
            covered.update(own["group"])
            kept.append(export_id)
    return pd.DataFrame(
        {
            "subject_id": members["subject_id"].iloc[0],
            "export_id": np.array(kept, dtype=np.int64),
        }
    )


def compute_hyperplane_hashes(
    vectors: np.ndarray, sample: np.ndarray, seed: int
) -> np.ndarray:
    """For each vector, one bit per hyperplane. Each halves the sample across the line between two of its rows."""
    pairs = np.random.default_rng(seed).integers(
        len(sample), size=(2, _NUM_HYPERPLANES)
    )
    normals = (sample[pairs[0]] - sample[pairs[1]]).T
    return (vectors @ normals > np.median(sample @ normals, axis=0)) @ (
        1 << np.arange(_NUM_HYPERPLANES)
    )


def split_into_leaves(
    vectors: np.ndarray, leaf_rows: int, random: np.random.Generator
) -> Iterator[np.ndarray]:
    """The row numbers of each leaf, after halving again and again across the line between two random rows."""
    nodes = [np.arange(len(vectors))]
    while nodes:
        rows = nodes.pop()
        if len(rows) <= leaf_rows:
            yield rows
        else:
            a, b = vectors[random.choice(rows, 2, replace=False)]
            nodes += np.array_split(
                rows[np.argsort(vectors[rows] @ (a - b), kind="stable")], 2
            )


def find_nearest_in_block(
    queries: pd.DataFrame, members: pd.DataFrame, count: int
) -> pd.DataFrame:
    """For each query, the ``count`` members with the nearest ``profile``, ties to the lower id."""
    found = [
        pd.DataFrame({"subject_id": [], "neighbour_id": []}, dtype=np.int64).assign(
            distance=0.0
        )
    ]
    if len(queries) and len(members):
        targets = np.stack(members["profile"])
        last = min(count, len(members)) - 1
        for strip, ids in zip(
            _split_into_chunks(np.stack(queries["profile"])),
            _split_into_chunks(queries["subject_id"].to_numpy()),
        ):
            # The matrix product is fast but slightly noisy, so the short list is measured again.
            rough = _pairwise_squared_distances(strip, targets)
            row, column = np.nonzero(
                rough <= np.partition(rough, last, axis=1)[:, [last]] + 1e-6
            )
            distance = np.linalg.norm(strip[row] - targets[column], axis=1)
            neighbours = members["subject_id"].to_numpy()[column]
            found.append(
                pd.DataFrame(
                    {
                        "subject_id": ids[row],
                        "neighbour_id": neighbours,
                        "distance": distance,
                    }
                )
            )
    return (
        pd.concat(found)
        .sort_values(["distance", "neighbour_id"])
        .groupby("subject_id")
        .head(count)
    )


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    ]
