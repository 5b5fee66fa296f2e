"""A linear-chain conditional random field with binary labels 0 and 1 (Lafferty, McCallum and Pereira, 2001).

Chains are concatenated and processed as one batch. The recursions are prefix products of 2x2
matrices, computed by a pairwise scan, so a chain of any length takes linear work and only a
logarithmic number of array operations.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

_LBFGS_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Chains:
    """Concatenated chains delimited by ``bounds``. Position ``positions[i]`` has hashed feature ``features[i]``."""

    bounds: np.ndarray
    positions: np.ndarray
    features: np.ndarray

    def __len__(self) -> int:
        return int(self.bounds[-1])

    @property
    def firsts(self) -> np.ndarray:
        return self.bounds[:-1][np.diff(self.bounds) > 0]

    def among(self, known_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and the index into ``known_features`` of each occurrence of a known feature."""
        feature_idx = pd.Index(known_features).get_indexer(self.features)
        return self.positions[feature_idx >= 0], feature_idx[feature_idx >= 0]


@dataclass(frozen=True)
class ChainModel:
    """Per-feature emission weights for label 1, and a transition matrix. Each chain starts from an implicit 0."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    converged: bool

    def marginals(self, chains: Chains) -> np.ndarray:
        """Compute the marginal probability of label 1 at each position using forward-backward."""
        forward, backward = _forward_backward(self._steps(chains))
        scores = forward + backward
        return np.exp(scores[1] - _log_add(*scores))

    def best_labels(self, chains: Chains) -> np.ndarray:
        """Return the most likely labels for each chain using Viterbi decoding. Ties resolve to label 0."""
        log_potentials = self._steps(chains)
        best_scores = _prefix_scores(log_potentials, np.maximum)
        backpointers = (
            (best_scores[:, None, :-1] + log_potentials[:, :, 1:])
            .argmax(axis=0)
            .T.tolist()
        )
        labels = best_scores[:, -1:].argmax(axis=0).tolist()
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return np.array(labels[::-1], bool)

    def _steps(self, chains: Chains) -> np.ndarray:
        positions, feature_idx = chains.among(self.features)
        return _step_scores(
            np.bincount(positions, self.weights[feature_idx], len(chains)),
            self.transitions,
            chains.firsts,
        )


def fit_chain_model(
    chains: Chains,
    labels: np.ndarray,
    known_features: np.ndarray,
    l2: float,
    max_passes: int,
) -> ChainModel:
    """Fit weights for ``known_features`` by maximising the L2-regularised likelihood of ``labels``.

    Two more parameters define the transitions: a 1-to-1 transition weight and an unregularised bias for label 1.
    A full matrix would only add a preference for how chains end, which generalises poorly.
    """
    positions, feature_idx = chains.among(known_features)
    labels = labels.astype(np.int64)
    prev_labels = np.roll(labels, 1)
    prev_labels[chains.firsts] = 0
    # Precondition the problem by scaling each parameter according to its frequency.
    scale = (
        np.append(
            np.bincount(feature_idx, minlength=len(known_features)) + 1.0,
            np.full(2, len(chains) + 1.0),
        )
        ** -0.25
    )

    def loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = x * scale
        emissions = np.bincount(positions, parameters[feature_idx], len(chains))
        log_potentials = _step_scores(
            emissions, _build_transition_matrix(*parameters[-2:]), chains.firsts
        )
        forward, backward = _forward_backward(log_potentials)
        suffix_scores = log_potentials + backward
        transition_log_probs = (
            suffix_scores - _log_add(suffix_scores[:, 0], suffix_scores[:, 1])[:, None]
        )
        marginals = np.exp(forward[1] + backward[1] - _log_add(*(forward + backward)))
        prev_marginals = np.roll(marginals, 1)
        prev_marginals[chains.firsts] = 0
        feature_grad = np.bincount(
            feature_idx, (marginals - labels)[positions], len(known_features)
        )
        transition_grad = [
            prev_marginals @ np.exp(transition_log_probs[1, 1]) - prev_labels @ labels,
            (marginals - labels).sum(),
        ]
        l2_params = np.append(parameters[:-1], 0)
        loss = (
            l2 / 2 * l2_params @ l2_params
            - transition_log_probs[prev_labels, labels, np.arange(len(labels))].sum()
        )
        return loss, (np.append(feature_grad, transition_grad) + l2 * l2_params) * scale

    x, converged = _minimize(loss_and_gradient, np.zeros(len(scale)), max_passes)
    weights, (self_transition, bias) = np.split(x * scale, [-2])
    return ChainModel(
        known_features,
        weights,
        _build_transition_matrix(self_transition, bias),
        converged,
    )


def _build_transition_matrix(self_transition: float, bias: float) -> np.ndarray:
    return np.array([[0, bias], [0, bias + self_transition]])


def _step_scores(
    emissions: np.ndarray, transitions: np.ndarray, chain_starts: np.ndarray
) -> np.ndarray:
    """Compute the log-potential of each transition at each position. Chain starts ignore the previous label."""
    log_potentials = np.repeat(transitions[:, :, None], len(emissions), axis=2)
    log_potentials[:, 1] += emissions
    log_potentials[1, :, chain_starts] = log_potentials[0, :, chain_starts]
    return log_potentials


def _log_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(a, b) + np.log1p(np.exp(-np.abs(a - b)))


def _prefix_scores(
    log_potentials: np.ndarray, add: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the score of reaching each label at each position from label 0, up to a constant per position."""
    length = log_potentials.shape[2]
    scores = log_potentials[0].copy()
    if length > 1:
        even = log_potentials[:, :, : length - 1 : 2]
        odd = log_potentials[:, :, 1::2]
        next_even = log_potentials[:, :, 2::2]
        paired = add(even[:, :1] + odd[0], even[:, 1:] + odd[1])
        scores[:, 1::2] = _prefix_scores(paired - paired[0, 0], add)
        prev_scores = scores[:, 1 : length - 1 : 2]
        scores[:, 2::2] = add(
            prev_scores[0] + next_even[0], prev_scores[1] + next_even[1]
        )
    return scores


def _forward_backward(log_potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    reversed_potentials = np.zeros_like(log_potentials)
    reversed_potentials[:, :, 1:] = log_potentials[:, :, :0:-1].transpose(1, 0, 2)
    return (
        _prefix_scores(log_potentials, _log_add),
        _prefix_scores(reversed_potentials, _log_add)[:, ::-1],
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_passes: int,
) -> tuple[np.ndarray, bool]:
    """Run L-BFGS with backtracking line search. Return the best point found and whether the loss converged."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_passes):
        direction = -_times_inverse_hessian(gradient, history)
        step_size = 1.0
        while (trial := objective(x + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * gradient @ direction:
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x, True
        step = step_size * direction
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        x, (loss, gradient) = x + step, trial
        if improvement <= _TOLERANCE * max(loss, 0.01):
            return x, True
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return x, False


def _times_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
