"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from slotcast.llm.batches import positions_within_runs
from slotcast.llm.fitting import minimize

Observations = Sequence[Sequence[str]]
LabeledSequence = tuple[Observations, Sequence[bool]]

_MIN_FEATURE_COUNT = 3


@dataclass(frozen=True)
class ChainCrf:
    """A CRF defined by feature weights for the True label and ``transitions[previous][next]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, observations: Observations) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to False."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        get_weight = self.weights.get
        scores = [
            math.fsum([get_weight(name, 0.0) for name in row]) for row in observations
        ]
        if not scores:
            return []
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_false = best_false + false_to_false, best_true + true_to_false
            to_true = best_false + false_to_true, best_true + true_to_true
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + score
        labels = [best_true > best_false]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    @classmethod
    def fit(cls, sequences: Sequence[LabeledSequence], penalty: float) -> "ChainCrf":
        """Fit by maximizing conditional likelihood with an L2 penalty (zero-mean Gaussian prior).

        Sequences are never truncated. With no training data, all weights are zero.
        """
        if not (sequences := [sequence for sequence in sequences if len(sequence[1])]):
            return cls({}, [[0.0, 0.0], [0.0, 0.0]])
        counts = Counter(name for rows, _ in sequences for row in rows for name in row)
        names = sorted(name for name in counts if counts[name] >= _MIN_FEATURE_COUNT)
        loss_fn = NegativeLogLikelihood(sequences, names)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = loss_fn(parameters)
            return (
                loss + penalty * (parameters @ parameters) / 2,
                gradient + penalty * parameters,
            )

        fitted = minimize(
            objective, np.zeros(len(names) + 4), steps=1000, tolerance=1e-5
        )
        return cls(
            dict(zip(names, fitted[:-4].tolist())), fitted[-4:].reshape(2, 2).tolist()
        )


class NegativeLogLikelihood:
    """The loss and gradient for labelled sequences, using the forward-backward algorithm."""

    def __init__(
        self, sequences: Sequence[LabeledSequence], names: Sequence[str]
    ) -> None:
        feature_index = {name: column for column, name in enumerate(names)}
        rows = [
            sorted(feature_index[name] for name in row if name in feature_index)
            for observations, _ in sequences
            for row in observations
        ]
        self._columns = np.array([column for row in rows for column in row], np.int64)
        self._rows = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self._labels = np.concatenate([labels for _, labels in sequences]).astype(
            np.int64
        )
        self._lengths = np.array([len(labels) for _, labels in sequences])
        positions = positions_within_runs(self._lengths)
        position_order = np.argsort(positions, kind="stable")
        self._steps = np.split(position_order, np.cumsum(np.bincount(positions)))[1:-1]
        self._later = np.flatnonzero(positions)
        transition_ids = 2 * self._labels[self._later - 1] + self._labels[self._later]
        self._moves = np.bincount(transition_ids, minlength=4)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Evaluate at ``parameters``: the feature weights, then the four transition weights."""
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        scores = np.zeros((len(self._labels), 2))
        scores[:, 1] = np.bincount(self._rows, weights[self._columns], len(scores))
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in self._steps:
            incoming = forward[indices - 1, :, None] + transitions
            forward[indices] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        for indices in reversed(self._steps):
            outgoing = transitions + (scores[indices] + backward[indices])[:, None, :]
            backward[indices - 1] = np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
        log_z = np.logaddexp(*forward[np.cumsum(self._lengths) - 1].T)
        backward -= np.repeat(log_z, self._lengths)[:, None]

        residuals = np.exp(forward[:, 1] + backward[:, 1]) - self._labels
        suffix_scores = (scores + backward)[self._later, None, :]
        expected_transitions = np.exp(
            forward[self._later - 1, :, None] + transitions + suffix_scores
        ).sum(axis=0)
        gradient = np.bincount(self._columns, residuals[self._rows], len(weights))
        loss = log_z.sum() - scores[:, 1] @ self._labels - parameters[-4:] @ self._moves
        return loss, np.append(gradient, expected_transitions.ravel() - self._moves)
