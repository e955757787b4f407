"""A linear-chain conditional random field with two states (Lafferty, McCallum and Pereira, 2001).

State 1 is content and state 0 is boilerplate. The score of a label sequence is the sum of the
weighted features of its content lines and the transition weights between consecutive lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from carelake.llm import fitting


@dataclass(frozen=True)
class LineCrf:
    """A CRF with feature weights and a transition matrix indexed by (previous, next) state."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, params: np.ndarray) -> LineCrf:
        """Build a model from a flat vector of feature weights followed by four transition weights."""
        return cls(params[:-4], params[-4:].reshape(2, 2))

    @classmethod
    def fit(
        cls, features: np.ndarray, states: np.ndarray, penalty: float = 1.0
    ) -> LineCrf:
        """Maximize the L2-regularized likelihood of equal-length chains, indexed by (chain, line)."""
        transition_counts = np.bincount(
            (2 * states[:, :-1] + states[:, 1:]).ravel(), minlength=4
        )
        observed = np.append(np.tensordot(states, features), transition_counts)

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = cls.of(params).expectations(features)
            neg_log_likelihood = log_partition - observed @ params
            return (
                neg_log_likelihood + penalty / 2 * params @ params,
                expected - observed + penalty * params,
            )

        return cls.of(fitting.minimize(loss, len(observed)))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the total log partition function and its gradient using forward-backward."""
        emissions = (features @ self.weights)[:, :, None] * np.arange(2)
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for line in range(1, emissions.shape[1]):
            incoming = forward[:, line - 1, :, None] + edge_scores[:, line - 1]
            forward[:, line] = np.logaddexp.reduce(incoming, axis=1)
            outgoing = edge_scores[:, -line] + backward[:, -line, None, :]
            backward[:, -line - 1] = np.logaddexp.reduce(outgoing, axis=2)
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_partition[:, None, None]
        content_marginals = np.exp(forward + backward)[:, :, 1]
        expected_transitions = np.exp(
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        ).sum(axis=(0, 1))
        return log_partition.sum(), np.append(
            np.tensordot(content_marginals, features), expected_transitions
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return whether each line is content, using Viterbi decoding on each text."""
        scores = (features @ self.weights).tolist()
        paths = (
            self._viterbi(scores[start:stop])
            for start, stop in pairwise(offsets.tolist())
        )
        return np.array([state for path in paths for state in path], bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        """Return the highest-scoring state sequence, breaking ties in favor of content."""
        if not scores:
            return []
        (stay_boilerplate, enter_content), (exit_content, stay_content) = (
            self.transitions.tolist()
        )
        best_boilerplate = 0.0
        best_content = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_boilerplate = (
                best_boilerplate + stay_boilerplate,
                best_content + exit_content,
            )
            to_content = best_boilerplate + enter_content, best_content + stay_content
            backpointers.append(
                (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
            )
            best_boilerplate = max(to_boilerplate)
            best_content = max(to_content) + score
        path = [best_content >= best_boilerplate]
        for previous_states in reversed(backpointers):
            path.append(previous_states[path[-1]])
        return path[::-1]
