"""A linear-chain conditional random field with two labels, bad (0) and good (1).

Chains are batched by concatenating their items, with ``is_first`` marking the start of each
chain.
"""

from dataclasses import dataclass

import numpy as np

from skillsift.llm.optimise import minimise

_MAX_LOG_ODDS = 60.0
_PENALTY = 1.0
_MAX_STEPS = 80


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with feature weights for the good label and transition weights for adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, is_first: np.ndarray
    ) -> "ChainCrf":
        """Maximise the conditional likelihood of the labels, with an L2 penalty."""
        same_chain = ~is_first[1:]
        transition_counts = np.bincount(
            (2 * labels[:-1] + labels[1:])[same_chain], minlength=4
        )
        observed = np.append(labels @ features, transition_counts)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            log_partition, expected = model._expectations(features, is_first)
            loss = log_partition - observed @ params + _PENALTY / 2 * params @ params
            return loss, expected - observed + _PENALTY * params

        params = (
            minimise(objective, len(observed), _MAX_STEPS)
            if len(labels)
            else observed * 0.0
        )
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole chain."""
        unary, forward, backward = self._forward_backward(features, is_first)
        return _normalise_columns(unary * forward * backward)[1]

    def _forward_backward(self, features: np.ndarray, is_first: np.ndarray) -> tuple:
        """Return the unary potentials and the forward and backward messages, per label and item."""
        log_odds = np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        unary = np.stack([np.ones_like(log_odds), np.exp(log_odds)])
        pairwise = np.exp(self.transitions)
        is_last = np.append(is_first[1:], True)
        backward = _compute_forward_messages(unary[:, ::-1], pairwise.T, is_last[::-1])[
            :, ::-1
        ]
        return unary, _compute_forward_messages(unary, pairwise, is_first), backward

    def _expectations(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the log partition function and its gradient, the expected feature counts."""
        unary, forward, backward = self._forward_backward(features, is_first)
        same_chain = ~is_first[1:]
        prev_alpha = _normalise_columns(unary * forward)[:, :-1][:, same_chain]
        joint = (
            prev_alpha[:, None]
            * np.exp(self.transitions)[:, :, None]
            * unary[:, 1:][:, same_chain]
        )
        scale_factors = np.append(
            unary[:, is_first].sum(axis=0), joint.sum(axis=(0, 1))
        )
        transition_counts = _normalise_columns(
            (joint * backward[:, 1:][:, same_chain]).reshape(4, -1)
        ).sum(axis=1)
        good_probs = _normalise_columns(unary * forward * backward)[1]
        return np.log(scale_factors).sum(), np.append(
            good_probs @ features, transition_counts
        )


def _compute_forward_messages(
    unary: np.ndarray, pairwise: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the forward pass as a parallel prefix product of 2x2 matrices.

    The stride doubles each iteration, so a chain of a million items takes twenty vectorised steps.
    The transition matrix into a chain's first item is all ones, which resets the message there.
    """
    products = np.roll(unary, 1, axis=1)[:, None] * pairwise[:, :, None]
    products[:, :, is_first] = 1
    max_length = np.diff(np.flatnonzero(is_first), append=len(is_first)).max()
    stride = 1
    while stride < max_length:
        left = products[:, :, :-stride]
        right = products[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return _normalise_columns(products[0])


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
