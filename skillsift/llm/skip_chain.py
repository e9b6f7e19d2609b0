"""A conditional random field on a cyclic graph, with inference by loopy belief propagation.

A skip chain (Sutton and McCallum, 2004) connects adjacent tokens as in a linear chain, and also
connects distant mentions of the same word so that evidence propagates between them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skillsift.llm.optimise import minimise

_SWEEPS = 6
# Cap the total weight of messages to an anchor, or enough mentions could override any anchor.
_MAX_VOTES_PER_ANCHOR = 4
_REG_PARAM = 0.3
_MAX_ITERATIONS = 120


class Graph(NamedTuple):
    """Feature indices per node, and edges stored as a row of sources and a row of targets.

    ``adjacent`` and ``repeated`` edges each have one agreement weight shared by all labels, so
    low-confidence nodes cannot reinforce each other into a false entity. ``anchored`` edges go
    from a mention with evidence to one without, and have a weight for each label pair.
    """

    features: np.ndarray
    adjacent: np.ndarray
    repeated: np.ndarray
    anchored: np.ndarray

    @property
    def edges(self) -> tuple[np.ndarray, ...]:
        return self.adjacent, self.repeated, self.anchored


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF with per-label feature weights and pairwise potentials per edge type."""

    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls, graph: Graph, labels: np.ndarray, shape: tuple[int, int]
    ) -> "SkipChainCrf":
        """Maximise the Bethe approximation of the likelihood. ``shape`` is (labels, features).

        The two agreement weights are bounded between -1 and 1. Larger weights would amplify
        messages around cycles and make the approximation an unreliable objective.
        """
        n_labels, n_features = shape
        one_hot = np.eye(n_labels)[:, labels]
        identity = np.eye(n_labels)

        def unflatten(params: np.ndarray) -> "SkipChainCrf":
            weights, agreement, anchored = np.split(
                params, np.cumsum([n_labels * n_features, 2])
            )
            potentials = [
                agreement[0] * identity,
                agreement[1] * identity,
                anchored.reshape(identity.shape),
            ]
            return cls(weights.reshape(shape), np.array(potentials))

        def count_features(nodes: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
            slots = graph.features.T
            unary = [
                sum(np.bincount(slot, row, n_features) for slot in slots)
                for row in nodes
            ]
            return np.concatenate(
                [*unary, [pairs[0].trace(), pairs[1].trace()], pairs[2].ravel()]
            )

        observed = count_features(
            one_hot, [one_hot[:, a] @ one_hot[:, b].T for a, b in graph.edges]
        )
        degrees = np.bincount(
            np.concatenate(graph.edges, axis=1).ravel(), minlength=len(labels)
        )
        is_agreement = np.isin(np.arange(len(observed)) - n_labels * n_features, (0, 1))

        def constrain(raw_params: np.ndarray) -> np.ndarray:
            return np.where(is_agreement, np.tanh(raw_params), raw_params)

        def objective(raw_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = constrain(raw_params)
            nodes, pairs = unflatten(params)._beliefs(graph)
            grad = (
                count_features(nodes, [pair.sum(axis=2) for pair in pairs]) - observed
            )
            entropy = sum(_entropy(pair).sum() for pair in pairs) - _entropy(nodes) @ (
                degrees - 1
            )
            loss = grad @ params + entropy + _REG_PARAM / 2 * raw_params @ raw_params
            return (
                loss,
                grad * np.where(is_agreement, 1 - params**2, 1)
                + _REG_PARAM * raw_params,
            )

        return unflatten(constrain(minimise(objective, len(observed), _MAX_ITERATIONS)))

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the approximate probability of each label (row) at each node (column)."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the node log beliefs and, per edge type, the log messages to both endpoints.

        The number of sweeps is fixed, so a document's result does not depend on its batch.
        """
        beliefs = sum(self.weights.take(slot, axis=1) for slot in graph.features.T)
        n_labels, n_nodes = beliefs.shape
        messages = [np.zeros((2, n_labels, edges.shape[1])) for edges in graph.edges]
        anchors = graph.anchored[0]
        scales = (
            1,
            1,
            np.minimum(1, _MAX_VOTES_PER_ANCHOR / np.bincount(anchors)[anchors]),
        )
        # Update anchored edges first, before the other mentions converge on the non-entity label.
        schedule = list(zip(graph.edges, messages, np.exp(self.potentials), scales))[
            ::-1
        ]
        for _ in range(_SWEEPS):
            for edges, incoming, pairwise, scale in schedule:
                for sender, receiver, factor, weight in (
                    (0, 1, pairwise.T, 1),
                    (1, 0, pairwise, scale),
                ):
                    cavity = _softmax(
                        beliefs.take(edges[sender], axis=1) - incoming[sender]
                    )
                    message = weight * np.log(factor @ cavity)
                    for belief, delta in zip(beliefs, message - incoming[receiver]):
                        belief += np.bincount(edges[receiver], delta, n_nodes)
                    incoming[receiver] = message
        return beliefs, messages

    def _beliefs(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the node marginals and the pairwise marginals for each edge type."""
        beliefs, messages = self._propagate(graph)
        pairs = []
        for edges, incoming, potential in zip(graph.edges, messages, self.potentials):
            source, target = (
                beliefs.take(edges[side], axis=1) - incoming[side] for side in (0, 1)
            )
            joint = source[:, None] + target + potential[:, :, None]
            pairs.append(
                _softmax(joint.reshape(potential.size, -1)).reshape(joint.shape)
            )
        return _softmax(beliefs), pairs


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log(np.maximum(probs, 1e-300))).sum(axis=0)
