"""A linear-chain conditional random field that labels each block of a page as main text or not.

Emission scores come from a block's features. Transition scores come from one of two matrices,
depending on whether consecutive blocks share a container.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pulseloom.llm.html_blocks import Block


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature `weights` for the label True, and `transitions[adjoining][previous][label]` scores."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the most probable labels using the Viterbi algorithm. Ties resolve to False."""
        neg, pos, backpointers = 0.0, 0.0, []
        for index, block in enumerate(blocks):
            if index:
                (neg_neg, neg_pos), (pos_neg, pos_pos) = self.transitions[
                    block.adjoining
                ]
                backpointers.append(
                    (pos + pos_neg > neg + neg_neg, pos + pos_pos > neg + neg_pos)
                )
                neg, pos = max(neg + neg_neg, pos + pos_neg), max(
                    neg + neg_pos, pos + pos_pos
                )
            pos += sum([self.weights.get(feature, 0.0) for feature in block.features])
        labels = [pos > neg] if blocks else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def forward_backward(
    scores: np.ndarray, pair_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on a batch of chains.

    `scores[step, chain]` is the emission score of label 1, and `pair_scores[step, chain, a, b]`
    scores the transition from label `a` at that step to `b` at the next. Returns the marginal
    probabilities of label 1 and of the label pairs, indexed the same way.
    """
    node = np.exp(np.stack([-scores, scores], axis=-1) / 2)
    edge = np.exp(pair_scores) * node[1:, :, None, :]
    forward = node.copy()
    backward = np.ones_like(node)
    for step in range(len(edge)):
        message = np.einsum("ca,cab->cb", forward[step], edge[step])
        forward[step + 1] = message / (message[:, :1] + message[:, 1:])
        message = np.einsum("cab,cb->ca", edge[-1 - step], backward[-1 - step])
        backward[-2 - step] = message / (message[:, :1] + message[:, 1:])
    unary = forward * backward
    pairwise = forward[:-1, :, :, None] * edge * backward[1:, :, None, :]
    return unary[..., 1] / unary.sum(axis=-1), pairwise / pairwise.sum(
        axis=(2, 3), keepdims=True
    )


def train_crf(
    pages: Sequence[Sequence[Block]],
    labels: Sequence[Sequence[bool]],
    steps: int = 80,
    penalty: float = 0.05,
    max_chain: int = 64,
) -> LinearChainCRF:
    """Maximise the conditional likelihood with an L2 `penalty`, using Adam with learning rate decay.

    Pages with more than `max_chain` blocks are split into several chains.
    """
    blocks = [block for page in pages for block in page]
    if not blocks:
        raise ValueError("the labelled pages hold no text")
    step_idx = np.array(
        [index % max_chain for page in pages for index in range(len(page))]
    )
    chain_idx = np.cumsum(step_idx == 0) - 1
    shape = (step_idx.max() + 1, (step_idx == 0).sum())
    targets = np.array([label for page in labels for label in page], int)
    names, feature_idx = np.unique(
        [f for b in blocks for f in b.features], return_inverse=True
    )
    block_idx = np.repeat(
        np.arange(len(blocks)), [len(block.features) for block in blocks]
    )

    dst_idx = np.flatnonzero(step_idx > 0)
    edges = (step_idx[dst_idx] - 1, chain_idx[dst_idx])
    edge_type = np.array([block.adjoining for block in blocks], int)[dst_idx]
    observed_pairs = np.bincount(
        4 * edge_type + 2 * targets[dst_idx - 1] + targets[dst_idx], minlength=8
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = np.zeros(shape)
        pair_scores = np.zeros((shape[0] - 1, shape[1], 2, 2))
        scores[step_idx, chain_idx] = np.bincount(block_idx, parameters[feature_idx])
        pair_scores[edges] = parameters[-8:].reshape(2, 2, 2)[edge_type]
        unary, pairwise = forward_backward(scores, pair_scores)
        errors = targets - unary[step_idx, chain_idx]
        expected_pairs = np.ravel(
            [pairwise[edges][edge_type == t].sum(axis=0) for t in (0, 1)]
        )
        grad = np.append(
            np.bincount(feature_idx, errors[block_idx]), observed_pairs - expected_pairs
        )
        return grad - penalty * parameters

    parameters, moment1, moment2 = np.zeros((3, len(names) + 8))
    for step in range(steps):
        grad = compute_gradient(parameters)
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.8 * moment2 + 0.2 * grad**2
        parameters += 0.5 * (1 - step / steps) * moment1 / np.sqrt(moment2 + 1e-9)
    weights = dict(zip(names.tolist(), parameters.tolist()))
    return LinearChainCRF(weights, parameters[-8:].reshape(2, 2, 2).tolist())
