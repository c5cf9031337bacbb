"""A tree-structured conditional random field that predicts whether each node contains main text.

The pairwise parent-child potential is a logistic function of the child's features, with one set of
weights per parent state. Each leaf also has a unary potential, weighted by its share of the page's
text. A menu's label therefore propagates down to its entries, while body text provides evidence
for its ancestors in proportion to its length rather than its paragraph count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from paytally.llm.web.features import FEATURE_COUNT, Forest


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with three weights per feature: parent state 0, parent state 1 and leaf unary."""

    weights: np.ndarray

    def log_potentials(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return log potentials indexed by node, parent state and node state."""
        scores = self.weights[features].sum(axis=1)
        pairwise = scores[:, :2]
        unary = scores[:, 2:] * forest.shares[:, None]
        return np.stack(
            [-np.logaddexp(0, pairwise), unary - np.logaddexp(0, -pairwise)], axis=2
        )

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node contains main text."""
        return sum_product(forest, self.log_potentials(forest, forest.features()))[
            :, :, 1
        ].sum(1)


def sum_product(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Compute the exact joint distribution of (parent state, node state) for each node.

    Each root has a virtual parent fixed in state 1.
    """
    from_children, to_parent = np.zeros((2, len(log_potentials), 2))
    for depth, level in reversed(list(enumerate(forest.levels))):
        beliefs = log_potentials[level] + from_children[level, None, :]
        to_parent[level] = np.logaddexp(beliefs[:, :, 0], beliefs[:, :, 1])
        if depth:
            np.add.at(from_children, forest.parents[level], to_parent[level])

    # Downward pass: divide each node's own message out of its parent's belief.
    joint = np.exp(log_potentials + from_children[:, None, :] - to_parent[:, :, None])
    joint[forest.levels[0], 0] = 0
    for level in forest.levels[1:]:
        joint[level] *= joint[forest.parents[level]].sum(axis=1)[:, :, None]
    return joint


def log_likelihood_gradient(
    model: TreeModel, forest: Forest, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient over labelled pages as observed minus expected feature counts."""
    log_potentials = model.log_potentials(forest, features)
    parent_labels = labels[forest.parents]
    parent_labels[forest.levels[0]] = 1
    residuals = -sum_product(forest, log_potentials)
    residuals[np.arange(len(labels)), parent_labels, labels] += 1
    residuals[labels < 0] = 0

    pairwise_grad = residuals[:, :, 1] + residuals.sum(axis=2) * np.expm1(
        log_potentials[:, :, 0]
    )
    unary_grad = residuals[:, :, 1].sum(axis=1) * forest.shares
    feature_grads = np.repeat([*pairwise_grad.T, unary_grad], features.shape[1], axis=1)
    return np.stack(
        [np.bincount(features.ravel(), grad, FEATURE_COUNT) for grad in feature_grads],
        1,
    )


def fit(
    batches: Sequence[Forest],
    epochs: int = 15,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.01,
) -> TreeModel:
    """Maximise the L2-penalised likelihood of the labels with AdaGrad, one batch per step.

    Weights are averaged over the last epoch to avoid bias towards the final batch.
    """
    model = TreeModel(np.zeros((FEATURE_COUNT, 3)))
    training_batches = [
        (forest, forest.features(), forest.labels()) for forest in batches
    ]
    squared_grad_sum = np.ones_like(model.weights)
    for _ in range(epochs):
        avg_weights = np.zeros_like(model.weights)
        for batch in training_batches:
            gradient = (
                log_likelihood_gradient(model, *batch) - l2_penalty * model.weights
            )
            squared_grad_sum += gradient**2
            model.weights[:] += learning_rate * gradient / np.sqrt(squared_grad_sum)
            avg_weights += model.weights / len(training_batches)
    return TreeModel(avg_weights)
