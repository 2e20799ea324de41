"""A tree-structured conditional random field (CRF) with one binary label per node.

A node's features give the log odds of its label, and a 2x2 edge potential links that label to its
parent's. Sum-product message passing computes exact marginals with an upward and a downward pass,
vectorized across all trees at each depth.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwise.llm.batches import find_runs
from tillwise.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class Forest:
    """Trees concatenated into flat arrays. A root has depth 0 and is its own parent."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, find_runs(self.depths[order])[0])[2:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited_flags(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of all ancestor flags for each node."""
        inherited = np.zeros_like(flags)
        for level in self.levels:
            inherited[level] = (
                inherited[self.parents[level]] | flags[self.parents[level]]
            )
        return inherited

    def nearest_set(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's flags or, if zero, those of its nearest flagged ancestor."""
        nearest = flags.copy()
        for level in self.levels:
            nearest[level] = np.where(
                flags[level], flags[level], nearest[self.parents[level]]
            )
        return nearest


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: per feature for label 1, and per ``[edge type, parent label, label]``.

    The feature matrix has one row per node and one feature id per column. The first column is
    also the type of the edge to the node's parent.
    """

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        n_features: int,
        n_edge_types: int,
        penalty: float = 0.5,
    ) -> "TreeModel":
        """Fit the weights by maximising the L2-regularised joint likelihood of the labels."""
        children = np.flatnonzero(forest.depths)
        parents = forest.parents[children]
        edge_offsets = 4 * features[children, 0]

        def unpack(weights: np.ndarray) -> TreeModel:
            return cls(weights[:n_features], weights[n_features:].reshape(-1, 2, 2))

        def compute_sufficient_stats(
            probs: np.ndarray, cond_probs: np.ndarray
        ) -> np.ndarray:
            feature_counts = sum(
                np.bincount(column, probs, n_features) for column in features.T
            )
            edge_counts = np.zeros(4 * n_edge_types)
            for label, parent_probs in enumerate([1 - probs[parents], probs[parents]]):
                joint = parent_probs * cond_probs[children, label]
                edge_counts += np.bincount(
                    edge_offsets + 2 * label, parent_probs - joint, len(edge_counts)
                )
                edge_counts += np.bincount(
                    edge_offsets + 2 * label + 1, joint, len(edge_counts)
                )
            return np.concatenate([feature_counts, edge_counts])

        targets = labels.astype(float)
        observed = compute_sufficient_stats(
            targets, np.column_stack([targets, targets])
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, *beliefs = unpack(weights).sum_product(forest, features)
            loss = log_partition - observed @ weights + penalty / 2 * weights @ weights
            return (
                loss,
                compute_sufficient_stats(*beliefs) - observed + penalty * weights,
            )

        return unpack(minimize(loss_and_gradient, len(observed), max_steps=150))

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        return self.sum_product(forest, features)[1]

    def sum_product(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, and each node's P(y=1) and P(y=1 | parent label).

        Only the ratio of a message's two values is passed up; its normalising constant is
        accumulated in the partition function.
        """
        log_odds = self.feature_weights[features].sum(axis=1)
        cond_probs = np.zeros((len(log_odds), 2))
        log_partition = 0.0
        for level in reversed(forest.levels):
            edge_potentials = self.edge_weights[features[level, 0]]
            positive_scores = edge_potentials[:, :, 1] + log_odds[level, None]
            messages = np.logaddexp(edge_potentials[:, :, 0], positive_scores)
            cond_probs[level] = np.exp(positive_scores - messages)
            np.add.at(log_odds, forest.parents[level], messages[:, 1] - messages[:, 0])
            log_partition += messages[:, 0].sum()
        log_partition += np.logaddexp(0, log_odds[forest.depths == 0]).sum()

        probs = sigmoid(log_odds)
        for level in forest.levels:
            parent_probs = probs[forest.parents[level]]
            probs[level] = (1 - parent_probs) * cond_probs[
                level, 0
            ] + parent_probs * cond_probs[level, 1]
        return log_partition, probs, cond_probs
