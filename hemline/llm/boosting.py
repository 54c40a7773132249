"""Gradient-boosted trees for binary classification, small enough to ship to every task.

Trees are fitted to the logistic loss by Newton steps (Friedman 2001). They are oblivious: all
nodes at a level share the same split, so a tree is evaluated with a few array comparisons.
"""

from dataclasses import dataclass, replace

import numpy as np

from hemline.llm.training import sigmoid

_NUM_BINS = 48
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious decision trees.

    Level ``l`` of tree ``t`` splits on feature ``features[t, l]`` exceeding ``cuts[t, l]``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            margins += leaves[
                (samples[:, features] > thresholds) @ 2 ** np.arange(len(thresholds))
            ]
        return margins

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.margins(samples) + self.shift)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out samples with Platt scaling (Platt 1999)."""
        num_pos = np.count_nonzero(labels)
        num_neg = np.count_nonzero(~labels)
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        design = np.stack([self.margins(samples), np.ones(len(samples))], axis=1)
        coefs = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(design @ coefs)
            hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return replace(self, scale=coefs[0], shift=coefs[1])


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit the ensemble, choosing for each level the quantile split with the highest total gain."""
    num_samples, num_features = samples.shape
    edges = np.quantile(samples, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower").T
    bins = np.stack([np.searchsorted(*column) for column in zip(edges, samples.T)])
    model = BoostedTrees(
        np.zeros((trees, depth), int),
        np.zeros((trees, depth)),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(num_samples)
    for tree in range(trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        node_ids = np.zeros(num_samples, int)
        for level in range(depth):
            gains = [
                _compute_split_gains(hist_idx, 2**level, gradients, hessians)
                for hist_idx in node_ids * _NUM_BINS + bins
            ]
            feature, split_bin = np.unravel_index(
                np.argmax(gains), (num_features, _NUM_BINS)
            )
            model.features[tree, level], model.cuts[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node_ids += (bins[feature] > split_bin) << level
        grad_sum, hess_sum = (
            np.bincount(node_ids, weights, 2**depth)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        margins += model.leaves[tree, node_ids]
    return model


def _compute_split_gains(
    hist_idx: np.ndarray, num_nodes: int, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the gain from splitting after each bin of one feature, summed over all nodes."""
    cum_grad, cum_hess = (
        np.bincount(hist_idx, weights, num_nodes * _NUM_BINS)
        .reshape(num_nodes, _NUM_BINS)
        .cumsum(axis=1)
        for weights in (gradients, hessians)
    )
    left_gain = cum_grad**2 / (cum_hess + _L2_REGULARIZATION)
    right_gain = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + _L2_REGULARIZATION
    )
    return (left_gain + right_gain).sum(axis=0)
