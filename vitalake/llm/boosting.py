"""Gradient-boosted trees for binary classification, fitted on a bounded sample of binned features."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32

# L2 regularisation shrinks the values of leaves with few samples.
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, smoothed to stay finite when the sample is missing a class."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def compute_gradients_and_hessians(
    labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Compute the gradient and negated Hessian of each row's log-likelihood."""
    probabilities = sigmoid(margins)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


@dataclass(frozen=True)
class Binning:
    """Discretises each feature into at most ``NUM_BINS`` bins of roughly equal frequency."""

    edges: list[np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray) -> "Binning":
        edges = []
        for column in features.T:
            values, counts = np.unique(column, return_counts=True)
            # Cap each value's count at one bin's size, so frequent values leave the other bins for rare ones.
            cumulative_counts = np.cumsum(np.minimum(counts, len(column) / NUM_BINS))
            bins = np.ceil(
                cumulative_counts * NUM_BINS / cumulative_counts.max(initial=1)
            ).clip(1, NUM_BINS)
            edges.append(
                ((values[:-1] + values[1:]) / 2)[
                    (np.diff(bins) > 0) | (len(values) <= NUM_BINS)
                ]
            )
        return cls(edges)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(list(map(np.searchsorted, self.edges, features.T)))


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: split features and thresholds per level (bins <= threshold go left), and leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, binned: np.ndarray, derivatives: np.ndarray, depth: int, rate: float
    ) -> "Tree":
        """Grow the tree level-wise by maximum gain. Leaf values are Newton steps scaled by the learning ``rate``."""
        nodes, levels = np.zeros(len(binned), np.intp), []
        n_cols = binned.shape[1]
        for level in range(depth):
            bin_ids = (
                (nodes[:, None] * n_cols + np.arange(n_cols)) * NUM_BINS + binned
            ).ravel()
            histograms = [
                np.bincount(bin_ids, np.repeat(d, n_cols), 2**level * n_cols * NUM_BINS)
                for d in derivatives
            ]
            left = np.reshape(histograms, (2, 2**level, n_cols, NUM_BINS)).cumsum(
                axis=3
            )
            gain = sum(
                grad**2 / (hess + _L2_PENALTY)
                for grad, hess in (left, left[..., -1:] - left)
            )
            levels.append(
                np.divmod(gain.reshape(2**level, -1).argmax(axis=1), NUM_BINS)
            )
            nodes = _route_to_child_nodes(binned, nodes, *levels[-1])
        grad, hess = (np.bincount(nodes, d, 2**depth) for d in derivatives)
        return cls(levels, rate * grad / (hess + _L2_PENALTY))

    def __call__(self, binned: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(binned), np.intp)
        for level in self.levels:
            nodes = _route_to_child_nodes(binned, nodes, *level)
        return self.leaves[nodes]


def _route_to_child_nodes(
    binned: np.ndarray, nodes: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (binned[np.arange(len(binned)), features[nodes]] > cuts[nodes])


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted tree ensemble that predicts the log-odds of the positive class."""

    binning: Binning
    intercept: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        model = cls(Binning.fit(features), prior_log_odds(labels), [])
        binned = model.binning(features)
        margins = np.full(len(labels), model.intercept)
        for _ in range(trees):
            model.trees.append(
                Tree.fit(
                    binned, compute_gradients_and_hessians(labels, margins), depth, rate
                )
            )
            margins += model.trees[-1](binned)
        return model

    def __call__(self, features: np.ndarray) -> np.ndarray:
        binned = self.binning(features)
        return self.intercept + sum(tree(binned) for tree in self.trees)


@dataclass(frozen=True)
class Calibration:
    """Isotonic calibration from margins to probabilities, with linear interpolation between steps."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit using the pool adjacent violators algorithm (PAVA). With empty input, every margin maps to 0."""
        values, inverse_indices, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks = []
        for high, positives, count in zip(
            values, np.bincount(inverse_indices, labels), counts, strict=True
        ):
            low = high
            while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
                low, _, prev_positives, prev_count = blocks.pop()
                positives = positives + prev_positives
                count = count + prev_count
            blocks.append((low, high, positives, count))
        table = np.array(blocks or [(0, 0, 0, 1)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)
