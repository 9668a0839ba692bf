"""Small tree ensembles: gradient boosting with isotonic calibration, and isolation forests."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64


class Trees(NamedTuple):
    """Complete binary trees of equal depth, one per row. Node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, depth: int) -> "Trees":
        """Create trees that route every row left and predict 0."""
        shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros((n_trees, 2**depth)),
        )

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        result = np.zeros(len(features))
        values = features.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        for feature, threshold, leaf in zip(*self):
            node = np.zeros(len(features), np.int64)
            for _ in range(len(feature).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_starts + feature[node]] > threshold[node])
                )
            result += leaf[node - len(feature)]
        return result


class Classifier(NamedTuple):
    """Boosted trees with an isotonic calibration curve that maps margins to probabilities."""

    trees: Trees
    margins: np.ndarray
    probabilities: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return np.interp(self.trees.total(features), self.margins, self.probabilities)


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray, seed: int
) -> Classifier:
    """Fit boosted trees on all rows and calibrate them on out-of-fold margins.

    With a single class, the classifier always predicts that class; with no labels, it predicts 0.
    """
    if len(np.unique(labels)) < 2:
        return Classifier(
            Trees.blank(0, 1), np.zeros(1), np.full(1, float(labels.any()))
        )
    margins = np.zeros(len(features))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = fit_boosted_trees(
            features[~held_out], labels[~held_out], seed
        ).total(features[held_out])
    return Classifier(
        fit_boosted_trees(features, labels, seed), *fit_isotonic(margins, labels)
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    seed: int,
    rounds: int = 50,
    depth: int = 3,
    learning_rate: float = 0.2,
    feature_fraction: float = 0.7,
) -> Trees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    trees = Trees.blank(rounds, depth)
    rng = np.random.default_rng(seed)
    if not len(features):
        return trees
    n_features = features.shape[1]
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, features.T)
        ]
    )
    margin = np.zeros(len(features))
    row_idx = np.arange(len(features))
    for feature, threshold, leaf in zip(*trees):
        predicted = 1 / (1 + np.exp(-margin))
        residual, hessian = labels - predicted, predicted * (1 - predicted)
        feature_mask = rng.random(n_features) < feature_fraction
        node = np.zeros(len(features), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            node_bins = node * _NUM_BINS + bins
            histograms = [
                [np.bincount(b, w, n_nodes * _NUM_BINS) for b in node_bins]
                for w in (residual, hessian)
            ]
            left = np.reshape(histograms, (2, n_features, n_nodes, _NUM_BINS)).cumsum(
                axis=3
            )
            parent = left[..., -1:]
            gain = (
                _structure_score(*left)
                + _structure_score(*(parent - left))
                - _structure_score(*parent)
            )[..., :-1]
            gain = (
                (gain * feature_mask[:, None, None])
                .transpose(1, 0, 2)
                .reshape(n_nodes, -1)
            )
            split_feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS - 1)
            split_value = np.where(
                gain.max(axis=1) > 1e-9, edges[split_feature, split_bin], np.inf
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            feature[level], threshold[level] = split_feature, split_value
            node = 2 * node + (
                features[row_idx, split_feature[node]] > split_value[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, w, len(leaf)) for w in (residual, hessian)
        )
        leaf[:] = learning_rate * residual_sum / (hessian_sum + 1)
        margin += leaf[node]
    return trees


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots."""
    values, inverse, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for value, positives, count in zip(values, np.bincount(inverse, labels), counts):
        low = value
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, value, positives, count))
    knots = {
        bound: positives / count
        for *bounds, positives, count in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def fit_isolation_forest(
    features: np.ndarray, n_trees: int, max_samples: int, seed: int
) -> Trees:
    """Fit an isolation forest whose leaf values sum to a row's normalised mean path length.

    From Liu, Ting and Zhou, "Isolation forest" (ICDM 2008).
    """
    n_samples = min(max_samples, len(features))
    rng = np.random.default_rng(seed)
    depth = max(n_samples - 1, 1).bit_length()
    trees = Trees.blank(n_trees, depth)
    if n_samples < 2:
        return trees._replace(leaf=trees.leaf + 1 / n_trees)
    for feature, threshold, leaf in zip(*trees):
        stack = [(0, 0, rng.choice(features, n_samples, replace=False))]
        while stack:
            node, level, samples = stack.pop()
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            splittable = np.flatnonzero(low < high)
            if level == depth or not len(splittable):
                leftmost = ((node + 1) << (depth - level)) - len(leaf)
                leaf[leftmost] = (
                    (level + _average_path_length(len(samples)))
                    / _average_path_length(n_samples)
                    / n_trees
                )
                continue
            feature[node] = column = splittable[rng.integers(len(splittable))]
            split_value = rng.uniform(low[column], high[column])
            threshold[node] = split_value if split_value < high[column] else low[column]
            right_mask = samples[:, column] > threshold[node]
            stack.append((2 * node + 1, level + 1, samples[~right_mask]))
            stack.append((2 * node + 2, level + 1, samples[right_mask]))
    return trees


def _average_path_length(size: int) -> float:
    """Return the expected depth at which random splits isolate one of `size` rows."""
    return (
        2 * (np.log(size - 1) + np.euler_gamma - (size - 1) / size)
        if size > 2
        else size - 1
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return split candidates: midpoints of distinct-value quantiles, padded to a fixed length."""
    quantiles = np.unique(
        np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS), method="nearest")
    )
    return np.pad(
        (quantiles[1:] + quantiles[:-1]) / 2,
        (0, _NUM_BINS - len(quantiles)),
        constant_values=np.inf,
    )


def _structure_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + 1)
