"""Brute-force reference implementations of the distributed algorithms."""

import numpy as np


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def huber_loss(x: np.ndarray, y: np.ndarray, intercept: float, slope: float) -> float:
    errors = np.abs(y - intercept - slope * x)
    return float(np.where(errors <= 1, errors**2 / 2, errors - 0.5).mean())


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Find the minimum Huber loss by nested ternary search, which suffices because the loss is convex."""

    def minimize(loss, low=-1e5, high=1e5):
        for _ in range(90):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (low, right) if loss(left) < loss(right) else (left, high)
        return loss(low)

    x_centered = x - x.mean()
    return minimize(
        lambda slope: minimize(
            lambda intercept: huber_loss(x_centered, y, intercept, slope)
        )
    )


def sq_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    costs = []
    for seed in range(n_init):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(60):
            labels = sq_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(sq_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def linear_fit(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients, with the intercept first."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(target)), features]), target)[0]


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2
    )
