"""What the text classifiers share: the held-out rows, optimisation and thresholds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def remainder(parts: int) -> Column:
    """crc32 of doc_id as text, modulo parts: decides which rows are held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


class Adam:
    """Adam steps for a list of arrays, which are changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, slopes):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def threshold(values: np.ndarray, labels: np.ndarray, many: np.ndarray | None = None) -> float:
    """The cut with the best balanced accuracy, midway in the gap around it; many is how often each pair occurs."""
    order = np.argsort(values, kind="stable")
    values, labels, many = values[order], labels[order], np.ones(len(values)) if many is None else many[order]
    clean, marked = np.cumsum(many * (1 - labels)), np.cumsum(many * labels)
    below = clean / max(1, clean[-1]) - marked / max(1, marked[-1])
    at = int(np.argmax(np.where(np.r_[np.diff(values) > 0, False], below, -1)))
    return float((values[at] + values[min(at + 1, len(values) - 1)]) / 2)
