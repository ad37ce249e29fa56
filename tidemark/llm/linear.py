"""Linear classifiers over hashed byte n-grams, fitted on a bounded sample and applied to all texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import row_chunks, text_bytes

BITS = 12
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def gram_buckets(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the bucket of the n-gram at every byte, and whether it lies in one row."""
    code = _LOWER[data]
    end = np.repeat(offsets[1:], np.diff(offsets))
    packed = np.zeros(len(code), np.uint32)
    for n in range(1, max(sizes) + 1):
        packed[:len(code) - n + 1] = packed[:len(code) - n + 1] * np.uint32(0x01000193) + code[n - 1:] + np.uint32(n)
        if n in sizes:
            mixed = (packed ^ (packed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - BITS), np.arange(n, len(code) + n) <= end


def frequencies(texts: pa.Array, sizes: tuple[int, ...]) -> np.ndarray:
    """Share of each bucket in each text's n-grams, one row per text."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(offsets) - 1, 1 << BITS), np.float32)
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for bucket, whole in gram_buckets(data[a:b], np.array([0, b - a]), sizes):
            out[k] += np.bincount(bucket[whole], minlength=1 << BITS)
    return out / np.maximum(out.sum(1, keepdims=True), 1)


def mean_weights(texts: pa.Array, weights: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """`frequencies(texts, sizes) @ weights`, without the matrix of frequencies."""
    data, offsets = text_bytes(texts)
    out, count = np.zeros((len(offsets) - 1, weights.shape[1])), np.zeros(len(offsets) - 1)
    for first, last in row_chunks(offsets):
        own = offsets[first:last + 1]
        chunk = data[own[0]:own[-1]]
        for bucket, whole in gram_buckets(chunk, own - own[0], sizes):
            inside = np.r_[0, np.cumsum(whole)]
            count[first:last] += np.diff(inside[own - own[0]])
            for k in range(weights.shape[1]):
                total = np.r_[0, np.cumsum(np.where(whole, weights[:, k][bucket], 0))]
                out[first:last, k] += np.diff(total[own - own[0]])
    return out / np.maximum(count, 1)[:, None]


def descend(gradient: Callable[[np.ndarray], np.ndarray], x: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam with a rate that falls to zero."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        x = x - rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return x


def fit(x: np.ndarray, positive: np.ndarray, loss: str, steps: int = 200, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that separate `positive` rows; both classes weigh the same.

    `loss` is "hinge" for a linear support vector machine (squared hinge) or "logistic".
    """
    centre, scale = x.mean(0), x.std(0) + 1e-4
    x = (x - centre) / scale
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)

    def gradient(w: np.ndarray) -> np.ndarray:
        margin = sign * (x @ w[:-1] + w[-1])
        if loss == "hinge":
            pull = -2 * np.maximum(0, 1 - margin)
        else:
            pull = -1 / (1 + np.exp(np.clip(margin, -50, 50)))
        pull = pull * sign * share
        return np.r_[x.T @ pull + ridge * w[:-1], pull.sum()].astype(np.float32)

    w = descend(gradient, np.zeros(x.shape[1] + 1, np.float32), steps, 0.01)
    weights = w[:-1] / scale
    return weights, float(w[-1] - centre @ weights)


def sample_per_class(rows: DataFrame, row_id: Column, label: str, most: int) -> DataFrame:
    """About `most` rows of each label, or all of a rarer one; the same rows each time."""
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, most / n))), F.col(label))
    return rows.where(F.pmod(F.xxhash64(row_id), F.lit(1 << 20)) < share * (1 << 20))
