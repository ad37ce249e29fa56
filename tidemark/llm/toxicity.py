"""Toxicity of texts by a factorization machine over hashed words.

Besides a weight of its own, each word has a vector, and the product of two words' vectors is the
weight of meeting both in one text: an insult next to a group's name can weigh more than the two
alone, or be the only sign if neither tells anything by itself. Every word of the sample takes part.
So that rare words are not learnt by heart, a word's own weight counts as far as the labels differ
between texts with and without it, and its vector as far as the word is common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import group_cuts
from tidemark.llm.words import row_chunks, text_bytes, words
from tidemark.sources.tables import read_table

HASH_BITS = 20
SAMPLE = 16_000
FACTORS = 4
#: Passes over the sample, texts per step, step size, and how strongly weights and vectors are drawn to zero.
PASSES, BATCH, RATE, SHRINK_WEIGHTS, SHRINK_VECTORS = 10, 256, 0.1, 1e-4, 1e-2


def terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, then row and hash of every distinct word of a text."""
    for first, last in row_chunks(text_bytes(texts)[1]):
        own = words(texts.slice(first, last - first), lower=True)
        code = (own.code >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        yield first, *np.divmod(np.unique((own.row << HASH_BITS) + code), 1 << HASH_BITS)


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Root of the log-likelihood ratio of each word, from the numbers of texts that have it; 1 at most."""
    share = lambda k, n: (k + 0.5) / (n + 1)
    both = share(toxic + clean, n_toxic + n_clean)
    told = sum(n * (s * np.log(s / both) + (1 - s) * np.log((1 - s) / (1 - both)))
               for s, n in ((share(toxic, n_toxic), n_toxic), (share(clean, n_clean), n_clean)))
    return np.sqrt(np.maximum(told, 0) / max(told.max(initial=0), 1e-9))


class FactorizationMachine:
    """A logistic model of which words a text has, with pairwise products."""

    def __init__(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        order = np.random.Generator(np.random.PCG64(3)).permutation(len(texts))
        y, ends = toxic[order].astype(float), np.cumsum([0, *(len(texts[k]) for k in order)])
        known, word = np.unique(np.concatenate([np.zeros(0, np.int64), *(texts[k] for k in order)]).astype(np.int64), return_inverse=True)
        self.slot = np.full(1 << HASH_BITS, -1, np.int32)
        self.slot[known] = np.arange(len(known))
        texts_with = np.bincount(word, minlength=len(known))
        toxic_with = np.bincount(word, np.repeat(y, np.diff(ends)), len(known))
        scale = np.empty((len(known), FACTORS + 1), np.float32)
        scale[:, 0] = evidence(toxic_with, texts_with - toxic_with, int(y.sum()), int(len(y) - y.sum()))
        scale[:, 1:] = np.sqrt(texts_with / max(texts_with.max(initial=0), 1))[:, None]
        self.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.weights = self._fit(y, word, ends, scale) * scale

    def _fit(self, y: np.ndarray, word: np.ndarray, ends: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Weight and vector of each word by Adam, with a rate that falls to zero."""
        w = np.random.Generator(np.random.PCG64(4)).normal(0, 0.05, scale.shape).astype(np.float32)
        w[:, 0] = 0
        mean, square, shrink = np.zeros_like(w), np.zeros_like(w), np.array([SHRINK_WEIGHTS] + [SHRINK_VECTORS] * FACTORS, np.float32)
        starts = [k for _ in range(PASSES) for k in range(0, len(y), BATCH)]
        for step, first in enumerate(starts, 1):
            last = min(first + BATCH, len(y))
            own = word[ends[first]:ends[last]]
            row = np.repeat(np.arange(last - first), np.diff(ends[first:last + 1]))
            x = w[own] * scale[own]
            logit, each = self._logits(row, x, last - first)
            wrong = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y[first:last]) / (last - first)
            slope = np.empty_like(w)
            slope[:, 0] = np.bincount(own, wrong[row], len(w))
            for k in range(1, FACTORS + 1):
                slope[:, k] = np.bincount(own, wrong[row] * (each[row, k] - x[:, k]), len(w))
            slope = slope * scale + shrink * w
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            rate = RATE * (1 - step / (len(starts) + 1))
            w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            self.bias -= 5 * rate * float(wrong.sum())
        return w

    def _logits(self, row: np.ndarray, x: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text before the logistic curve, and the sums of its words' weights and vectors."""
        each = np.stack([np.bincount(row, x[:, k], rows) for k in range(x.shape[1])], 1)
        squares = np.bincount(row, (x[:, 1:] ** 2).sum(1), rows)
        return self.bias + each[:, 0] + 0.5 * ((each[:, 1:] ** 2).sum(1) - squares), each

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        total = np.full(len(texts), self.bias)
        for first, row, word in terms(texts):
            slot = self.slot[word]
            row, slot = row[slot >= 0], slot[slot >= 0]
            if len(row):
                rows = int(row[-1]) + 1
                total[first:first + rows] = self._logits(row, self.weights[slot], rows)[0]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct hashed words of each text, packed."""
    for batch in batches:
        out = [b""] * len(batch)
        for first, row, term in terms(batch["text"]):
            rows, cuts = group_cuts(row)
            for k, a, b in zip(rows, cuts[:-1], cuts[1:], strict=True):
                out[first + k] = term[a:b].astype(np.int32).tobytes()
        yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "terms": pa.array(out, pa.binary())})


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on the whole texts of at most `sample` labelled documents, always the same ones."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    # At most `sample` rows of two numbers, so every task can hold them.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text") \
        .mapInArrow(distinct_terms, "toxic boolean, terms binary").toArrow()
    packed = sorted(zip(rows["terms"].to_pylist(), rows["toxic"].to_pylist(), strict=True))
    return FactorizationMachine([np.frombuffer(x, np.int32) for x, _ in packed], np.array([y for _, y in packed], bool))


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id of every document with score, the probability that its text is toxic.

    `labels` (doc_id, toxic) is what to learn from; 1 means toxic, null is left out. Null and empty
    texts get the score of a text without any known word. Without labels every text gets 0.5.
    Rows are scored one by one, repeated ones alike.
    """
    model = learn_toxicity(documents, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": model.score(batch["text"])})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
