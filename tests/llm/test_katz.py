import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD, frame, invented, words
from tidemark.llm.katz import Discounts, score_texts


def by_hand(texts, learn, order, min_count):
    """The same model from whole-corpus dictionaries, with a check that it sums to 1."""
    docs = [(*words(t, lower=True), None) for t in texts]
    counts = [Counter() for _ in range(order)]
    for d in docs[:learn]:
        for n in range(order):
            counts[n].update(d[i:i + n + 1] for i in range(len(d) - n))
    disc = [Discounts(sum(c.values()), len(c), [sum(v == r for v in c.values()) for r in range(1, 7)])
            for c in counts]
    N, V = disc[0].total, disc[0].types
    of = lambda n, c: float(disc[n].of(np.array([c]))[0])
    after = {}
    for n in range(1, order):
        for g, c in counts[n].items():
            if c >= min_count:
                after.setdefault(g[:-1], []).append(g[-1])

    def p(h, w):
        if not h:
            c = counts[0][(w,)]
            return of(0, c) / (N + 1) if c else (1 + disc[0].freed) / (N + 1)
        c = counts[len(h)][(*h, w)]
        if c >= min_count:
            return of(len(h), c) / (counts[len(h) - 1][h] + 1)
        seen = after.get(h)
        weight = (1 - sum(p(h, x) for x in seen)) / (1 - sum(p(h[1:], x) for x in seen)) if seen else 1
        return weight * p(h[1:], w)

    for h in [(), *list(after)[:10]]:
        assert math.isclose(sum(p(h, w) for (w,) in counts[0]) + p(h, "never seen"), 1, rel_tol=1e-9)
    out = []
    for i, d in enumerate(docs):
        base = sum(math.log10((counts[0][(w,)] + 1) / (N + V + 1)) for w in d)
        score = sum(math.log10(p(d[max(0, k - order + 1):k], w)) for k, w in enumerate(d))
        out.append((i, i < learn, len(d), sum(counts[0][(w,)] > 0 for w in d), N, base, score))
    return out


@pytest.mark.parametrize("order,block_bytes,min_count", [
    (2, 8 << 20, 2), (2, 1500, 2), (3, 1500, 2), (1, 8 << 20, 2), (2, 1500, 1), (3, 1500, 1)])
def test_scores_match_plain_dictionaries(spark, order, block_bytes, min_count):
    texts = [t.replace("a", "A") if i % 9 == 0 else t for i, t in enumerate(invented(120, vocabulary=60))] + ODD
    learn = 110
    got = sorted(tuple(r) for r in score_texts(
        frame(spark, texts), F.col("doc_id") < learn, order, min_count, block_bytes).collect())
    want = by_hand(texts, learn, order, min_count)
    for a, b in zip(got, want, strict=True):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_word_runs_seen_once_count_and_histories_have_two_words(spark):
    texts = invented(120, vocabulary=60)
    got = sorted(tuple(r) for r in score_texts(frame(spark, texts), F.col("doc_id") < 110).collect())
    want = by_hand(texts, 110, order=3, min_count=1)
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want], rel=1e-9)


def test_empty_table(spark):
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0
