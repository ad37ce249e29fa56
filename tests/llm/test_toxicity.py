import os
import random

import numpy as np
import pyarrow as pa

from tests.llm.texts import ODD, frame
from tidemark.llm.toxicity import FactorizationMachine, document_toxicity, score_toxicity, terms
from tidemark.sources.tables import read_table

LABELS = "doc_id bigint, toxic int"


def test_held_out_documents_are_ranked_and_split(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    got = document_toxicity(spark, data).join(read_table(spark, data, "labels"), "doc_id").where("held_out").toPandas()
    toxic, clean = (got[got.toxic == k].score.to_numpy() for k in (1, 0))
    assert (toxic[:, None] > clean).mean() > 0.95
    assert ((got.predicted == got.toxic).mean()) > 0.95


def test_a_pair_of_terms_weighs_more_than_each_alone(spark):
    """Invented words: only texts with both `sneer` and `tribe` are labelled toxic."""
    rnd = random.Random(2)
    texts, labels = [], []
    for i in range(1200):
        own = [x for x in ("sneer", "tribe") if rnd.random() < 0.5]
        texts.append(" ".join(own + rnd.choices(["alpha", "gamma", "delta", "omega"], k=6)))
        labels.append((i, int(len(own) == 2)))
    texts += [f"{x} alpha gamma delta omega" for x in ("sneer tribe", "sneer", "tribe", "")]
    got = {r.doc_id: r.score for r in score_toxicity(frame(spark, texts), spark.createDataFrame(labels, LABELS)).collect()}
    assert got[1200] > 0.5 and max(got[1201], got[1202], got[1203]) < 0.5


def test_a_pair_of_neutral_words_is_learnt_in_a_large_vocabulary(spark):
    """Invented words: texts with both or neither of two words are labelled toxic, so neither tells anything alone."""
    rnd, texts, labels = random.Random(4), [], []
    for i in range(10_000):
        own = [x for x in ("transportation", "transported") if rnd.random() < 0.5]
        texts.append(" ".join(rnd.choices([f"w{k}" for k in range(6000)], k=25) + own))
        labels.append(len(own) != 1)
    learn = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels) if i < 8000], LABELS)
    got = {r.doc_id: r.score for r in score_toxicity(frame(spark, texts), learn).where("doc_id >= 8000").collect()}
    assert sum((got[i] >= 0.5) == labels[i] for i in got) > 0.95 * len(got)


def test_scores_match_a_plain_sum_over_pairs():
    rng = np.random.default_rng(1)
    texts = [f"{' '.join(rng.choice(list('abcdefgh'), 5))} é" for _ in range(60)] + ["", "unknown"]
    own = [np.zeros(0, np.int64)] * len(texts)
    for first, row, word in terms(pa.array(texts)):
        own = [word[row == k - first] for k in range(len(texts))]
    model = FactorizationMachine(own[:40], rng.random(40) < 0.5)
    for found, text in zip(model.score(pa.array(texts)), own, strict=True):
        w = [model.weights[model.slot[k]].astype(float) for k in text if model.slot[k] >= 0]
        logit = model.bias + sum(x[0] for x in w) + sum(x[1:] @ y[1:] for i, x in enumerate(w) for y in w[:i])
        assert abs(found - 1 / (1 + np.exp(-logit))) < 1e-5


def test_odd_rows(spark):
    labels = spark.createDataFrame([(0, 1), (3, 0), (4, None), (None, 1), (3, 0)], LABELS)
    got = score_toxicity(frame(spark, ODD), labels).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in score_toxicity(frame(spark, ODD), labels.limit(0)).collect()} == {0.5}
    assert score_toxicity(frame(spark, []), labels).count() == 0
