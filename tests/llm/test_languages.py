import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.texts import ODD, frame
from tidemark.llm.languages import document_languages, identify_languages
from tidemark.llm.linear import frequencies, mean_weights
from tidemark.sources.tables import read_table


def test_mean_weights_equal_the_full_product():
    texts = pa.array([*ODD, "Ab", "ab"], pa.string())
    w = np.random.default_rng(1).standard_normal((4096, 3)).astype(np.float32)
    x = frequencies(texts, (1, 2, 3))
    assert np.allclose(mean_weights(texts, w, (1, 2, 3)), x @ w, atol=1e-4)
    assert (x[-1] == x[-2]).all()


def test_held_out_accuracy(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = document_languages(spark, data).join(read_table(spark, data, "documents"), "doc_id")
    right = got.where("held_out and lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_and_no_training_rows(spark):
    docs = frame(spark, [*ODD, "12 34"]).withColumn("score", F.lit("kept out"))
    got = {r.doc_id: r for r in identify_languages(docs, F.lit(True)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, len(ODD))] == ["und", "und", "und", "en", "und"]
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(frame(spark, []), F.lit(True)).count() == 0
