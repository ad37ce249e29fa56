import os

import numpy as np
import pytest

from tests.llm.texts import ODD, frame, words
from tidemark.llm.mixing import MARGINS, document_mix, mix_sources, rake
from tidemark.sources.tables import read_table

CELLS = "source string, lang string, topic string, tokens bigint, share_source double, share_lang double, share_topic double"


def test_raking_matches_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    tokens = rng.integers(1, 1000, (3, 2, 2))
    want = [np.array([0.2, 0.3, 0.5]), np.array([0.6, 0.4]), np.array([0.1, 0.9])]
    w = tokens / tokens.sum()
    for _ in range(200):
        for axis, share in enumerate(want):
            others = tuple(k for k in range(3) if k != axis)
            w = w * np.expand_dims(share / w.sum(others), others)
    rows = [(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k]), float(want[0][i]), float(want[1][j]), float(want[2][k]))
            for i in range(3) for j in range(2) for k in range(2)]
    got = {(r.source, r.lang, r.topic): r.weight for r in rake(spark.createDataFrame(rows, CELLS)).collect()}
    for (i, j, k), x in np.ndenumerate(w):
        assert got[f"s{i}", f"l{j}", f"t{k}"] == pytest.approx(x, abs=1e-5)


def test_expected_tokens_meet_the_targets(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    got = document_mix(spark, data).toPandas()
    texts = {r.doc_id: r.text for r in read_table(spark, data, "documents").collect()}
    assert (got.n_tokens == [len(words(texts[i])) for i in got.doc_id]).all()
    assert got.chance.between(0, 1).all() and got.chance.max() == pytest.approx(1)
    expected = got.n_tokens * got.chance
    for name in MARGINS:
        have = got.n_tokens.groupby(got[name]).sum() ** 0.7
        drawn = expected.groupby(got[name]).sum()
        assert np.allclose(have / have.sum(), drawn / drawn.sum(), atol=1e-4)
        shares = got.n_tokens[got.sampled].groupby(got[name]).sum() / got.n_tokens[got.sampled].sum()
        assert np.allclose(shares, have / have.sum(), atol=0.03)


def test_a_rare_source_does_not_shrink_the_mix(spark):
    rows = [(i, "word " * 50, "en" if i % 3 else "de", "web" if i % 4 else "book") for i in range(2000)]
    rows.append((2000, "word " * 10, "is", "letter"))
    got = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), keep=0.4).toPandas()
    expected = got.n_tokens * got.chance
    assert expected.sum() == pytest.approx(0.4 * got.n_tokens.sum(), rel=1e-4)
    rare = got[got.doc_id == 2000].iloc[0]
    assert rare.chance == pytest.approx(1, abs=0.1) and rare.sampled
    assert [x["margin"] for x in rare.unmet] == ["source", "lang"] and all(x["reached"] < x["wanted"] for x in rare.unmet)
    rest = got[got.doc_id < 2000]
    assert not any(len(x) for x in rest.unmet)
    for name in ("source", "lang"):
        have, drawn = rest.n_tokens.groupby(rest[name]).sum() ** 0.7, expected[rest.index].groupby(rest[name]).sum()
        assert np.allclose(have / have.sum(), drawn / drawn.sum(), atol=1e-4)


def test_odd_rows(spark):
    docs = frame(spark, ODD).selectExpr("doc_id", "text", "if(doc_id % 2 = 0, null, lang) lang", "null source", "'x' chance")
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(ODD) and not any(got[i].sampled for i in (0, 1, 2))
    assert all(0 < got[i].chance <= 1 for i in range(3, len(ODD)))
    assert mix_sources(frame(spark, [])).count() == 0 and mix_sources(frame(spark, [None, ""])).count() == 2


def test_extra_columns_are_kept_whatever_their_names(spark):
    rows = [(i, f"word {i} " * 20, "en", "web", i, i + 1, i + 2, i + 3) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                       "cell_source int, Cell int, cell_chance int, tokens int")
    got = mix_sources(docs).collect()
    assert [tuple(r)[:8] for r in sorted(got)] == rows
