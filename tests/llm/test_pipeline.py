"""The key in the texts is made up."""

import random

import corpus_pipeline
from tests.llm.texts import ODD, SCHEMA, frame, invented

KEY = "token = 5c4a26e9bd0c2c2e356de5663481732ff8d0ec46"


def test_each_stage_acts_on_what_is_left(spark, tmp_path):
    texts = [t for t in invented(200, size=80, vocabulary=3000, seed=4) if len(t.split()) > 20]
    item = " ".join(f"item{i}" for i in range(25))
    texts += [texts[0], f"{texts[1]} {item} end", KEY + " " + " ".join(f"own{i}" for i in range(40)), "12 34", *ODD]
    docs = frame(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    n, left = len(texts) - len(ODD) - 4, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        left.append({r.doc_id: r.text for r in docs.collect()})
        if len(left) < 5:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    languages, copies, leaks, secrets, mix = left
    assert n + 3 not in languages and 0 in languages and n in languages
    assert n not in copies and 0 in copies and n + 1 in copies
    assert copies.keys() - leaks.keys() == {n + 1}
    assert secrets.keys() == leaks.keys() and KEY[8:] in leaks[n + 2] and KEY[8:] not in secrets[n + 2]
    assert mix.keys() <= secrets.keys() and mix
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(mix)


def test_wrong_and_missing_languages_are_mended(spark, tmp_path):
    """Made-up words of two languages; the last three texts carry no or the wrong language."""
    rnd, words = random.Random(3), {"en": ["the", "and", "with", "house", "which", "through"], "de": ["der", "und", "nicht", "schule", "zwischen", "auch"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang, "web", 150) for i, lang in enumerate(["en", "de"] * 100)]
    rows += [(200, rows[0][1] + " house", None, "web", 150), (201, rows[1][1] + " schule", "en", "web", 150), (202, "12 34", "en", "web", 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, str(tmp_path)).collect()}
    assert got == {r[0]: r[2] for r in rows[:200]} | {200: "en", 201: "de"}


def test_empty_table(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
