import os
import random

import numpy as np

from tests.llm.texts import ODD, frame, words
from tidemark.llm.decontamination import align, benchmark_leaks, find_leaks
from tidemark.sources.tables import read_table

ITEMS = "item_id bigint, text string"


def align_by_hand(text, item):
    h = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, x in enumerate(item, 1):
        for j, y in enumerate(text, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max()


def test_alignment_scores_match_a_plain_table():
    rng = np.random.default_rng(3)
    text, item = rng.integers(2, 6, (200, 25)).astype(np.uint64), rng.integers(2, 6, (200, 12)).astype(np.uint64)
    score, first, last = align(text, item)
    for t, i, s, a, b in zip(text, item, score, first, last, strict=True):
        assert s == align_by_hand(t, i) == align_by_hand(t[a:b], i)


def test_copies_and_edits_are_found_and_clean_texts_left(spark):
    rnd = random.Random(8)
    known = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rnd.choices(known, k=30))) for i in range(20)]
    texts, want = [], {}
    for i in range(200):
        own = rnd.choices(known, k=rnd.randint(0, 300))
        if i % 4 == 0:
            item, text = rnd.choice(items)
            leaked = text.upper().split() if i % 8 else text.split()
            for _ in range(i % 5):
                leaked[rnd.randrange(len(leaked))] = "changed"
            at = rnd.randint(0, len(own))
            own[at:at] = leaked
            want[i] = (item, at)
        texts.append(" ".join(own))
    odd = [(None, items[0][1]), (50, None), (51, ""), (52, "two words")]
    for size in (4 << 20, 800):
        got = find_leaks(frame(spark, texts + ODD), spark.createDataFrame(items + odd, ITEMS), benchmark_bytes=size).collect()
        assert {r.doc_id: r.item_id for r in got} == {i: x[0] for i, x in want.items()} and len(got) == len(want)
        assert all(abs(r.start_word - want[r.doc_id][1]) <= 4 and 0.6 <= r.score <= 1 for r in got)
    assert find_leaks(frame(spark, []), spark.createDataFrame(items, ITEMS)).count() == 0
    assert find_leaks(frame(spark, texts), spark.createDataFrame([], ITEMS)).count() == 0


def test_copies_with_changes_spread_over_the_item_are_found(spark):
    rnd = random.Random(5)
    known = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rnd.choices(known, k=30))) for i in range(30)]
    texts, score = [], {}
    for i, item in items:
        changes, copy = 5 + i % 3, item.split()
        for k in range(1, changes + 1):
            copy[30 * k // (changes + 1)] = "changed"
        texts.append(" ".join(rnd.choices(known, k=50) + copy + rnd.choices(known, k=50)))
        score[i, i] = (2 * (30 - changes) - changes) / 60
    got = find_leaks(frame(spark, texts), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 9) for r in got} == {k: round(x, 9) for k, x in score.items()}


def test_every_exact_copy_in_the_documents_is_found(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    items = {r.item_id: f" {' '.join(words(r.text, True))} " for r in read_table(spark, data, "benchmark").collect()}
    texts = {r.doc_id: f" {' '.join(words(r.text, True))} " for r in read_table(spark, data, "documents").collect()}
    whole = {(k, i) for k, text in texts.items() for i, item in items.items() if item in text}
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks(spark, data).collect()}
    assert whole and all(got[x] == 1 for x in whole)
    assert len(got) < 1.2 * len(whole)
