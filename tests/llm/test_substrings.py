import pytest

from tests.llm.texts import ODD, frame, invented, words
from tidemark.llm.substrings import remove_repeats


def removed_by_hand(texts, window):
    first, out = {}, []
    for i, t in enumerate(texts):
        own = words(t)
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k:k + window]), i)
    for i, t in enumerate(texts):
        own = words(t)
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


@pytest.mark.parametrize("window,block_bytes,group_suffixes", [(13, 8 << 20, 4_000_000), (13, 2000, 50), (4, 3000, 20)])
def test_repeats_match_a_plain_search(spark, window, block_bytes, group_suffixes):
    texts = invented(150) + ODD
    got = remove_repeats(frame(spark, texts), window, block_bytes, group_suffixes)
    assert sorted(tuple(r) for r in got.collect()) == removed_by_hand(texts, window)


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).count() == 0
