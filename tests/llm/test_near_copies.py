import pytest

from tests.llm.texts import ODD, frame, invented, words
from tidemark.llm.components import connected_components
from tidemark.llm.near_copies import near_copies


def groups_by_hand(texts, n, percent):
    sets = []
    for t in texts:
        own = words(t, lower=True)
        sets.append({tuple(own[i:i + n]) for i in range(len(own) - n + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    return [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("shingle", [2, 5])
def test_groups_match_all_pairs(spark, shingle):
    texts = invented(300, size=90) + ODD
    got = near_copies(frame(spark, texts), shingle).collect()
    assert sorted(tuple(r) for r in got) == groups_by_hand(texts, shingle, 80)


def test_rows_without_id_are_not_linked(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (7, "A b c")], "doc_id bigint, text string")
    got = sorted(near_copies(docs, 2).collect(), key=str)
    assert [tuple(r) for r in got] == [(3, 2, 3, True), (3, 2, 3, True), (7, 2, 3, False), (None, 2, None, True)]


def test_empty_table(spark):
    assert near_copies(frame(spark, [])).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] \
        + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200 + i: 200 for i in range(9)}
