"""Removal of passages that an earlier document already holds.

A suffix tree over all texts would need every suffix in one place. Here suffixes are split by
prefixes of variable length: a first word that begins few suffixes shares its group with others,
a frequent one is split further by the next words, so that every group fits in a task's memory.
Sorting a group lists the leaves of its subtree; leaves that agree in `WINDOW` words hang below
one deep internal node, a repeat, and the node's smallest doc_id keeps the passage.

Only suffixes that can repeat are sent. Equal windows have equal anchors (the smallest code among
their five-word runs), so a first, much smaller exchange finds the anchors that several documents
share, and windows with any other anchor stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import (BLOCK_BYTES, answer, deal, hash_group, in_blocks, in_group_order,
                                 joined)
from tidemark.llm.words import grams, text_bytes, within_row, words
from tidemark.sources.tables import read_table

WINDOW = 13
ANCHOR_WORDS = 5
GROUP_SUFFIXES = 4_000_000
FIRST_WORDS = 1 << 16

DEALT = "block bigint, group bigint"
SENT = pa.schema([("block", pa.int64()), ("group", pa.int64()), ("prefix", pa.binary()),
                  ("whole", pa.binary()), ("doc", pa.binary())])


def first_word(code: np.ndarray) -> np.ndarray:
    """The 16 bits of a word's code by which suffixes are grouped."""
    return (code >> np.uint64(48)).astype(np.int64)


def count_first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many suffixes begin with each first word; the row for -1 counts bytes of text."""
    counts, size = np.zeros(FIRST_WORDS, np.int64), 0
    for batch in batches:
        size += len(text_bytes(batch["text"])[0])
        counts += np.bincount(first_word(words(batch["text"]).code), minlength=FIRST_WORDS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"word": np.r_[-1, seen], "n": np.r_[size, counts[seen]]})


class Prefixes:
    """Groups of suffixes: each first word's first group, and over how many it is split."""

    def __init__(self, counts: np.ndarray, most: int) -> None:
        self.split = np.maximum(1, -(-counts // most))
        light = np.where(self.split > 1, 0, counts)
        shared = np.cumsum(light) // most
        heavy = np.where(self.split > 1, self.split, 0)
        self.first = np.where(self.split > 1, shared[-1] + 1 + np.cumsum(heavy) - heavy, shared)

    def group(self, first: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The group of suffixes, from their first word and the code of the next words."""
        return self.first[first] + (following % self.split[first].astype(np.uint64)).astype(np.int64)


class Passages:
    """Windows of a block's documents: first word index, document, and anchor."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        row, self.code = words(docs["text"])
        self.window = window
        ids = docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        self.start = np.flatnonzero(within_row(row, window))
        self.row = row
        self.doc = ids[row[self.start]]
        span = min(ANCHOR_WORDS, window)
        least = grams(self.code, span)
        need, have = window - span + 1, 1
        while have < need:
            step = min(have, need - have)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            have += step
        self.anchor = least[self.start] if len(least) else np.zeros(0, np.uint64)


def least_docs(order: np.ndarray, new: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest doc_id of each run of equal keys; `new` marks where runs begin."""
    cuts = np.flatnonzero(new)
    if not len(cuts):
        return doc[:0], doc[:0]
    return np.minimum.reduceat(doc[order], cuts), np.maximum.reduceat(doc[order], cuts)


def distinct_anchors(p: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted anchors of a block, whether two of its documents share each, and each window's."""
    keys, own = np.unique(p.anchor, return_inverse=True)
    order = np.argsort(own, kind="stable")
    new = np.r_[True, np.diff(own[order]) > 0] if len(own) else np.zeros(0, bool)
    low, high = least_docs(order, new, p.doc)
    return keys, low < high, own


def shared_anchors(table: pa.Table) -> pa.Table:
    """For every anchor a block asked about: whether another block has it too."""
    keys, cuts = joined(table, "keys", np.uint64)
    _, own, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return answer(table, cuts, found=counts[own] > 1)


class Suffixes:
    """The distinct suffixes of a block that may repeat elsewhere, cut after `window` words."""

    def __init__(self, p: Passages, shared: np.ndarray, prefixes: Prefixes) -> None:
        keys, local, own = distinct_anchors(p)
        self.kept = np.flatnonzero((shared | local)[own]) if len(keys) else np.zeros(0, np.int64)
        at = p.start[self.kept]
        first = first_word(p.code[at])
        following = grams(p.code, min(4, p.window))[at] if len(at) else p.code[:0]
        group = prefixes.group(first, following)
        whole = grams(p.code, p.window)[at] if len(at) else p.code[:0]
        order = np.lexsort((whole, following, group))
        new = np.zeros(len(order), bool)
        if len(order):
            new[0] = True
            for x in (group, following, whole):
                new[1:] |= x[order][1:] != x[order][:-1]
        self.least, _ = least_docs(order, new, p.doc[self.kept])
        self.own = np.empty(len(order), np.int64)
        self.own[order] = np.cumsum(new) - 1
        at = order[new]
        self.group, self.prefix, self.whole = group[at], following[at], whole[at]


def deep_nodes(table: pa.Table) -> pa.Table:
    """Sort a group's suffixes into subtree order; answer whether a node has a smaller doc_id.

    Equal neighbours are leaves of one internal node at the window's depth.
    """
    prefix, cuts = joined(table, "prefix", np.uint64)
    whole, _ = joined(table, "whole", np.uint64)
    doc, _ = joined(table, "doc", np.int64)
    order = np.lexsort((whole, prefix))
    new = np.ones(len(order), bool)
    new[1:] = (prefix[order][1:] != prefix[order][:-1]) | (whole[order][1:] != whole[order][:-1])
    low, _ = least_docs(order, new, doc)
    earlier = np.empty(len(order), bool)
    earlier[order] = low[np.cumsum(new) - 1] < doc[order]
    return answer(table, cuts, found=earlier)


def without_repeats(table: pa.Table, window: int, prefixes: Prefixes, shared: np.ndarray,
                    earlier: np.ndarray) -> pa.Table:
    """A block's documents without the words of windows that an earlier document holds."""
    p = Passages(table, window)
    s = Suffixes(p, shared, prefixes)
    start = p.start[s.kept[earlier[s.own] | (p.doc[s.kept] > s.least[s.own])]]
    edge = np.bincount(start, minlength=len(p.code) + 1) \
        - np.bincount(start + window, minlength=len(p.code) + 1)
    gone = np.cumsum(edge)[:-1] > 0
    bounds = np.searchsorted(p.row, np.arange(table.num_rows + 1))
    removed = np.diff(np.r_[0, np.cumsum(gone)][bounds])
    kept = []
    for text, a, b, n in zip(table["text"], bounds[:-1], bounds[1:], removed, strict=True):
        own = (text.as_py() or "").encode().split()
        kept.append(b" ".join(compress(own, ~gone[a:b]) if n else own))
    return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(bounds), "n_removed": removed,
                     "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeats(documents: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each document without the words covered by a `window` that an earlier document holds too.

    Earlier means a smaller doc_id. Windows are judged on the input, not on what is left. Returns
    doc_id, n_words, n_removed and kept_text (kept words joined by one space), one row per input
    row; other columns of `documents` are left out. Null, empty and short texts have no window and
    lose nothing. Rows with one doc_id count as one document and never remove each other's words;
    a null doc_id counts as the smallest.
    """
    measured = documents.select("text").mapInArrow(count_first_words, "word bigint, n bigint")
    counted = {r["word"]: r["n"] for r in measured.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    blocks = max(1, -(-counted.pop(-1, 0) // block_bytes))
    counts = np.zeros(FIRST_WORDS, np.int64)
    counts[list(counted)] = list(counted.values())
    prefixes, groups = Prefixes(counts, group_suffixes), max(1, blocks // 8)
    docs = in_blocks(documents, blocks).groupBy("block")

    def ask(table: pa.Table) -> pa.Table:
        keys, _, _ = distinct_anchors(Passages(table, window))
        return deal(table["block"][0].as_py(), hash_group(keys, groups), keys=keys)

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({x.name: [] for x in SENT}, SENT)
        s = Suffixes(Passages(table, window), in_group_order(found, "found", bool), prefixes)
        return deal(table["block"][0].as_py(), s.group, prefix=s.prefix, whole=s.whole, doc=s.least)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        return without_repeats(table, window, prefixes, *(
            in_group_order(found.filter(pc.equal(found["kind"], k)), "found", bool) for k in ("anchor", "node")))

    asked = docs.applyInArrow(ask, f"{DEALT}, keys binary")
    anchors = asked.groupBy("group").applyInArrow(shared_anchors, f"{DEALT}, found binary")
    sent = docs.cogroup(anchors.groupBy("block")).applyInArrow(
        send, f"{DEALT}, prefix binary, whole binary, doc binary")
    nodes = sent.groupBy("group").applyInArrow(deep_nodes, f"{DEALT}, found binary")
    found = anchors.withColumn("kind", F.lit("anchor")).union(nodes.withColumn("kind", F.lit("node")))
    return docs.cogroup(found.groupBy("block")).applyInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
