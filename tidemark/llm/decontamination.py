"""Passages of a benchmark inside training texts, exact, edited or partly reworded.

Every three words in a row of a test item are a seed, and any seed in a text shows where it may hold
the item, so an edited copy is found by whichever of its seeds the edits left. Places with too few of
the item's words to reach the least score are passed over. Smith-Waterman alignment of the words
around the others gives the score: 1 for a full copy, less for every changed, missing or added word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import grams, mix, row_chunks, text_bytes, within_row, words
from tidemark.sources.tables import read_table

SEED = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.6
SLACK = 8
BENCHMARK_BYTES = 4 << 20
CELLS = 1 << 22


class Items(NamedTuple):
    """Words of some test items, which item has which word, and their seeds, sorted by code."""

    item_id: np.ndarray
    code: np.ndarray
    first: np.ndarray
    held: np.ndarray
    seed: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray


def item_words(item: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Codes of words as words of one item each."""
    return mix(code + mix(item.astype(np.uint64) + np.uint64(1)))


def read_items(table: pa.Table) -> Items:
    row, code = words(table["text"], lower=True)
    first = np.searchsorted(row, np.arange(table.num_rows + 1))
    at = np.flatnonzero(within_row(row, SEED))
    seed = grams(code, SEED)[at]
    order = np.argsort(seed, kind="stable")
    at = at[order]
    return Items(table["item_id"].to_numpy(), code, first, np.unique(item_words(row, code)), seed[order], row[at], at - first[row[at]])


def seed_hits(code: np.ndarray, row: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words at which a seed starts, once for each equal seed, and the seeds' numbers."""
    at = np.flatnonzero(within_row(row, SEED))
    found = grams(code, SEED)[at]
    low, high = np.searchsorted(seed, found, "left"), np.searchsorted(seed, found, "right")
    hit = np.flatnonzero(high > low)
    n = (high - low)[hit]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(at[hit], n), np.repeat(low[hit], n) + within


def align(text: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of `item` with the same row of `text`: score, start, end.

    Rows are word codes, padded with 0 in `text` and 1 in `item`, which match nothing.
    """
    rows, width = text.shape
    step = -GAP * np.arange(width + 1)
    score = np.zeros((rows, width + 1), np.int32)
    start = np.tile(np.arange(width + 1), (rows, 1))
    best, first, last = np.zeros(rows, np.int64), np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    lines = np.arange(rows)
    for k in range(item.shape[1]):
        pair = np.where(text == item[:, k, None], MATCH, MISMATCH)
        new, begin = np.zeros_like(score), np.tile(np.arange(width + 1), (rows, 1))
        up, across = score[:, 1:] + GAP, score[:, :-1] + pair
        take = across >= up
        new[:, 1:] = np.maximum(0, np.where(take, across, up))
        begin[:, 1:] = np.where(new[:, 1:] > 0, np.where(take, start[:, :-1], start[:, 1:]), begin[:, 1:])
        # Gaps along the text: the best cell to the left, less one gap per word between.
        level = new + step
        left = np.maximum.accumulate(level, 1)
        source = np.maximum.accumulate(np.where(level == left, np.arange(width + 1), 0), 1)
        score, start = left - step, np.take_along_axis(begin, source, 1)
        top = score.argmax(1)
        better = score[lines, top] > best
        best = np.where(better, score[lines, top], best)
        first, last = np.where(better, start[lines, top], first), np.where(better, top, last)
    return best, first, last


def leaks(docs: pa.RecordBatch, items: Items, least: float) -> pa.RecordBatch:
    """Best alignment of every item that a text holds with at least this score."""
    row, code = words(docs["text"], lower=True)
    place, seed = seed_hits(code, row, items.seed)
    item = items.seed_item[seed]
    size = np.diff(items.first)
    # Seeds of one copy point to nearly one place as the item's start; each such run is compared once.
    begin = place - items.seed_place[seed]
    order = np.lexsort((begin, item, row[place]))
    doc, item, begin = row[place][order], item[order], begin[order]
    new = np.ones(len(order), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > SLACK)
    cuts = np.flatnonzero(new)
    last = begin[np.r_[cuts[1:], len(begin)] - 1] if len(cuts) else begin
    doc, item, begin = doc[cuts], item[cuts], begin[cuts]
    edges = np.searchsorted(row, np.arange(len(docs) + 1))
    low = np.maximum(begin - SLACK, edges[doc])
    high = np.minimum(last + size[item] + SLACK, edges[doc + 1])
    found = []
    by_size = np.lexsort((high - low, size[item]))
    while len(by_size):
        width, length = int((high - low)[by_size[-1]]), int(size[item[by_size[-1]]])
        part, by_size = np.split(by_size[::-1], [max(1, CELLS // max(1, width * 8))])
        by_size = by_size[::-1]
        width = int((high - low)[part].max())
        at = low[part, None] + np.arange(width)
        text = np.where(at < high[part, None], code[np.minimum(at, len(code) - 1)], np.uint64(0))
        # Without a gap or a mismatch, the score is the share of the item's words that are matched.
        pairs = item_words(item[part, None], text)
        shared = items.held[np.minimum(np.searchsorted(items.held, pairs), len(items.held) - 1)] == pairs
        enough = shared.sum(1) / size[item[part]] >= least
        part, text = part[enough], text[enough]
        of = items.first[item[part], None] + np.arange(length)
        own = np.where(of < items.first[item[part] + 1, None], items.code[np.minimum(of, len(items.code) - 1)], np.uint64(1))
        score, a, b = align(text, own)
        share = score / (MATCH * size[item[part]])
        good = share >= least
        start = (low - edges[doc])[part]
        found.append(np.stack([doc[part], item[part], start + a, start + b, share])[:, good])
    doc, item, a, b, share = np.concatenate(found, 1) if found else np.zeros((5, 0))
    order = np.lexsort((a, -share, item, doc))
    doc, item, a, b, share = (x[order] for x in (doc, item, a, b, share))
    one = np.ones(len(doc), bool)
    one[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
    return pa.RecordBatch.from_pydict({
        "doc_id": docs["doc_id"].take(pa.array(doc[one].astype(np.int64))), "item_id": items.item_id[item[one].astype(np.int64)],
        "start_word": a[one].astype(np.int64), "end_word": b[one].astype(np.int64), "score": share[one]})


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE,
               benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Texts that hold a test item: doc_id, item_id, start_word, end_word and score.

    One row per text and item whose best alignment reaches `least` of a full copy's score; the end
    is exclusive. Words are compared with A-Z lower-cased. `benchmark` (item_id, text) is taken in
    slices of about `benchmark_bytes`, each against all texts. Items of fewer than three words, null
    or empty texts on either side, and copies without three unchanged words in a row match nothing. Repeated rows are compared one by one; rows
    without item_id are left out.
    """
    tests = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices, texts = -(-size // benchmark_bytes), documents.select("doc_id", "text")
    found = [_leaks_of(texts, tests.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == k), least) for k in range(slices)]
    out = texts.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, start_word bigint, end_word bigint, score double")
    for part in found:
        out = part if len(found) == 1 else out.union(part)
    return out


def _leaks_of(texts: DataFrame, tests: DataFrame, least: float) -> DataFrame:
    items = read_items(tests.orderBy("item_id", "text").toArrow())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_chunks(text_bytes(batch["text"])[1]):
                yield leaks(batch.slice(first, last - first), items, least)

    return texts.mapInArrow(compare, "doc_id bigint, item_id bigint, start_word bigint, end_word bigint, score double")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or edited, with place and score."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
