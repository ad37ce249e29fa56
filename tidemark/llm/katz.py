"""Log-probabilities of texts under a Katz back-off model of word n-grams.

The model gives a word after a history the discounted share that it had there in the training
texts, if the n-gram was seen often enough there. Otherwise it goes back to the shorter history,
times a weight that makes the probabilities of all words sum to 1. Counts are discounted by
Good-Turing estimates. One "unknown word" takes the probability left over among single words.

n-gram tables of every order are partitioned by the n-gram's code. Blocks of documents send their
distinct n-grams to these partitions and get counts in return, so no table has to fit in one machine.
Back-off weights stay in the partitions, which add their logarithms to the scores of the texts in need.

An n-gram of three or more words can only occur in another block if both shorter n-grams inside it
do. Blocks therefore ask about words and pairs first, and then only about those longer n-grams whose
parts are shared; they count the others themselves. Weights of unshared histories stay there, too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import (BLOCK_BYTES, answer, count_blocks, deal, group_cuts, hash_group,
                                 in_blocks, in_group_order, joined, pack, pack_texts, unpack_texts)
from tidemark.llm.words import grams, within_row, words
from tidemark.sources.tables import read_table

ORDER = 3
MIN_COUNT = 1
DISCOUNTED = 5
END = np.uint64(0x5DEECE66D1234567)

DEALT = "block bigint, group bigint"
#: What a block learns about an n-gram besides its count: it lists it first, and others have it too.
FIRST, SHARED = 1, 2
#: Scores of a block's texts, and what it tells a group of histories.
SCORES = {"block": "bigint", "row": "bigint", "doc_id": "bigint", "learn": "boolean", "n_tokens": "bigint",
          "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}
#: Weights that a group of histories adds to a block's texts, packed: the texts' places and the sums.
WEIGHTS = {"rows": "binary", "weights": "binary"}
SHARES = dict.fromkeys(("seen", "seen_sums", "lower", "lower_sums", "need", "need_row", "need_below"), "binary")


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where each occurs first, and the number of each given key among them.

    As `numpy.unique`, but by the fast sort that need not keep the order of equal keys.
    """
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]] if len(keys) else np.zeros(0, bool)
    starts, own = np.flatnonzero(new), np.empty(len(keys), np.int32)
    own[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[starts], np.minimum.reduceat(order, starts) if len(keys) else starts, own


class Tokens:
    """A block's tokens and its distinct n-grams: lower-cased words, then one end per text.

    Places and numbers within a block take 32 bits, as a task holds many of them at once.
    """

    def __init__(self, docs: pa.Table, order: int, groups: int) -> None:
        row, code = words(docs["text"], lower=True)
        rows = np.arange(docs.num_rows)
        ends = np.searchsorted(row, rows, "right")
        self.row, self.code = np.insert(row.astype(np.int32), ends, rows), np.insert(code, ends, END)
        self.start, self.keys, self.sample, self.own, self.group = [], [], [], [], []
        for n in range(1, order + 1):
            start = np.flatnonzero(within_row(self.row, n)).astype(np.int32)
            keys, sample, own = distinct(grams(self.code, n)[start])
            at = np.full(len(self.row), -1, np.int32)
            at[start] = own
            self.start.append(start)
            self.keys.append(keys)
            self.sample.append(start[sample])
            self.own.append(at)
            self.group.append((hash_group(keys, groups) + (n - 1) * groups).astype(np.int32))


class Discounts:
    """Good-Turing discounts of one order, from its numbers of n-grams seen 1, 2, ... times."""

    def __init__(self, total: int, types: int, seen: list[int]) -> None:
        self.total, self.types = total, types
        n = np.array([0, *seen], float)
        r = np.arange(1, DISCOUNTED + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
            d = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
        d = np.where((d > 0) & (d <= 1), d, 1.0)
        self.factor = np.r_[1.0, d]
        self.freed = float(((1 - d) * r * n[r]).sum())

    def of(self, count: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return count * np.where(count <= DISCOUNTED, self.factor[np.minimum(count, DISCOUNTED)], 1.0)


class Level:
    """A block's n-grams of one length: their counts over all blocks, and what else is known of them."""

    def __init__(self, tokens: Tokens, learn: np.ndarray, n: int, shorter: Level | None) -> None:
        start, at = tokens.start[n], tokens.sample[n]
        self.count = np.bincount(tokens.own[n][start], learn[tokens.row[start]], len(at)).astype(np.int64)
        self.mark = np.full(len(at), FIRST, np.uint8)
        self.asked = np.ones(len(at), bool)
        if n > 1:
            own = tokens.own[n - 1]
            self.asked = shorter.shared[own[at]] & shorter.shared[own[at + 1]]

    def take(self, answers: pa.Table) -> None:
        """Take over the answers to the n-grams that were asked about."""
        self.mark[self.asked] = in_group_order(answers, "mark", np.uint8)
        if "total" in answers.column_names:
            self.count[self.asked & self.shared] = in_group_order(answers, "total", np.int64)

    @property
    def shared(self) -> np.ndarray:
        return self.mark & SHARED > 0


def levels_of(tokens: Tokens, docs: pa.Table, counted: pa.Table | None, groups: int) -> list[Level]:
    """All lengths of a block's n-grams, with the answers that `counted` has to them so far."""
    learn, out = docs["learn"].fill_null(False).to_numpy(), []
    for n in range(len(tokens.keys)):
        out.append(Level(tokens, learn, n, out[-1] if out else None))
        part = counted.filter(pc.equal(pc.divide(counted["group"], groups), n)) if counted else None
        if part:
            out[-1].take(part)
    return out


class Model:
    """What the tables answered about a block's n-grams."""

    def __init__(self, tokens: Tokens, docs: pa.Table, counted: pa.Table, groups: int, min_count: int) -> None:
        self.tokens, self.levels = tokens, levels_of(tokens, docs, counted, groups)
        self.count = [level.count for level in self.levels]
        self.seen = [count >= (min_count if n else 1) for n, count in enumerate(self.count)]
        stats = dict(zip(pc.divide(counted["group"], groups).to_pylist(), counted["stats"].to_pylist(), strict=True))
        self.discounts = [Discounts(**stats.get(n, {"total": 0, "types": 0, "seen": [0] * 6})) for n in range(len(self.count))]
        words_ = self.discounts[0]
        self.share = [np.where(self.seen[0], words_.of(self.count[0]), 1 + words_.freed) / (words_.total + 1)]
        for n in range(1, len(self.count)):
            history = self.count[n - 1][tokens.own[n - 1][tokens.sample[n]]]
            self.share.append(self.discounts[n].of(self.count[n]) / (history + 1))

    def after(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Per history of n words, over n-grams that this block lists first: the discounted counts of
        words seen after it, and of the same words after the shorter history."""
        use = np.flatnonzero((self.levels[n].mark & FIRST > 0) & self.seen[n])
        at, own = self.tokens.sample[n][use], self.tokens.own[n - 1]
        size = len(self.tokens.keys[n - 1])
        shorter = self.discounts[n - 1].of(self.count[n - 1][own[at + 1]])
        return np.bincount(own[at], self.discounts[n].of(self.count[n][use]), size), np.bincount(own[at], shorter, size)

    def below(self, n: int) -> np.ndarray:
        """Per history of n words, how often the shorter history occurs."""
        if n == 1:
            return np.full(len(self.count[0]), self.discounts[0].total)
        return self.count[n - 2][self.tokens.own[n - 2][self.tokens.sample[n - 1] + 1]]


def log_weight(seen: np.ndarray, lower: np.ndarray, count: np.ndarray, below: np.ndarray) -> np.ndarray:
    """log10 of the weight of the words unseen after a history; 0 if none was seen.

    `seen` and `lower` are discounted counts of the words seen after the history and after the
    shorter one, which occur `count` and `below` times.
    """
    left = np.maximum(1 - lower / (below + 1), 1e-12)
    return np.where(seen > 0, np.log10((1 - seen / (count + 1)) / left), 0.0)


def send_counts(table: pa.Table, counted: pa.Table | None, lengths: range, groups: int) -> pa.Table:
    """Distinct n-grams of a block that may occur in others, with their counts in its training texts.

    `own` sums up the others, which get no further: occurrences, distinct n-grams, and how many were
    seen 1, 2, ... times.
    """
    table = unpack_texts(table)
    t = Tokens(table, lengths.stop, groups)
    levels, block, parts = levels_of(t, table, counted, groups), table["block"][0].as_py(), []
    for n in lengths:
        ask, count = levels[n].asked, levels[n].count
        dealt = deal(block, t.group[n][ask], keys=t.keys[n][ask], counts=count[ask].astype(np.int32))
        parts.append(dealt.append_column("own", pa.nulls(len(dealt), pa.list_(pa.int64()))))
        parts.append(pa.table({"block": [block], "group": [n * groups], "keys": [b""], "counts": [b""],
                               "own": pa.array([summed_up(count[~ask])], pa.list_(pa.int64()))}))
    return pa.concat_tables(parts)


def ask_first(lengths: range, groups: int) -> Callable[[pa.Table], pa.Table]:
    return lambda table: send_counts(table, None, lengths, groups)


def ask_next(lengths: range, groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda table, counted: send_counts(table, counted, lengths, groups)


def summed_up(count: np.ndarray) -> list[int]:
    """Of some n-grams' counts: their sum, how many are not 0, and how many are 1, 2, ..."""
    seen = np.bincount(np.minimum(count, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    return [int(count.sum()), int((count > 0).sum()), *seen[1:DISCOUNTED + 2].tolist()]


def add_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of a partition's n-grams over all blocks, and where each was first listed."""
    keys, cuts = joined(table, "keys", np.uint64)
    _, first, own = distinct(keys)
    counts, _ = joined(table, "counts", np.int32)
    return np.bincount(own, counts, len(first)).astype(np.int64), first, own, cuts


def total_counts(table: pa.Table) -> pa.Table:
    """Marks each block's n-grams, and answers those that other blocks have too with their total count."""
    table = table.sort_by("block")
    total, first, own, cuts = add_counts(table)
    shared = (np.bincount(own, minlength=len(first)) > 1)[own]
    mark = shared.astype(np.uint8) * np.uint8(SHARED)
    mark[first] |= FIRST
    marks = answer(table, cuts, mark=mark)
    return answer(table, np.r_[0, np.cumsum(shared)][cuts], total=total[own[shared]]).append_column("mark", marks["mark"])


def count_counts(table: pa.Table) -> pa.Table:
    """Of one partition, with what blocks counted themselves: all occurrences, distinct n-grams, and
    how many were seen 1, 2, ... times."""
    own = [x for x in table["own"].to_pylist() if x is not None]
    total, types, *seen = np.sum([summed_up(add_counts(table)[0]), *own], axis=0).tolist()
    return pa.table({"group": table["group"][:1], "total": [total], "types": [types], "seen": [seen]})


def score_block(table: pa.Table, counted: pa.Table, order: int, groups: int, min_count: int) -> pa.Table:
    """Scores of a block's texts, but for the weights of histories that other blocks have too.

    For those, each group of histories gets the discounted counts of the words seen after them, in
    the order of the keys it was sent, and the places where a text needs a weight. The scores go to a
    group of their own. Texts are in the order of their codes, so a repeated task numbers them alike.
    """
    table = unpack_texts(table).sort_by("code")
    t = Tokens(table, order, groups)
    m, block, rows = Model(t, table, counted, groups, min_count), table["block"][0].as_py(), table.num_rows
    score, parts = np.log10(m.share[0][t.own[0]]), []
    for n in range(1, order):
        seen, lower = m.after(n)
        count, below, level = m.count[n - 1], m.below(n), m.levels[n - 1]
        start = t.start[n]
        own, history, last = t.own[n][start], t.own[n - 1][start], start + n
        alone = np.where(level.shared, 0.0, log_weight(seen, lower, count, below))
        with np.errstate(divide="ignore"):
            score[last] = np.where(m.seen[n][own], np.log10(m.share[n][own]), score[last] + alone[history])
        need = np.flatnonzero(~m.seen[n][own] & (level.shared & (count > 0))[history])
        need = need[np.argsort(history[need], kind="stable")]
        parts.append(send_shares(block, t.group[n - 1], level, seen, lower, history[need], t.row[last[need]], below))
    words_, count = m.discounts[0], m.count[0][t.own[0]]
    base = np.log10((count + 1) / (words_.total + words_.types + 1))
    parts.append(pa.table({
        "block": np.full(rows, block), "group": np.full(rows, -1 - block), "row": np.arange(rows),
        "doc_id": table["doc_id"], "learn": table["learn"], "n_tokens": np.bincount(t.row, minlength=rows),
        "n_known": np.bincount(t.row, count > 0, rows).astype(np.int64),
        "train_tokens": np.full(rows, words_.total, np.int64),
        "base_score": np.bincount(t.row, base, rows), "score": np.bincount(t.row, score, rows)}))
    known = pa.concat_tables(parts, promote_options="default")
    absent = [name for name in SHARES if name not in known.column_names]
    for name in absent:
        known = known.append_column(name, pa.nulls(len(known), pa.binary()))
    return known.select(["group", *SCORES, *SHARES])


def send_shares(block: int, group: np.ndarray, level: Level, seen: np.ndarray, lower: np.ndarray,
                history: np.ndarray, row: np.ndarray, below: np.ndarray) -> pa.Table:
    """One row per group of histories: what this block saw after them, and the weights it needs.

    Few sums differ, so each is sent as its number in a list of distinct sums.
    """
    asked = np.flatnonzero(level.asked)
    names, cuts = group_cuts(group[asked])
    needs = np.searchsorted(asked, history)
    out = {"block": np.full(len(names), block), "group": names.astype(np.int64)}
    for name, values in (("seen", seen), ("lower", lower)):
        values = np.where(level.shared, values, 0.0)[asked]
        coded = [np.unique(values[a:b], return_inverse=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        out[f"{name}_sums"] = pa.array([pack(sums) for sums, _ in coded], pa.binary())
        out[name] = pa.array([pack(own.astype(np.int32)) for _, own in coded], pa.binary())
    edges = np.searchsorted(needs, cuts)
    for name, values in (("need", needs), ("need_row", row), ("need_below", below[history])):
        out[name] = pa.array([pack((values[a:b] - (start if name == "need" else 0)).astype(np.int64))
                              for a, b, start in zip(edges[:-1], edges[1:], cuts[:-1], strict=True)], pa.binary())
    return pa.table(out)


def add_weights(asked: pa.Table, shares: pa.Table) -> pa.Table:
    """For a group of histories, what their weights add to the texts that need them.

    A group of scores passes through.
    """
    if not len(shares) or shares["group"][0].as_py() < 0:
        scores = shares.select(list(SCORES))
        for name in WEIGHTS:
            scores = scores.append_column(name, pa.nulls(len(scores), pa.binary()))
        return scores
    asked, shares = asked.sort_by("block"), shares.sort_by("block")
    count, _, own, _ = add_counts(asked)
    sums = []
    for name in ("seen", "lower"):
        values, starts = joined(shares, f"{name}_sums", np.float64)
        number, cuts = joined(shares, name, np.int32)
        sums.append(np.bincount(own, values[number + np.repeat(starts[:-1], np.diff(cuts))], len(count)))
    need, needs = joined(shares, "need", np.int64)
    sender = np.repeat(np.arange(len(shares)), np.diff(needs))
    at = own[need + cuts[sender]]
    added = log_weight(sums[0][at], sums[1][at], count[at], joined(shares, "need_below", np.int64)[0])
    row, _ = joined(shares, "need_row", np.int64)
    block, rows, weights = shares["block"], [], []
    for first, end in zip(needs[:-1], needs[1:], strict=True):
        texts, text = np.unique(row[first:end], return_inverse=True)
        rows.append(pack(texts))
        weights.append(pack(np.bincount(text, added[first:end], len(texts)).astype(float)))
    out = pa.table({"block": block, "rows": pa.array(rows, pa.binary()), "weights": pa.array(weights, pa.binary())})
    empty = pa.schema([*(shares.schema.field(name) for name in SCORES), *((name, pa.binary()) for name in WEIGHTS)]).empty_table()
    return pa.concat_tables([empty, out], promote_options="default")


def whole_scores(table: pa.Table) -> pa.Table:
    """Scores of a block's texts with all weights added."""
    texts = table.filter(pc.is_valid(table["row"])).sort_by("row")
    added = table.filter(pc.is_valid(table["rows"])).sort_by([("rows", "ascending"), ("weights", "ascending")])
    row, weight = joined(added, "rows", np.int64)[0], joined(added, "weights", np.float64)[0]
    score = texts["score"].to_numpy() + np.bincount(row, weight, len(texts))
    return texts.select([c for c in SCORES if c not in ("block", "row", "score")]).append_column("score", pa.array(score))


def columns(kinds: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in kinds.items())


def score_texts(documents: DataFrame, learn: Column, order: int = ORDER, min_count: int = MIN_COUNT,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """log10 probability of every text under a model learnt from the texts where `learn` holds.

    Tokens are words with A-Z lower-cased, then one end of text. n-grams of two or more words
    count as seen from `min_count` occurrences on. Returns doc_id, learn, n_tokens, n_known (tokens
    that occur in training texts), train_tokens, base_score (single words with one added to each
    count) and score. Null and empty texts are one end token; a null `learn` counts as false.
    Repeated rows are scored and learnt once each. With no training text, every token is unknown.
    """
    blocks = count_blocks(documents, block_bytes)
    groups = max(1, blocks // 2)
    docs = in_blocks(documents, blocks, learn=learn, code=F.xxhash64("doc_id", "text", learn))
    kinds = "".join(f", {c} array<{kind}>" for c, kind in docs.drop("block", "text").dtypes)
    docs = docs.mapInArrow(pack_texts, f"block bigint, text binary, size array<bigint>{kinds}").groupBy("block")
    level = F.floor(F.col("group") / groups).alias("level")
    sent, schema = [], f"{DEALT}, keys binary, counts binary, own array<bigint>"
    counted = parts = None
    for lengths in (range(min(order, 2)), *(range(n, n + 1) for n in range(2, order))):
        if counted is None:
            asked = docs.applyInArrow(ask_first(lengths, groups), schema)
        else:  # whether n-grams are shared is all that blocks need to know here
            asked = docs.cogroup(counted.where(level > 0).select("block", "group", "mark").groupBy("block")).applyInArrow(
                ask_next(lengths, groups), schema)
        by_group = asked.groupBy("group")
        totals = by_group.applyInArrow(total_counts, f"{DEALT}, total binary, mark binary")
        stats = by_group.applyInArrow(count_counts, "group bigint, total bigint, types bigint, seen array<bigint>")
        counted, parts = (totals, stats) if counted is None else (counted.union(totals), parts.union(stats))
        sent.append((lengths, by_group))
    stats = parts.groupBy(level).agg(F.struct(
        F.sum("total").alias("total"), F.sum("types").alias("types"),
        F.array(*(F.sum(F.col("seen")[k]) for k in range(DISCOUNTED + 1))).alias("seen")).alias("stats"))
    # One row of statistics per order, so the broadcast has `order` rows.
    counted = counted.select("*", level).join(F.broadcast(stats), "level").drop("level")
    scored = docs.cogroup(counted.groupBy("block")).applyInArrow(
        lambda t, c: score_block(t, c, order, groups, min_count), columns({"group": "bigint"} | SCORES | SHARES))
    whole = None
    for lengths, by_group in sent:
        if lengths.start == 0 or lengths.start < order - 1:
            own = scored.where((level < lengths.stop) & ((level >= lengths.start) | F.lit(lengths.start == 0)))
            part = by_group.cogroup(own.groupBy("group")).applyInArrow(add_weights, columns(SCORES | WEIGHTS))
            whole = part if whole is None else whole.union(part)
    return whole.groupBy("block").applyInArrow(
        whole_scores, columns({name: kind for name, kind in SCORES.items() if name not in ("block", "row")}))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the held-out seventh of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
