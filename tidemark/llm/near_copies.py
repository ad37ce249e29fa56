"""Groups of near-copies by MinHash signatures and a multi-index Hamming join.

A text's signature has `SYMBOLS` min-hashes of its word shingles, 16 bits each; two texts agree
in each with probability equal to the Jaccard similarity of their shingle sets. The first
`CHUNKS` * `CHUNK` symbols are cut into chunks. If two of these parts differ in at most
2 * CHUNKS - 1 symbols, some chunk differs in at most one (pigeonhole), so each text is listed
under every chunk with each one symbol left out, and close signatures surely meet. At similarity
0.8 the chance that no chunk has at most one error is 2e-5.

Texts under one key are first compared with the smallest of them only. Connected texts need no
further comparison; only keys that still hold several components are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import group_cuts
from tidemark.llm.components import connected_components
from tidemark.llm.pairs import groups_of, in_pools, least_reached, pair_here
from tidemark.llm.words import grams, mix, row_chunks, text_bytes, within_row, words
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

SYMBOLS = 160
CHUNKS, CHUNK = 8, 5
SLACK = 4.5
COLUMNS = 4096
TEXTS_PER_POOL = 4096

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, SYMBOLS, np.uint64) * np.uint64(2) \
    + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codes of the distinct shingles of each text, sorted by both.

    A text with fewer words than a shingle has one, of all its words; without words it has none.
    """
    row, code = words(texts, lower=True)
    whole = within_row(row, shingle)
    rows, codes = [row[:len(whole)][whole]], [grams(code, shingle)[whole]]
    size = np.bincount(row, minlength=len(texts))
    for n in range(1, shingle):
        at = np.flatnonzero(within_row(row, n))
        at = at[size[row[at]] == n]
        rows.append(row[at])
        codes.append(grams(code, n)[at])
    row, code = np.concatenate(rows), np.concatenate(codes)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def sign(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and signature of each text's shingle set; the latter null for an empty set."""
    for batch in batches:
        for first, last in row_chunks(text_bytes(batch["text"])[1]):
            part = batch.slice(first, last - first)
            row, code = shingle_sets(part["text"], shingle)
            rows, cuts = group_cuts(row)
            signature = np.empty((len(rows), SYMBOLS), np.uint16)
            digest = np.empty((len(rows), 2), np.uint64)
            if len(rows):
                for k, factor in enumerate(_FACTORS):
                    signature[:, k] = np.minimum.reduceat((code * factor) >> np.uint64(24), cuts[:-1])
                digest[:, 0] = np.add.reduceat(mix(code), cuts[:-1])
                digest[:, 1] = np.bitwise_xor.reduceat(mix(mix(code)), cuts[:-1])
            size, at = np.zeros(len(part), np.int64), np.full(len(part), -1)
            size[rows], at[rows] = np.diff(cuts), np.arange(len(rows))
            of = lambda x: pa.array([x[k].tobytes() if k >= 0 else None for k in at], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": size, "digest": of(digest), "signature": of(signature)})


def signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's keys: one per chunk and symbol left out of it."""
    for batch in batches:
        symbols = signatures(batch["signature"]).astype(np.uint64)
        keys, places = [], np.arange(CHUNKS * CHUNK, dtype=np.int32)
        for chunk in range(CHUNKS):
            for out in range(CHUNK):
                at = [chunk * CHUNK + k for k in range(CHUNK) if k != out]
                packed = sum(symbols[:, x] << np.uint64(16 * k) for k, x in enumerate(at))
                keys.append(mix(mix(packed) + np.uint64(chunk * CHUNK + out)))
        yield pa.RecordBatch.from_pydict({
            "key": np.concatenate(keys).view(np.int64), "place": np.repeat(places, len(batch)),
            "doc_id": pa.concat_arrays([batch["doc_id"]] * len(keys))})


def least_matches(similarity: float) -> float:
    """Agreeing symbols below which similar texts practically never fall."""
    return SYMBOLS * similarity - SLACK * np.sqrt(SYMBOLS * similarity * (1 - similarity))


def alike(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough symbols."""
    for batch in batches:
        matches = (signatures(batch["signature_a"]) == signatures(batch["signature_b"])).sum(1)
        yield batch.select(["a", "b"]).filter(pa.array(matches >= least_matches(similarity)))


def first_place(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The first place in the list of keys at which each of `others` meets `one`; -1 if none."""
    same = (others[:, :CHUNKS * CHUNK] == one[:CHUNKS * CHUNK]).reshape(-1, CHUNKS, CHUNK)
    met = same.sum(2) >= CHUNK - 1
    chunk = met.argmax(1)
    left_out = same[np.arange(len(same)), chunk].argmin(1)
    return np.where(met.any(1), chunk * CHUNK + left_out, -1)


def open_rows(pool: pa.Table, similarity: float) -> pa.Table:
    """Rows that may be linked to a row of their key in another component.

    A pair counts under the first key that it shares, so most texts stay in one or two keys.
    """
    out = []
    for group in groups_of(pool, "key"):
        symbols, component = signatures(group["signature"]), group["component"].to_numpy()
        place = group["place"][0].as_py()
        pairs = pair_here(group) & (component[:, None] != component)
        near = np.zeros(len(pairs), bool)
        for k in np.flatnonzero(pairs.any(1)):
            other = np.flatnonzero(pairs[k])
            other = other[(symbols[other] == symbols[k]).sum(1) >= least_matches(similarity)]
            near[k] = (first_place(symbols[k], symbols[other]) == place).any()
        out.append(group.select(["doc_id", "key", "low", "high", "part", "component"]).filter(pa.array(near)))
    return pa.concat_tables(out)


def shared_shingles(texts: pa.ChunkedArray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of some texts' shingle sets, and the sizes of every two sets' intersection."""
    row, code = shingle_sets(texts, shingle)
    _, column, seen = np.unique(code, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)
    number = np.full(len(seen), -1)
    number[shared] = np.arange(len(shared))
    column, n = number[column], len(texts)
    both = np.zeros((n, n), np.float32)
    for first in range(0, len(shared), COLUMNS):
        own = (column >= first) & (column < first + COLUMNS)
        x = np.zeros((n, min(COLUMNS, len(shared) - first)), np.float32)
        x[row[own], column[own] - first] = 1
        both += x @ x.T
    return np.bincount(row, minlength=n), both


def link_across(pool: pa.Table, shingle: int, percent: int) -> pa.Table:
    """For texts linked to another component under their key: the smallest doc_id reached there."""
    out = [pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})]
    for group in groups_of(pool, "key"):
        ids, component = group["doc_id"].to_numpy(), group["component"].to_numpy()
        size, both = shared_shingles(group["text"], shingle)
        near = pair_here(group) & (component[:, None] != component) \
            & (100 * both >= percent * (size[:, None] + size - both))
        least = least_reached(near, ids)
        out.append(pa.table({"a": least[least < ids], "b": ids[least < ids]}))
    return pa.concat_tables(out)


def confirm(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose whole shingle sets are similar enough."""
    for batch in batches:
        for first, last in row_chunks(text_bytes(batch["text_a"])[1] + text_bytes(batch["text_b"])[1]):
            part = batch.slice(first, last - first)
            row_a, code_a = shingle_sets(part["text_a"], shingle)
            row_b, code_b = shingle_sets(part["text_b"], shingle)
            row, code = np.r_[row_a, row_b], np.r_[code_a, code_b]
            order = np.lexsort((code, row))
            row, code = row[order], code[order]
            both = np.bincount(row[1:][(row[1:] == row[:-1]) & (code[1:] == code[:-1])], minlength=len(part))
            either = np.bincount(row, minlength=len(part)) - both
            yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * either))


def near_copies(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of texts linked by a Jaccard similarity of at least `percent` %.

    Compares sets of `shingle` consecutive words, A-Z lower-cased. Returns one row per document:
    doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept (whether the
    document is that one). Null texts and texts without words have no shingle and no link. Rows
    with one doc_id count as one document; rows without doc_id are returned unlinked.
    """
    texts = documents.select("doc_id", "text")
    signed = cut_lineage(texts.mapInArrow(
        partial(sign, shingle=shingle), "doc_id bigint, n_shingles bigint, digest binary, signature binary"))
    # Equal sets are linked without comparison; the smallest doc_id stands for them.
    one = cut_lineage(signed.where("doc_id is not null and n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    keys = one.select("doc_id", "signature").mapInArrow(chunk_keys, "key bigint, place int, doc_id bigint")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    met = cut_lineage(keys.join(shared.select("key", "a"), "key"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        return both.mapInArrow(partial(confirm, shingle=shingle, percent=percent), "a bigint, b bigint")

    side = lambda x: one.select(F.col("doc_id").alias(x), F.col("signature").alias(f"signature_{x}"))
    pairs = (
        met.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
        .join(side("a"), "a").join(side("b"), "b").select("a", "b", "signature_a", "signature_b")
        .mapInArrow(partial(alike, similarity=percent / 100), "a bigint, b bigint"))
    links = cut_lineage(confirmed(pairs))
    more = links_across(texts, met, one, connected_components(links), shingle, percent)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "first_id")
    first = one.select("digest", "n_shingles", F.col("doc_id").alias("first_id")).join(groups, "first_id", "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(first, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", group.alias("component_id"),
        F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def links_across(texts: DataFrame, met: DataFrame, one: DataFrame, groups: DataFrame, shingle: int,
                 percent: int) -> DataFrame:
    """Links between texts that share a key but no component so far."""
    component = F.coalesce("component", "doc_id").alias("component")
    by_key = met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "place", "doc_id", component)
    split = by_key.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rows = in_pools(by_key.join(split.select("key"), "key"), "key", "doc_id")
    found = cut_lineage(rows.join(one.select("doc_id", "signature"), "doc_id").groupBy("pool").applyInArrow(
        lambda t: open_rows(t, percent / 100),
        "doc_id bigint, key bigint, low bigint, high bigint, part bigint, component bigint"))
    pools = F.lit(found.count() // TEXTS_PER_POOL + 1)
    return found.join(texts, "doc_id").withColumn("pool", F.pmod(F.xxhash64("key", "low", "high"), pools)) \
        .groupBy("pool").applyInArrow(lambda t: link_across(t, shingle, percent), "a bigint, b bigint")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle=2)
