"""Lookups between documents and corpus-wide tables, moved as packed arrays.

Documents are dealt to blocks of a few megabytes. A block sends each distinct key once to the
key's group; the group sees that key from every block and sends one answer back per key. A key
that a third of all documents hold thus reaches its group once per block, never once per
document, and neither side holds more than a block or a group in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_bytes

BLOCK_BYTES = 8 << 20
#: Lower bytes of the steps between sorted 64-bit codes, which no compression makes shorter.
RANDOM = 5
_CODEC = pa.Codec("zstd", compression_level=3)


def count_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of blocks that hold about `block_bytes` of text each."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // block_bytes))


def in_blocks(documents: DataFrame, blocks: int, **more: Column) -> DataFrame:
    """doc_id and text of every document and more columns, with the block it belongs to."""
    return documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text",
        *(column.alias(name) for name, column in more.items()))


def hash_group(keys: np.ndarray, groups: int) -> np.ndarray:
    """Groups of sorted 64-bit codes, in the same order."""
    return ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def squeeze(data: bytes | np.ndarray) -> bytes:
    """Compressed bytes behind their former number. Shuffles compress less, as they only look for repeats."""
    size = memoryview(data).nbytes
    return size.to_bytes(8, "little") + _CODEC.compress(data, asbytes=True) if size else b""


def expand(data: bytes) -> pa.Buffer:
    """The bytes that `squeeze` was given."""
    return _CODEC.decompress(data[8:], int.from_bytes(data[:8], "little")) if data else pa.py_buffer(b"")


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, most alike bytes together so that compression finds them.

    Of 64-bit codes, which are mostly sorted, the steps from one to the next are packed.
    """
    codes = values.dtype == np.uint64
    if codes:
        values = np.diff(values, prepend=np.uint64(0))
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return squeeze(planes[RANDOM:].tobytes()) + planes[:RANDOM].tobytes() if codes else squeeze(planes.tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that `pack` was given."""
    size, codes = np.dtype(dtype).itemsize, dtype == np.uint64
    if codes:
        low = len(data) - int.from_bytes(data[:8], "little") // (size - RANDOM) * RANDOM
        data = data[low:] + expand(data[:low]).to_pybytes()
    else:
        data = expand(data)
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype)[:, 0]
    return np.cumsum(values, dtype=np.uint64) if codes else values


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch and block: the block's texts compressed together, and lists of the other columns."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by("block")
        block, cuts = group_cuts(rows["block"].to_numpy())
        data, offsets = text_bytes(rows["text"])
        out = {"block": block, "text": pa.array([squeeze(data[offsets[a]:offsets[b]]) for a, b in zip(
            cuts[:-1], cuts[1:], strict=True)], pa.binary())}
        for name, values in {"size": pa.array(np.diff(offsets)), **{c: rows[c].combine_chunks() for c in rows.column_names
                                                                   if c not in out}}.items():
            out[name] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)
        yield pa.RecordBatch.from_pydict(out)


def unpack_texts(packed: pa.Table) -> pa.Table:
    """The rows of a block that `pack_texts` was given; null texts are empty."""
    rows = {name: pa.concat_arrays([c.flatten() for c in packed[name].chunks])
            for name in packed.column_names if name not in ("block", "text")}
    offsets = np.concatenate([[0], np.cumsum(rows.pop("size").to_numpy())]).astype(np.int64)
    data = b"".join(expand(x.as_py()) for x in packed["text"])
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return pa.table({"block": np.full(len(texts), packed["block"][0].as_py()), "text": texts, **rows})


def group_cuts(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a sorted array of groups: the groups that occur, and where each begins, with the end."""
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, int)
    return group[first], np.r_[first, len(group)]


def deal(block: int, group: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per group, with the group's part of each column packed. `group` is sorted."""
    names, cuts = group_cuts(group)
    table = {"block": pa.array(np.full(len(names), block, np.int64)),
             "group": pa.array(names.astype(np.int64))}
    for name, values in columns.items():
        table[name] = pa.array(
            [pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    return pa.table(table)


def joined(table: pa.Table, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """A packed column of all rows end to end, and where each row's part begins, with the end."""
    parts = [unpack(x.as_py(), dtype) for x in table[column]]
    cuts = np.cumsum([0, *map(len, parts)])
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), cuts


def answer(table: pa.Table, cuts: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """For each row of a group's table, its part of each answer, packed."""
    out = {"block": table["block"], "group": table["group"]}
    for name, values in columns.items():
        out[name] = pa.array(
            [pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    return pa.table(out)


def in_group_order(found: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Answers of all groups to one block, in the order in which the block had dealt its keys."""
    rows = sorted(zip(found["group"].to_pylist(), found[column].to_pylist(), strict=True))
    return np.concatenate([unpack(x, dtype) for _, x in rows]) if rows else np.zeros(0, dtype)
