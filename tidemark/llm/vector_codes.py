"""Short codes of vectors: each part of a vector is replaced by the number of a codebook entry.

Codebooks are fitted by alternating between the nearest entry of every part and the mean of every
entry's parts. The nearest entry is found by Orchard's search: every entry keeps the others sorted
by their distance from it. A search reads the list of the entry it holds, jumps to the list of a
nearer one as soon as it meets one, skips entries it has compared, and ends at the first one that is
more than twice as far from the held entry as the point is, since none beyond can be nearer. All
arithmetic is on whole numbers, so results do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import finite_vectors, lists, matrix
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Squared distances of larger components do not fit 64 bits.
LARGEST = 2.0 ** 15
STEP = 128
FAR = np.iinfo(np.int64).max


class Codebook:
    """Entries of one part, and for each of them all entries by rising distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.squares = entries, (entries ** 2).sum(1)
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        self.others = np.argsort(apart, 1, kind="stable")
        self.apart = np.take_along_axis(apart, self.others, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every point, the first of equally near ones, and its squared distance.

        Points that hold one entry read its list together, `STEP` entries at a time.
        """
        held, place = np.zeros((2, len(points)), np.int64)
        # Products are much faster as floating-point numbers, and exact below 2^53.
        bound = max(abs(points).max(initial=0), abs(self.entries).max()) ** 2 * points.shape[1]
        left, right = (x.astype(np.float64 if bound < 2 ** 50 else np.int64) for x in (points, self.entries))
        squares = (points ** 2).sum(1)
        least = ((points - self.entries[0]) ** 2).sum(1)
        compared = np.zeros((len(points), len(self.entries)), bool)
        live = np.arange(len(points))
        while len(live):
            live = live[np.lexsort((place[live], held[live]))]
            together = np.flatnonzero(np.diff(held[live]) | np.diff(place[live])) + 1
            for own in np.split(live, together):
                entry, at = held[own[0]], place[own[0]]
                other = self.others[entry, at:at + STEP]
                reached = self.apart[entry, at:at + STEP] <= 4 * least[own, None]
                distance = squares[own, None] + self.squares[other] - 2 * (left[own] @ right[other].T).astype(np.int64)
                distance[~reached | compared[own[:, None], other]] = FAR
                compared[own[:, None], other] |= reached
                near = distance.min(1)
                first = np.where(distance == near[:, None], other, len(self.entries)).min(1)
                place[own] = np.where(reached[:, -1], at + STEP, len(self.entries))
                jump = (near < least[own]) | (near == least[own]) & (first < entry)
                held[own[jump]], least[own[jump]], place[own[jump]] = first[jump], near[jump], 0
            live = live[place[live] < len(self.entries)]
        return held, least


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Vectors as rows of parts of whole numbers; a length that the parts do not divide gets zeros."""
    x = np.floor(matrix(column) * SCALE).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % PARTS))).reshape(len(x), PARTS, -1)


def refit(rows: DataFrame, codebooks: list[Codebook]) -> list[Codebook]:
    """Codebooks with each entry moved to the mean, rounded down, of the parts it is nearest to."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(book.entries) for book in codebooks]
        counts = np.zeros((PARTS, len(codebooks[0].entries)), np.int64)
        for batch in batches:
            x = whole_numbers(batch["vector"])
            for part, book in enumerate(codebooks):
                entry, _ = book.nearest(x[:, part])
                np.add.at(sums[part], entry, x[:, part])
                counts[part] += np.bincount(entry, minlength=len(book.entries))
        part, entry = np.nonzero(counts)
        if len(part):
            own = np.c_[counts[part, entry], np.stack(sums)[part, entry]]
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "sums": lists(own)})

    moved = [book.entries.copy() for book in codebooks]
    total = rows.select("vector").mapInArrow(add_up, "part bigint, entry bigint, sums array<bigint>") \
        .select("part", "entry", F.posexplode("sums")).groupBy("part", "entry", "pos").agg(F.sum("col").alias("sum")) \
        .groupBy("part", "entry").agg(F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums"))
    for part, entry, (count, *sums) in total.collect():
        moved[part][entry] = [s // count for s in sums]
    return [Codebook(entries) for entries in moved]


def encode(embeddings: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The code of every vector, and how far it is from the vector.

    Returns vec_id, code (two hexadecimal digits for each of four parts), error (squared distance
    between vector and coded vector, in units of 1/1024), label_error (sum of error over the
    vector's label) and codebooks_sha256 (digest of all entries).

    Codebooks start from the vectors with the smallest vec_id, so fewer vectors than entries give
    smaller ones. Null, empty and non-finite vectors, those of a rarer length and those with a
    component beyond 32,768 are left out. Repeated rows are all coded. Null labels form one group.
    """
    rows = finite_vectors(embeddings, F.forall("vector", lambda v: F.abs(v) <= LARGEST))
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return rows.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    start = whole_numbers(first["vector"])
    codebooks = [Codebook(start[:, part]) for part in range(PARTS)]
    for _ in range(rounds):
        codebooks = refit(rows, codebooks)
    digest = hashlib.sha256(",".join(str(v) for book in codebooks for v in book.entries.ravel()).encode()).hexdigest()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch["vector"])
            found = [book.nearest(x[:, part]) for part, book in enumerate(codebooks)] if len(x) else []
            if found:
                code = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "label": batch["label"], "code": [row.tobytes().hex() for row in code],
                    "error": sum(distance for _, distance in found)})

    kind = dict(rows.dtypes)["label"]
    coded = cut_lineage(rows.mapInArrow(assign, f"vec_id bigint, label {kind}, code string, error bigint"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings."""
    return encode(read_table(spark, data_dir, "embeddings"))
