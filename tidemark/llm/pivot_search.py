"""Nearest vectors by largest inner product, through a permutation index.

A sample of the vectors serves as pivots. Each vector is represented by its nearest pivots in order.
Vectors are stored by region, the surroundings of a pivot, and each store posts its vectors in one
inverted file per pivot, with the pivot's place in the vector's order. A query reads the files of its
own nearest pivots. From the places that it finds there follows the footrule distance between its
order and that of every stored vector; the nearest by that distance are ranked by inner product.

How many regions a query has to visit is measured: a fixed number of queries is compared with all
vectors, and their true neighbours tell how far down a query's order regions must be read. Pivots,
and vectors per store, grow with the square root of the number of vectors.

Inner products favour long vectors, angles between pivots and vectors do not. Every vector therefore
gets one more component that brings it to the length of the longest one, and queries get a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.llm.vectors import finite_vectors, lists, matrix
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

NEAREST = 20
#: Pivots are this many times the square root of the number of vectors; orders keep so many of them.
PIVOTS, ORDER = 2, 64
#: Vectors per store, times the square root of their number, and at most.
STORE, LARGEST_STORE = 24, 65536
#: Queries that meet a store in one task.
QUERIES = 16384
#: Share of a store that is ranked by inner product.
RANKED = 0.3
#: Queries compared with all vectors, and the share of their neighbours that the regions must hold.
MEASURED, HELD = 64, 0.98
ORDERS = T.ArrayType(T.IntegerType())


def with_fields(rows: DataFrame, **more: T.DataType) -> T.StructType:
    return T.StructType([*rows.schema, *(T.StructField(*field) for field in more.items())])


def best(rows: DataFrame, per: str, n: int) -> DataFrame:
    """The `n` rows of highest score per value of `per`, ties to the smaller vec_id, with their rank."""
    order = Window.partitionBy(per).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def with_length(x: np.ndarray, longest: float) -> np.ndarray:
    return np.c_[x, np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))]


def pivot_orders(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every vector's nearest pivots, nearest first."""
    return np.argsort(-(x @ pivots.T), 1, kind="stable")


def with_orders(rows: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """`rows` with `order`, the nearest pivots of each vector."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = pivot_orders(with_length(matrix(batch["vector"]), longest), pivots)[:, :ORDER]
            yield batch.append_column("order", lists(orders.astype(np.int32)))

    return rows.mapInArrow(add, with_fields(rows, order=ORDERS))


def regions_to_visit(rows: DataFrame, queries: DataFrame, pivots: np.ndarray, k: int) -> int:
    """How many of a query's nearest regions hold the wanted share of its `k` nearest vectors."""
    sample = matrix(queries.orderBy("code").limit(MEASURED).select("vector").toArrow()["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = sample @ matrix(batch["vector"]).T
            near = np.argsort(-score, 1)[:, :k]
            yield pa.RecordBatch.from_pydict({
                "query": np.repeat(np.arange(len(sample)), near.shape[1]),
                "vec_id": pa.compute.list_element(batch["ids"], 0).take(pa.array(near.ravel())),
                "region": pa.compute.list_element(batch["order"], 0).take(pa.array(near.ravel())),
                "score": np.take_along_axis(score, near, 1).ravel()})

    found = best(rows.mapInArrow(compare, "query bigint, vec_id bigint, region int, score double"), "query", k) \
        .select("query", "region").toArrow()
    place = np.argsort(pivot_orders(np.c_[sample, np.zeros(len(sample))], pivots), 1)
    depth = np.sort(place[found["query"].to_numpy(), found["region"].to_numpy()])
    return int(depth[int(HELD * (len(depth) - 1))]) + 1


def lay_out(sizes: np.ndarray, pivots: np.ndarray, per_store: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last store of every region: like regions share a store, a large one fills several."""
    leads = pivots[:int(len(pivots) ** 0.5) + 1]
    near = np.argmax(pivots @ leads.T, 1)
    like = np.argsort(near, kind="stable")
    ends = np.cumsum(sizes[like])
    first, last = np.empty_like(sizes), np.empty_like(sizes)
    first[like], last[like] = (ends - sizes[like]) // per_store, np.maximum(ends - 1, 0) // per_store
    return first, np.maximum(first, last)


def stores_to_visit(queries: DataFrame, pivots: np.ndarray, regions: int, first: np.ndarray, last: np.ndarray) -> DataFrame:
    """A row per query and store that holds one of the query's nearest regions."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"])
            order = pivot_orders(np.c_[x, np.zeros(len(x))], pivots)
            near, query = order[:, :regions].ravel(), np.repeat(np.arange(len(x)), min(regions, len(pivots)))
            filled = last[near] - first[near] + 1
            step = np.arange(filled.sum()) - np.repeat(np.cumsum(filled) - filled, filled)
            pairs = np.unique(np.c_[np.repeat(query, filled), np.repeat(first[near], filled) + step], axis=0)
            own = batch.append_column("order", lists(order[:, :ORDER].astype(np.int32))).take(pa.array(pairs[:, 0]))
            yield own.append_column("store", pa.array(pairs[:, 1]))

    return queries.mapInArrow(visit, with_fields(queries, order=ORDERS, store=T.LongType()))


def search_store(stored: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """For every query the `k` best of the stored vectors that are nearest by footrule distance."""
    if not stored.num_rows or not asked.num_rows:
        return pa.table({"code": asked["code"].slice(0, 0), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    x, q = matrix(stored["vector"]), matrix(asked["vector"])
    order, own = matrix(stored["order"], np.int64), matrix(asked["order"], np.int64)
    size, ids = order.shape[1], pa.compute.list_element(stored["ids"], 0).to_numpy()
    posted, wanted = np.argsort(order.ravel(), kind="stable"), np.argsort(own.ravel(), kind="stable")
    files = np.unique(order)
    cuts = np.searchsorted(order.ravel()[posted], np.c_[files, files + 1])
    asks = np.searchsorted(own.ravel()[wanted], np.c_[files, files + 1])
    keep = min(len(x), max(int(RANKED * len(x)), 16 * k))
    out = []
    # Two orders of one length differ by less, the more pivots they share and the nearer these are to both.
    common = np.zeros((len(q), len(x)), np.int32) if len(q) * len(x) else None
    for (a, b), (c, d) in zip(cuts, asks, strict=True):
        if c < d:
            row, place = np.divmod(posted[a:b], size)
            query, at = np.divmod(wanted[c:d], size)
            common[query[:, None], row] += (size - np.maximum(at[:, None], place)).astype(np.int32)
    for i in range(len(q)):
        near = np.argpartition(-common[i], keep - 1)[:keep]
        score = x[near] @ q[i]
        top = np.lexsort((ids[near], -score))[:k]
        out.append(np.c_[np.full(len(top), i), near[top], score[top]])
    query, row, score = np.concatenate(out).T
    held = stored["ids"].take(pa.array(row.astype(np.int64))).combine_chunks()
    each = pa.compute.list_parent_indices(held).to_numpy()
    return pa.table({"code": asked["code"].take(pa.array(query.astype(np.int64)[each])),
                     "vec_id": pa.compute.list_flatten(held), "score": score[each]})


def nearest_vectors(embeddings: DataFrame, is_query: Column | str, k: int = NEAREST) -> DataFrame:
    """The `k` vectors with the largest inner product with each query, itself left out.

    Queries are the rows for which `is_query` holds. Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id. Almost all true
    neighbours are found, not surely each one. Rows that are null, zero, empty or not finite take no
    part, nor do those without vec_id or of a rarer length. Exactly repeated rows count once, equal
    vectors under other ids are neighbours like any other. With fewer candidates all are returned.
    """
    spark = embeddings.sparkSession
    code = F.concat(F.hex(F.xxhash64("vector")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "vector")))
    usable = F.exists("vector", lambda v: v != 0) & F.col("vec_id").isNotNull()
    rows = finite_vectors(embeddings, usable).select("vec_id", "vector", code.alias("code"))
    # Of equal vectors no more than k and the query itself can be among the nearest.
    copy = F.dense_rank().over(Window.partitionBy("code").orderBy("vec_id"))
    one = cut_lineage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("code").agg(
        F.any_value("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids")))
    asking = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "code").distinct()
    n, longest = one.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))))).first()
    queries = one.join(asking.select("code").distinct(), "code", "left_semi").select("code", "vector")
    if not n or not queries.take(1):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = with_length(matrix(one.orderBy("code").limit(int(PIVOTS * n ** 0.5) + 1).select("vector").toArrow()["vector"]), longest)
    ordered = with_orders(one, pivots, longest)
    regions = regions_to_visit(ordered, queries, pivots, k)
    sizes = np.zeros(len(pivots), np.int64)
    for region, count in ordered.groupBy(F.col("order")[0]).count().collect():
        sizes[region] = count
    first, last = lay_out(sizes, pivots, min(LARGEST_STORE, int(STORE * n ** 0.5) + 1))
    spans = F.broadcast(spark.createDataFrame(
        [(r, int(first[r]), int(last[r])) for r in range(len(pivots))], "region int, first bigint, last bigint"))
    asked = cut_lineage(stores_to_visit(queries, pivots, regions, first, last))
    parts = asked.groupBy("store").agg(F.ceil(F.count("*") / QUERIES).alias("parts"))
    asked = asked.join(parts, "store").withColumn("part", F.pmod(F.xxhash64("code"), F.col("parts"))).drop("parts")
    stored = ordered.join(spans, F.col("order")[0] == F.col("region")) \
        .withColumn("store", F.col("first") + F.pmod(F.xxhash64("code"), F.col("last") - F.col("first") + 1)) \
        .join(parts, "store").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("store", "part", "vector", "ids", "order")
    found = stored.groupBy("store", "part").cogroup(asked.groupBy("store", "part")).applyInArrow(
        lambda a, b: search_store(a, b, k + 1), "code string, vec_id bigint, score double")
    listed = asking.join(best(found, "code", k + 1).drop("rank"), "code").where("vec_id != query_id")
    return best(listed, "query_id", k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose vec_id is divisible by 20."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
