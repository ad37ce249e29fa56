"""Groups of vectors that point the same way, by random-hyperplane sign hashing.

Each of `TABLES` tables gives a vector the signs of its products with `BITS` random directions.
Vectors that agree in all signs of some table are compared by exact cosine. At cosine 0.98 two
vectors agree in one sign with probability 0.936, so the chance that no table brings them
together is below 1e-5.

Equal vectors count as one with a number of copies. Within a hash bucket every vector is compared
with every other, as counting links needs, but only sums and one link per vector leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.pairs import groups_of, in_pools, least_reached, pair_here
from tidemark.llm.words import mix
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

TABLES, BITS = 20, 12


def vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def directions(size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(size)).standard_normal((size, TABLES * BITS))


def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's bucket in every table; vectors of different label or length share none."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            signs = (vectors(part["vector"]) @ directions(size) > 0).reshape(-1, TABLES, BITS)
            code = (signs << np.arange(BITS)).sum(2) * TABLES + np.arange(TABLES)
            own = mix(part["label"].to_numpy().astype(np.int64).view(np.uint64) + np.uint64(size << 32))
            keys = mix(own[:, None] + code.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "vec_id": part["vec_id"], "keys": pa.array(list(keys), pa.list_(pa.int64()))})


def link(pool: pa.Table, cosine: float) -> pa.Table:
    """Per vector of a bucket: copies of vectors linked to it here, and the smallest one reached."""
    out = [pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()),
                     "least": pa.array([], pa.int64())})]
    for group in groups_of(pool, "key"):
        if group.num_rows < 2:
            continue
        ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
        x = vectors(group["vector"])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = pair_here(group) & (x @ x.T >= cosine)
        # A pair that an earlier table brings together is counted there.
        keys = np.array(group["keys"].to_pylist())
        for table in range(group["table"][0].as_py()):
            near &= keys[:, None, table] != keys[None, :, table]
        linked = near.any(1)
        out.append(pa.table({"vec_id": ids[linked], "links": near[linked] @ copies, "least": least_reached(near, ids)[linked]}))
    return pa.concat_tables(out)


def near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Each vector's number of links and its group, for vectors of one label with a high cosine.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links) and kept (whether the vector is that one). Vectors that
    are null, empty, zero or hold null or non-finite components have no link, nor have those
    without label or vec_id or of another length. Repeated rows are vectors of their own.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(x, lambda v: v != 0) & F.col("label").isNotNull()
                        & F.col("vec_id").isNotNull(), F.lit(False))
    rows = embeddings.select("vec_id", "label", F.when(usable, x).alias("vector"))
    same = ["label", "vector"]
    one = cut_lineage(rows.where("vector is not null").groupBy(*same).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    keys = one.select("vec_id", "label", "vector", F.size("vector").alias("size")) \
        .mapInArrow(bucket_keys, "vec_id bigint, keys array<bigint>")
    listed = keys.select("vec_id", "keys", F.posexplode("keys").alias("table", "key"))
    full = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    pools = in_pools(listed.join(full, "key"), "key", "vec_id").join(one.drop("label"), "vec_id")
    found = cut_lineage(pools.groupBy("pool").applyInArrow(
        lambda t: link(t, cosine), "vec_id bigint, links bigint, least bigint"))
    groups = connected_components(found.select("vec_id", "least"), "vec_id", "least")
    counted = one.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left") \
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(counted, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
