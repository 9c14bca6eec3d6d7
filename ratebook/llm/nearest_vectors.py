"""Approximate nearest vectors by cross-polytope hashing with several probes.

A fast pseudo-random rotation (three rounds of random signs and a Hadamard transform)
turns a unit vector; the signed axis it then lies closest to is its bucket. A query looks
into the buckets of its closest axes in each of several tables, and every vector found
there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratebook.llm.storage import stored

TABLES, PROBES = 6, 24
LEAST_CANDIDATES = 1000
BLOCK_VECTORS = 32_000


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each vector reaches along each signed axis after the rotation of a table."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        turned *= flips
        width = 1
        while width < size:
            pairs = turned.reshape(len(turned), -1, 2, width)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), size)
            width *= 2
        turned /= np.sqrt(size)
    return np.concatenate([turned, -turned], axis=1)


def unpacked(column: pd.Series | pa.Array) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.frombuffer(b"".join(rows), dtype=np.float32).reshape(len(rows), -1).astype(np.float64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that take part, as their bytes."""
    for batch in batches:
        ids, rows = [], []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if vector.is_valid and i is not None and len(vector.values) and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float32) + np.float32(0)
                if np.isfinite(values).all() and values.any():
                    ids.append(i)
                    rows.append(values.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "vector"])


def _by_length(rows: list[bytes]) -> Iterator[np.ndarray]:
    sizes = np.array([len(r) for r in rows])
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def _bucketed(tables: int):
    """Each vector with its length and its bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch.column("vector").to_pylist()):
                part = batch.take(pa.array(rows))
                vectors = unpacked(part.column("vector"))
                for table in range(tables):
                    buckets = axis_scores(vectors, table).argmax(axis=1)
                    fixed = [pa.array(np.full(len(rows), x), pa.int32()) for x in (vectors.shape[1], table)]
                    yield pa.RecordBatch.from_arrays([*fixed, pa.array(buckets, pa.int32()), part.column("item"), part.column("vec_id"), part.column("vector")],
                                                     ["length", "table", "bucket", "item", "vec_id", "vector"])

    return run


def _probed(plan: pd.DataFrame, tables: int, probes: int, least: int):
    """Each query once for every block that holds one of its buckets."""
    by_table = {k: (t["bucket"].to_numpy(), t["vectors"].to_numpy(), t["block"].to_numpy()) for k, t in plan.groupby(["length", "table"])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch.column("vector").to_pylist()):
                part = batch.take(pa.array(rows))
                items, packed, vectors = part.column("item").to_pylist(), part.column("vector").to_pylist(), unpacked(part.column("vector"))
                for table in range(tables):
                    if (vectors.shape[1], table) not in by_table:
                        continue
                    buckets, sizes, blocks = by_table[vectors.shape[1], table]
                    scores = axis_scores(vectors, table)
                    order = np.argsort(-scores, axis=1)
                    held, block_of = np.zeros(scores.shape[1], dtype=np.int64), np.full(scores.shape[1], -1)
                    held[buckets], block_of[buckets] = sizes, blocks
                    before = np.cumsum(held[order], axis=1) - held[order]
                    wanted = (np.arange(scores.shape[1]) < probes) | (before < least)
                    out = []
                    for i in range(len(rows)):
                        mine = order[i][wanted[i]]
                        for block in np.unique(block_of[mine][held[mine] > 0]).tolist():
                            out.append((vectors.shape[1], table, block, items[i], packed[i], mine[block_of[mine] == block].tolist()))
                    yield pa.RecordBatch.from_pylist([dict(zip(PROBE.names, x)) for x in out], schema=PROBE)

    return run


PROBE = pa.schema([("length", pa.int32()), ("table", pa.int32()), ("block", pa.int32()), ("query", pa.int64()), ("vector", pa.binary()), ("buckets", pa.list_(pa.int32()))])


def _compared(most: int):
    """The best vectors of one part of a block for the queries that look into it."""

    def run(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": pd.Series(dtype="int64"), "item": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        if held.empty or queries.empty:
            return empty
        data, asked = unpacked(held["vector"]), unpacked(queries["vector"])
        lengths, longest = np.linalg.norm(asked, axis=1), np.linalg.norm(data, axis=1).max()
        owner = np.repeat(np.arange(len(queries)), queries["buckets"].map(len))
        bucket = np.concatenate(queries["buckets"].to_list())
        found = []
        for b, rows in held.groupby("bucket").indices.items():
            who = owner[bucket == b]
            if not len(who):
                continue
            scores = asked[who] @ data[rows].T
            take = min(most + 1, scores.shape[1])
            least = np.partition(scores, -take, axis=1)[:, -take] - 1e-12 * lengths[who] * longest  # sums differ in the last digits
            query, place = np.nonzero(scores >= least[:, None])
            found.append((who[query], rows[place]))
        if not found:
            return empty
        who, which = (np.concatenate(x) for x in zip(*found))
        exact = np.concatenate([(asked[who[i : i + 10_000]] * data[which[i : i + 10_000]]).sum(axis=1) for i in range(0, len(who), 10_000)])
        order = np.lexsort((held["vec_id"].to_numpy()[which], -exact, who))
        who, which, exact = who[order], which[order], exact[order]
        kept = np.arange(len(who)) - np.searchsorted(who, who) < most + 1
        return pd.DataFrame({"query": queries["query"].to_numpy()[who[kept]], "item": held["item"].to_numpy()[which[kept]], "score": exact[kept]})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20, tables: int = TABLES, probes: int = PROBES, least: int = LEAST_CANDIDATES) -> DataFrame:
    """For each row of ``queries``, the rows of ``vectors`` with the largest inner products.

    Both have vec_id and embedding (array of float). Returns query_id, rank (from 1), vec_id
    and score, nearest first, ties to the smaller vec_id; a query's own vec_id is left out.

    In each table a query looks into its ``probes`` closest buckets, and into more until they
    hold ``least`` vectors, so small collections are searched completely. Buckets follow the
    direction only: recall is best where vectors have similar lengths. Equal vectors are
    compared once and share their score, however many there are. Vectors that are null, empty,
    zero or hold null or non-finite components, and rows without vec_id, take no part. Vectors
    of different lengths are never compared. Without candidates the result is empty.
    """
    item = F.xxhash64("vector").alias("item")
    packed = stored(vectors.select("vec_id", "embedding").mapInArrow(_packed, "vec_id long, vector binary").select("vec_id", "vector", item), "vectors")
    place = F.row_number().over(Window.partitionBy("item").orderBy("vec_id"))
    first = packed.select("item", "vec_id").withColumn("place", place).where(F.col("place") <= most + 1).select("item", "vec_id")
    distinct = packed.groupBy("item", "vector").agg(F.min("vec_id").alias("vec_id"))
    hashed = stored(distinct.mapInArrow(_bucketed(tables), "length int, table int, bucket int, item long, vec_id long, vector binary"), "buckets")

    plan = hashed.groupBy("length", "table", "bucket").agg(F.count("*").alias("vectors")).orderBy("length", "table", "bucket").toPandas()
    plan["block"] = (plan.groupby(["length", "table"])["vectors"].cumsum() // BLOCK_VECTORS).astype("int32") if len(plan) else 0
    sizes = plan.groupby(["length", "table", "block"], as_index=False)["vectors"].sum()
    sizes["parts"] = -(-sizes["vectors"] // BLOCK_VECTORS)
    spark = vectors.sparkSession
    blocks = spark.createDataFrame(plan.merge(sizes[["length", "table", "block", "parts"]])[["length", "table", "bucket", "block", "parts"]], "length int, table int, bucket int, block int, parts int")
    parts = spark.createDataFrame(sizes[["length", "table", "block", "parts"]], "length int, table int, block int, parts int")

    asked = queries.select("vec_id", "embedding").mapInArrow(_packed, "vec_id long, vector binary").select(F.col("vec_id").alias("query_id"), "vector", item)
    asked = stored(asked, "queries")
    probing = asked.select("item", "vector").distinct().mapInArrow(
        _probed(plan, tables, probes, least), "length int, table int, block int, query long, vector binary, buckets array<int>"
    )
    # Only the lists of blocks are broadcast: the vectors and probes grow with the data, however small their files look.
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    groups = -(-asked.count() // BLOCK_VECTORS) or 1
    queried = probing.join(F.broadcast(parts), ["length", "table", "block"]).select("*", part).withColumn("group", F.pmod("query", F.lit(groups)))
    held = hashed.join(F.broadcast(blocks), ["length", "table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
    held = held.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("group", F.col("group").cast("long"))
    keys = ["length", "table", "block", "part", "group"]
    found = held.groupBy(*keys).cogroup(queried.groupBy(*keys)).applyInPandas(_compared(most), "query long, item long, score double").distinct()

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.join(first.hint("merge"), "item").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    ranked = asked.join(best.hint("merge"), asked["item"] == best["query"]).select(
        "query_id", F.posexplode(F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, most)).alias("at", "near")
    )
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), F.col("near.score").alias("score"))
