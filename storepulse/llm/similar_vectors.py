"""Near-duplicate embeddings by binary codes with stored correction factors.

A vector's code is the signs of its randomly rotated components. With it is
stored how well the signs stand for the vector, which makes inner products
with the code unbiased estimates of cosines and tells how far off they can be.
Only pairs whose estimate may reach the wanted cosine are computed in full.

Pairs are looked for among vectors on the same side of some random planes, in
several independent tables. Equal vectors are one from the start. Crowded
buckets are compared tile by tile, and tiles return counts and a few links
that connect their groups, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import smallest_reachable
from storepulse.llm.storage import stored

#: Vectors meant for one bucket; it sets the number of planes.
BUCKET = 64
#: Share of pairs at the least cosine that no table may bring together.
MISSED = 0.01
#: Standard errors that an estimate may be too low.
SURENESS = 4.0
#: Vectors of one bucket that are compared with as many others at once.
TILE = 1000

CODED = "node bigint, copies bigint, vector binary, code binary, factor double, buckets array<int>"


@cache
def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


@cache
def planes(dimensions: int, n: int) -> np.ndarray:
    return np.random.default_rng([dimensions, 1]).normal(size=(dimensions, n))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each vector's inner product with its own signs."""
    turned = vectors @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosine of each coded vector (row) with each unit vector (column)."""
    dimensions = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    turned = (vectors @ rotation(dimensions)).astype(np.float32)
    return signs @ turned.T / (math.sqrt(dimensions) * factors[:, None])


def least_estimates(factors: np.ndarray, dimensions: int, cosine: float) -> np.ndarray:
    """What the estimate of a pair at the given cosine is almost never below."""
    spread = np.sqrt(np.maximum(0, 1 - factors**2) * (1 - cosine**2) / max(1, dimensions - 1)) / factors
    return cosine - SURENESS * spread - 1e-4


def _coded(nodes: DataFrame, bits: int, tables: int) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                vectors = rows.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                codes, factors = encode(vectors / norms)
                sides = (vectors @ planes(size, bits * tables) > 0).reshape(-1, tables, bits) @ weights
                lists = pa.ListArray.from_arrays(np.arange(len(sides) + 1, dtype=np.int32) * tables, pa.array(sides.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([x.tobytes() for x in vectors]), pa.array([x.tobytes() for x in codes]), pa.array(factors), lists],
                    ["node", "copies", "vector", "code", "factor", "buckets"])

    return nodes.mapInArrow(code, CODED)


def links_between(rows: dict[str, np.ndarray], table: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the rows of one tile: links to others, weighed by copies; the first row of the own group; in which rows either is new.

    A pair counts only in the first table that brings it together.
    """
    vectors, part, n = rows["vectors"], rows["part"], len(rows["part"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    likely = estimates(rows["codes"], rows["factors"], unit) >= least_estimates(rows["factors"], vectors.shape[1], cosine)[:, None]
    likely |= likely.T
    if part.min() != part.max():
        likely &= part[:, None] != part
    a, b = np.nonzero(np.triu(likely, 1))
    near = np.zeros(len(a), bool)
    for k in range(0, len(a), 1 << 16):
        x, y = a[k: k + (1 << 16)], b[k: k + (1 << 16)]
        near[k: k + (1 << 16)] = (np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine) & ~(rows["buckets"][x, :table] == rows["buckets"][y, :table]).any(axis=1)
    a, b = a[near], b[near]
    counts = np.bincount(a, rows["copies"][b], n) + np.bincount(b, rows["copies"][a], n)
    group, before = np.arange(n), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
        group = group[group]
    return counts.astype(np.int64), group, counts > 0


def _links(coded: DataFrame, tables: int, cosine: float) -> DataFrame:
    """node, links, other: what each tile adds to a vector's links, and a vector of the same group."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def found() -> pa.RecordBatch:
            node, counts, other = (np.zeros(0, np.int64),) * 3
            if len(rows) > 1:
                _, table, part, node, copies, vector, code, factor, buckets = zip(*rows)
                node = np.array(node)
                counts, group, new = links_between(
                    {"part": np.array(part), "copies": np.array(copies), "vectors": np.frombuffer(b"".join(vector)).reshape(len(rows), -1),
                     "codes": np.frombuffer(b"".join(code), np.uint8).reshape(len(rows), -1), "factors": np.array(factor), "buckets": np.array(buckets)},
                    table[0], cosine)
                node, counts, other = node[new], counts[new], node[group][new]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (node, counts, other)], ["node", "links", "other"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != key:
                    yield found()
                    key, rows = row[0], []
                rows.append(row)
        yield found()

    own = coded.select("*", F.posexplode("buckets").alias("table", "side")).withColumn("bucket", F.xxhash64("table", "side", F.length("vector")))
    sizes = own.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE)
    tiled = (own.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("node", "bucket"), parts))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
             .withColumn("tile", F.xxhash64("bucket", F.least("part", "with"), F.greatest("part", "with"))))
    return (tiled.select("tile", "table", "part", "node", "copies", "vector", "code", "factor", "buckets")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "node bigint, links bigint, other bigint"))


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id of every row, by links between vectors of at least the given cosine.

    n_links counts other ids, component_id is the smallest id that links lead
    to. Vectors that are null, empty, zero or hold null, infinite or undefined
    components are linked with nothing, as are vectors of different lengths.
    Equal vectors are linked. Rows without an id are left as they are.
    """
    own = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("vec_id"), F.col(f"`{embedding}`").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    nodes = stored(own.where(sound & F.col("vec_id").isNotNull()).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies"))
                   .select("node", "copies", "vector"), "vectors")
    bits = max(1, math.ceil(math.log2(max(2, nodes.count()) / BUCKET)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(MISSED) / math.log(1 - together)))
    links = stored(_links(stored(_coded(nodes, bits, tables), "codes"), tables, cosine), "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = smallest_reachable(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    told = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    known = F.col("vec_id").isNotNull()
    return own.join(told.where("n_links > 0"), "vector", "left").select(
        "vec_id", F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"))
