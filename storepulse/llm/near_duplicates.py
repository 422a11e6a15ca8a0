"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its word shingles. Independent trees branch the
documents by the smallest token of their set under a random order that the
path so far chooses. A node is branched again while it is large; then all its
documents are compared with each other, tile by tile where they are many.
Similar documents share most smallest tokens and so meet in some tree with near
certainty, while others part early. Links are confirmed on the full sets.

Documents with equal sets are one from the start, and a tile only tests pairs
that would join two groups, so a group of n copies costs about n tests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import smallest_reachable
from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import distinct_sets, hash_shingles, hash_words, mix, slices

#: Random orders that signatures hold the smallest token of.
ORDERS = 64
#: Independent trees; a pair at a similarity of 0.8 misses all of them in fewer than two cases in a thousand.
TREES = 12
#: Branchings of a path: small nodes are compared from the first of these levels on, all nodes at the last.
LEVELS = (2, 3)
#: Documents of a node that is not branched again.
SMALL_NODE = 128
#: Documents of a node that are compared with as many others at once.
TILE = 1000
#: Ids that are sent to all tasks at most, as a join side; more are shuffled.
BROADCAST_IDS = 2_000_000

_MULTIPLIERS = (mix(np.arange(1, ORDERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (mix(np.arange(1001, ORDERS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their bounds."""
    return distinct_sets(*hash_shingles(hash_words(column), size))


def tree_nodes(marks: np.ndarray) -> np.ndarray:
    """Each row's node in every tree at every one of LEVELS, given its smallest tokens."""
    nodes = []
    for tree in range(TREES):
        node = np.full(len(marks), tree + 1, np.uint64)
        for level in range(1, LEVELS[-1] + 1):
            choice = mix(node * np.uint64(3) + np.uint64(level))
            order = (choice % np.uint64(ORDERS)).astype(np.int64)
            node = mix(choice ^ marks[np.arange(len(marks)), order].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            if level in LEVELS:
                nodes.append(node)
    return np.stack(nodes, axis=1).view(np.int64) if len(marks) else np.zeros((0, TREES * len(LEVELS)), np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two halves of a hash of the whole set, and the document's nodes by tree and level."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                tokens, bounds = shingle_sets(batch.column(1).slice(start, end - start), size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                at = bounds[:-1][full]
                keys = np.zeros((2, len(counts)), np.uint64)
                for k in range(2 if len(full) else 0):
                    keys[k, full] = np.add.reduceat(mix(tokens + np.uint64(k)), at)
                nodes = np.zeros((len(counts), TREES * len(LEVELS)), np.int64)
                nodes[full] = tree_nodes(smallest_tokens(tokens, at))
                lists = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * nodes.shape[1], pa.array(nodes.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(counts), *(pa.array(k.view(np.int64)) for k in keys), lists],
                    ["doc_id", "n_shingles", "key", "more_key", "nodes"])

    return plain_columns(docs, doc_id="bigint", text="string").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, key bigint, more_key bigint, nodes array<bigint>")


def smallest_tokens(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest token of each set in each of ORDERS random orders; sets are not empty."""
    marks = np.zeros((len(starts), ORDERS), np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    for k in range(ORDERS if len(starts) else 0):
        marks[:, k] = np.minimum.reduceat((short ^ _MASKS[k]) * _MULTIPLIERS[k], starts)
    return marks


def _tiles(sets: DataFrame) -> DataFrame:
    """tile, part, doc_id: documents to compare, where a tile of two parts compares one part with the other."""
    levels = len(LEVELS)
    own = sets.select("doc_id", F.posexplode("nodes").alias("place", "node"))
    sizes = own.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    # Of each tree, the first level at which the node is small, or the last one. Documents that share a node choose alike.
    level = F.col("place") % levels
    found = own.join(sizes, "node").groupBy("doc_id", F.floor(F.col("place") / levels).alias("tree")).agg(
        F.min(F.when((F.col("n") <= SMALL_NODE) | (level == levels - 1), F.struct(level.alias("level"), "node", "n"))).alias("at"))
    parts = F.ceil(F.col("n") / TILE)
    return (found.where("at is not null").select("doc_id", "at.node", "at.n").withColumn("part", F.pmod(F.xxhash64("doc_id", "node"), parts))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
            .select(F.xxhash64("node", F.least("part", "with"), F.greatest("part", "with")).alias("tile"), "part", "doc_id"))


def links_within(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect whatever all their links would connect; of two parts, only links from one to the other."""
    sizes, least = np.array([len(x) for x in sets]), percent / 100
    tokens, ends = np.concatenate(sets), np.cumsum(sizes)
    marks = smallest_tokens(tokens, ends - sizes)
    likely = (least - 4 * math.sqrt(least * (1 - least) / ORDERS)) * ORDERS
    across = parts.min() != parts.max()
    group, links, codes, inside = np.arange(len(sets)), [], None, None
    for row in range(len(sets) - 1):
        others = slice(row + 1, None)
        near = (group[others] != group[row]) & (np.minimum(sizes[others], sizes[row]) >= (least - 1e-9) * np.maximum(sizes[others], sizes[row]))
        if across:
            near &= parts[others] != parts[row]
        near = np.flatnonzero(near) + row + 1
        near = near[(marks[near] == marks[row]).sum(axis=1) >= likely]
        if not len(near):
            continue
        if codes is None:
            codes = np.unique(tokens, return_inverse=True)[1]
            inside = np.zeros(len(tokens), bool)
        own = codes[ends[row] - sizes[row]: ends[row]]
        inside[own] = True
        hits = inside[np.concatenate([codes[ends[k] - sizes[k]: ends[k]] for k in near.tolist()])]
        shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        inside[own] = False
        near = near[100 * shared >= percent * (sizes[near] + sizes[row] - shared)]
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            links += [(row, k) for k in near[first].tolist()]
            group[np.isin(group, joined)] = group[row]
    return links


def _links(docs: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """a, b: confirmed links within the tiles."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                tokens, bounds = shingle_sets(batch.column(1).slice(start, end - start), size)
                sets = [tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(sets, pa.binary())], ["doc_id", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, members = None, {}

        def links() -> pa.RecordBatch:
            ids, pairs = list(members), []
            if len(ids) > 1:
                parts, sets = zip(*members.values())
                pairs = [(ids[a], ids[b]) for a, b in links_within(list(sets), np.array(parts), percent)]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for key, part, doc_id, tokens in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if key != tile:
                    yield links()
                    tile, members = key, {}
                members[doc_id] = part, np.frombuffer(tokens.as_py(), np.uint64)
        yield links()

    needed = stored(tiles.select("doc_id").distinct(), "compared")
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = plain_columns(docs, doc_id="bigint", text="string").join(needed, "doc_id", "left_semi")
    return (tiles.join(texts.mapInArrow(sets_of, "doc_id bigint, tokens binary"), "doc_id").select("tile", "part", "doc_id", "tokens")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id: the smallest id that links of similar sets lead to.

    Sets of size-word shingles are linked if 100 times their intersection is
    at least percent times their union. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows without an id keep a null one.
    """
    signed = stored(signatures(docs, size), "signatures")
    # Equal sets are one document, the one with the smallest id.
    same = ["n_shingles", "key", "more_key"]
    sets = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                  .agg(F.min(F.struct("doc_id", "nodes")).alias("first"), F.count("*").alias("copies")).select(*same, "copies", "first.*"), "sets")
    links = smallest_reachable(_links(docs, stored(_tiles(sets), "tiles"), size, percent))
    classes = sets.join(links, F.col("doc_id") == F.col("node"), "left").where("copies > 1 or component is not null").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return signed.drop("nodes").join(classes, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
