"""Exact ranked word search by ball trees over sparse document vectors.

A document is a vector with a whole number for each term, and its score for an
item is an inner product with the item's term weights. Only terms of the items
matter, so documents are cut down to these first. Tasks then arrange their
documents in ball trees. No document of a ball scores more for an item than

    centre . item + radius * |item|,

where the item's length counts only terms that the ball has. Bounds are rounded
up, so rounding never hides a document. Balls are visited by the best bound that
any item has for them, with the items for which they may still hold one of the
best documents; what a leaf holds is scored exactly. Items go through in blocks
of bounded size, each against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import ALPHANUMERIC, hash_words, slices

#: Text bytes of the items searched together; a longer item is a block of its own.
BLOCK_BYTES = 1 << 17
#: Documents of a tree, at most, and of a leaf.
TREE_DOCUMENTS, LEAF_DOCUMENTS = 4096, 128
#: Directions along which balls are split.
DIRECTIONS = 16
#: Relative error allowed for in bounds; sums of doubles stay far below it.
SLACK = 1e-9
#: Whole numbers up to here are exact in doubles.
EXACT = 1 << 53

VECTORS = "ids binary, lengths binary, sizes binary, terms binary, counts binary, documents bigint, words bigint"


class Items(NamedTuple):
    """A block of items: hashes of their terms, sorted, and how often each item (column) has each term (row)."""

    ids: list[int | None]
    terms: np.ndarray
    counts: np.ndarray


def read_items(rows: list[tuple[int | None, str | None]]) -> Items:
    """Texts with the same id are one item, equal ones counted once."""
    texts: dict[int | None, list[str]] = {}
    for key, text in rows:
        texts.setdefault(key, []).append(text or "")
    words = hash_words(pa.array([" ".join(x) for x in texts.values()], pa.string()), ALPHANUMERIC)
    terms, place = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros((len(terms), len(texts)))
    np.add.at(counts, (place, np.repeat(np.arange(len(texts)), np.diff(words.bounds))), 1)
    return Items(list(texts), terms, counts)


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Packed rows of documents with the given terms: how often each has which, and how many terms it has in all."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 22):
                words = hash_words(batch.column(1).slice(start, end - start), ALPHANUMERIC)
                lengths = np.diff(words.bounds)
                place = np.minimum(np.searchsorted(sent.value, words.hashes), len(sent.value) - 1)
                on = sent.value[place] == words.hashes
                keys = np.repeat(np.arange(len(lengths)), lengths)[on] << 32 | place[on]
                keys, counts = np.unique(keys, return_counts=True)
                sizes = np.bincount(keys >> 32, minlength=len(lengths))
                some = sizes > 0
                ids = batch.column(0).slice(start, end - start).to_numpy()
                arrays = ids[some], lengths[some], sizes[some], (keys & 0xFFFFFFFF).astype(np.int32), counts.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x.tobytes()], pa.binary()) for x in arrays), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])],
                    [x.split()[0] for x in VECTORS.split(", ")])

    return docs.mapInArrow(count, VECTORS)


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term of the items occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch.column(0):
                sums += np.bincount(np.frombuffer(terms.as_buffer(), np.int32), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["term", "n"])

    found = np.zeros(n_terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n  # no more rows than the block of items has terms
    return found


def term_weight(documents: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


class Documents(NamedTuple):
    """Sparse vectors: document i has terms[bounds[i]: bounds[i + 1]] with their values."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def taken(self, order: np.ndarray) -> Documents:
        sizes = np.diff(self.bounds)[order]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[order] - bounds[:-1], sizes)
        return Documents(self.ids[order], bounds, self.terms[at], self.values[at])


def saturated(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What a term that occurs so often adds to a document of that length, before its weight."""
    lengths = 25 + 75 * lengths * documents // words
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


def unpacked(row: dict, documents: int, words: int) -> Documents:
    ids, lengths, sizes = (np.frombuffer(row[name], np.int64) for name in ("ids", "lengths", "sizes"))
    terms, counts = (np.frombuffer(row[name], np.int32) for name in ("terms", "counts"))
    return Documents(ids, np.concatenate([[0], np.cumsum(sizes)]), terms,
                     saturated(counts.astype(np.int64), np.repeat(lengths, sizes), documents, words).astype(float))


class Ball(NamedTuple):
    """Documents start to end of a tree, and the balls that they are split into."""

    start: int
    end: int
    parts: tuple[int, ...]


def build_tree(docs: Documents, n_terms: int) -> tuple[Documents, list[Ball], np.ndarray, np.ndarray, np.ndarray]:
    """Documents in the order of the leaves, all balls (the last holds all), their centres, radii and which terms they have."""
    signs = np.random.default_rng(1).choice([-1.0, 1.0], (n_terms, DIRECTIONS))
    spread = np.add.reduceat(docs.values[:, None] * signs[docs.terms], docs.bounds[:-1], axis=0)
    order, balls = np.arange(len(docs.ids)), []

    def split(start: int, end: int) -> int:
        parts: tuple[int, ...] = ()
        if end - start > LEAF_DOCUMENTS:
            own = spread[order[start:end]]
            axis = int(np.argmax(own.std(axis=0)))
            order[start:end] = order[start:end][np.argsort(own[:, axis], kind="stable")]
            middle = (start + end) // 2
            parts = split(start, middle), split(middle, end)
        balls.append(Ball(start, end, parts))
        return len(balls) - 1

    split(0, len(order))
    docs = docs.taken(order)
    squares = np.add.reduceat(docs.values ** 2, docs.bounds[:-1])
    centres, held, radii = np.zeros((len(balls), n_terms)), np.zeros((len(balls), n_terms), bool), np.zeros(len(balls))
    for k, (start, end, _) in enumerate(balls):
        low, high = docs.bounds[start], docs.bounds[end]
        terms, values = docs.terms[low:high], docs.values[low:high]
        centre = np.bincount(terms, values, n_terms) / (end - start)
        inner = np.add.reduceat(values * centre[terms], docs.bounds[start:end] - low)
        length = centre @ centre
        distances = squares[start:end] - 2 * inner + length
        radii[k] = math.sqrt(max(0.0, distances.max()) + SLACK * (squares[start:end].max() + length))
        centres[k], held[k, terms] = centre, True
    return docs, balls, centres, radii, held


class Best:
    """The best documents of each item so far, highest scores first and equal ones by id."""

    def __init__(self, items: int, top: int) -> None:
        self.scores, self.ids = np.zeros((items, top), np.int64), np.full((items, top), np.iinfo(np.int64).max)

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of documents (columns) for some items (rows)."""
        better = (scores >= self.scores[items, -1:]) & (scores > 0)
        rows = better.any(axis=1)
        columns = better.any(axis=0)
        items, scores = items[rows], scores[rows][:, columns]
        scores = np.concatenate([self.scores[items], scores], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids[columns], (len(items), int(columns.sum())))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.ids.shape[1]]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_tree(docs: Documents, weights: np.ndarray, best: Best) -> int:
    """Enter the documents that are among the best of any item; returns how many pairs of documents and items were scored."""
    docs, balls, centres, radii, held = build_tree(docs, len(weights))
    lengths = np.sqrt(held @ (weights * weights))
    bounds = (centres @ weights + radii[:, None] * lengths) * (1 + SLACK) + 1
    bounds[lengths == 0] = 0
    scored, heap = 0, [(0.0, len(balls) - 1, np.arange(weights.shape[1]))]
    kind = float if weights.sum(axis=0).max(initial=0) * 1e6 < EXACT else np.int64
    while heap:
        _, k, items = heapq.heappop(heap)
        items = items[(bounds[k, items] >= best.scores[items, -1]) & (bounds[k, items] > 0)]
        if not len(items):
            continue
        start, end, parts = balls[k]
        for part in parts:
            heapq.heappush(heap, (-float((bounds[part, items] - best.scores[items, -1]).max()), part, items))
        if parts:
            continue
        low, high = docs.bounds[start], docs.bounds[end]
        terms, place = np.unique(docs.terms[low:high], return_inverse=True)
        leaf = np.zeros((end - start, len(terms)), kind)
        leaf[np.repeat(np.arange(end - start), np.diff(docs.bounds[start: end + 1])), place] = docs.values[low:high]
        scores = leaf @ weights[np.ix_(terms, items)].astype(kind)
        best.add(items, scores.T.astype(np.int64), docs.ids[start:end])
        scored += scores.size
    return scored


def _trees(batches: Iterator[pa.RecordBatch], documents: int, words: int) -> Iterator[Documents]:
    """Documents of successive rows, gathered until there are enough for a tree."""
    parts: list[Documents] = []
    for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
        if len(row["ids"]):
            parts.append(unpacked(row, documents, words))
        if sum(len(part.ids) for part in parts) >= TREE_DOCUMENTS:
            yield _joined(parts)
            parts = []
    if parts:
        yield _joined(parts)


def _joined(parts: list[Documents]) -> Documents:
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    return Documents(np.concatenate([part.ids for part in parts]), np.concatenate([[0], np.cumsum(sizes)]),
                     np.concatenate([part.terms for part in parts]), np.concatenate([part.values for part in parts]))


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame | None:
    vectors = stored(term_vectors(docs, items.terms), "vectors")
    documents, words = vectors.agg(F.sum("documents"), F.sum("words")).first()
    if not documents:
        return None
    frequencies = document_frequencies(vectors, len(items.terms))
    weights = items.counts * np.array([[term_weight(documents, int(n))] for n in frequencies], float)
    sent = docs.sparkSession.sparkContext.broadcast((weights, items.ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, ids = sent.value
        best = Best(weights.shape[1], top)
        for tree in _trees(batches, documents, words):
            search_tree(tree, weights, best)
        item, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in item.tolist()], pa.int64()), pa.array(best.ids[item, place]), pa.array(best.scores[item, place])],
                                         ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the top documents (doc_id, text) with a score above 0 for each item (item_id, text).

    Equal scores are ranked by id. Texts that are null or have no terms match
    nothing. Documents without an id take no part; a repeated row counts as
    another document. Items that repeat an id are one item, equal rows counted
    once; a null is an id like any other.
    """
    own = plain_columns(docs, doc_id="bigint", text="string").where("doc_id is not null")
    asked = plain_columns(items, item_id="bigint", text="string").where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        read = read_items([tuple(row) for row in rows])
        if len(read.terms):
            found.append(_search_block(own, read, top))
    found = [part for part in found if part is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
