"""Reversible removal of lines that many documents repeat.

An exact table counts, for every long line, the documents that hold it. Next
to it stands one cuckoo filter per shard of line keys, holding the keys that
are repeated often enough to be removed. Filters answer "surely not repeated"
for most lines of a document without a lookup in the exact table, and unlike
Bloom filters they can forget a key, so documents can be inserted and deleted
at any time and the next clean-up gives what a fresh index would give.

Lines are compared by key: white space around the line is dropped and ASCII
capitals are lowered. Keys shorter than ``min_chars`` code points are never
removed. A key held by ``min_docs`` documents or more keeps its lines only in
the document with the largest id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import WHITE_SPACE, text_buffer

MIN_CHARS = 20
MIN_DOCS = 3
#: Keys meant for one filter; it sets the number of shards.
KEYS_PER_SHARD = 50_000
#: Filters are sent to all tasks only while they are smaller than this together; beyond, every line asks the exact table.
BROADCAST_BYTES = 32 << 20

_SLOTS = 4
_KICKS = 500


class CuckooFilter:
    """Set of 64-bit hashes with 16-bit fingerprints, four to a bucket.

    ``might_hold`` never misses a key that was added and not removed; it
    errs on about one in ten thousand others. Removing a key that was never
    added may remove another one, so callers remove only what the exact
    table says was there.
    """

    def __init__(self, capacity: int, table: np.ndarray | None = None) -> None:
        buckets = 1 << max(1, math.ceil(math.log2(max(1, capacity) / (0.85 * _SLOTS))))
        self.table = np.zeros((buckets, _SLOTS), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(0, np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return (bucket ^ (mark.astype(np.int64) * 0x5BD1E995)) & (len(self.table) - 1)

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the filter is too full to take them all."""
        table = self.table
        rng = np.random.default_rng(len(table))
        for mark, first, other in zip(*self._places(keys), strict=True):
            for bucket in (first, other):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    break
            else:
                bucket = other
                for _ in range(_KICKS):
                    slot = rng.integers(_SLOTS)
                    mark, table[bucket, slot] = table[bucket, slot], mark
                    bucket = self._other(bucket, mark)
                    free = np.flatnonzero(table[bucket] == 0)
                    if len(free):
                        table[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        for mark, first, other in zip(*self._places(keys), strict=True):
            for bucket in (first, other):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        marks, first, other = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[other] == marks[:, None])).any(axis=1)


class LineIndex(NamedTuple):
    """What is known of the lines of all documents inserted and not deleted.

    references: key, doc_id, one row for each document and long line key.
    counts: key, n_docs, keeper (the largest doc_id that holds the key).
    filters: shard, bits, one cuckoo filter for the keys of a shard that min_docs documents hold.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int = MIN_CHARS
    min_docs: int = MIN_DOCS


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line; None if it is too short to be removed."""
    key = line.strip(WHITE_SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _low_half(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS, filters=None, shards: int = 1) -> DataFrame:
    """The long line keys of every document, each once a row: key, doc_id.

    With broadcast filters, only the keys that these might hold. A document
    without an id has no references.
    """
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {shard: CuckooFilter.from_bytes(bits) for shard, bits in filters.value} if filters else {}
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            ids, keys = [], []
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                found = {line_key(x, min_chars) for x in data[at[i]: at[i + 1]].tobytes().split(b"\n")} - {None}
                if doc_id is not None:
                    keys += found
                    ids += [doc_id] * len(found)
            if filters and keys:
                low = _low_half(keys)
                shard, hit = (low % np.uint64(shards)).astype(np.int64), np.zeros(len(keys), bool)
                for s in np.unique(shard):
                    if s in tables:
                        hit[shard == s] = tables[s].might_hold(_spread(low[shard == s]))
                ids, keys = [ids[i] for i in np.flatnonzero(hit)], [keys[i] for i in np.flatnonzero(hit)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

    return plain_columns(docs, doc_id="bigint", text="string").mapInArrow(keys_of, "key binary, doc_id bigint")


def _spread(low: np.ndarray) -> np.ndarray:
    """Filter hashes that do not follow from the shard."""
    return low * np.uint64(0x9E3779B97F4A7C15) ^ (low >> np.uint64(29))


def count_references(references: DataFrame) -> DataFrame:
    """key, n_docs (documents that hold it, a repeated document once), keeper."""
    return references.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))


def _with_shard(keys: DataFrame, shards: int) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = _low_half(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array((low % np.uint64(shards)).astype(np.int32)), pa.array(_spread(low).view(np.int64)), batch.column(1)],
                ["shard", "hash", "added"])

    return keys.select("key", "added").mapInArrow(add, "shard int, hash bigint, added boolean")


def _changed_filter(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard after keys became repeated (added) or ceased to be."""
    shard = int((changes if len(changes) else old)["shard"].iloc[0])
    hashes = changes["hash"].to_numpy(np.int64).view(np.uint64)
    gone, new = hashes[~changes["added"].to_numpy(bool)], hashes[changes["added"].to_numpy(bool)]
    bits = CuckooFilter.from_bytes(old["bits"].iloc[0]) if len(old) else CuckooFilter(max(KEYS_PER_SHARD * 3 // 2, len(new)))
    bits.remove(gone)
    if not bits.add(new):
        raise ValueError(f"the line filter of shard {shard} is full; rebuild the index with more shards")
    return pd.DataFrame({"shard": [shard], "bits": [bits.to_bytes()]})


def _change_filters(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """changes: key, added. Keys are spread evenly over shards, so each group is bounded."""
    return filters.groupBy("shard").cogroup(_with_shard(changes, shards).groupBy("shard")).applyInPandas(
        _changed_filter, "shard int, bits binary")


def build_index(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
    """Index the lines of all given documents.

    Nulls and empty texts hold one empty line, which is never removed.
    """
    spark = docs.sparkSession
    references = line_references(docs, min_chars)
    counts = stored(count_references(references), "line-counts")
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = max(1, math.ceil(repeated.count() / KEYS_PER_SHARD))
    none = spark.createDataFrame([], "shard int, bits binary")
    filters = stored(_change_filters(none, repeated.withColumn("added", F.lit(True)), shards), "line-filters")
    return LineIndex(references, counts, filters, shards, min_chars, min_docs)


def _recounted(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with other references, where only the touched keys can have changed."""
    references = stored(references, "line-references")
    new = count_references(references.join(touched, "key", "left_semi"))
    old = index.counts.join(touched, "key", "left_semi")
    counts = stored(index.counts.join(touched, "key", "left_anti").unionByName(new), "line-counts")
    was, now = (x.where(F.col("n_docs") >= index.min_docs).select("key") for x in (old, counts.join(touched, "key", "left_semi")))
    changes = (now.join(was, "key", "left_anti").withColumn("added", F.lit(True))
               .unionByName(was.join(now, "key", "left_anti").withColumn("added", F.lit(False))))
    filters = stored(_change_filters(index.filters, changes, index.shards), "line-filters")
    return index._replace(references=references, counts=counts, filters=filters)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Add documents; only the counts and filters of their own lines change."""
    new = stored(line_references(docs, index.min_chars), "line-references")
    return _recounted(index, index.references.unionByName(new), new.select("key").distinct())


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Take documents out again, given a table with their doc_id."""
    ids = plain_columns(doc_ids, doc_id="bigint").distinct()
    touched = stored(index.references.join(ids, "doc_id", "left_semi").select("key").distinct(), "line-keys")
    return _recounted(index, index.references.join(ids, "doc_id", "left_anti"), touched)


def removed_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """doc_id and the keys of the lines that it loses; only documents that lose lines."""
    size = index.filters.agg(F.sum(F.length("bits"))).first()[0] or 0
    filters = None
    if size <= BROADCAST_BYTES:
        filters = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in index.filters.collect()])
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    return (line_references(docs, index.min_chars, filters, index.shards)
            .join(repeated, "key").where("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("removed")))


def clean_lines(docs: DataFrame, index: LineIndex, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, text without the removed lines, n_lines before, n_dropped, and kept: a struct of the columns to keep.

    Every input row gives one row, a repeated one too. A null text counts as
    one empty line and comes back as an empty text.
    """
    min_chars = index.min_chars

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffer(batch.column(1))
            texts, totals, dropped = [], [], []
            for i, removed in enumerate(batch.column(3).to_pylist()):
                text = data[at[i]: at[i + 1]].tobytes()
                lines = kept = text.split(b"\n")
                if removed:
                    gone = set(removed)
                    kept = [x for x in lines if line_key(x, min_chars) not in gone]
                    text = b"\n".join(kept)
                texts.append(text)
                totals.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), batch.column(2)],
                ["doc_id", "text", "n_lines", "n_dropped", "kept"])

    rest = F.struct(*(F.col(f"`{name}`") for name in keep)) if keep else F.lit(None).cast("boolean")
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), rest.alias("kept"))
    schema = f"doc_id bigint, text string, n_lines bigint, n_dropped bigint, kept {own.schema['kept'].dataType.simpleString()}"
    cleaned = own.join(removed_lines(docs, index).hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, schema)
    return cleaned if keep else cleaned.drop("kept")
