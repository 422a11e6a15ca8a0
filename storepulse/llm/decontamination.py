"""Finding benchmark passages in training documents with a positional inverted index.

Documents are indexed in segments: each holds the terms of a run of whole
documents and, for each term, the places where it stands. A search looks up
the terms of a benchmark window in every segment, starts from the rarest, and
intersects the other lists shifted by their offsets. Segments are searched on
their own, so nothing is shuffled, frequent terms are spread over all
segments, and an index once stored serves any number of benchmarks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import plain_columns
from storepulse.llm.words import ALPHANUMERIC, hash_words, slices
from storepulse.plans.tables import work_dir

#: Consecutive words that make a match.
WINDOW = 10
#: Text that a segment covers; a longer document has one of its own.
SEGMENT_BYTES = 4 << 20
#: Benchmark items that are sent to the tasks at once; a larger benchmark is searched for in several blocks.
ITEMS_AT_ONCE = 20_000
#: Places that are followed up at once within a segment.
PLACES_AT_ONCE = 1 << 20

SEGMENT = "doc_ids array<bigint>, firsts binary, terms binary, counts binary, gaps binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Index all words of all documents; one row for each segment, stored in the shared folder.

    firsts: each document's first word in the segment, and the end of the
    last; terms: sorted word hashes; counts: places of each; gaps: the places
    of each term in turn, as differences. Null and empty texts have no words.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), SEGMENT_BYTES):
                words = hash_words(batch.column(1).slice(start, end - start), ALPHANUMERIC)
                places = np.argsort(words.hashes, kind="stable").astype(np.int32)
                ordered = words.hashes[places]
                new = np.ones(len(ordered), bool)
                new[1:] = ordered[1:] != ordered[:-1]
                at = np.flatnonzero(new)
                gaps = np.diff(places, prepend=np.int32(0))
                gaps[at] = places[at]
                blobs = (words.bounds.astype(np.int32), ordered[at], np.diff(at, append=len(ordered)).astype(np.int32), gaps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0).slice(start, end - start).to_pylist()], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in blobs)],
                    ["doc_ids", "firsts", "terms", "counts", "gaps"])

    path = work_dir(docs.sparkSession, "positions")
    plain_columns(docs, doc_id="bigint", text="string").mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(SEGMENT).parquet(path)


class Phrases(NamedTuple):
    """Windows to search for: numbers of terms, -1 beyond a short item's end."""

    terms: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[int]


def phrases(item_ids: list[int], texts: list[str | None], window: int = WINDOW) -> Phrases:
    """All windows of consecutive words; an item with fewer words is one window, one without words none."""
    words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    terms, numbers = np.unique(words.hashes, return_inverse=True)
    sizes = np.diff(words.bounds)
    each = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    items = np.repeat(np.arange(len(sizes)), each)
    starts = words.bounds[items] + np.arange(len(items)) - np.repeat(np.cumsum(each) - each, each)
    lengths = np.minimum(sizes[items], window)
    offsets = np.arange(window)
    places = np.minimum(starts[:, None] + offsets, max(0, len(numbers) - 1))
    windows = np.where(offsets < lengths[:, None], numbers[places] if len(numbers) else -1, -1)
    return Phrases(terms, windows, lengths, items, item_ids)


class Segment(NamedTuple):
    firsts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    #: Number of the term in the high half and place in the low one, sorted.
    postings: np.ndarray


def read_segment(firsts: bytes, terms: bytes, counts: bytes, gaps: bytes) -> Segment:
    counts, gaps = np.frombuffer(counts, np.int32).astype(np.int64), np.frombuffer(gaps, np.int32)
    starts, sums = np.cumsum(counts) - counts, np.cumsum(gaps, dtype=np.int64)
    places = sums - np.repeat(sums[starts] - gaps[starts], counts)
    return Segment(np.frombuffer(firsts, np.int32), np.frombuffer(terms, np.uint64), counts, np.repeat(np.arange(len(counts)), counts) << 32 | places)


def search(segment: Segment, wanted: Phrases, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in the segment and the places where they start.

    With slop, each word may stand up to so many words off its place beside the window's rarest word, in the same document.
    """
    none = np.zeros(0, np.int64)
    if not len(segment.terms) or not len(wanted.windows):
        return none, none
    at = np.minimum(np.searchsorted(segment.terms, wanted.terms), len(segment.terms) - 1)
    counts = np.where(segment.terms[at] == wanted.terms, segment.counts[at], 0)
    much = np.int64(1) << 40
    frequency = np.where(wanted.windows >= 0, counts[wanted.windows], much)
    there = np.flatnonzero(frequency.min(axis=1) > 0)
    order = np.argsort(frequency[there], axis=1, kind="stable")
    rarest = frequency[there, order[:, 0]]
    starts, found = np.cumsum(segment.counts) - segment.counts, []
    groups = np.cumsum(rarest) // PLACES_AT_ONCE
    for group in np.unique(groups):
        own = np.flatnonzero(groups == group)
        row = np.repeat(own, rarest[own])
        ramp = np.arange(len(row)) - np.repeat(np.cumsum(rarest[own]) - rarest[own], rarest[own])
        term = at[wanted.windows[there[row], order[row, 0]]]
        rare = segment.postings[starts[term] + ramp] & 0xFFFFFFFF
        start = rare - order[row, 0]
        doc = np.searchsorted(segment.firsts, rare, "right")
        lowest, highest = segment.firsts[doc - 1].astype(np.int64), segment.firsts[np.minimum(doc, len(segment.firsts) - 1)] - 1
        for k in range(1, wanted.windows.shape[1]):
            offset = order[row, k]
            number = wanted.windows[there[row], offset]
            first = at[number] << 32 | np.maximum(start + offset - slop, lowest)
            next_one = segment.postings[np.minimum(np.searchsorted(segment.postings, first), len(segment.postings) - 1)]
            fits = (number < 0) | (next_one >= first) & (next_one <= (at[number] << 32) + np.minimum(start + offset + slop, highest))
            row, start, lowest, highest = row[fits], start[fits], lowest[fits], highest[fits]
        last = start + wanted.lengths[there[row]]
        doc = np.searchsorted(segment.firsts, np.maximum(start, 0), "right") - 1
        whole = (start >= 0) & (last <= segment.firsts[np.minimum(doc + 1, len(segment.firsts) - 1)])
        found.append((there[row[whole]], start[whole]))
    return tuple(np.concatenate([x[k] for x in found]) if found else none for k in (0, 1))


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Overlapping or touching spans as one."""
    spans: list[dict[str, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return spans


FOUND = "segment bigint, row int, doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<bigint>"


def _matches(index: DataFrame, wanted: Phrases, slop: int) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(wanted)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for number, doc_ids, *blobs in zip(*(x.to_pylist() for x in batch.columns)):
                segment = read_segment(*blobs)
                window, start = search(segment, wanted, slop)
                firsts = segment.firsts.astype(np.int64)
                doc = np.searchsorted(firsts, start, "right") - 1
                spans: list[list] = [[] for _ in doc_ids]
                items: list[list] = [[] for _ in doc_ids]
                for k in np.unique(doc):
                    own = doc == k
                    spans[k] = _joined(start[own] - firsts[k], start[own] - firsts[k] + wanted.lengths[window[own]])
                    items[k] = sorted({wanted.item_ids[i] for i in wanted.items[window[own]]})
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(np.diff(firsts)),
                     pa.array(spans, kinds), pa.array(items, pa.list_(pa.int64()))],
                    ["segment", "row", "doc_id", "n_words", "spans", "items"])

    return index.select(F.monotonically_increasing_id().alias("segment"), *index.columns).mapInArrow(match, FOUND)


def find_items(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """doc_id, n_words, spans (from word, to word) inside occurring windows, items that these come from.

    One row for each indexed row, found or not. Items without an id are left out.
    """
    items = plain_columns(benchmark, item_id="bigint", text="string").where("item_id is not null")
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    parts = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        parts.append(_matches(index, phrases([r[0] for r in rows], [r[1] for r in rows], window), slop))
    if blocks == 1:
        return parts[0].drop("segment", "row")
    return (reduce(DataFrame.unionByName, parts).groupBy("segment", "row")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("segment", "row"))


def words_in_spans(spans):
    """Words that lie in any span of the column, each once."""
    def add(done, span):
        start = F.greatest(span["start"], done["upto"])
        return F.struct((done["n"] + F.greatest(span["end"] - start, F.lit(0))).alias("n"), F.greatest(span["end"], done["upto"]).alias("upto"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("n"), zero.alias("upto")), add)["n"]
