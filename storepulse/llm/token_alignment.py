"""Aligning the tokens of two tokenizers, with corpus-wide counts of linked pairs.

Both tokenizers cut the same bytes, so each token is a byte range, and tokens
whose ranges overlap are linked. How many documents link a pair of ids is
counted outside of memory:

Tasks turn segments of documents into records of a pair and a document. The
distinct pairs of a segment, with how many of its documents have each, are cut
into radix partitions by the first side's id and become sorted, compressed runs.
Runs travel to their partition, where a heap merges them, by the first side's id,
into one; many runs take several passes. In a merged run all pairs of an id of
the first side are neighbours, which gives the highest count among them. Each
segment's runs then pass by the merged one and take the counts home, where the
segment's records, which never travelled, add them up for each document.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.byte_bpe import SPLIT_PATTERN
from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import slices

#: Text bytes of a segment. A longer text is a segment of its own.
SEGMENT_BYTES = 4 << 20
#: Distinct chunks kept encoded in a task; beyond, it starts anew, which costs time only.
MOST_CHUNKS = 400_000
#: Parts that the first side's ids are dealt over.
PARTITIONS = 32
#: Runs merged at once.
FAN_IN = 64
#: Segments that read the same copy of a merged run.
READERS = 1024

SEGMENTS = "segment bigint, part int, keys binary, counts binary, records binary, docs binary"


def default_paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_characters() -> dict[str, int]:
    """The bytes behind the characters of byte-level vocabularies: printable ones stand for themselves, others for the next free ones."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Byte-level BPE of a space and the text, special tokens taken as plain text, and pieces of the text, before which the model puts a space.

    Ids of a space and what follows up to the next one are remembered. Tokens of
    neither side reach over its start. Only white space after a space may belong
    to the same token, so where a text has such, its white space isn't cut, nor
    is a space at its end.
    """

    def __init__(self, settings: str, model: bytes) -> None:
        of = _byte_characters()
        ranks = {bytes(map(of.__getitem__, token)): key for token, key in json.loads(settings)["model"]["vocab"].items()}
        self.one = [b""] * (1 + max(ranks.values()))
        for token, key in ranks.items():
            self.one[key] = token
        self.encode = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(key) for key in range(self.model.get_piece_size())]
        self.two = [bytes([int(name[3:5], 16)]) if self.model.is_byte(key) else name.replace("▁", " ").encode() for key, name in enumerate(names)]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.spaced = re.compile(r" (?!\S)").search
        self.cut = re.compile(r"(?<=\S)(?= .)", re.DOTALL).split
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.odd: set[str] = set()

    def _learn(self, chunks: list[str]) -> None:
        for chunk, two in zip(chunks, self.model.encode([chunk[1:] for chunk in chunks], num_threads=1)):
            one, spelled = self.encode(chunk), chunk.encode()
            if b"".join(map(self.one.__getitem__, one)) != spelled or b"".join(map(self.two.__getitem__, two)) != spelled:
                self.odd.add(chunk)
            self.known[0][chunk], self.known[1][chunk] = array("i", one).tobytes(), array("i", two).tobytes()

    def _chunks(self, text: str) -> list[str]:
        text = " " + text
        return self.cut(text) if "\0" in text or self.spaced(text) else text.replace(" ", "\0 ").split("\0")[1:]

    def ids(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of all texts; texts that a side doesn't spell have none."""
        if len(self.known[0]) > MOST_CHUNKS:
            self.known, self.odd = ({}, {}), set()
        parts = [self._chunks(text) if text else [] for text in texts]
        self._learn(list(set().union(*parts).difference(self.known[0])))
        parts = [chunks if self.odd.isdisjoint(chunks) else [] for chunks in parts]
        one, two = ([np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32) for chunks in parts] for known in self.known)
        return one, two


def _packed(values: np.ndarray) -> bytes:
    """By byte planes, which compress well."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _values(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rising(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=0))


def _risen(data: bytes) -> np.ndarray:
    return np.cumsum(_values(data, np.int64))


class Aligned:
    """The tokens of many texts on one line of bytes."""

    def __init__(self, texts: list[str | None], tokenizers: Tokenizers) -> None:
        sides = tokenizers.ids(texts)
        self.counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in sides]
        self.ids = [np.concatenate(ids) if ids else np.zeros(0, np.int32) for ids in sides]
        self.ends = [np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))[ids]) for pieces, ids in zip((tokenizers.one, tokenizers.two), self.ids)]
        self.text = np.repeat(np.arange(len(texts)), self.counts[0])
        # A group ends where tokens of both sides do, so also with each text.
        at = np.searchsorted(self.ends[1], self.ends[0])
        self.last_one = np.flatnonzero(self.ends[1][at] == self.ends[0]) if len(at) else at
        self.last_two = at[self.last_one]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all overlapping tokens on both sides."""
        starts = np.concatenate([[0], self.ends[0][:-1]])[: len(self.ends[0])]
        first, last = np.searchsorted(self.ends[1], starts, "right"), np.searchsorted(self.ends[1], self.ends[0])
        each = last - first + 1
        before = np.cumsum(each) - each
        return np.repeat(np.arange(len(each)), each), np.arange(int(each.sum())) + np.repeat(first - before, each)

    def group_digests(self, names: list[list[bytes]]) -> list[str]:
        """SHA-256 of each text's groups; names has each side's ids with a comma, then with what ends the side's part of a group."""
        shown, order = [], np.zeros(len(self.ids[0]) + len(self.ids[1]), np.int32)
        # Before a token stand those of its own side and, of the other side, all of earlier groups (and of its own, for the second side).
        before = np.concatenate([[0], self.last_two + 1]), self.last_one + 1
        for side, last in enumerate((self.last_one, self.last_two)):
            codes = self.ids[side] + np.int32(side * len(names[0]))
            codes[last] += len(names[side]) // 2
            order[np.arange(len(codes)) + np.repeat(before[side][: len(last)], np.diff(last, prepend=-1))] = codes
        every, at = names[0] + names[1], 0
        for n in (self.counts[0] + self.counts[1]).tolist():
            shown.append(hashlib.sha256(b"".join(map(every.__getitem__, order[at: at + n].tolist()))[:-1]).hexdigest() if n else "")
            at += n
        return shown


def _side_names(size: int, end: str) -> list[bytes]:
    return [f"{key}{mark}".encode() for mark in (",", end) for key in range(size)]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in SEGMENTS.split(", ")])


def linked_pairs(docs: DataFrame, settings: str, model: bytes) -> DataFrame:
    """For each segment, a sorted run of its distinct pairs per partition, and one row with its documents and records."""
    sent = docs.sparkSession.sparkContext.broadcast((settings, model))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*sent.value)
        names = [_side_names(len(tokenizers.one), "|"), _side_names(len(tokenizers.two), ";")]
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column(1), SEGMENT_BYTES):
                lines = Aligned(batch.column(1).slice(start, end - start).to_pylist(), tokenizers)
                left, right = lines.links()
                own = len(lines.counts[0])
                pairs = lines.ids[0][left].astype(np.int64) << 32 | lines.ids[1][right]
                keys, key = np.unique(pairs, return_inverse=True)
                records, links = np.unique(key * own + lines.text[left], return_counts=True)
                counts = np.bincount(records // own, minlength=len(keys))
                part = (keys >> 32) % PARTITIONS
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(PARTITIONS + 1))
                runs = [(segment, k, _rising(keys[at]), _packed(counts[at].astype(np.int32)), None, None)
                        for k in range(PARTITIONS) for at in [order[cuts[k]: cuts[k + 1]]] if len(at)]
                ids = batch.column(0).slice(start, end - start).to_pylist()
                groups = np.bincount(lines.text[lines.last_one], minlength=own)
                about = {"doc_id": ids, "n_a": lines.counts[0].tolist(), "n_b": lines.counts[1].tolist(), "n_groups": groups.tolist(),
                         "n_links": np.bincount(lines.text[left], minlength=own).tolist(), "groups_sha256": lines.group_digests(names)}
                runs.append((segment, -1, _packed(counts[order].astype(np.int32)), _packed(links[_of_keys(order, counts)].astype(np.int32)),
                             _packed((records % own)[_of_keys(order, counts)].astype(np.int32)), zstandard.compress(json.dumps(about).encode(), 1)))
                segment += 1
                yield _rows(runs)

    return docs.mapInArrow(link, SEGMENTS)


def _of_keys(order: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of the records of keys taken in an order, where each key has so many."""
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def merged_run(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of all pairs with their counts added up; a heap takes the runs' pairs, one id of the first side at a time."""
    heap, cuts = [], []
    for k, (keys, _) in enumerate(runs):
        cuts.append([*np.flatnonzero(np.diff(keys >> 32, prepend=-1)).tolist(), len(keys)])
        if len(keys):
            heap.append((int(keys[0] >> 32), k, 0))
    heapq.heapify(heap)
    found = []
    while heap:
        side, same = heap[0][0], []
        while heap and heap[0][0] == side:
            _, k, block = heap[0]
            start, end = cuts[k][block: block + 2]
            same.append((runs[k][0][start:end], runs[k][1][start:end]))
            if end < len(runs[k][0]):
                heapq.heapreplace(heap, (int(runs[k][0][end] >> 32), k, block + 1))
            else:
                heapq.heappop(heap)
        keys, place = np.unique(np.concatenate([x for x, _ in same]), return_inverse=True)
        found.append((keys, np.bincount(place, np.concatenate([x for _, x in same])).astype(np.int64)))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *(x for x, _ in found)]), np.concatenate([none, *(x for _, x in found)])


def _grouped(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    rows = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
    return groupby(rows, key=lambda row: tuple(row[name] for name in names))


def count_pairs(runs: DataFrame, segments: int) -> DataFrame:
    """Merge the runs of each partition, FAN_IN at a time, until each has one."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, group), rows in _grouped(batches, "part", "segment"):
            keys, counts = merged_run([(_risen(row["keys"]), _values(row["counts"], np.int64 if row["docs"] else np.int32)) for row in rows])
            yield _rows([(group, part, _rising(keys), _packed(counts), None, b"merged")])

    groups = segments
    while True:
        groups = math.ceil(groups / FAN_IN)
        dealt = runs.withColumn("segment", F.pmod(F.xxhash64("segment"), F.lit(groups)))
        runs = stored(dealt.repartition("part", "segment").sortWithinPartitions("part", "segment").mapInArrow(merge, SEGMENTS), "runs")
        if groups == 1:
            return runs


def _counts_home(runs: DataFrame, counted: DataFrame, segments: int) -> DataFrame:
    """For each run of a segment, its pairs' counts over all documents, and whether these are the highest of their first id."""
    copies = math.ceil(segments / READERS)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, _), rows in _grouped(batches, "part", "copy"):
            first = next(rows)
            keys, counts = _risen(first["keys"]), _values(first["counts"], np.int64)
            side = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
            highest = counts == np.repeat(np.maximum.reduceat(counts, side), np.diff(side, append=len(keys)))
            for row in rows:
                at = np.searchsorted(keys, _risen(row["keys"]))
                yield _rows([(row["segment"], part, _packed(counts[at]), _packed(highest[at]), None, None)])

    tables = counted.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn("turn", F.lit(0))
    asked = runs.withColumn("copy", F.pmod(F.xxhash64("segment"), F.lit(copies)).cast("int")).withColumn("turn", F.lit(1)).withColumn("counts", F.lit(None).cast("binary"))
    return tables.unionByName(asked).repartition("part", "copy").sortWithinPartitions("part", "copy", "turn").mapInArrow(answer, SEGMENTS)


ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in _grouped(batches, "segment"):
        first = next(rows)
        about = json.loads(zstandard.decompress(first["docs"]))
        sizes, links, docs = (_values(first[name], np.int32) for name in ("keys", "counts", "records"))
        n_best, count_sum, at, record = np.zeros(len(about["doc_id"]), np.int64), np.zeros(len(about["doc_id"]), np.int64), 0, 0
        for row in rows:
            counts, highest = _values(row["keys"], np.int64), _values(row["counts"], np.bool_)
            own = sizes[at: at + len(counts)]
            at += len(counts)
            held = slice(record, record := record + int(own.sum()))
            np.add.at(n_best, docs[held], np.repeat(highest, own) * links[held])
            np.add.at(count_sum, docs[held], np.repeat(counts, own) * links[held])
        columns = {**about, "n_best": n_best, "count_sum": count_sum}
        names = [x.split()[0] for x in ALIGNED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(columns[x], pa.string() if x == "groups_sha256" else pa.int64()) for x in names], names)


def align_tokens(docs: DataFrame, settings: str, model: bytes) -> DataFrame:
    """Each document's tokens on both sides, their groups and links, and how common its linked pairs are.

    settings is the JSON text of a byte-level BPE tokenizer, model a
    SentencePiece model. Returns doc_id, n_a, n_b, n_groups (tokens between byte
    offsets where both sides end one), n_links, n_best (links whose pair is the
    most common one of its first id, ties included), count_sum (over links, how
    many documents link the pair) and groups_sha256. Null and empty texts, and
    those that a side can't spell, have no tokens. A repeated row counts as
    another document; rows without an id stay.
    """
    found = stored(linked_pairs(plain_columns(docs, doc_id="bigint", text="string"), settings, model), "segments")
    homes, runs = found.where("part < 0"), found.where("part >= 0")
    segments = homes.count()
    if runs.isEmpty():
        answers = runs
    else:
        answers = _counts_home(runs, count_pairs(runs, segments), segments)
    return homes.unionByName(answers).repartition("segment").sortWithinPartitions("segment", "part").mapInArrow(_added_up, ALIGNED)
