"""Byte-level BPE encoding and decoding by replaying the merges of a rank file.

The words of many texts are encoded together. An inverted index leads from
the merges to the positions of their token pairs in all words not seen
before, and the merges are applied in rank order over that index, updating
only the neighbours of merged tokens. Each distinct word is encoded once per task;
texts are then put together from the words' ids. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import plain_columns
from storepulse.llm.words import slices

#: How the public rank files expect texts to be split before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct chunks kept encoded in a task; beyond, it starts anew, which costs time only.
MOST_CHUNKS = 600_000
#: Words whose merges are replayed together.
WORDS_AT_ONCE = 1 << 15
#: Ranks that share one entry of the index.
RANKS_AT_ONCE = 512


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a .tiktoken file, by id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted, each once."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


class MergeReplay:
    """Encodes sets of distinct words with one vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {self.ranks[token[:k]] << 32 | self.ranks[token[k:]]: rank for token, rank in self.ranks.items()
                 for k in range(1, len(token)) if token[:k] in self.ranks and token[k:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int32)
        self.none = len(tokens)  # the rank of a pair that doesn't merge

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs merge into."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.merged[at], np.int32(self.none))

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the lowest-ranked, then leftmost pair of one word again and again."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, self.none), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.none:
                break
            parts[k: k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[x] for x in parts]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after the other, and where each word's ids start and the last end."""
        parts = [self._encode(words[k: k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        return np.concatenate([ids for ids, _ in parts]), np.cumsum(np.concatenate([[0], *(lengths for _, lengths in parts)]))

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words and how many each word has.

        The index holds positions by the rank that their pair merges into, in
        runs of RANKS_AT_ONCE ranks. Within a run, each word applies its
        lowest rank first, wherever it occurs, and enters its new pairs.
        """
        text = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths + 1)
        ends = np.cumsum(lengths + 1) - 1
        token = np.full(len(word), -1, np.int32)  # a word ends in -1, which merges with nothing
        inner = np.ones(len(word), bool)
        inner[ends] = False
        token[inner] = self.bytes[text]
        after, before = np.arange(1, len(word) + 1, dtype=np.int32), np.arange(-1, len(word) - 1, dtype=np.int32)
        rank = np.full(len(word), self.none, np.int32)
        rank[:-1] = self._rank(token[:-1], token[1:])
        index: list[list[np.ndarray]] = [[] for _ in range(0, self.none + 1, RANKS_AT_ONCE)]
        self._enter(index, np.flatnonzero(rank < self.none).astype(np.int32), rank)
        anew: list[np.ndarray] = []
        for k, places in enumerate(index):
            most = min((k + 1) * RANKS_AT_ONCE, self.none)
            found = np.concatenate(places) if places else np.zeros(0, np.int32)
            while len(found := _distinct(found[rank[found] < most])):
                ranks, of = rank[found], word[found]
                starts = np.flatnonzero(np.diff(of, prepend=-1))
                lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(of)))
                left = found[ranks == lowest]
                order = np.arange(len(left))
                chained = np.zeros(len(left), bool)
                chained[1:] = after[left[:-1]] == left[1:]  # of overlapping pairs, every other one merges
                left = left[(order - np.maximum.accumulate(np.where(chained, 0, order))) % 2 == 0]
                right, ranks = after[left], rank[left]
                token[left], token[right], rank[right] = ranks, -2, self.none
                after[left] = after[right]
                before[after[left]] = left
                rank[left] = self._rank(ranks, token[after[left]])
                last = before[left]
                inside = last >= 0
                last = last[inside]
                rank[last] = self._rank(token[last], token[left[inside]])
                anew += [word[left[rank[left] < ranks]], word[last[rank[last] < ranks[inside]]]]
                touched = np.concatenate([left, last])
                self._enter(index, touched[rank[touched] >= most], rank)
                found = np.concatenate([found, touched])
            index[k] = []
        kept = token >= 0
        ids, lengths = token[kept], np.bincount(word[kept], minlength=len(words))
        odd = set(np.concatenate(anew).tolist()) if anew else ()
        if odd:  # a merge made a pair of lower rank than its own, which comes before others of that rank
            ends = np.cumsum(lengths)
            parts = [self.encode_word(words[i]) if i in odd else ids[ends[i] - lengths[i]: ends[i]] for i in range(len(words))]
            ids, lengths = np.concatenate(parts), np.array([*map(len, parts)])
        return ids, lengths

    def _enter(self, index: list[list[np.ndarray]], places: np.ndarray, rank: np.ndarray) -> None:
        runs = rank[places] // RANKS_AT_ONCE
        order = np.argsort(runs, kind="stable")
        places, runs = places[order], runs[order]
        cuts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(runs)]):
            index[runs[start]].append(places[start:end])


class TextEncoder:
    """Encodes texts, remembering the ids of their chunks.

    A chunk is a space and what follows up to the next one. No match of the
    split pattern reaches over its start, unless white space stands on both
    sides of a space; such texts are split as a whole.
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.replay = MergeReplay(tokens)
        self.whole = re.compile(r"\s (?:\s|\Z)|\0").search
        self.codes: dict[str, int] = {}
        self.ids: list[bytes] = []

    def chunks(self, text: str) -> list[str]:
        return self.replay.split(text) if self.whole(text) else text.replace(" ", "\0 ").split("\0")

    def encode(self, column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
        """The ids of all texts, as little-endian 32-bit integers, in runs that start at the given row."""
        if len(self.codes) > MOST_CHUNKS:
            self.codes, self.ids = {}, []
        runs = []
        for start, end in slices(column, 1 << 21):
            texts = [self.chunks(text or "") for text in column.slice(start, end - start).to_pylist()]
            for chunk in set().union(*texts).difference(self.codes):
                self.codes[chunk] = len(self.codes)
            runs.append((start, [np.fromiter(map(self.codes.__getitem__, x), np.int32, len(x)) for x in texts]))
        self._learn(list(islice(self.codes, len(self.ids), None)))
        for start, texts in runs:
            yield start, [b"".join(map(self.ids.__getitem__, x.tolist())) for x in texts]

    def _learn(self, chunks: list[str]) -> None:
        words: list[str] = []
        firsts = []
        for chunk in chunks:
            firsts.append(len(words))
            if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
                words.append(chunk)  # letters only are one match
            else:
                words += self.replay.split(chunk)
        if words:
            ids, bounds = self.replay.encode([word.encode() for word in words])
            data, cuts = ids.astype("<u4").tobytes(), (4 * bounds[[*firsts, len(words)]]).tolist()
            self.ids += [data[start:end] for start, end in zip(cuts, cuts[1:])]
        else:
            self.ids += [b""] * len(chunks)


def encode_texts(docs: DataFrame, tokens: list[bytes], decode: bool = False) -> DataFrame:
    """doc_id, ids: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    With decode, also the column decoded: the bytes that the ids stand for.
    A null text is an empty one and has no ids. Rows stay as they are,
    repeated ones too. A task needs memory for its longest text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary.value)
        for batch in batches:
            for start, ids in encoder.encode(batch.column(1)):
                columns = [batch.column(0).slice(start, len(ids)), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([decoded_bytes(x, vocabulary.value) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return plain_columns(docs, doc_id="bigint", text="string").mapInArrow(
        encode, "doc_id bigint, ids binary" + ", decoded binary" * decode)


def decoded_bytes(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_texts(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """doc_id, text of encoded texts (doc_id, ids); a null gives a null."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else decoded_bytes(x, vocabulary.value).decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return plain_columns(encoded, doc_id="bigint", ids="binary").mapInArrow(decode, "doc_id bigint, text string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the decoded bytes."""
    return encoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
