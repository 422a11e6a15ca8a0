"""BPE with word ends by a deterministic automaton compiled from the merges.

The automaton reads tokens and accepts just the sequences that the merges
produce. It starts with one state in which every symbol may follow every other,
and takes the merges in order. The gadget for "a and b become c" adds an arc c
wherever a could be followed by b, which leads where b led, and sends the arcs
of a to a copy of their state without an arc b.

A state is stored by the arcs that it lacks. Tokens are numbered so that each
stands before the tokens that begin with it, the youngest first. The arcs lost
in one gadget, b and all younger tokens that begin with b, are then one range of
numbers, and a state is a short sorted list of ranges.

Each prefix of a word has one accepted sequence. So a word is encoded from left
to right: follow the symbols through the tokens' prefixes and take the longest
token that the state has an arc for, or a shorter one where that leads nowhere.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm.storage import plain_columns
from storepulse.llm.words import slices

#: Distinct chunks kept encoded in a process; beyond, it starts anew, which costs time only.
MOST_CHUNKS = 800_000
#: Text bytes encoded together.
SLICE_BYTES = 1 << 21


class Automaton(NamedTuple):
    """Transition tables; tokens are named by their ids."""

    #: What each arc emits when ids are decoded.
    labels: list[str]
    #: Each token's number among the arcs.
    places: list[int]
    #: The state that a token's arc leads to: its ranges are bounds[first[token]: last[token]].
    first: list[int]
    last: list[int]
    bounds: array
    #: From a prefix and a symbol to the longer prefix, each named by its number times the number of tokens.
    steps: dict[int, int]
    #: The tokens that prefixes are.
    ends: dict[int, int]


def read_tokenizer(path: str) -> dict:
    """The parsed JSON file of a tokenizer that marks word ends."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _numbered(merges: list[tuple[int, int, int]], size: int) -> tuple[array, array]:
    """Places of the tokens in an order in which each stands before those that begin with it, and where the last of these ends."""
    longer: list[list[int]] = [[] for _ in range(size)]
    begun = bytearray(size)
    for left, _, token in merges:
        longer[left].append(token)
        begun[token] = 1
    places, ends, place = array("i", bytes(4 * size)), array("i", bytes(4 * size)), 0
    for root in range(size):
        stack = [] if begun[root] else [root]
        while stack:
            token = stack.pop()
            if token < 0:
                ends[~token] = place
                continue
            places[token] = place
            place += 1
            stack.append(~token)
            stack += longer[token]  # the youngest is taken first
    return places, ends


def _without(ranges: list[int], start: int, end: int) -> list[int]:
    """Ranges with one more, which overlaps none of them."""
    at = bisect_right(ranges, start)
    before, after = ranges[:at], ranges[at:]
    if before and before[-1] == start:
        before.pop()
    else:
        before.append(start)
    if after and after[0] == end:
        return before + after[1:]
    return before + [end] + after


def compile_merges(vocabulary: dict[str, int], merges: list[tuple[str, str]], specials: dict[str, int]) -> Automaton:
    """Build the automaton by one gadget for each merge, in order.

    A merge of tokens that can't stand side by side any more never applies,
    and its token has no arcs.
    """
    size = 1 + max([*vocabulary.values(), *specials.values()])
    labels = [""] * size
    for label, token in [*vocabulary.items(), *specials.items()]:
        labels[token] = label
    rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
    if len({token for _, _, token in rules}) < len(rules):
        raise ValueError("two merges make the same token")
    places, ends = _numbered(rules, size)
    states: list[list[int]] = [[]] * size
    youngest = array("i", [-1]) * size
    made = {token for _, _, token in rules}
    spelled: dict[int, tuple[int, ...]] = {token: (token,) for token in vocabulary.values() if token not in made}
    for left, right, token in rules:
        if left not in spelled or right not in spelled or bisect_right(states[left], places[right]) & 1:
            continue
        spelled[token] = spelled[left] + spelled[right]
        states[token] = states[right]
        states[left] = _without(states[left], places[right], places[youngest[right]] if youngest[right] >= 0 else ends[right])
        youngest[left] = token
    first, last, bounds, stored = [], [], array("i"), {}
    for ranges in states:
        if id(ranges) not in stored:
            stored[id(ranges)] = len(bounds)
            bounds.extend(ranges)
        first.append(stored[id(ranges)])
        last.append(stored[id(ranges)] + len(ranges))
    steps: dict[int, int] = {}
    whole: dict[int, int] = {}
    for token, symbols in spelled.items():
        prefix = 0
        for symbol in symbols:
            prefix = steps.setdefault(prefix + symbol, (len(steps) + 1) * size)
        whole[prefix] = token
    return Automaton(labels, places.tolist(), first, last, bounds, steps, whole)


def accepted_tokens(automaton: Automaton, symbols: list[int]) -> list[int]:
    """The only accepted sequence of tokens that spells the symbols.

    From each place the longest token that the state has an arc for is tried
    first. A place from which no token leads on is left for good, as only one
    accepted sequence leads to it.
    """
    _, places, first, last, bounds, steps, ends = automaton
    found, starts, left = [], [], set()
    start, tokens = 0, None
    while start < len(symbols):
        if tokens is None:  # all tokens that the symbols go on with
            tokens, prefix, end = [], 0, start
            for symbol in symbols[start:]:
                prefix = steps.get(prefix + symbol)
                if prefix is None:
                    break
                end += 1
                if prefix in ends:
                    tokens.append((end, ends[prefix]))
        low, high = (first[found[-1]], last[found[-1]]) if found else (0, 0)  # the first state lacks no arc
        while tokens:
            end, token = tokens.pop()
            if end not in left and not (bisect_right(bounds, places[token], low, high) - low) & 1:
                starts.append((start, tokens))
                found.append(token)
                start, tokens = end, None
                break
        else:
            left.add(start)
            found.pop()
            start, tokens = starts.pop()
    return found


class WordEncoder:
    """Encodes texts, remembering the ids of all that stood between white space."""

    #: White space of the tokenizer that str.split() knows too; it also splits at four control characters.
    white = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
    control = re.compile("[\x1c-\x1f]").search

    def __init__(self, automaton: Automaton, settings: dict) -> None:
        self.automaton = automaton
        plain = Tokenizer.from_str(json.dumps({**settings, "model": {**settings["model"], "vocab": {}, "merges": []}, "added_tokens": []}))
        self.normalize, self.split = plain.normalizer.normalize_str, plain.pre_tokenizer.pre_tokenize_str
        self.suffix = settings["model"]["end_of_word_suffix"]
        self.symbols = {label: token for token, label in enumerate(automaton.labels) if len(label.removesuffix(self.suffix)) == 1}
        self.specials = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")").split if self.specials else lambda chunk: [chunk]
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """The ids of one match of the split pattern."""
        symbols = [*map(self.symbols.__getitem__, word[:-1]), self.symbols[word[-1] + self.suffix]]
        return array("I", accepted_tokens(self.automaton, symbols)).tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks, all normalised and split together; spaces keep them apart."""
        normal = self.normalize(" ".join(chunks)).split(" ")
        known = dict.fromkeys(normal, b"")
        texts, text, end = iter(known), "", -1
        for word, (start, _) in self.split(" ".join(known)):
            while start > end:
                text = next(texts)
                end += 1 + len(text)
            if word not in self.words:
                self.words[word] = self.word(word)
            known[text] += self.words[word]
        self.chunks.update(zip(chunks, map(known.__getitem__, normal), strict=True))

    def _with_specials(self, chunk: str) -> bytes:
        """The ids of a chunk in which special tokens stand, which keep their own."""
        parts = [part for part in self.special(chunk) if part]
        self._learn([part for part in parts if part not in self.specials])
        return b"".join(array("I", [self.specials[part]]).tobytes() if part in self.specials else self.chunks[part] for part in parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks, self.words = {}, {}
        parts = [self.white.split(text) if self.control(text) else text.split() for text in texts]
        fresh = set().union(*parts).difference(self.chunks, [""])
        special = {chunk for chunk in fresh if len(self.special(chunk)) > 1}
        self._learn(list(fresh - special))
        self.chunks.update({"": b""} | {chunk: self._with_specials(chunk) for chunk in special})
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in parts]


#: The encoder that this process used last, with what it has learned: tasks that follow each other meet the same words.
_used: dict[str, WordEncoder] = {}


def _encoder(name: str, tables: Broadcast) -> WordEncoder:
    if name not in _used:
        _used.clear()
        _used[name] = WordEncoder(*tables.value)
    return _used[name]


def decoded_text(ids: bytes, automaton: Automaton) -> str:
    """The labels of the arcs, separated by spaces."""
    return " ".join(map(automaton.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, settings: dict, decode: bool = False) -> DataFrame:
    """doc_id, ids: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    With decode, also the column decoded: the text that the ids stand for. A
    null text is an empty one and has no ids. Rows stay as they are, repeated
    ones and those without an id too. A task needs memory for its longest text.
    """
    specials = {token["content"]: token["id"] for token in settings["added_tokens"]}
    automaton = compile_merges(settings["model"]["vocab"], [tuple(pair) for pair in settings["model"]["merges"]], specials)
    name = hashlib.md5(json.dumps(settings).encode()).hexdigest()
    tables = docs.sparkSession.sparkContext.broadcast((automaton, {**settings, "model": {**settings["model"], "vocab": {}, "merges": []}}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, tables)
        for batch in batches:
            for start, end in slices(batch.column(1), SLICE_BYTES):
                ids = encoder.encode([text or "" for text in batch.column(1).slice(start, end - start).to_pylist()])
                columns = [batch.column(0).slice(start, end - start), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([decoded_text(x, encoder.automaton) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return plain_columns(docs, doc_id="bigint", text="string").mapInArrow(
        encode, "doc_id bigint, ids binary" + ", decoded string" * decode)


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the decoded text."""
    return encoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
