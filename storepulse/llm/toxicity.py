"""Toxicity scores from a learned lexicon, misspellings included.

A lexicon of abusive terms is learned from labelled documents. Its trie is
intersected with Levenshtein automata for one edit, which gives one
deterministic automaton that all words of a text pass through together; most
words leave it after a few letters. A window around each term found tells
quotation ("they called it trash") from abuse, and a logistic model turns the
weights of both kinds of terms into a score.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import mix, slices, text_buffer

#: The model is fitted on about so many labelled documents at most; all are used while there are fewer.
TRAINING_DOCUMENTS = 20_000
#: A term stands between so many different pairs of neighbours in toxic documents, so copies of one document make no term.
LEAST_CONTEXTS = 4
#: A term's share in toxic documents is so many times that in clean ones.
LEAST_LIFT = 20.0
#: The heaviest terms that the automaton is built of.
MOST_TERMS = 500
#: Shorter terms are found in exact spelling only.
LEAST_FUZZY_LETTERS = 5
#: A term with so many different near-misses in clean documents lies among ordinary words and counts in exact spelling only.
CROWDED = 3
#: What a misspelled term weighs against an exact one.
FUZZY_WEIGHT = 0.6
#: Bytes on each side of a term that are searched for quotation marks.
WINDOW_BYTES = 80

#: Quotation marks that open and that close; a straight one does either.
OPENING = "“„«‹‘"
CLOSING = "”»›’"

_SEPARATOR, _OTHER = 0, 1


class Letters(NamedTuple):
    """Texts as one row of letters: symbols by letter, and where letters and texts start in the bytes and letters."""

    symbols: np.ndarray
    at_byte: np.ndarray
    texts: np.ndarray


def letters(column: pa.Array, alphabet: np.ndarray) -> Letters:
    """Map every code point by the alphabet."""
    data, offsets = text_buffer(column)
    block = data[offsets[0]: offsets[-1]]
    leads = np.flatnonzero((block & 0xC0) != 0x80)
    lead = block[leads]
    points = lead.astype(np.int32)
    for least, most, length in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        at = np.flatnonzero((lead >= least) & (lead < most))
        if len(at):
            point = lead[at].astype(np.int32) & 0x7F >> length
            for k in range(1, length):
                point = point << 6 | block[np.minimum(leads[at] + k, len(block) - 1)] & 0x3F
            points[at] = point
    symbols = alphabet[np.minimum(points, len(alphabet) - 1)]
    return Letters(symbols, leads + offsets[0], np.searchsorted(leads, offsets - offsets[0]))


def _alphabet(terms: list[str]) -> tuple[np.ndarray, dict[str, int]]:
    """Symbols of all code points; capitals share those of small letters."""
    symbol = {c: k for k, c in enumerate(sorted({c for term in terms for c in term}), 2)}
    points = map(chr, range(sys.maxunicode + 1))
    table = [symbol.get(c.lower(), _OTHER) if c.isalnum() else _SEPARATOR for c in points]
    return np.array(table, np.min_scalar_type(len(symbol) + 1)), symbol


class Automaton(NamedTuple):
    """next[state, symbol]; accepted term and edits by state. State 0 is dead, 1 the start."""

    alphabet: np.ndarray
    next: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def build_automaton(terms: list[str]) -> Automaton:
    """Subset construction over (trie node, edits so far) for up to one edit."""
    alphabet, symbol = _alphabet(terms)
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for k, term in enumerate(terms):
        node = 0
        for c in term:
            if symbol[c] not in children[node]:
                children[node][symbol[c]] = len(children)
                children.append({})
            node = children[node][symbol[c]]
        ends.setdefault(node, k)

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        skipped = {(child, 1) for node, edits in states if not edits for child in children[node].values()}
        return frozenset(s for s in states | skipped if not s[1] or (s[0], 0) not in states)

    start = closed({(0, 0)})
    number = {frozenset(): 0, start: 1}
    rows, waiting = [np.zeros(len(symbol) + 2, np.int32)], [start]
    for state in waiting:  # grows as new states are found
        free = {(node, 1) for node, edits in state if not edits}
        free |= {(child, 1) for node, edits in state if not edits for child in children[node].values()}
        row = np.empty(len(symbol) + 2, np.int32)
        for c in [None, *{c for node, _ in state for c in children[node]}]:
            to = closed(free | {(children[node][c], edits) for node, edits in state if c in children[node]})
            if to not in number:
                number[to] = len(number)
                waiting.append(to)
            if c is None:
                row[:] = number[to]
            else:
                row[c] = number[to]
        row[_SEPARATOR] = 0
        rows.append(row)
    term, edits = np.full(len(number), -1, np.int32), np.zeros(len(number), np.uint8)
    for state, k in number.items():
        found = [(e, ends[node]) for node, e in state if node in ends and (not e or len(terms[ends[node]]) >= LEAST_FUZZY_LETTERS)]
        if found:
            edits[k], term[k] = min(found)
    return Automaton(alphabet, np.stack(rows), term, edits)


class Hits(NamedTuple):
    """Terms found in a run of texts."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_terms(column: pa.Array, automaton: Automaton) -> Hits:
    """Every word that is a term or one edit away from one, with its place in the bytes of the column."""
    symbols, at_byte, texts = letters(column, automaton.alphabet)
    inside = symbols != _SEPARATOR
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = texts[texts < len(symbols)]
    first[cuts] = inside[cuts]
    at = np.flatnonzero(first)
    starts, state = at.copy(), np.ones(len(at), np.int32)
    symbols, stop = np.append(symbols, _SEPARATOR), np.append(first, True)
    found = []
    while len(at):
        state = automaton.next[state, symbols[at]]
        at = at + 1
        ended = (symbols[at] == _SEPARATOR) | stop[at]
        whole = np.flatnonzero(ended & (automaton.term[state] >= 0))
        found.append((starts[whole], at[whole], state[whole]))
        on = np.flatnonzero(~ended & (state > 0))
        at, starts, state = at[on], starts[on], state[on]
    start, end, state = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64) for k in range(3))
    order = np.argsort(start)
    start, end, state = start[order], end[order], state[order]
    bytes_at = np.append(at_byte, text_buffer(column)[1][-1])
    return Hits(np.searchsorted(texts, start, "right") - 1, automaton.term[state], automaton.edits[state], bytes_at[start], bytes_at[end])


def is_quoted(before: str, after: str) -> bool:
    """Whether quotation marks open before a place and close after it, on the same line."""
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    if before.count('"') % 2 and '"' in after:
        return True
    opened = max(map(before.rfind, OPENING))
    return opened >= 0 and opened > max(map(before.rfind, CLOSING)) and any(c in after for c in CLOSING + "“")


class Model(NamedTuple):
    """weights by term; harmless: hashes of near-misses that clean documents use; crowded: terms
    with many of them; coefficients: 1, abuse, quotation."""

    terms: list[str]
    weights: np.ndarray
    automaton: Automaton
    harmless: frozenset[int]
    crowded: frozenset[int]
    coefficients: np.ndarray


def _word_hash(word: bytes) -> int:
    return hash_bytes(word.decode("utf-8", "replace").lower().encode())


def hash_bytes(word: bytes) -> int:
    """A hash that is the same in every process."""
    return int(mix(np.array([int.from_bytes(word[:8], "little") ^ int.from_bytes(word[8:16], "little") * 31 % (1 << 64) ^ len(word)], np.uint64))[0])


def term_weights(column: pa.Array, model: Model) -> np.ndarray:
    """For each text, the summed weights of its abusive and of its quoted terms."""
    hits = find_terms(column, model.automaton)
    sums = np.zeros((len(column), 2))
    data = text_buffer(column)[0]
    offsets = text_buffer(column)[1]
    for text, term, edits, start, end in zip(*(x.tolist() for x in hits)):
        if edits and (term in model.crowded or _word_hash(data[start:end].tobytes()) in model.harmless):
            continue
        before = data[max(offsets[text], start - WINDOW_BYTES): start].tobytes().decode("utf-8", "ignore")
        after = data[end: min(offsets[text + 1], end + WINDOW_BYTES)].tobytes().decode("utf-8", "ignore")
        sums[text, int(is_quoted(before, after))] += model.weights[term] * (FUZZY_WEIGHT if edits else 1)
    return sums


def _scores(sums: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(coefficients[0] + np.sqrt(sums) @ coefficients[1:])))


def _fitted(sums: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards a prior in which a quoted term counts a quarter of an abusive one."""
    prior, held = np.array([-3.0, 2.0, 0.5]), np.diag([0.1, 1.0, 1.0])
    x, b = np.column_stack([np.ones(len(sums)), np.sqrt(sums)]), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (toxic - p) - held @ (b - prior))
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text, toxic of at most about TRAINING_DOCUMENTS labelled documents, chosen by a hash of their id."""
    labels = plain_columns(labels, doc_id="bigint", toxic="int").where("doc_id is not null and toxic in (0, 1)")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return stored(plain_columns(docs, doc_id="bigint", text="string").join(chosen, "doc_id").select("text", "toxic"), "labelled-texts")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of each text, with a hash of the words next to its first place."""
    words_of = regex.compile(r"[\p{L}\p{N}]+").findall
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = ["", *words_of((text or "").lower()), ""]
            first = {word: k for k, word in reversed(list(enumerate(words)))}
            first.pop("")
            contexts = [hash_bytes(f"{words[k - 1]} {words[k + 1]}".encode()) >> 1 for k in first.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(first), pa.string()), pa.array([toxic] * len(first), pa.int32()), pa.array(contexts, pa.int64())], ["word", "toxic", "context"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn terms and their weights from documents labelled toxic (1) or not (0).

    Labels of unknown documents and other label values are ignored. Without
    terms that set toxic documents apart, every text scores the same low value.
    """
    texts = training_texts(docs, labels)
    counted = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = counted.get(0, 0), counted.get(1, 0)
    seen = texts.mapInArrow(_neighbours, "word string, toxic int, context bigint")
    lift = (F.col("hits") + 1) / (toxic + 2) / ((F.col("misses") + 1) / (clean + 2))
    found = (seen.groupBy("word", "context").agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"))
             .groupBy("word").agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"), F.count_if(F.col("hits") > 0).alias("contexts"))
             .where(F.col("contexts") >= LEAST_CONTEXTS).where(F.col("contexts") * 2 >= F.col("hits"))
             .withColumn("lift", lift).where(F.col("lift") >= LEAST_LIFT)
             .orderBy(F.desc("lift"), "word").limit(MOST_TERMS).select("word", "lift").collect())
    terms = [r["word"] for r in found]
    model = Model(terms, np.array([math.log(r["lift"]) for r in found]), build_automaton(terms), frozenset(), frozenset(), np.array([-3.0, 2.0, 0.5]))
    if not terms:
        return model
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def near_misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, hits = text_buffer(batch.column(0))[0], find_terms(batch.column(0), sent.value.automaton)
            words = {(int(term), _word_hash(data[a:b].tobytes())) for _, term, edits, a, b in zip(*hits) if edits}
            terms, hashes = [term for term, _ in words], np.array([word for _, word in words], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(hashes.view(np.int64))], ["term", "word"])

    harmless = texts.where("toxic = 0").select("text").mapInArrow(near_misses, "term int, word bigint").distinct().collect()
    near = Counter(r["term"] for r in harmless)
    model = model._replace(harmless=frozenset(r["word"] % (1 << 64) for r in harmless),
                           crowded=frozenset(term for term, n in near.items() if n >= CROWDED))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = term_weights(batch.column(0), sent.value)
            yield pa.RecordBatch.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1]), batch.column(1)], ["abuse", "quoted", "toxic"])

    rows = texts.mapInArrow(features, "abuse double, quoted double, toxic int").toPandas()
    return model._replace(coefficients=_fitted(rows[["abuse", "quoted"]].to_numpy(), rows["toxic"].to_numpy()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score from 0 to 1 for every row; null and empty texts score as texts without terms."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                sums = term_weights(batch.column(1).slice(start, end - start), sent.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(_scores(sums, sent.value.coefficients))], ["doc_id", "score"])

    return plain_columns(docs, doc_id="bigint", text="string").mapInArrow(scores, "doc_id bigint, score double")


def score_column(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The scores of a text column of docs, for use in its own filters."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        parts = [_scores(term_weights(column.slice(start, end - start), sent.value), sent.value.coefficients) for start, end in slices(column, 1 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scores(F.col(f"`{text}`").cast("string"))
