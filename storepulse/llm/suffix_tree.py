"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of up to DEPTH words. A context is retained if
the words after it diverge from the corpus as a whole: left-one-out, its own
distribution must predict them clearly better. A word is predicted by the
longest retained suffix of what stands before it,

    p(w | s) = (n(s, w) + MU * p(w)) / (n(s) + MU),

and by p(w) alone if there is none. Its logarithm is a sum of three terms, of
the word, of the context and of both, so counts and scores need no table of
the whole corpus anywhere: keys and their terms are dealt over shards, tasks
send packed runs of distinct keys to them, and the sums come back. All contexts
that end in the same word lie in one shard, which so knows the longest retained.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.key_filter import holds, key_bits
from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import hash_words, mix, slices

#: Most words of a context; shards fall back from two words to one.
DEPTH = 2
#: How strongly a context's counts are drawn towards those of the corpus.
MU = 4.0
#: A context occurs so often, at least, to be tested.
LEAST_COUNT = 4
#: Divergence that a context must show to be retained: natural log likelihood gained on each word after it.
LEAST_GAIN = 2.0
#: What an unseen word counts.
UNSEEN = 0.1
#: Text bytes for each shard of the tables.
SHARD_BYTES = 8 << 20
#: Text bytes whose keys are sent together.
SEGMENT_BYTES = 8 << 20
#: Text bytes that are scored together; scoring holds several keys for each word.
SCORED_BYTES = 4 << 20

WORD, PAIR, CONTEXT, OFTEN = 0, 1, 2, 3
PACKED = "shard int, turn int, kind int, segment bigint, keys binary, amounts binary, places binary, parents binary, ids array<bigint>, sizes binary"
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_LOW = np.uint64(32)


def token_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes of all words with an end after each text, the text of each, and the contexts of one to DEPTH words before it."""
    words = hash_words(column)
    n = np.diff(words.bounds) + 1
    row = np.repeat(np.arange(len(n)), n)
    last = np.cumsum(n) - 1
    token = np.full(len(row), _END, np.uint64)
    inner = np.ones(len(row), bool)
    inner[last] = False
    token[inner] = words.hashes
    first = last - n + 1
    contexts, before, context = [], token, np.zeros(len(row), np.uint64)
    for k in range(DEPTH):
        before = np.concatenate([[_START], before[:-1]]) if len(before) else before
        before[first] = _START
        context = mix(context * np.uint64(3) + before + np.uint64(k))
        contexts.append(context)
    return token, row, contexts


def _pairs(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return contexts >> _LOW << _LOW | tokens >> _LOW


def _counted(keys: np.ndarray, amounts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and how often each occurs or the sum of its amounts."""
    if amounts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, amounts = keys[order], amounts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.diff(at, append=len(keys)) if amounts is None else np.add.reduceat(amounts, at) if len(at) else amounts


def _parted(keys: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
    """The upper halves of the contexts' last words, and of the contexts: a key for each context of any depth."""
    context = keys >> _LOW
    return (context if parents is None else parents.astype(np.uint64)) << _LOW | context


def _sorted(keys: np.ndarray, parents: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """An order of pairs by context and word, and where in it new pairs start."""
    order = np.argsort(keys) if parents is None else np.lexsort((keys, parents))
    return order, _starts(keys[order], None if parents is None else parents[order])


def _starts(keys: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
    """Where new pairs start among sorted ones."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    if parents is not None:
        new[1:] |= parents[1:] != parents[:-1]
    return np.flatnonzero(new)


def _counted_pairs(keys: np.ndarray, parents: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Distinct pairs, how often each occurs, and their parents."""
    if parents is None:
        return *_counted(keys), None
    order, new = _sorted(keys, parents)
    return keys[order][new], np.diff(new, append=len(keys)), parents[order][new]


def _shard(kind: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """Pairs lie with their word, words by their upper half."""
    return ((keys if kind == PAIR else keys >> _LOW) & np.uint64(0xFFFFFFFF)) % np.uint64(shards)


def _dealt(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its keys, in order; the keys are sorted by shard once, however many shards there are."""
    order = np.argsort(shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable")  # numpy sorts short integers in linear time
    cuts = np.flatnonzero(np.diff(shard[order].astype(np.int64), prepend=-1))
    for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)]):
        yield int(shard[order[start]]), order[start:end]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32()] * 3 + [pa.int64()] + [pa.binary()] * 4 + [pa.list_(pa.int64()), pa.binary()]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in PACKED.split(", ")])


def _table_rows(kind: int, keys: np.ndarray, amounts: np.ndarray, shards: int, turn: int = 1, parents: np.ndarray | None = None) -> list[tuple]:
    return [(s, turn, kind, None, _planes(keys[own]), _planes(amounts[own]), None, None if parents is None else _planes(parents[own]), None, None)
            for s, own in _dealt(_shard(kind, keys, shards))]


def _planes(values: np.ndarray) -> bytes:
    """Sorted or small values, compressed by byte planes."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _values(data: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def _joined(column: pa.Array) -> Iterator[pa.Array]:
    for start, end in slices(column, SEGMENT_BYTES):
        yield column.slice(start, end - start)


def _by_shard(packed: DataFrame, shards: int) -> DataFrame:
    return packed.repartition(shards, "shard").sortWithinPartitions("shard", "turn")


def _shards_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The rows of each shard in turn."""
    rows = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
    return groupby(rows, key=lambda row: row["shard"])


def _array(rows: list[dict], name: str, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_values(row[name], kind) for row in rows)])


def count_words(texts: DataFrame, shards: int) -> DataFrame:
    """All distinct words with their counts, a packed row for each shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in _joined(batch.column(0)):
                yield _packed(_table_rows(WORD, *_counted(token_rows(column)[0]), shards))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _shards_of(batches):
            rows = list(rows)
            yield _packed(_table_rows(WORD, *_counted(_array(rows, "keys", np.uint64), _array(rows, "amounts", np.int64)), shards, turn=0))

    return _by_shard(texts.mapInArrow(count, PACKED), shards).mapInArrow(merge, PACKED)


def _in_candidates(candidates: tuple[np.ndarray, np.ndarray], depth: int, token: np.ndarray, row: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
    """Which words stand after a context of the given depth that may be retained.

    Such a context is a shorter retained one and the word before it, which
    occur together often enough. One that begins before its text is not
    among the pairs, and is always counted.
    """
    retained, often = candidates
    ends = holds(often, mix(_pairs(contexts[depth - 2], token)))
    on = np.ones(len(token), bool)
    on[1:] = ends[:-1] | (row[1:] != row[:-1])
    return on & holds(retained, contexts[depth - 2])


def count_pairs(texts: DataFrame, words: DataFrame, depth: int, candidates, total: float, shards: int) -> DataFrame:
    """How often words follow contexts of the given depth, twice or more, and what that tells of each context.

    Rows of kind PAIR have counts; rows of kind CONTEXT have, for each
    context, words counted, gain, and words that followed only once. Rows of
    kind OFTEN have the pairs that occur LEAST_COUNT times, from which longer
    contexts are told. Without candidates, all contexts are counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in _joined(batch.column(0)):
                token, row, contexts = token_rows(column)
                on = _in_candidates(candidates.value, depth, token, row, contexts) if candidates else np.ones(len(token), bool)
                keys, parents = _pairs(contexts[depth - 1][on], token[on]), (contexts[0][on] >> _LOW).astype(np.uint32) if depth > 1 else None
                keys, counts, parents = _counted_pairs(keys, parents)
                yield _packed(_table_rows(PAIR, keys, counts, shards, parents=parents))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _shards_of(batches):
            rows = list(rows)
            known, pairs = [r for r in rows if r["kind"] == WORD], [r for r in rows if r["kind"] == PAIR]
            keys, counts, parents = _array(pairs, "keys", np.uint64), _array(pairs, "amounts", np.int64), _array(pairs, "parents", np.uint32) if depth > 1 else None
            order, new = _sorted(keys, parents)
            counts = np.add.reduceat(counts[order], new) if len(new) else counts
            keys, parents = keys[order][new], None if parents is None else parents[order][new]
            share = word_shares(known, keys, total)
            often = counts > 1
            gain = np.where(often, counts * np.log(np.maximum(counts - 1, 1e-9) / share + MU), 0.0)
            context, sums = _parted(keys, parents), []
            at = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
            for amounts in (counts * often, gain, 1.0 * ~often):
                sums.append(np.add.reduceat(amounts.astype(float), at) if len(at) else np.zeros(0))
            useful = sums[0] > 0
            longer = [(shard, 0, OFTEN, depth, _planes(np.sort(mix(keys[counts >= LEAST_COUNT]) >> _LOW)), None, None, None, None, None)] if depth < DEPTH else []
            terms, home = np.log1p(counts / (MU * share)).astype(np.float32), (context >> _LOW) % np.uint64(shards)
            often = np.flatnonzero(often)
            yield _packed([*longer,
                           *((s, 0, PAIR, depth, _planes(keys[own]), _planes(terms[own]), None, None if parents is None else _planes(parents[own]), None, None)
                             for s, at_home in _dealt(home[often]) for own in [often[at_home]]),
                           (shard, 0, CONTEXT, depth, context[at][useful].tobytes(), np.stack([x[useful] for x in sums], axis=1).tobytes(), None, None, None, None)])

    return _by_shard(words.unionByName(texts.mapInArrow(count, PACKED)), shards).mapInArrow(merge, PACKED)


def word_shares(known: list[dict], pairs: np.ndarray, total: float) -> np.ndarray:
    """p(w) of the words in pairs."""
    words, counts = _array(known, "keys", np.uint64) >> _LOW, _array(known, "amounts", np.int64)
    if not len(words):
        return np.ones(len(pairs))
    at = np.minimum(np.searchsorted(words, pairs & np.uint64(0xFFFFFFFF)), len(words) - 1)
    return (counts[at] + UNSEEN) / total


def _context_table(found: DataFrame) -> DataFrame:
    """context, n, gain of all contexts of one depth."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, amounts in zip(*(c.to_pylist() for c in batch.columns)):
                sums = np.frombuffer(amounts).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)), *(pa.array(np.ascontiguousarray(sums[:, k])) for k in range(3))],
                                                 ["context", "n", "gain", "once"])

    rows = found.where(F.col("kind") == CONTEXT).select("keys", "amounts").mapInArrow(unpack, "context bigint, n double, gain double, once double")
    sums = rows.groupBy("context").agg(*(F.sum(x).alias(x) for x in ("n", "gain", "once")))
    lost = F.col("n") * F.log(F.col("n") - 1 + MU) + F.col("once") * F.log(F.col("n") / MU + 1)
    return sums.select("context", "n", (F.col("gain") - lost).alias("gain"))


def _pack_contexts(contexts: DataFrame, depth: int, shards: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            yield _packed([(s, 0, CONTEXT, depth, _planes(keys[own]), _planes(np.log(MU / (n[own] + MU)).astype(np.float32)), None, None, None, None)
                           for s, own in _dealt((keys >> _LOW) % np.uint64(shards))])

    return contexts.select("context", "n").mapInArrow(pack, PACKED)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all documents by a tree learned from those where training holds.

    Returns doc_id, n_tokens, n_known (of these, seen in training), train_tokens,
    base_score (by single words) and score, both log10 probabilities of the
    text. Each row is scored, a repeated one too. A null or empty text has one
    token, its end.
    """
    spark, own = docs.sparkSession, plain_columns(docs, doc_id="bigint", text="string")
    texts = own.where(training).select("text")
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    words = stored(count_words(texts, shards), "words")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_values(x, np.int64) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([int(c.sum()) for c in counts], pa.int64()), pa.array([len(c) for c in counts], pa.int64())], ["n", "v"])

    n, v = (x or 0 for x in words.select("amounts").mapInArrow(totals, "n bigint, v bigint").agg(F.sum("n"), F.sum("v")).first())
    total = n + UNSEEN * (v + 1)
    tables, filters = [words], []
    candidates = parents = None
    for depth in range(1, DEPTH + 1):
        found = stored(count_pairs(texts, words, depth, candidates, total, shards), "pairs")
        kept = _context_table(found).where((F.col("gain") >= LEAST_GAIN * F.col("n")) & (F.col("n") >= LEAST_COUNT))
        if parents is not None:
            kept = kept.join(parents, F.shiftrightunsigned("context", 32) == F.col("parent"), "left_semi")
        kept = stored(kept, "contexts")
        filters.append(key_bits(kept.select(F.col("context").bitwiseAND(F.lit(0xFFFFFFFF)).alias("context"))))
        tables += [found.where(F.col("kind") == PAIR), _pack_contexts(kept, depth, shards)]
        if depth < DEPTH:
            parents = kept.select(F.shiftrightunsigned("context", 32).alias("parent"))
            candidates = spark.sparkContext.broadcast((filters[-1], _longer(found)))
    return _scored(own, tables, spark.sparkContext.broadcast(filters), n, total, shards)


def _longer(found: DataFrame) -> np.ndarray:
    """Single words and next words that occur LEAST_COUNT times together, as bits; each context of two words is such a pair."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(_values(keys, np.int64))], ["context"])

    return key_bits(found.where(F.col("kind") == OFTEN).select("keys").mapInArrow(unpack, "context bigint"))


def _looked_up(table: tuple[np.ndarray, np.ndarray], asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table holds, and their amounts or 0."""
    keys, amounts = table
    if not len(keys):
        return np.zeros(len(asked), bool), np.zeros(len(asked))
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    held = keys[at] == asked
    return held, np.where(held, amounts[at], 0)


def _following(context: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One key for a context and the word of a pair."""
    return mix(mix(context) + (keys & np.uint64(0xFFFFFFFF)))


def _tables_of(rows: list[dict]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A shard's sorted keys and terms of words, of retained contexts, and of the words that follow these."""
    found: dict[int, list] = {WORD: [], CONTEXT: [], PAIR: []}

    def table(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, amounts = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64 if kind == WORD else np.float32)), *found[kind]))
        order = np.argsort(keys)
        return keys[order], amounts[order]

    for row in rows:
        if row["kind"] != PAIR:
            found[row["kind"]].append((_values(row["keys"], np.uint64), _values(row["amounts"], np.int64 if row["kind"] == WORD else np.float32)))
    contexts = table(CONTEXT)
    for row in rows:
        if row["kind"] == PAIR:
            keys = _values(row["keys"], np.uint64)
            context = _parted(keys, _values(row["parents"], np.uint32) if row["parents"] else None)
            on = _looked_up(contexts, context)[0]
            found[PAIR].append((_following(context[on], keys[on]), _values(row["amounts"], np.float32)[on]))
    return {WORD: table(WORD), CONTEXT: contexts, PAIR: table(PAIR)}


def _context_terms(tables: dict[int, tuple[np.ndarray, np.ndarray]], keys: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
    """What the longest retained context adds to the logarithm of each pair's word."""
    longest = _parted(keys, parents)
    one = longest >> _LOW << _LOW | longest >> _LOW
    held, terms = _looked_up(tables[CONTEXT], longest)
    context = np.where(held, longest, one)
    return np.where(held, terms, _looked_up(tables[CONTEXT], one)[1]) + _looked_up(tables[PAIR], _following(context, keys))[1]


def _scored(docs: DataFrame, tables: list[DataFrame], filters, n: int, total: float, shards: int) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column(1), SCORED_BYTES):
                token, row, contexts = token_rows(batch.column(1).slice(start, end - start))
                # The bits may hold contexts that are not retained; the shards tell.
                one = holds(filters.value[0], contexts[0])
                two = one & holds(filters.value[1], contexts[1])
                one &= ~two
                asked = [(WORD, token, row, None), (PAIR, _pairs(contexts[0][one], token[one]), row[one], None),
                         (PAIR + 10, _pairs(contexts[1][two], token[two]), row[two], (contexts[0][two] >> _LOW).astype(np.uint32))]
                rows = []
                for kind, keys, places, parents in asked:
                    places = places.astype(np.int32)
                    for s, on in _dealt((keys >> _LOW if parents is None else parents.astype(np.uint64)) % np.uint64(shards)):
                        on = on[np.argsort(keys[on], kind="stable") if parents is None else np.lexsort((keys[on], parents[on]))]
                        own, last = keys[on], None if parents is None else parents[on]
                        new = _starts(own, last)
                        rows.append((s, 1, kind, segment, _planes(own[new]), _planes(np.diff(new, append=len(own)).astype(np.int32)), _planes(places[on]),
                                     None if last is None else _planes(last[new]), None, None))
                ids = batch.column(0).slice(start, end - start).to_pylist()
                rows.append((0, 1, -1, segment, None, None, None, None, ids, np.bincount(row, minlength=len(ids)).astype(np.int64).tobytes()))
                segment += 1
                yield _packed(rows)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _shards_of(batches):
            first, known = [], None
            for row in rows:
                if row["turn"] == 0:
                    first.append(row)
                    continue
                if row["kind"] < 0:
                    yield _packed([(shard, 1, -1, row["segment"], None, None, None, None, row["ids"], row["sizes"])])
                    continue
                if known is None:
                    known, first = _tables_of(first), []
                asked = _values(row["keys"], np.uint64)
                if row["kind"] == WORD:
                    found = _looked_up(known[WORD], asked)[1]
                else:
                    found = _context_terms(known, asked, _values(row["parents"], np.uint32) if row["parents"] else None)
                found = np.repeat(found, _values(row["amounts"], np.int32))
                places = _values(row["places"], np.int32)
                if row["kind"] == WORD:
                    base = np.log((found + UNSEEN) / total)
                    sums = np.stack([np.bincount(places, found > 0), np.bincount(places, base), np.bincount(places, base)])
                else:
                    sums = np.bincount(places, found)[None]
                yield _packed([(shard, 1, row["kind"], row["segment"], None, sums.tobytes(), None, None, None, None)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
        for _, own in groupby(rows, key=lambda row: row["segment"]):
            head = next(own)
            sums = np.zeros((3, len(head["ids"])))
            for row in own:
                part = np.frombuffer(row["amounts"]).reshape(3 if row["kind"] == WORD else 1, -1)  # contexts add to the score only
                sums[-len(part):, : part.shape[1]] += part
            yield pa.RecordBatch.from_arrays(
                [pa.array(head["ids"], pa.int64()), pa.array(np.frombuffer(head["sizes"], np.int64)), pa.array(sums[0].astype(np.int64)),
                 pa.array([n] * len(head["ids"]), pa.int64()), pa.array(sums[1] / math.log(10)), pa.array(sums[2] / math.log(10))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    packed = docs.mapInArrow(ask, PACKED)
    for table in tables:
        packed = packed.unionByName(table)
    answers = _by_shard(packed, shards).mapInArrow(answer, PACKED).select("segment", "kind", "amounts", "ids", "sizes")
    return answers.repartition("segment").sortWithinPartitions("segment", "kind").mapInArrow(
        add, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
