"""Passages that repeat across documents, by compact windows over min-hashes.

Two passages of 50 words are similar if each has 41 of its 46 five-word shingles in
the other too, in whatever order. They then differ by one word, save at their ends, or
by one part that was moved, so they have 25 words in a row in common. (Parts moved at
two places or more count only if such a stretch is left.)
A text is read as a row of 13-word tokens in a random order. Its Cartesian tree
by that order has a node for each compact window, a stretch in which one token is
the smallest; windows of 13 tokens or more, 25 words, have the same smallest token
wherever these words stand. So all such passages meet by the smallest tokens of
their windows, and each meeting is verified on the shingles around it.

Surroundings that look alike are compared once. Each stretch is looked for until one
similar to it is found in another document, so many copies of a passage cost little
more than one look each. Crowds around a common token are cut by the rarest shingles
of each stretch, of which similar ones share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.components import smallest_reachable
from storepulse.llm.storage import plain_columns, stored
from storepulse.llm.words import hash_shingles, hash_words, mix, slices

#: Words of a shingle, and shingles of the shortest passage, which has 50 words.
SHINGLE, LENGTH = 5, 46
#: Shingles that two passages share; 41 of 46 are a similarity of 0.8.
LEAST_SHARED = 41
#: Words of a token, and tokens of the narrowest window: together as many words as similar passages have in a row.
TOKEN, WINDOW = 13, 13
#: Shingles kept before a token and from its start on: all runs that hold it, and one more on either side.
BEFORE, AFTER = LENGTH - (TOKEN - SHINGLE), LENGTH + 1
#: Runs of LENGTH shingles that these hold.
RUNS = BEFORE + AFTER - LENGTH + 1
#: Shingles that a run may lack and still be similar.
MISSED = LENGTH - LEAST_SHARED
#: Surroundings compared in one place.
TILE = 1024
#: Whether a row is compared with all that are asked, is asked itself, or both.
ASKS, ASKED = 1, 2
#: Documents whose ids are sent to all tasks at most.
BROADCAST_IDS = 1_000_000

ROWS = "key bigint, doc_id bigint, places array<bigint>, around binary"
#: A look of a token's surroundings, its runs that another document has too, one bit each, its first document, and the smallest one known to be linked to that.
FOUND = "id bigint, runs bigint, a bigint, b bigint"


def smallest_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The place of the smallest value of each run, the first of equal ones."""
    least, span = (values >> np.uint64(32)) << np.uint64(32) | np.arange(len(values), dtype=np.uint64), 1
    while span < length:
        step = min(span, length - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def compact_windows(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest tokens of all windows, and the texts in which they stand.

    Where one word is repeated on and on, only the first and the last of the
    equal tokens count; all those between them tell nothing more.
    """
    if len(tokens) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values, dull = mix(tokens), np.zeros(len(tokens), bool)
    dull[1:-1] = (tokens[1:-1] == tokens[:-2]) & (tokens[1:-1] == tokens[2:])
    values[dull] = np.iinfo(np.uint64).max
    starts = np.arange(len(tokens) - WINDOW + 1)
    text = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + WINDOW <= bounds[text + 1]
    places, first = np.unique(smallest_in_runs(values, WINDOW)[inside], return_index=True)
    return places[~dull[places]], text[inside][first][~dull[places]]


def _windows(docs: DataFrame) -> DataFrame:
    """key, doc_id, place: the smallest tokens of all windows of texts with 50 words or more, and where they start."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 22):
                words = hash_words(batch.column(1).slice(start, end - start))
                tokens, bounds = hash_shingles(words, TOKEN)
                places, text = compact_windows(tokens, bounds)
                on = np.diff(words.bounds)[text] >= LENGTH + SHINGLE - 1
                places, text = places[on], text[on]
                ids = batch.column(0).slice(start, end - start).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(tokens[places].view(np.int64)), pa.array(ids[text]), pa.array(places - bounds[text])], ["key", "doc_id", "place"])

    return docs.mapInArrow(find, "key bigint, doc_id bigint, place bigint")


def _with_surroundings(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """key, doc_id, places, around: the shingles around a token, four bytes each, and where in the document it stands so; 0 lies beyond the text."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                part = batch.slice(start, end - start)
                shingles, bounds = hash_shingles(hash_words(part.column(1)), SHINGLE)
                marks = np.maximum((shingles >> np.uint64(8)).astype(np.uint32), 1)
                spots = part.column(2)
                text, spots = np.repeat(np.arange(part.num_rows), spots.value_lengths().to_numpy()), spots.flatten()
                key, place = (spots.field(name).to_numpy() for name in ("key", "place"))
                at = (bounds[text] + place)[:, None] + np.arange(-BEFORE, AFTER)
                around = np.where((at >= bounds[text][:, None]) & (at < bounds[text + 1][:, None]), marks[np.clip(at, 0, len(marks) - 1)], 0).astype(np.uint32)
                # Repeated lines give many places that look alike; these are one row.
                look_alike = around @ mix(np.arange(around.shape[1], dtype=np.uint64))
                order = np.lexsort((place, look_alike, key, text))
                new = np.ones(len(order), bool)
                new[1:] = np.any([np.diff(x[order].view(np.int64)) != 0 for x in (look_alike, key, text)], axis=0)
                first = order[new]
                places = pa.ListArray.from_arrays(pa.array([*np.flatnonzero(new).tolist(), len(order)], pa.int32()), pa.array(place[order]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[first]), part.column(0).take(pa.array(text[first])), places, pa.array([row.tobytes() for row in around[first]], pa.binary())],
                    ["key", "doc_id", "places", "around"])

    places = stored(windows.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("places")), "places")
    return _only(docs, places.select("doc_id")).join(places, "doc_id").mapInArrow(look, ROWS)


def _only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents with (or without) one of the ids; texts are not shuffled for a small number of these."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def _whole_runs(around: np.ndarray) -> np.ndarray:
    """Which runs of LENGTH shingles lie inside the text."""
    inside = around != 0
    return inside[:, :RUNS] & inside[:, LENGTH - 1:]


def _in_runs(marked: np.ndarray) -> np.ndarray:
    """How many places of each run are marked; runs lie along the second axis."""
    sums = np.zeros((len(marked), marked.shape[1] + 1, *marked.shape[2:]), np.uint8)
    np.cumsum(marked, axis=1, out=sums[:, 1:])
    return sums[:, LENGTH:] - sums[:, :-LENGTH]


def _equal_neighbours(rows: np.ndarray) -> np.ndarray:
    """How many shingles of each row, sorted, equal the one before."""
    ordered = np.sort(rows, axis=1)
    return ((ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] != 0)).sum(axis=1)


def similar_runs(one: np.ndarray, two: np.ndarray, left: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """For each pair of rows of shingles around the same token: which runs of either are similar to any run of the other.

    Of similar runs, each has LEAST_SHARED shingles that the other has too, wherever they stand.
    Rows without 25 words in a row around the token in common are left to other tokens. If a
    pair has similar runs in the same places, others are only looked for among those left.
    """
    found = np.zeros((2, len(one), RUNS), bool)
    same = np.pad(one == two, ((0, 0), (1, 1)))
    near = np.flatnonzero(same[:, BEFORE::-1].argmin(axis=1) + same[:, BEFORE + 1:].argmin(axis=1) > TOKEN + WINDOW - 1 - SHINGLE)
    if not len(near):
        return found
    one, two = one[near], two[near]
    whole = np.stack([_whole_runs(one), _whole_runs(two)])
    in_place = (one == two) & (one != 0)
    sure = (_in_runs(in_place) >= LEAST_SHARED) & whole[0] & whole[1]
    found[:, near] = sure
    open_pairs = np.ones(len(near), bool) if left is None else ~sure.any(axis=1) | ((left[0][near] | left[1][near]) & ~sure).any(axis=1)
    rows = np.flatnonzero(open_pairs)
    # Without repeats, and if all that they share stands in the same places, no other runs are more similar.
    moved = rows[_equal_neighbours(np.concatenate([one[rows], two[rows]], axis=1)) > in_place[rows].sum(axis=1)]
    places = np.arange(one.shape[1])[:, None] - np.arange(RUNS)
    inside = ((places >= 0) & (places < LENGTH)).astype(np.float32)  # which places each run has
    for at in range(0, len(moved), 64):
        rows = moved[at: at + 64]
        same = one[rows][:, :, None] == two[rows][:, None, :]
        if left is not None:  # runs that lack too much of the whole other row aren't similar to any of its runs
            may = [(_in_runs(same.any(axis=axis)) >= LEAST_SHARED) & whole[side][rows] for side, axis in ((0, 2), (1, 1))]
            more = may[0].any(axis=1) & may[1].any(axis=1)
            more &= ~sure[rows].any(axis=1) | np.any([(may[side] & left[side][near[rows]] & ~sure[rows]).any(axis=1) for side in (0, 1)], axis=0)
            rows, same = rows[more], same[more]
        same = same.astype(np.float32)
        # Places of one row that each run of the other has, then how many of these each run holds.
        similar = (inside.T @ (same @ inside > 0).astype(np.float32) >= LEAST_SHARED) & ((inside.T @ same > 0).astype(np.float32) @ inside >= LEAST_SHARED)
        similar &= whole[0][rows][:, :, None] & whole[1][rows][:, None, :]
        found[0, near[rows]], found[1, near[rows]] = similar.any(axis=2), similar.any(axis=1)
    return found


def found_within(around: np.ndarray, groups: np.ndarray, docs: np.ndarray, labels: np.ndarray, roles: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of each row that rows of the same group have in other documents, and the smallest label that similar pairs lead to.

    Groups lie together. docs has each row's smallest and largest document. Rows with
    ASKS are compared with those that are ASKED. A pair is passed over only if its
    labels are linked already and no run is left to be found in either row.
    """
    found, left, labels = np.zeros(left.shape, bool), left.copy(), labels.copy()
    several, parents = docs[0] != docs[1], {}

    def top(label: int) -> int:
        while label in parents:
            label = parents[label]
        return label

    ends = np.searchsorted(groups, groups, "right")
    several_rows = np.flatnonzero(ends - np.searchsorted(groups, groups) > 2)
    if len(several_rows):  # runs that lack too much of what others have needn't be looked for
        _, places = np.unique(mix(around[several_rows].astype(np.uint64)) ^ mix(groups[several_rows].view(np.uint64))[:, None], return_inverse=True)
        places = places.reshape(len(several_rows), -1)
        ordered = np.sort(places, axis=1)
        counts = np.bincount(ordered[np.diff(ordered, axis=1, prepend=-1) != 0])
        may = _in_runs(counts[places] == 1) <= MISSED
        left[several_rows] &= may
        roles = roles.copy()
        roles[several_rows[~may.any(axis=1)]] = 0
    rows, step, open_rows = np.arange(len(groups)), 1, left.any(axis=1)
    while len(rows := rows[rows + step < ends[rows]]):
        one, two = rows, rows + step
        asked = ((roles[one] & ASKS > 0) & (roles[two] & ASKED > 0)) | ((roles[two] & ASKS > 0) & (roles[one] & ASKED > 0))
        on = asked & ((labels[one] != labels[two]) | open_rows[one] | open_rows[two]) & (several[one] | several[two] | (docs[0][one] != docs[0][two]))
        one, two = one[on], two[on]
        step += 1
        if not len(one):
            continue
        runs = similar_runs(around[one], around[two], (left[one], left[two]))
        near = np.flatnonzero(runs[0].any(axis=1))
        for side, own in zip((one, two), runs):  # a row comes once on each side
            found[side[near]] |= own[near]
            left[side[near]] &= ~own[near]
            open_rows[side[near]] = left[side[near]].any(axis=1)
        joins = near[labels[one[near]] != labels[two[near]]]
        if len(joins):
            for a, b in zip(labels[one[joins]].tolist(), labels[two[joins]].tolist()):
                a, b = top(a), top(b)
                if a != b:
                    parents[max(a, b)] = min(a, b)
            names, places = np.unique(labels, return_inverse=True)
            labels = np.array([top(name) for name in names.tolist()], np.int64)[places]
    return found, labels


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), BEFORE + AFTER)


def _found_in_tiles(looks: DataFrame) -> DataFrame:
    """Runs and links found within the tiles of looks (tile, role, label, left, id, a, b, around)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            tiles = table["tile"].to_numpy()
            cut = int(np.searchsorted(tiles, tiles[-1])) if len(tiles) else 0  # the last tile may go on
            yield from found(table.slice(0, cut))
            rest = next(iter(table.slice(cut).combine_chunks().to_batches()), None)
        if rest is not None:
            yield from found(pa.Table.from_batches([rest]))

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        tiles, roles, labels, left, ids, a, b = (table[name].to_numpy() for name in ("tile", "role", "label", "left", "id", "a", "b"))
        around = _marks(table["around"])
        whole = _whole_runs(around)
        runs, least = found_within(around, tiles, np.stack([a, b]), labels, roles, whole & (left[:, None] >> np.arange(RUNS) & 1 > 0) & (a == b)[:, None])
        runs |= whole & (a != b)[:, None]
        bits = (runs.astype(np.int64) << np.arange(RUNS)).sum(axis=1)
        on = np.flatnonzero(bits | (least != labels))
        yield pa.RecordBatch.from_arrays([pa.array(x[on]) for x in (ids, bits, a, least)], [x.split()[0] for x in FOUND.split(", ")])

    return looks.select("tile", "role", "label", "left", "id", "a", "b", "around").repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(compare, FOUND)


def rare_shingles(around: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of which runs each shingle is among the rarest, one bit each, for runs that may be found elsewhere.

    Similar runs have all but MISSED shingles of either in common, so they share one of the MISSED + 1
    that come first in any order. Shingles that are in no other row can't be shared.
    """
    ranks = np.zeros(around.shape, np.uint8)
    np.put_along_axis(ranks, np.lexsort((around, counts), axis=1), np.arange(around.shape[1], dtype=np.uint8)[None], axis=1)
    last = np.partition(np.lib.stride_tricks.sliding_window_view(ranks, LENGTH, axis=1), MISSED, axis=2)[:, :, MISSED]
    may, rare = (_in_runs(counts == 1) <= MISSED) & _whole_runs(around), np.zeros(around.shape, np.int64)
    for run in range(RUNS):
        places = slice(run, run + LENGTH)
        rare[:, places] |= ((ranks[:, places] <= last[:, run, None]) & (counts[:, places] > 1) & may[:, run, None]).astype(np.int64) << run
    return rare


def _cut_finer(looks: DataFrame) -> DataFrame:
    """Looks of crowded tokens, once for each rare shingle that similar ones would share; key is then of both."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.sort(_marks(batch["around"]).astype(np.int64), axis=1)
                new = np.diff(found, axis=1, prepend=-1) != 0
                rows = np.repeat(np.arange(len(found)), new.sum(axis=1))
                yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows)), batch["id"].take(pa.array(rows)), pa.array(found[new])], ["key", "id", "shingle"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                own, shared = _marks(batch["around"]).astype(np.int64), batch["shared"]
                counts, sizes, known = np.ones(own.shape, np.int64), shared.value_lengths().to_numpy(), shared.flatten()
                names, many = known.field("shingle").to_numpy(), known.field("n").to_numpy()
                for row, (start, end) in enumerate(zip((np.cumsum(sizes) - sizes).tolist(), np.cumsum(sizes).tolist())):
                    places = start + np.searchsorted(names[start:end], own[row])
                    hit = np.flatnonzero(places < end)
                    hit = hit[names[places[hit]] == own[row][hit]]
                    counts[row, hit] = many[places[hit]]
                rare = rare_shingles(own, counts)
                rows, places = np.nonzero(rare)
                order = np.lexsort((own[rows, places], rows))
                rows, places = rows[order], places[order]
                new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(own[rows, places], prepend=-1) != 0))
                # A look asks only for those runs that have the shingle among their rarest.
                runs = np.bitwise_or.reduceat(rare[rows, places], new) if len(new) else np.zeros(0, np.int64)
                rows, places = rows[new], places[new]
                left = batch["left"].to_numpy()[rows] & runs
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([taken["key"], pa.array(own[rows, places]), taken["label"], pa.array(left), *(taken[x] for x in ("id", "a", "b", "around"))],
                                                 ["key", "shingle", "label", "left", "id", "a", "b", "around"])

    each = stored(looks.select("key", "id", "around").mapInArrow(shingles, "key bigint, id bigint, shingle bigint"), "shingles")
    counts = each.groupBy("key", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = each.join(counts, ["key", "shingle"]).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("shingle", "n"))).alias("shared"))
    finer = looks.join(shared, "id").select("key", "label", "left", "id", "a", "b", "around", "shared").mapInArrow(
        cut, "key bigint, shingle bigint, label bigint, left bigint, id bigint, a bigint, b bigint, around binary")
    return finer.withColumn("key", F.xxhash64("key", "shingle")).drop("shingle")


def _fewer(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same documents, about one for each of these instead of one for each token that it shares.

    A document is linked with its smallest neighbour, and this one with the other smaller ones,
    which many documents have in common. It has no more of these than places looked at.
    """
    smaller = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").groupBy("a").agg(F.collect_set("b").alias("b"))
    return smaller.select(F.explode(F.concat("b", F.array("a"))).alias("a"), F.array_min("b").alias("b")).where("a > b").distinct()


def _links(looks: DataFrame, equal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For looks (key, id, a, b, around) of tokens: their runs that other documents have too, and links that connect whatever all of these and equal would.

    Each token's looks are compared with one another. Those of tokens with more than TILE
    are first dealt to small parts, then cut finer. There, looks with runs not found yet, or outside the class
    of the smallest id, ask all others.
    """
    sizes = stored(looks.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > TILE), "crowded")
    dealt = looks.join(sizes, "key", "left").withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce(F.ceil(4 * F.col("n") / TILE), F.lit(1))))
    found = stored(_found_in_tiles(dealt.select("*", F.xxhash64("key", "part").alias("tile"), F.lit(ASKS | ASKED).alias("role"), F.col("a").alias("label"), F.lit(-1).cast("bigint").alias("left"))), "found")
    links = _fewer(found.select("a", "b").unionByName(equal))
    if sizes.isEmpty():
        return found, links
    classes = smallest_reachable(links).select(F.col("node").alias("a"), "component")
    crowded = looks.join(sizes.select("key"), "key")
    known = found.join(crowded.select("id"), "id", "left_semi").groupBy("id").agg(F.bit_or("runs").alias("runs"))
    crowded = crowded.join(known, "id", "left").join(classes, "a", "left").select(
        "key", "id", "a", "b", "around", F.coalesce("component", "a").alias("label"),
        F.when(F.col("a") == F.col("b"), F.bitwise_not(F.coalesce("runs", F.lit(0)).cast("bigint"))).otherwise(0).alias("left"))
    finer = stored(_cut_finer(stored(crowded, "crowd")), "finer")
    least = finer.groupBy("key").agg(F.min("label").alias("one"), F.count("*").alias("n")).where("n > 1")
    asking = finer.join(least, "key").withColumn("asks", (F.col("left") != 0) | (F.col("label") != F.col("one")))
    many = stored(asking.where("asks").groupBy("key").agg(F.count("*").alias("n_asks")), "asking")
    asking = asking.join(many, "key")
    # A tile has one part of the looks that ask and one part of all looks.
    counts = {"part": F.ceil(F.col("n") / TILE), "asker": F.ceil(F.col("n_asks") / TILE)}
    own = {name: F.pmod(F.xxhash64("id"), count) for name, count in counts.items()}
    every = {name: F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)) for name, count in counts.items()}
    small = F.col("n") <= TILE
    asked = asking.withColumn("part", own["part"]).withColumn("asker", every["asker"]).withColumn("role", F.when(small & F.col("asks"), ASKS | ASKED).otherwise(ASKED))
    ask = asking.where("asks").where(~small).withColumn("asker", own["asker"]).withColumn("part", every["part"]).withColumn("role", F.lit(ASKS))
    more = stored(_found_in_tiles(asked.unionByName(ask).withColumn("tile", F.xxhash64("key", "part", "asker"))), "found")
    return found.unionByName(more), _fewer(classes.withColumnRenamed("component", "b").unionByName(more.select("a", "b")))


def _shared(windows: DataFrame) -> DataFrame:
    """Windows whose key another document has too."""
    same = Window.partitionBy("key")
    return (windows.select("*", F.min("doc_id").over(same).alias("_one"), F.max("doc_id").over(same).alias("_last"))
            .where("_one < _last").drop("_one", "_last"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, class_id, passages of every document that shares 50 words or more with another one.

    class_id is the smallest id that shared passages lead to; passages holds
    the first word and the one after the last of each stretch found repeated.
    Documents that share nothing, texts under 50 words and rows without an id
    have no row. A document that only repeats itself has none either.
    Equal texts are compared once. A task needs memory for its longest text.
    """
    own = plain_columns(docs, doc_id="bigint", text="string").where("doc_id is not null")
    digests = own.select("doc_id", F.md5("text").alias("digest")).where("digest is not null")
    firsts = stored(digests.withColumn("first", F.min("doc_id").over(Window.partitionBy("digest"))).where("doc_id != first").select("doc_id", "first").distinct(), "copies")
    texts = _only(own, firsts.select("doc_id"), "left_anti")
    rows = stored(_with_surroundings(texts, stored(_shared(_windows(texts)), "windows")), "rows")
    rows = rows.withColumn("id", F.xxhash64("key", "around"))
    looks = stored(rows.groupBy("id").agg(F.first("key").alias("key"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.first("around").alias("around")), "looks")
    equal = stored(rows.select("doc_id", "id").join(looks.where("a < b").select("id", "a"), "id").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct(), "equal")
    linked, links = _links(looks, equal)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 22):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(np.diff(hash_words(batch.column(1).slice(start, end - start)).bounds))],
                                                 ["doc_id", "end"])

    # Copies repeat their first text as a whole, and whatever that repeats.
    copied = _only(own, firsts.select(F.col("first").alias("doc_id")).distinct()).mapInArrow(whole, "doc_id bigint, end bigint").where(F.col("end") >= LENGTH + SHINGLE - 1)
    copied = stored(copied.distinct(), "copied")
    # Of neighbouring runs, only the first and the last tell where a passage stands.
    edge = "filter(sequence(0, {}), run -> shiftright(runs & ~shift{}(runs, 1), run) & 1 = 1)"
    stretches = F.arrays_zip(F.expr(edge.format(RUNS - 1, "left")).alias("run"), F.expr(edge.format(RUNS - 1, "right")).alias("last"))
    runs = linked.groupBy("id").agg(F.bit_or("runs").alias("runs")).select("id", stretches.alias("stretches"))
    spans = rows.select("doc_id", "places", "id").join(runs, "id").select("doc_id", "places", F.explode("stretches").alias("stretch")).select(
        "doc_id", "stretch", F.explode("places").alias("place")).select(
        "doc_id", (F.col("place") - BEFORE + F.col("stretch.run")).alias("start"), (F.col("place") - BEFORE + F.col("stretch.last") + LENGTH + SHINGLE - 1).alias("end"))
    spans = spans.unionByName(copied.select("doc_id", F.lit(0).cast("bigint").alias("start"), "end"))
    joined = F.aggregate(F.array_sort("spans"), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"), lambda done, span: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(span))))
    passages = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")).select("doc_id", joined.alias("passages"))
    groups = smallest_reachable(links)
    found = passages.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), "passages")
    found = stored(found, "found")
    return found.unionByName(firsts.join(found.withColumnRenamed("doc_id", "first"), "first").select("doc_id", "class_id", "passages"))
