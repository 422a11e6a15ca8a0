"""Repeated passages against all pairs of windows of 50 words, and in crowds of texts with the same words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from storepulse.llm import passages
from storepulse.llm.components import smallest_reachable


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str]) -> list[str]:
    """With one word changed, added or left out."""
    at = rng.randrange(len(text))
    return text[:at] + rng.choice([["changed"], ["added", text[at]], []]) + text[at + 1:]


def found(spark, texts: list[list[str]]) -> dict[int, int]:
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    return {r["doc_id"]: r["class_id"] for r in passages.repeated_passages(rows).collect()}


def similar(one: list[str], two: list[str]) -> bool:
    runs = [[{tuple(text[k: k + 5]) for k in range(start, start + 46)} for start in range(len(text) - 49)] for text in (one, two)]
    return any(len(a & b) >= 0.8 * len(a | b) for a in runs[0] for b in runs[1])


@pytest.mark.parametrize("tile", [1024, 2])
def test_classes_equal_all_pairs_of_windows(spark, monkeypatch, tile):
    """Also where two windows with the same words are a crowd."""
    monkeypatch.setattr(passages, "TILE", tile)
    rng = random.Random(3)
    shared, texts = [words(rng, n) for n in (49, 50, 55, 60)], []
    for k in range(26):
        passage = shared[k % 4]
        for _ in range(rng.choice([0, 1, 1, 2])):
            passage = edited(rng, passage)
        texts.append(words(rng, rng.randrange(25)) + passage + words(rng, rng.randrange(25)))
    texts += [texts[1], texts[1] + ["more"], shared[0]]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if classes[a] != classes[b] and similar(texts[a], texts[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert found(spark, texts) == {k: c for k, c in enumerate(classes) if classes.count(c) > 1}


def test_copies_of_a_core_that_the_first_text_holds_twice(spark):
    rng = random.Random(1)
    core = words(rng, 40)
    passage = core + words(rng, 10)
    first = words(rng, 20) + core + words(rng, 30) + passage + words(rng, 5)
    texts = [first] + [words(rng, 30) + passage + words(rng, 30) for _ in range(150)]
    assert found(spark, texts) == dict.fromkeys(range(151), 0)


@pytest.mark.parametrize("tile", [1024, 100])
def test_near_copies_around_a_common_core(spark, monkeypatch, tile):
    """Each pair is similar, but has only a core of 40 words in common with the others."""
    monkeypatch.setattr(passages, "TILE", tile)
    rng = random.Random(2)
    core, texts = words(rng, 40), []
    for _ in range(300):
        passage = words(rng, 5) + core + words(rng, 5)
        texts += [words(rng, 9) + passage + words(rng, 9), words(rng, 9) + passage[:46] + ["changed"] + passage[47:] + words(rng, 9)]
    got = found(spark, texts)
    assert all(got.get(k) == k // 2 * 2 for k in range(600))


@pytest.mark.parametrize("tile", [1024, 2])
def test_every_passage_of_linked_texts_is_found(spark, monkeypatch, tile):
    """The first text has all 13-word pieces of the second passage, but not the passage."""
    monkeypatch.setattr(passages, "TILE", tile)
    rng = random.Random(4)
    one, two = words(rng, 60), words(rng, 60)
    pieces = [word for k in range(48) for word in two[k: k + 13] + words(rng, 1)]
    texts = [pieces] + [words(rng, 20) + one + words(rng, 60) + two + words(rng, 20) for _ in range(3)]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["passages"]] for r in passages.repeated_passages(rows).collect()}
    assert sorted(got) == [1, 2, 3]
    for spans in got.values():  # up to five shingles at either end may differ
        assert len(spans) == 2
        assert all(start - 5 <= span[0] <= start and start + 60 <= span[1] <= start + 65 for start, span in zip((20, 140), spans))


@pytest.mark.parametrize("cut", [7, 25, 43])
def test_passages_with_parts_in_another_order(spark, cut):
    rng = random.Random(cut)
    passage = words(rng, 50)
    texts = [words(rng, 30) + text + words(rng, 30) for text in (passage, passage[cut:] + passage[:cut])]
    assert similar(*texts)
    assert found(spark, texts) == {0: 0, 1: 0}


def test_links_of_a_large_group_grow_with_its_texts(spark, monkeypatch):
    """Not with the tokens that each of these shares with different others."""
    seen = []

    def counted(edges):
        seen.append(edges.where("a != b").select(F.greatest("a", "b"), F.least("a", "b")).distinct().count())
        return smallest_reachable(edges)

    monkeypatch.setattr(passages, "TILE", 300)
    monkeypatch.setattr(passages, "smallest_reachable", counted)
    rng = random.Random(5)
    texts = [words(rng, 300)] * 400
    for _ in range(6):
        texts = [edited(rng, text) for text in texts]
    assert found(spark, texts) == dict.fromkeys(range(400), 0)
    assert max(seen) < 800


def test_components_equal_those_of_a_plain_search(spark):
    rng = random.Random(6)
    path = rng.sample(range(100), 40)
    edges = [*zip(path, path[1:]), *((rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)), *((300, k) for k in range(250, 300)), (400, 400)]
    lowest = {node: node for edge in edges for node in edge if edge[0] != edge[1]}
    for _ in lowest:
        for a, b in edges:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(lowest) and dict(got) == lowest
