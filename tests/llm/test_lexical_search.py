"""Ranked word search against scores of every document, one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from storepulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))


def plain_ranking(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    counts = [(key, terms(text)) for key, text in docs if key is not None]
    documents, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held, found = Counter(t for _, c in counts for t in c), set()
    for item, text in items.items():
        scores = []
        for key, own in counts:
            length = 25 + 75 * sum(own.values()) * documents // words
            scores.append((-sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                                for t, n in terms(text).items() if own[t]), key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1) if score}
    return found


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    """Small balls, several blocks of items, ties, repeated rows, odd texts and clashing names."""
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 400)
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "Of", "and"]) if rng.random() < 0.4 else f"{rng.choice('abcÉ漢')}{rng.randrange(60)}"
    docs = [(k, " ".join(word() for _ in range(rng.choice([3, 30, 200])))) for k in range(400)]
    docs += [(500 + k, docs[7][1]) for k in range(15)] + [docs[7], (600, None), (601, ""), (602, "?!"), (603, "x" * 100_000), (None, "the the")]
    items = {k: " ".join(word() for _ in range(rng.choice([1, 5, 40]))) for k in range(30)} | {30: docs[7][1], 31: None, 32: "--", 33: "unheard"}
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item_id int, score string").repartition(3)
    asked = spark.createDataFrame([*items.items(), (30, items[30])], "item_id long, text string")
    got = [tuple(r) for r in lexical_search.best_documents(rows, asked, 10).collect()]
    assert len(got) == len({row[:2] for row in got})
    assert set(got) == plain_ranking(docs, items, 10)
    for none in (lexical_search.best_documents(rows.limit(0), asked), lexical_search.best_documents(rows, asked.limit(0))):
        assert none.count() == 0
