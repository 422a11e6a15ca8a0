"""Whole-table jobs against plain versions of what they compute, and inputs that are hard to read."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from storepulse.llm import decontamination, main_text, queries, toxicity

BLANKS = " \t\n\x0b\f\r"
CAPITALS = {k: k + 32 for k in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def texts_of(spark, folder: str, name: str, key: str) -> list[tuple[int, str | None]]:
    return [tuple(r) for r in queries.table(spark, folder, name).select(key, "text").collect()]


def smallest_linked(links: dict[int, set[int]], ids: list[int]) -> dict[int, int]:
    found: dict[int, int] = {}
    for k in sorted(ids):
        waiting = [k]
        while waiting:
            one = waiting.pop()
            if one not in found:
                found[one] = k
                waiting.extend(links[one])
    return found


def test_lines_that_stay(spark, folder):
    docs = [(k, (text or "").split("\n")) for k, text in texts_of(spark, folder, "documents", "doc_id")]
    holders = defaultdict(set)
    for k, lines in docs:
        for line in lines:
            holders[line.strip(BLANKS).translate(CAPITALS)].add(k)

    def stays(k: int, line: str) -> bool:
        key = line.strip(BLANKS).translate(CAPITALS)
        return len(key) < 20 or len(holders[key]) < 3 or k == max(holders[key])

    expected = set()
    for k, lines in docs:
        kept = [line for line in lines if stays(k, line)]
        expected.add((k, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert {tuple(r) for r in queries.repeated_line_removal(spark, folder).collect()} == expected


def test_benchmark_words(spark, folder):
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))

    windows = defaultdict(set)
    for item, text in texts_of(spark, folder, "benchmark", "item_id"):
        found = words(text)
        for start in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[start: start + 10])].add(item)
    sizes = {len(window) for window in windows}
    expected = set()
    for k, text in texts_of(spark, folder, "documents", "doc_id"):
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for start in range(len(found) - size + 1):
                if (window := tuple(found[start: start + size])) in windows:
                    hit.update(range(start, start + size))
                    items |= windows[window]
        names = ",".join(sorted(map(str, items)))
        expected.add((k, len(found), len(hit), len(items), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    assert {tuple(r) for r in queries.benchmark_leaks(spark, folder).collect()} == expected


def test_documents_with_similar_shingles(spark, folder):
    sets = {}
    for k, text in texts_of(spark, folder, "documents", "doc_id"):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
        sets[k] = {tuple(found[at: at + 3]) for at in range(max(1, len(found) - 2))} if found else set()
    links = defaultdict(set)
    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and 100 * min(len(one), len(other)) >= 85 * max(len(one), len(other)) and 100 * len(one & other) >= 85 * len(one | other):
                links[a].add(b)
                links[b].add(a)
    first = smallest_linked(links, list(sets))
    got = queries.near_duplicate_documents(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(r) for r in got} == {(k, len(own), first[k], first[k] == k) for k, own in sets.items()}


def test_vectors_with_a_high_cosine(spark, folder):
    rows = queries.table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    usable = {}
    for k, values in rows:
        values = np.array([] if values is None else values, dtype=float)
        if len(values) and np.isfinite(values).all() and values.any():
            usable[k] = values / np.linalg.norm(values)
    links = defaultdict(set)
    for a, one in usable.items():
        links[a] = {b for b, other in usable.items() if a != b and len(one) == len(other) and one @ other >= 0.95}
    first = smallest_linked(links, [r["vec_id"] for r in rows])
    got = queries.near_duplicate_vectors(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert {tuple(r) for r in got} == {(k, len(links[k]), first[k], first[k] == k) for k in [r["vec_id"] for r in rows]}


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<script ", "<!x ", "<!-- ", "<a \"'>'\" ", "<div class='ab'>x", "<p>a<div>"])
def test_broken_pages_are_read_in_time(piece):
    page = piece * (500_000 // len(piece)) + "</p>" * 1000
    start = time.process_time()
    main_text.read_blocks(page, {"p"})
    assert time.process_time() - start < 10


def test_articles_without_telling_names(spark):
    story = "<h1>Harbour wall repaired</h1><p>The wall was repaired last week after the storm had torn out forty stones.</p><p>Ships may dock again.</p>"
    aside = "<h3>Related stories</h3><p><a href='/x'>Storm closes the harbour for a third day</a></p>"
    rows = spark.createDataFrame([(1, f"<body><div>{story}</div><div>{aside}</div></body>"), (2, f"<body><div id=left>{story}</div><div id=right>{aside}</div></body>")],
                                 "page_id long, html string")
    want = "Harbour wall repaired\n\nThe wall was repaired last week after the storm had torn out forty stones.\n\nShips may dock again."
    assert {r["text"] for r in main_text.extract_main_text(rows, keep=("page_id",)).collect()} == {want}


@pytest.mark.parametrize("term", ["grobbit", "გრობიტი", "𐐨𐐩𐐪𐐫𐐬𐐭"])
def test_toxic_terms_in_any_script(spark, term):
    """The terms are invented for the test."""
    rng = random.Random(5)
    rows = [(k, " ".join([f"w{rng.randrange(3000)}" for _ in range(30)] + ([term] if k % 2 else []) + [f"w{rng.randrange(3000)}" for _ in range(30)]), k % 2)
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    assert model.terms == [term]
    found = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in found)


def test_words_near_each_other_lie_in_one_document(spark):
    rows = spark.createDataFrame([(1, "alpha beta zeta"), (2, "gamma delta"), (3, "so alpha beta old gamma rays")], "doc_id long, text string")
    found = decontamination.find_items(decontamination.build_index(rows.coalesce(1)), spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string"), slop=1)
    assert {r["doc_id"]: r["items"] for r in found.collect()} == {1: [], 2: [], 3: [7]}
