"""Each operator against a plain version of what it computes, on small invented rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken

from storepulse.llm import (byte_bpe, decontamination, line_dedup, main_text, near_duplicates, passages, similar_vectors, suffix_tree,
                            toxicity, warc)

DOCS = "doc_id long, text string, lang string, key string, node long, shard int"


def words(seed: int, n: int, of: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and null, empty, repeated and long rows; extra columns have clashing names."""
    base, passage = words(1, 300), words(2, 60)
    near = [*base[:150], "changed", *base[151:]]
    texts = {1: base, 2: near, 3: base, 4: words(3, 200) + passage + words(4, 90), 5: passage + words(5, 150), 6: words(6, 40), 7: words(7, 20_000)}
    rows = [(k, " ".join(v)) for k, v in texts.items()] + [(8, None), (9, ""), (10, " \n "), (6, " ".join(texts[6])), (None, "no id"), (11, "One two")]
    return spark.createDataFrame([(*r, None, "x", 1, 2) for r in rows], DOCS)


def sets(text: str | None, size: int) -> set:
    found = (text or "").lower().split()
    return {tuple(found[k: k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def test_near_duplicates(docs):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    expected = {(r["doc_id"], len(sets(r["text"], 5)), 1 if r["doc_id"] in (1, 2, 3) else r["doc_id"]) for r in docs.collect()}
    assert got == expected
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_of_one_original(spark):
    """Edited copies that are similar to their original, but not to each other, join its group."""
    original = words(1, 300)
    texts = [original]
    for k in range(1, 1500):
        copy = list(original)
        for place in random.Random(k).sample(range(5, 295, 6), 5):
            copy[place] = f"edit{k}"
        texts.append(copy)
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(rows).where("component_id = 0").count() >= 0.998 * len(texts)


def test_repeated_passages(docs):
    got = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    assert {k: r["class_id"] for k, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert any(s["start"] <= 205 and s["end"] >= 255 for s in got[4]["passages"])
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_with_a_word_more_or_less(spark):
    texts = []
    for k in range(20):
        passage = words(k, 60)
        other = [*passage[:30], "more", *passage[30:]] if k % 2 else [*passage[:30], *passage[31:]]
        texts += [words(100 + k, 80) + passage + words(200 + k, 80), words(300 + k, 70) + other + words(400 + k, 90)]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in passages.repeated_passages(rows).collect()}
    assert all(k // 2 * 2 == first for k, first in got.items())
    assert len(got) >= 30


def test_suffix_tree_counts_and_sums(docs):
    got = suffix_tree.score_texts(docs, docs["doc_id"] % 2 == 1).collect()
    training = [w for r in docs.collect() if r["doc_id"] and r["doc_id"] % 2 for w in [*(r["text"] or "").lower().split(), None]]
    total = len(training) + 0.1 * (len(set(training)) + 1)
    texts = {r["doc_id"]: [*(r["text"] or "").lower().split(), None] for r in docs.collect()}
    assert len(got) == docs.count()
    for row in got:
        tokens = texts[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), len(training))
        assert row["n_known"] == sum(t in set(training) for t in tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((training.count(t) + 0.1) / total) for t in tokens[:400]) if len(tokens) <= 400 else row["base_score"])


def test_suffix_tree_learns_what_follows(spark):
    text = " ".join(["red fox jumps"] * 5 + words(1, 50))
    rows = spark.createDataFrame([(k, text if k < 9 else "red fox jumps") for k in range(10)], "doc_id long, text string")
    row = suffix_tree.score_texts(rows, rows["doc_id"] < 9).where("doc_id = 9").first()
    assert row["score"] > row["base_score"] + 1


def test_suffix_tree_depends_on_counts_alone(spark, monkeypatch):
    """Neither the cut of the texts into batches nor keys that a filter lets through by chance change a score."""
    texts = [" ".join([*words(k, 60), "red fox jumps", *words(k + 99, 60), "blue fox sleeps"]) for k in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)

    def scores():
        return [r["score"] for r in suffix_tree.score_texts(rows, rows["doc_id"] < 25).orderBy("doc_id").collect()]

    expected = scores()
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        assert scores() == pytest.approx(expected, abs=1e-3)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    exact = suffix_tree.key_bits
    monkeypatch.setattr(suffix_tree, "key_bits", lambda keys: exact(keys) | 255)
    assert scores() == pytest.approx(expected, abs=1e-3)


def test_suffix_tree_finds_longer_contexts_among_counted_pairs(spark, tmp_path, monkeypatch):
    """Texts are not read again to tell which contexts of two words are common, not even those at a text's start."""
    texts = ["red fox jumps", "red fox jumps high", None, "", *[" ".join([*words(k, 9), "red fox jumps"]) for k in range(6)]] * 2
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    rows, exact, read = spark.read.parquet(f"{tmp_path}/texts"), suffix_tree.key_bits, []

    def scores():
        return [r["score"] for r in suffix_tree.score_texts(rows, rows["doc_id"] < 18).orderBy("doc_id").collect()]

    monkeypatch.setattr(suffix_tree, "key_bits", lambda keys: read.extend(keys.inputFiles()) or exact(keys))
    expected = scores()
    assert read and not [file for file in read if f"{tmp_path}/texts" in file]
    monkeypatch.setattr(suffix_tree, "key_bits", lambda keys: exact(keys) | 255)
    assert scores() == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("shards", [1, 200, 60_000, 3_000_000])
def test_suffix_tree_deals_keys_in_order(shards):
    """Whatever integer holds the numbers of the shards, each gets its own keys, in their order."""
    shard = np.random.default_rng(1).integers(0, shards, 5000).astype(np.uint64)
    got = [(s, places.tolist()) for s, places in suffix_tree._dealt(shard)]
    assert got == [(s, np.flatnonzero(shard == s).tolist()) for s in sorted(set(shard.tolist()))]
    assert list(suffix_tree._dealt(shard[:0])) == []
    for values in (shard, shard[:0], shard.astype(np.int32), np.sqrt(shard).astype(np.float32)):
        assert suffix_tree._values(suffix_tree._planes(values), values.dtype).tolist() == values.tolist()


def test_similar_vectors(spark):
    rng = random.Random(1)
    one = [rng.gauss(0, 1) for _ in range(16)]
    rows = [(1, one), (2, [2 * x for x in one]), (3, [x + 0.01 for x in one]), (4, [-x for x in one]), (5, None), (6, [0.0] * 16), (7, [math.nan] * 16),
            (8, [None] * 16), (9, []), (10, one), (11, one[:8]), (None, one)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    linked = (1, 2, 3, 10)
    assert got == {k: (3, 1) if k in linked else (0, k) for k, _ in rows}


def test_archives_in_chunks(spark, tmp_path):
    pages = [(1, "http://a.example/", "x" * 50), (2, "http://b.example/", "x" * 50), (3, None, None), (4, "u", ""), (5, "u", "a WARC/1.0\r\nin the text\r\n\r\n" * 9), (5, "u", "a WARC/1.0\r\nin the text\r\n\r\n" * 9)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), most=16)
    found = warc.payload_digests(warc.read_records(spark, str(tmp_path / "w")))
    got = sorted(map(str, found.select(warc.id_of("urn"), "type", "size", "digest", warc.id_of("refers_to")).toPandas().fillna(0).values.tolist()))
    largest = {}
    for key, _, text in pages:
        largest[text or ""] = key
    expected = sorted(str([k, "response" if largest[t or ""] == k else "revisit", len(t or ""), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(),
                           0.0 if largest[t or ""] == k else float(largest[t or ""])]) for k, _, t in pages)
    assert got == expected


def test_main_text(spark):
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>It  is\ntrue, as all of us have known for long.<p>Yes.</article>"
            "<div class='comments'><p>I do not think so, but thank you all the same.</p></div><footer>&copy; Us, and all who help us.</footer><script>'</p>'</script>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p><b>")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(rows, keep=("page_id",)).collect()}
    assert got == {1: "A & B\n\nIt is true, as all of us have known for long.\n\nYes.", 2: "", 3: "", 4: ""}


def test_line_dedup_is_reversible(spark):
    line = "this line stands in many documents"
    rows = spark.createDataFrame([(k, f"own {k}\n {line.upper()} \nend") for k in range(1, 4)] + [(4, None), (5, "")], "doc_id long, text string")
    index = line_dedup.build_index(rows)
    assert {r["doc_id"]: r["n_dropped"] for r in line_dedup.clean_lines(rows, index).collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    less = line_dedup.delete_documents(index, rows.where("doc_id = 3"))
    assert {r["n_dropped"] for r in line_dedup.clean_lines(rows, less).collect()} == {0}
    again = line_dedup.insert_documents(less, rows.where("doc_id = 3"))
    assert sum(r["n_dropped"] for r in line_dedup.clean_lines(rows, again).collect()) == 2


def test_byte_bpe_equals_tiktoken(spark, docs):
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens) if t}, special_tokens={})
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(50, "Ärger  mit   \n\n Ümläuten, it's 1234 … 漢字\t!"), (51, "  ")], "doc_id long, text string"))
    texts = {(r["doc_id"], r["text"]) for r in rows.collect()}
    encoded = byte_bpe.encode_texts(rows, tokens)
    assert {(r["doc_id"], bytes(r["ids"])) for r in encoded.collect()} == {
        (k, b"".join(x.to_bytes(4, "little") for x in plain.encode_ordinary(t or ""))) for k, t in texts}
    assert {(r["doc_id"], r["text"]) for r in byte_bpe.decode_texts(encoded, tokens).collect()} == {(k, t or "") for k, t in texts}


def test_benchmark_passages(spark):
    item = " ".join(words(1, 14))
    rows = spark.createDataFrame([(1, "before " + item.upper() + " after"), (2, " ".join(words(2, 50))), (3, None), (4, "short item!")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "Short, item"), (9, None)], "item_id long, text string")
    got = {r["doc_id"]: ([tuple(s) for s in r["spans"]], r["items"]) for r in decontamination.find_items(decontamination.build_index(rows), benchmark).collect()}
    assert got == {1: ([(1, 15)], [7]), 2: ([], []), 3: ([], []), 4: ([(0, 2)], [8])}


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    model = toxicity.fit(texts, labels.where("doc_id % 5 != 0"))
    rows = toxicity.score(texts, model).join(labels.where("doc_id % 5 = 0"), "doc_id").select("score", "toxic").collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in rows) >= 0.9 * len(rows)
