"""Encoding by the token automaton and alignment of two tokenizers, against the public libraries and plain loops."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from storepulse.llm import token_alignment, token_automaton

# Made up for these tests: texts that tokenizers treat in unusual ways.
ODD_TEXTS = [None, "", " ", "  a  b ", "<|endoftext|>x y<|startoftext|>", "▁a ▁ b", "\x00 a\tb\n\n", "Ａｂ ﬁ é é", "漢字かな 😀", "<0x0A> </s> <unk>", "a" * 3000,
             " " * 50, "ΑΣ İß it's IT'S 12,345", "a\x1cb c", "the the theme",
             "two  spaces.  And", " one before", "one after ", "a \n b \t c"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated and very long rows, a row without an id; extra columns have clashing names."""
    rng = random.Random(5)
    plain = [" ".join(rng.choice(["the", "theme", "aab", "aaab", "Zug", "été", "x1"]) + rng.choice(["", ",", "s"]) for _ in range(rng.choice([5, 60, 9000]))) for _ in range(12)]
    rows = list(enumerate(ODD_TEXTS + plain)) + [(14, "the the theme"), (None, "no id")]
    return spark.createDataFrame([(*row, "x", 1, 2) for row in rows], "doc_id long, text string, segment string, part int, ids int")


def test_automaton_equals_library(docs):
    path = token_automaton.default_tokenizer_path()
    library = Tokenizer.from_file(path)
    got = token_automaton.encode_texts(docs, token_automaton.read_tokenizer(path), decode=True).collect()
    assert len(got) == docs.count()
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, texts[row["doc_id"]][:50]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert token_automaton.encode_texts(docs.limit(0), token_automaton.read_tokenizer(path)).count() == 0


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Apply each merge in order, everywhere in the word from the left."""
    parts = [*word[:-1], word[-1] + "</w>"]
    for pair in merges:
        k = 0
        while k < len(parts) - 1:
            if (parts[k], parts[k + 1]) == pair:
                parts[k: k + 2] = [parts[k] + parts[k + 1]]
            k += 1
    return parts


def test_automaton_of_any_merges():
    """Random merge lists, with merges that never apply and those of a token with itself."""
    for seed in range(60):
        rng = random.Random(seed)
        tokens, merges = [x + end for x in "ab" for end in ("", "</w>")], []
        while len(merges) < 12:
            one, two = rng.choice([t for t in tokens if not t.endswith("</w>")]), rng.choice(tokens)
            if one + two not in tokens:
                merges.append((one, two))
                tokens.append(one + two)
        automaton = token_automaton.compile_merges({token: k for k, token in enumerate(tokens)}, merges, {})
        for _ in range(40):
            word = "".join(rng.choice("ab") for _ in range(rng.randint(1, 12)))
            found = token_automaton.accepted_tokens(automaton, [tokens.index(x) for x in [*word[:-1], word[-1] + "</w>"]])
            assert [tokens[x] for x in found] == merged(word, merges), (seed, word)


def aligned(one: list[tuple[int, bytes]], two: list[tuple[int, bytes]]) -> tuple[list, Counter]:
    """Groups and links of two token lists, byte by byte."""
    owners = [[k for k, (_, piece) in enumerate(side) for _ in piece] for side in (one, two)]
    links = {(a, b) for a, b in zip(*owners)}
    groups, start = [], [0, 0]
    for at in range(1, len(owners[0]) + 1):
        if at == len(owners[0]) or all(side[at] != side[at - 1] for side in owners):
            end = [side[at - 1] + 1 for side in owners]
            groups.append(tuple([key for key, _ in side[a:b]] for side, a, b in zip((one, two), start, end)))
            start = end
    return groups, Counter((one[a][0], two[b][0]) for a, b in links)


@pytest.mark.parametrize("fan_in", [64, 2])
def test_alignment_equals_plain_loops(docs, monkeypatch, fan_in):
    """Also with runs merged two at a time and segments of single texts."""
    if fan_in == 2:
        monkeypatch.setattr(token_alignment, "SEGMENT_BYTES", 1000)
        monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
        monkeypatch.setattr(token_alignment, "READERS", 3)
    paths = token_alignment.default_paths()
    with open(paths[0], encoding="utf-8") as settings, open(paths[1], "rb") as model:
        got = token_alignment.align_tokens(docs, settings.read(), model.read())
    assert token_alignment.align_tokens(docs.limit(0), open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read()).count() == 0
    library, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    library.encode_special_tokens = True
    of = token_alignment._byte_characters()

    def spelled(key: int) -> bytes:
        name = pieces.id_to_piece(key)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(key) else name.replace("▁", " ").encode()

    found = []
    for row in docs.collect():
        text, whole = row["text"], (" " + (row["text"] or "")).encode()
        one = [(key, bytes(of[x] for x in library.id_to_token(key))) for key in library.encode(" " + text, add_special_tokens=False).ids] if text else []
        two = [(key, spelled(key)) for key in pieces.encode(text)] if text else []
        spells = text and all(b"".join(piece for _, piece in side) == whole for side in (one, two))
        found.append((row["doc_id"], one, two, *aligned(one, two)) if spells else (row["doc_id"], [], [], [], Counter()))
    counts = Counter(pair for *_, links in found for pair in links)
    highest = {one: max(n for pair, n in counts.items() if pair[0] == one) for one, _ in counts}
    expected = Counter((key, len(one), len(two), len(groups), sum(links.values()), sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]]),
                        sum(n * counts[pair] for pair, n in links.items()),
                        hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in group) for group in groups).encode()).hexdigest() if groups else "")
                       for key, one, two, groups, links in found)
    assert Counter(map(tuple, got.collect())) == expected
