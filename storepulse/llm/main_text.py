"""The main text of web pages by a conditional random field over leaf blocks.

A page is read as the row of its blocks of text, each described by the tags,
classes and ids that it stands in and by its text. A linear-chain conditional
random field, trained on labelled pages, decides by Viterbi decoding which
blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that end a block of text where they start and where they end.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td
tfoot th thead title tr ul""".split())
#: Tags without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is no text of the page.
HIDDEN_TAGS = ("script", "style", "template", "noscript", "textarea", "title", "iframe", "svg")
#: Steps of gradient ascent in training, and how strongly weights are held near zero.
STEPS, DECAY = 1500, 0.0005

_OPENING = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9-]*)|[!?/])", re.I)
_CLOSING = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN_TAGS}
_NAMES = re.compile(r"""\b(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    #: What the block stands in: tags, and parts of classes, ids and roles.
    inside: frozenset[str]
    in_links: int
    label: str | None


def read_tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """The markup of a page in order: start, end, name, "/" if it closes, attributes.

    Comments, hidden elements and declarations have no name. The time grows with
    the page's length even where nothing is ever closed: once quotes are left open
    up to the end of the page, they mean nothing from there on, and a tag without
    any ">" after it is text.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while found := _OPENING.search(page, at):
        (start, at), (comment, closes, name) = found.span(), found.groups("")
        name = name.lower()
        if comment:
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            yield start, at, "", "", ""
        elif at > last:
            continue
        elif name in _HIDDEN_ENDS and not closes:
            end = _HIDDEN_ENDS[name].search(page, page.find(">", at) + 1)
            at = end.end() if end else len(page)
            yield start, at, "", "", ""
        else:
            end = _CLOSING.match(page, at) if name and quotes else None
            quotes = quotes and (not name or end is not None)
            more, at = at, end.end() if end else page.find(">", at) + 1
            yield start, at, name, closes, page[more: at - 1]


def read_blocks(page: str, names: Container[str] | None = None) -> list[Block]:
    """The blocks of text of a page in order; white space in them is one space and character references are decoded.

    With names, only these are kept of what a block stands in.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], str | None]] = [("", frozenset(), None)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    links = in_links = at = 0

    def finish() -> None:
        nonlocal in_links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(in_links, len(text)), stack[-1][2]))
        pieces.clear()
        in_links = 0

    def leave(depth: int) -> None:
        opened.subtract(tag for tag, *_ in stack[depth:])
        del stack[depth:]

    for start, end, tag, closes, more in read_tags(page):
        if start > at:
            pieces.append(page[at: start])
            in_links += (start - at) * (links > 0)
        at = end
        if tag == "br":
            pieces.append(" ")
        if tag == "a":
            links = 0 if closes else 1
        if tag not in BLOCK_TAGS:
            continue
        finish()
        if closes:
            if tag == "p":
                leave(len(stack) - (stack[-1][0] == "p"))
            elif opened[tag]:
                leave(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
        elif tag not in VOID_TAGS:
            if stack[-1][0] == "p" or stack[-1][0] == tag in ("li", "dd", "dt", "option", "td", "tr"):
                leave(len(stack) - 1)  # these end where the next block starts
            own, label = {tag}, stack[-1][2]
            for name, *values in _NAMES.findall(more) if more else ():
                value = "".join(values).lower()
                if name.lower() == "data-part":
                    label = value
                else:
                    own.update(f".{part}" for part in _PARTS.findall(value))
            inside = stack[-1][1] | (own if names is None else {name for name in own if name in names})
            stack.append((tag, inside, label))
            opened[tag] += 1
    pieces.append(page[at:])
    finish()
    return blocks


def features(block: Block) -> list[str]:
    """Names of what is true of a block."""
    words = block.text.count(" ") + 1
    return ["any", *block.inside, f"words {min(words.bit_length(), 6)}", f"links {4 * block.in_links // len(block.text)}",
            "sentence" if block.text[-1] in ".!?:\"”»" else "no sentence"]


class Model(NamedTuple):
    """Weights for the label main, by feature, and of pairs of neighbouring labels (0 other, 1 main)."""

    weights: dict[str, float]
    pairs: np.ndarray
    first: np.ndarray


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _expected(scores: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of each block and summed ones of neighbouring labels, by forward and backward sums."""
    n = len(scores)
    ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0] + first
    for k in range(1, n):
        ahead[k] = scores[k] + _log_sum(ahead[k - 1][:, None] + pairs, 0)
    for k in range(n - 2, -1, -1):
        back[k] = _log_sum(pairs + scores[k + 1] + back[k + 1], 1)
    total = _log_sum(ahead[-1], 0)
    both = np.exp(ahead[:-1, :, None] + pairs + (scores[1:] + back[1:])[:, None, :] - total).sum(axis=0)
    return np.exp(ahead + back - total), both


def train(pages: list[str]) -> Model:
    """Fit the field to pages whose blocks stand in elements with data-part="main" or "other"."""
    chains = [[b for b in read_blocks(page) if b.label] for page in pages]
    names = sorted({name for chain in chains for block in chain for name in features(block)})
    place = {name: k for k, name in enumerate(names)}
    rows = []
    for chain in filter(None, chains):
        x = np.zeros((len(chain), len(names)))
        for k, block in enumerate(chain):
            x[k, [place[name] for name in features(block)]] = 1
        y = np.array([block.label == "main" for block in chain], int)
        rows.append((x, y))
    weights, pairs, first = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    for _ in range(STEPS):
        by_weight, by_pair, by_first = -DECAY * len(rows) * weights, -DECAY * len(rows) * pairs, -DECAY * len(rows) * first
        for x, y in rows:
            likely, both = _expected(np.stack([np.zeros(len(x)), x @ weights], axis=1), pairs, first)
            by_weight += x.T @ (y - likely[:, 1])
            by_pair -= both
            np.add.at(by_pair, (y[:-1], y[1:]), 1)
            by_first += np.eye(2)[y[0]] - likely[0]
        weights, pairs, first = weights + 0.05 * by_weight, pairs + 0.05 * by_pair, first + 0.05 * by_first
    return Model(dict(zip(names, weights.tolist())), pairs, first)


def default_model() -> Model:
    """The field trained on the labelled pages of this package, one to a line."""
    return train(files(__package__).joinpath("labelled_pages.html").read_text("utf-8").splitlines())


def main_blocks(blocks: list[Block], model: Model) -> list[Block]:
    """The blocks on which the most likely row of labels says main."""
    if not blocks:
        return []
    (oo, om), (mo, mm) = model.pairs.tolist()
    other, main = model.first.tolist()
    came = []
    get, known = model.weights.get, {}
    for k, block in enumerate(blocks):
        if block.inside not in known:
            known[block.inside] = sum(get(name, 0.0) for name in block.inside)
        score = known[block.inside] + sum(get(name, 0.0) for name in features(block._replace(inside=frozenset())))
        if k:
            came.append((other + oo < main + mo, other + om < main + mm))
            other, main = max(other + oo, main + mo), max(other + om, main + mm)
        main += score
    label = main > other
    found = []
    for k in range(len(blocks) - 1, -1, -1):
        if label:
            found.append(blocks[k])
        if k:
            label = came[k - 1][label]
    return found[::-1]


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), column: str = "html", model: Model | None = None) -> DataFrame:
    """The kept columns and text: the main blocks of each page, joined by an empty line.

    Null, empty and textless pages give an empty text. Rows stay as they are, repeated ones too.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model or default_model())
    own = pages.select(*(F.col(f"`{name}`") for name in keep), F.col(f"`{column}`").cast("string").alias("_page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(b.text for b in main_blocks(read_blocks(page.as_py() or "", sent.value.weights), sent.value)) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    return own.mapInArrow(extract, own.drop("_page").withColumn("text", F.lit("")).schema)
