"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Texts are read where Arrow keeps them, as UTF-8 bytes, so no Python string is
made for a word. ASCII letters are compared without case. A word's hash
depends on its bytes alone: equal words hash alike in every task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that count as white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes hashed at once; more are taken only for a single longer word.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1


def _word_bytes(separators: bytes) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


#: Words are whatever stands between white space.
SPACED = _word_bytes(WHITE_SPACE)
#: Words are runs of ASCII digits and letters and of all other characters beyond ASCII.
ALPHANUMERIC = _word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[ord("A"): ord("Z") + 1] = _BYTE_VALUES[ord("a"): ord("z") + 1]
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"]


class Words(NamedTuple):
    """The words of a run of texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    #: Where each word's bytes start in the text buffer, and end.
    starts: np.ndarray
    ends: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts in them; a null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at.astype(np.int64)


def hash_words(column: pa.Array, inside: np.ndarray = SPACED) -> Words:
    """Hash every word of every text; inside[b] says whether byte b belongs to a word."""
    data, texts = text_buffer(column)
    hashes, starts, ends = [], [], []
    at, stop = int(texts[0]), int(texts[-1])
    while at < stop:
        end = min(at + BLOCK_BYTES, stop)
        while end < stop:  # a block ends where no word goes on
            gaps = np.flatnonzero(~inside[data[max(at, end - 4096): end]])
            if len(gaps):
                end = max(at, end - 4096) + int(gaps[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, stop)
        block = data[at:end]
        word = inside[block]
        cuts = texts[np.searchsorted(texts, at): np.searchsorted(texts, end)] - at
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[cuts] = word[cuts]
        last[cuts[cuts > 0] - 1] = word[cuts[cuts > 0] - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers_to(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * up[:-1], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), none, none)
    firsts = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(firsts, texts), firsts, np.concatenate(ends))


def slices(column: pa.Array, most_bytes: int = 1 << 22):
    """Cut a text column into runs of rows of about most_bytes each; yields (from row, to row)."""
    _, texts = text_buffer(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(texts, texts[row] + most_bytes, "right")) - 1)
        yield row, min(end, len(column))
        row = end


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size consecutive words, in order, and where each text's runs start and the last end.

    A text with fewer words, but not none, has one run of all its words.
    """
    steps = mix(np.arange(1, size + 1, dtype=np.uint64))
    hashes, lengths = words.hashes, np.diff(words.bounds)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        runs[: max(0, len(hashes) - k)] += hashes[k:] * steps[k]
    each = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    for text in np.flatnonzero((lengths > 0) & (lengths < size)):
        start = words.bounds[text]
        runs[start] = (hashes[start: start + lengths[text]] * steps[: lengths[text]]).sum()
    bounds = np.concatenate([[0], np.cumsum(each)])
    places = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], each)
    return mix(runs[places]), bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and where each text's start and the last end."""
    hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
