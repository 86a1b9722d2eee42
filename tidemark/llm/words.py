"""Word boundaries and word hashes for whole Arrow batches of texts.

Splitting 100 TB of text word by word in Python would cost more than any join.
Both word classes used here are defined on ASCII characters only, so they can
be read off the UTF-8 bytes: the functions below mark the word bytes of a whole
batch with a table lookup and take starts, ends and hashes with a handful of
numpy passes.  A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are processed in runs of about this many bytes; a longer text forms its own run.
RUN_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Everything but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xFF51AFD7ED558CCD)


@dataclass
class Words:
    """The words of the texts ``first_text .. first_text + len(bounds) - 2`` of a batch."""

    data: np.ndarray      #: lower-cased bytes of the run
    start: np.ndarray     #: first byte of each word
    end: np.ndarray       #: byte after each word
    bounds: np.ndarray    #: words of text i are bounds[i] .. bounds[i + 1] - 1
    first_text: int
    text_start: np.ndarray | None = None     #: first byte of each text

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def lengths(self) -> np.ndarray:
        return self.end - self.start


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its values."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Words of every text, in runs of texts of about ``RUN_BYTES``."""
    raw, at = text_buffer(texts)
    n, i = len(at) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + RUN_BYTES, side="right")) - 1)
        j = min(j, n)
        offsets = at[i:j + 1] - at[i]
        data = LOWER[raw[at[i]:at[j]]]
        inside = word_bytes[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        before[edges] = False                      # a word never runs on into the next text
        start = np.flatnonzero(inside & ~before)
        last = np.empty_like(inside)
        last[-1:] = True
        last[:-1] = ~inside[1:]
        inner = offsets[1:-1]
        last[inner[inner > 0] - 1] = True
        end = np.flatnonzero(inside & last) + 1
        yield Words(data, start, end, np.searchsorted(start, offsets), i, offsets[:-1])
        i = j


_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, RUN_BYTES + 1)
        back = np.uint64(pow(int(BASE), -1, 1 << 64))
        with np.errstate(over="ignore"):
            _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, BASE)]))
            _inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, back)]))
    return _powers[:n], _inverse[:n]


def mix(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(33))) * MIX
        return h ^ (h >> np.uint64(29))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    n = len(words.data)
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
        return mix((total[words.end] - total[words.start]) * inverse[words.start])


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, regardless of text ends.

    The last ``size - 1`` entries are meaningless, as are those that cross the
    end of a text: callers keep the starts that :func:`shingle_starts` allows.
    """
    out = hashes.copy()
    with np.errstate(over="ignore"):
        for k in range(1, size):
            out[:-k or None] = out[:-k or None] * BASE + hashes[k:]
    return mix(out)


def shingle_starts(words: Words, size: int) -> np.ndarray:
    """Which words start ``size`` words of one and the same text."""
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return np.arange(len(words.start)) + size <= ends
