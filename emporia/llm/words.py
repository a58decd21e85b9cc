"""Words of many texts as arrays, so that runs of words are hashed without a loop over them.

Words are separated by ASCII white space."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from emporia.llm.frames import binary_slices

#: Bytes of text to hold as arrays at once; these take about thirty times as much.
BATCH_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240917).integers(1, 1 << 63, 256).astype(np.uint64)


@functools.lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Words:
    """The words of several texts in one byte array, and hashes of any run of words."""

    def __init__(self, texts: list[bytes | None], lower: bool = False):
        self.raw = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
        space = (self.raw == 32) | (self.raw - np.uint8(9) < 5)
        closes = space & ~np.concatenate([[True], space[:-1]])
        taken = closes | ~space
        self.closing = np.flatnonzero(closes)
        #: The words with one space after each; where each begins and ends there.
        self.tidy = self.raw[taken]
        self.ends = self.closing - np.cumsum(~taken)[self.closing]
        self.starts = np.concatenate([[0], self.ends + 1])[:len(self.ends)]
        self.tidy[self.ends] = 32
        if lower:
            self.tidy[(self.tidy >= 65) & (self.tidy <= 90)] += 32
        #: Where each text ends in ``raw``, at its closing byte, and the number of words before each text.
        self.text_ends = np.cumsum(np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))) - 1
        self.at = np.concatenate([[0], np.searchsorted(self.closing, self.text_ends, "right")])
        self.room = max(BATCH_BYTES + (1 << 20), len(self.raw))

    @functools.cached_property
    def sums(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(BYTE_VALUES[self.tidy] * powers(BASE, self.room)[:len(self.tidy)])])

    def hashes(self, first: np.ndarray, words: int) -> np.ndarray:
        """64-bit hashes of the ``words`` words from each word number in ``first``."""
        return self.span_hashes(self.starts[first], self.ends[first + words - 1])

    def span_hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``tidy[a:b]``."""
        h = (self.sums[b] - self.sums[a]) * powers(pow(BASE, -1, 1 << 64), self.room)[a]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(32)

    def without(self, dropped: np.ndarray, tidy: bool) -> pa.Array:
        """The texts less the dropped words."""
        text = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        if tidy:
            stay = np.flatnonzero(~dropped)
            keep = np.repeat(~dropped, self.ends - self.starts + 1)
            last = stay[np.flatnonzero(np.diff(text[stay], append=-1))]
            keep[self.ends[last]] = False
            until = np.append(self.starts, len(keep))[self.at[1:]]
            data = self.tidy
        else:
            begin = self.closing - (self.ends - self.starts)
            word = np.flatnonzero(dropped)
            edge = np.zeros(len(self.raw) + 1, np.int32)
            np.add.at(edge, begin[word], 1)
            np.add.at(edge, np.minimum(np.append(begin, len(self.raw))[word + 1], self.text_ends[text[word]]), -1)
            keep = np.cumsum(edge)[:-1] == 0
            keep[self.text_ends] = False
            until, data = self.text_ends, self.raw
        done = np.concatenate([[0], np.cumsum(keep)])
        return binary_slices(data[keep], np.diff(done[until], prepend=0))
