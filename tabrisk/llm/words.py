"""Word hashing over whole Arrow text columns, a block of documents at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: An odd number, so it has an inverse modulo 2**64 and word hashes can be read off running sums.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32

#: Words between white space, and words of letters, digits and non-ASCII characters.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Block(NamedTuple):
    """Texts ``first`` to ``last - 1`` of a column as one run of bytes; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Block]:
    """The texts of a binary column without nulls, in blocks of about ``max_bytes`` (a longer text stands alone)."""
    if not len(column):
        return
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield Block(first, last, data[offsets[first] : offsets[last]], (offsets[first : last + 1] - offsets[first]).astype(np.int64))
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RunningHash:
    """Hashes of any stretches of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        power, self._inverse = _powers(max(1 << 21, 1 << len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        """Hashes of data[starts:stops]; equal stretches need equal salts to match."""
        salts = np.asarray(salt).astype(np.uint64)
        return mixed((self._sums[stops] - self._sums[starts]) * self._inverse[starts] + salts)


def hash_words(block: Block, word_bytes: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash every word of a block, with A-Z read as a-z.

    Returns the word bounds of each text and a list of hash arrays: of whole words, then of each word's
    leading ``prefixes`` bytes.
    """
    size = len(block.data)
    if not size:
        return np.zeros(len(block.bounds), np.int64), [np.zeros(0, np.uint64) for _ in (0, *prefixes)]
    inside = word_bytes[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = block.bounds[:-1][np.diff(block.bounds) > 0]
    begins[cuts] = inside[cuts]
    ends[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    running = RunningHash(FOLDED[block.data])
    hashes = [running.of(starts, stops)]
    hashes += [running.of(starts, np.minimum(starts + n, stops), n) for n in prefixes]
    return np.searchsorted(starts, block.bounds), hashes


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words between white space; a text
    of fewer words has one run of them all, one without words none."""
    bounds, (words,) = hash_words(block, SPACED)
    runs = np.zeros(len(words), np.uint64)
    for i in range(width):
        runs[: len(words) - i] += words[i:] * np.uint64(2 * 0x2545F4914F6CDD1D * (i + 1) + 1 & 2**64 - 1)
    runs = mixed(runs)
    found = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= width:
            found.append(np.unique(runs[start : stop - width + 1]))
        elif stop > start:
            short = np.uint64(stop - start)
            for word in words[start:stop]:
                short = mixed((short ^ word)[None] * np.uint64(BASE))[0]
            found.append(np.array([short], np.uint64))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
