"""Suffix arrays of byte shards by induced sorting, with queues that move to disk when they grow.

Suffixes are typed L or S by whether they are larger or smaller than the next one. The order of the
leftmost S suffixes (the seeds) induces that of all others: scanning the buckets of first characters upward
places the L suffixes, scanning downward the S suffixes. A scan handles a whole bucket at once: what it
induces is appended to the queue of its first character, where tuples arrive already in order. The seeds
are sorted by inducing their substrings once, naming them and sorting the string of names, again a
suffix sort, by doubling the compared length until it covers ``depth`` characters.
"""

from __future__ import annotations

import tempfile

import numpy as np

SPILL_ITEMS = 1 << 22


class BucketQueue:
    """First-in, first-out queues of positions, one per first character; beyond ``most`` items they lie on disk."""

    def __init__(self, most: int = SPILL_ITEMS) -> None:
        self._most, self._held, self._parts = most, 0, [[] for _ in range(257)]
        self._file = None

    def put(self, items: np.ndarray, buckets: np.ndarray) -> None:
        """Append items to their buckets, in order."""
        order = np.argsort(buckets, kind="stable")
        items, bounds = items[order], np.searchsorted(buckets[order], np.arange(258))
        for bucket in np.flatnonzero(np.diff(bounds)):
            self._parts[bucket].append(items[bounds[bucket] : bounds[bucket + 1]])
        self._held += len(items)
        if self._held > self._most:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for parts in self._parts:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self._file.tell(), len(part))
                    self._file.write(part.astype(np.int64).tobytes())
        self._held = 0

    def take(self, bucket: int) -> np.ndarray:
        """Remove and return all items of a bucket."""
        found = []
        for part in self._parts[bucket]:
            if isinstance(part, tuple):
                self._file.seek(part[0])
                part = np.frombuffer(self._file.read(8 * part[1]), np.int64)
            else:
                self._held -= len(part)
            found.append(part)
        self._parts[bucket] = []
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (type S); the last one is not."""
    up = np.zeros(len(text), bool)
    differs = np.flatnonzero(text[1:] != text[:-1])
    rising = text[differs + 1] > text[differs]
    following = np.searchsorted(differs, np.arange(len(text) - 1))
    inside = following < len(differs)
    up[:-1][inside] = rising[following[inside]]
    return up


def _induce(text: np.ndarray, up: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the seeds."""
    queue, placed = BucketQueue(), [[] for _ in range(257)]
    seed_chars = text[seeds]
    order = np.argsort(seed_chars, kind="stable")
    seeds, bounds = seeds[order], np.searchsorted(seed_chars[order], np.arange(258))

    def spread(items: np.ndarray, bucket: int, kind: bool) -> np.ndarray:
        before = items[items > 0] - 1
        before = before[up[before] == kind]
        chars = text[before]
        same = chars == bucket
        queue.put(before[~same], chars[~same])
        return before[same]

    last = np.array([len(text) - 1])
    queue.put(last, text[last])
    for bucket in range(257):
        wave = queue.take(bucket)
        while len(wave):
            placed[bucket].append(wave)
            wave = spread(wave, bucket, False)
        spread(seeds[bounds[bucket] : bounds[bucket + 1]], bucket, False)
    result = []
    for bucket in range(256, -1, -1):
        wave = queue.take(bucket)
        while len(wave):
            result.append(wave)
            wave = spread(wave, bucket, True)
        larger = np.concatenate(placed[bucket])[::-1] if placed[bucket] else np.zeros(0, np.int64)
        result.append(larger)
        rest = spread(larger, bucket, True)
        if len(rest):
            raise AssertionError("an S suffix was induced by an L suffix of its own bucket")
    return np.concatenate(result)[::-1]


def _sorted_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first ``depth`` names at least.

    A rank is the place where its group of equal suffixes begins; only groups of two or more go on.
    """
    order = np.argsort(names, kind="stable")
    ranks, length = np.zeros(len(names) + 1, np.int64), 1
    changed = np.append(True, names[order[1:]] != names[order[:-1]])
    ranks[order] = np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0)) + 1
    open_places = np.flatnonzero(~(changed & np.append(changed[1:], True)))
    while length < depth and len(open_places):
        items = order[open_places]
        keys = ranks[items] * (len(names) + 1) + ranks[np.minimum(items + length, len(names))]
        sort = np.argsort(keys)
        items, keys = items[sort], keys[sort]
        order[open_places] = items
        changed = np.append(True, keys[1:] != keys[:-1])
        ranks[items] = np.maximum.accumulate(np.where(changed, open_places, 0)) + 1
        open_places = open_places[~(changed & np.append(changed[1:], True))]
        length *= 2
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (values 0 to 256), ordered by their first ``depth`` characters."""
    if len(text) < 2:
        return np.arange(len(text))
    text = text.astype(np.int16)
    up = _types(text)
    seeds = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    if len(seeds) > 1:
        first = _induce(text, up, seeds)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        ranked = first[is_seed[first]]
        names = np.zeros(len(text), np.int64)
        names[ranked] = np.cumsum(_changes(text, seeds, np.cumsum(is_seed)[ranked] - 1))
        seeds = seeds[_sorted_names(names[seeds], depth)]
    return _induce(text, up, seeds)


def _changes(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where a seed's substring up to the next seed differs from that of the seed ranked before it."""
    ranked, following = seeds[order], order + 1
    ends = np.append(seeds, len(text))[following]
    lengths = ends - ranked + (following < len(seeds))
    differs = np.ones(len(ranked), bool)
    differs[1:] = lengths[1:] != lengths[:-1]
    pending = np.flatnonzero(~differs)
    step = 0
    while len(pending):
        pending = pending[step < lengths[pending]]
        unequal = text[ranked[pending] + step] != text[ranked[pending - 1] + step]
        differs[pending[unequal]] = True
        pending, step = pending[~unequal], step + 1
    return differs
