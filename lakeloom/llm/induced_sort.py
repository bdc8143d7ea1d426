"""Suffix sorting by induction, a whole bucket of suffixes at a time.

Suffixes that are smaller than their left neighbours' (the leftmost of each
rising run) are sorted first; all others follow by induction: a suffix takes its
place when the one that begins a byte later is read in order.  Positions wait for
their turn in queues, one per leading byte, which move to temporary files
when they outgrow a budget.
"""

from __future__ import annotations

import tempfile

import numpy as np

from lakeloom.llm.textscan import span_hashes

QUEUE_BYTES = 64 << 20


class ByteQueues:
    """First-in, first-out queues of positions, keyed by a byte; the longest ones lie on disk once all exceed ``limit`` bytes."""

    def __init__(self, limit: int = QUEUE_BYTES):
        self.limit, self.held = limit, 0
        self.parts: list[list[np.ndarray]] = [[] for _ in range(256)]
        self.files: dict[int, tempfile._TemporaryFileWrapper] = {}

    def push(self, keys: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        edges = np.searchsorted(keys[order], np.arange(257))
        for key in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
            self.parts[key].append(positions[edges[key]:edges[key + 1]])
        self.held += positions.nbytes
        if self.held > self.limit:
            for key, parts in enumerate(self.parts):
                if parts:
                    file = self.files[key] = self.files.get(key) or tempfile.TemporaryFile()
                    for part in parts:
                        file.write(part.tobytes())
                    self.parts[key] = []
            self.held = 0

    def pop(self, key: int) -> np.ndarray:
        """Everything that waits under a key, in order."""
        parts, self.parts[key] = self.parts[key], []
        self.held -= sum(x.nbytes for x in parts)
        if file := self.files.pop(key, None):
            with file:
                file.seek(0)
                parts.insert(0, np.frombuffer(file.read(), np.int64))
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the seeds (starts of rising runs) in order."""
    before = np.concatenate(([0], text[:-1]))
    rising_before = np.concatenate(([False], rising[:-1]))
    waiting = ByteQueues()
    waiting.push(text[seeds], seeds)
    planted = [waiting.pop(c) for c in range(256)]

    def spread(found: np.ndarray, up: bool, queues: ByteQueues, c: int) -> np.ndarray:
        """Queue the left neighbours of one kind; those that belong into the bucket being read are returned."""
        found = found[found > 0]
        found = found[rising_before[found] == up]
        same = before[found] == c
        queues.push(before[found[~same]], found[~same] - 1)
        return found[same] - 1

    queues, falling = ByteQueues(), []
    queues.push(text[-1:], np.array([len(text) - 1]))
    for c in range(256):
        parts = [queues.pop(c)]
        while len(parts[-1]):
            parts.append(spread(parts[-1], False, queues, c))
        falling.append(np.concatenate(parts))
        spread(planted[c], False, queues, c)
    queues, out = ByteQueues(), []
    for c in range(255, -1, -1):
        parts = [queues.pop(c)]
        while len(parts[-1]):
            parts.append(spread(parts[-1], True, queues, c))
        last = falling[c][::-1]
        spread(last, True, queues, c)
        out += [*parts, last]
    return np.concatenate(out)[::-1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, sorted by at least their first ``depth`` bytes."""
    n = len(text)
    # A suffix rises if the next different byte is larger; the end counts as smaller than any byte.
    changes = text[1:] != text[:-1]
    change = np.flatnonzero(changes)
    rises = np.append(text[change + 1] > text[change], False)
    rising = rises[np.concatenate(([0], np.cumsum(changes)))]
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds) > 1:
        order = _induce(text, rising, seeds)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        order = (np.cumsum(is_seed) - 1)[order[is_seed[order]]]
        # Name each seed by its bytes up to and including the next seed.
        ends = np.append(seeds[1:] + 1, n)
        names = span_hashes(text, seeds, ends)[order]
        rank = np.empty(len(seeds), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], names[1:] != names[:-1])))
        # Runs of names are ranked by doubling; a name spans two bytes or more.
        covered = 1
        while 2 * covered < depth + 2 and rank.max() < len(seeds) - 1:
            following = np.append(rank[covered:] + 1, np.zeros(covered, np.int64))[:len(rank)]
            rank = np.unique(rank * (len(seeds) + 1) + following, return_inverse=True)[1]
            covered *= 2
        seeds = seeds[np.argsort(rank)]
    return _induce(text, rising, seeds)
