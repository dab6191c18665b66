"""Growing and scoring regression trees over binned features, in plain arrays.

Features come as bin numbers (bytes), a matrix with one row per feature. A tree is a set of flat arrays, one place per
node: the feature it asks for (-1 in a leaf), the last bin that goes left, the place of the left child (the right one
follows it) and the node's value.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Bin numbers are turned into places of a histogram for so many values at a time.
CHUNK_VALUES = 100_000
#: Splits are searched in so many places of a histogram at a time.
CHUNK_PLACES = 40_000
#: Nodes with at most so many rows are searched without a histogram; row numbers fit into a byte.
FEW_ROWS = 64


@dataclass(frozen=True)
class Growth:
    """How a tree grows: its limits, and the penalties on its values and splits."""

    depth: int
    leaves: int
    min_rows: int
    l1: float
    l2: float
    min_gain: float
    symmetric: bool = False


@dataclass
class Trees:
    """Trees as arrays of shape (trees, places)."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def empty(cls, places: int, trees: int = 0) -> Trees:
        shape = (trees, places)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.uint8), np.zeros(shape, np.int32),
                   np.zeros(shape, np.float64), np.zeros(shape, np.float64))

    def __len__(self) -> int:
        return len(self.feature)

    def __add__(self, other: Trees) -> Trees:
        return Trees(*(np.concatenate((getattr(self, f), getattr(other, f))) for f in self.__dataclass_fields__))

    def score(self, bins: np.ndarray, depth: int, block: int = 256) -> np.ndarray:
        """Sum of all trees' values for each column of ``bins``, a few trees for all rows at a time."""
        total, rows = np.zeros(bins.shape[1]), np.arange(bins.shape[1])
        for start in range(0, len(self), block):
            feature, cut, left, value = (a[start:start + block] for a in (self.feature, self.cut, self.left, self.value))
            base = np.arange(len(feature))[:, None] * feature.shape[1]
            at = np.broadcast_to(base, (len(feature), len(rows)))
            for _ in range(depth):
                asked = feature.ravel()[at]
                further = base + left.ravel()[at] + (bins[asked, rows] > cut.ravel()[at])
                at = np.where(asked < 0, at, further)
            total += value.ravel()[at].sum(axis=0)
        return total


class Histograms:
    """Sums and counts of the target per bin, for a choice of features whose bins lie one after another."""

    def __init__(self, bins: np.ndarray, sizes: np.ndarray, target: np.ndarray, growth: Growth):
        self.bins, self.target, self.growth = bins, target, growth
        self.first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        self.sizes, self.total = sizes, int(sizes.sum())
        self.last = np.cumsum(sizes) - 1

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Array of shape (2, bins): sums and counts over some rows."""
        out = np.zeros((2, self.total))
        step = max(1, CHUNK_VALUES // max(1, len(rows)))
        for a in range(0, len(self.bins), step):
            first, last = self.first[a], self.last[min(a + step, len(self.bins)) - 1] + 1
            places = (self.bins[a:a + step][:, rows] + (self.first[a:a + step, None] - first)).ravel()
            weights = np.broadcast_to(self.target[rows], (min(step, len(self.bins) - a), len(rows))).ravel()
            out[0, first:last] = np.bincount(places, weights, minlength=last - first)
            out[1, first:last] = np.bincount(places, minlength=last - first)
        return out

    def _strength(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        shrunk = np.abs(sums)
        if self.growth.l1:
            shrunk -= self.growth.l1
            np.maximum(shrunk, 0, out=shrunk)
        shrunk *= shrunk
        shrunk /= counts + (self.growth.l2 + 1e-9)
        return shrunk

    def best_split(self, histograms: list[np.ndarray]) -> tuple[int, float]:
        """The place after which a split of all given nodes gains most in total, and that gain.

        A node where one side has too few rows gains nothing. Places are searched a few features at a time, so that the
        numbers stay in the processor's cache.
        """
        best, most, start = 0, 0.0, 0
        while start < len(self.sizes):
            first = self.first[start]
            end = max(start + 1, int(np.searchsorted(self.last, first + CHUNK_PLACES)))
            last, total = self.last[start:end] - first, 0.0
            for histogram in histograms:
                upto = histogram[:, first:first + last[-1] + 1].cumsum(axis=1)
                whole = upto[:, last[0]].copy()
                before = np.concatenate((np.zeros((2, 1)), upto[:, last[:-1]]), axis=1)
                upto -= np.repeat(before, self.sizes[start:end], axis=1)
                sums, counts = upto
                others = whole[1] - counts
                gain = self._strength(sums, counts)
                gain += self._strength(whole[0] - sums, others)
                gain -= self._strength(whole[:1], whole[1:])
                gain[np.minimum(counts, others) < self.growth.min_rows] = 0
                total = total + gain
            at = int(total.argmax())
            if total[at] > most:
                best, most = int(first) + at, float(total[at])
            start = end
        return best, most

    def best_split_of_few(self, rows: np.ndarray) -> tuple[int, float]:
        """The same for one node with at most ``FEW_ROWS`` rows: sorts them by each feature, which leaves no empty bins."""
        size, least = len(rows), max(self.growth.min_rows, 1)
        target = self.target[rows]
        ends = np.arange(least, size - least + 1)  # rows on the left side
        whole, best, most = target.sum(), 0, 0.0
        alone = self._strength(np.array([whole]), np.array([size]))[0]
        step = max(1, CHUNK_PLACES // size)
        for a in range(0, len(self.bins), step):
            keys = self.bins[a:a + step][:, rows].astype(np.uint16)
            keys <<= 8
            keys |= np.arange(size, dtype=np.uint16)
            keys.sort(axis=1)
            sums = target[keys & 255].cumsum(axis=1)[:, least - 1:size - least]
            keys >>= 8
            gain = self._strength(sums, ends)
            gain += self._strength(whole - sums, size - ends)
            gain[keys[:, least - 1:size - least] == keys[:, least:size - least + 1]] = 0
            k, at = divmod(int(gain.argmax()), gain.shape[1])
            if gain[k, at] - alone > most:
                best, most = int(self.first[a + k]) + int(keys[k, least - 1 + at]), float(gain[k, at] - alone)
        return best, most

    def value(self, rows: np.ndarray) -> float:
        total = self.target[rows].sum()
        return float(np.sign(total) * max(abs(total) - self.growth.l1, 0) / (len(rows) + self.growth.l2 + 1e-9))


def grow(bins: np.ndarray, sizes: np.ndarray, target: np.ndarray, rows: np.ndarray, features: np.ndarray,
         growth: Growth) -> Trees:
    """One tree for ``target`` from the given rows and features; ``sizes`` has the number of bins per feature.

    The leaf whose split gains most is always split next, until the tree has all its leaves or nothing gains. Equal gains
    go to the earlier leaf, feature and bin. A symmetric tree asks the same question in all nodes of a level instead.
    """
    tree = Trees.empty(2 * growth.leaves - 1, 1)
    if not len(rows) or not len(features):
        return tree
    histograms = Histograms(bins[features], sizes[features], target, growth)

    def split(node: int, own: np.ndarray, bin_at: int, gain: float, free: int) -> tuple[np.ndarray, np.ndarray]:
        """Make ``node`` ask, and return the rows that go left and right."""
        k = int(np.searchsorted(histograms.last, bin_at))
        tree.feature[0, node], tree.cut[0, node] = features[k], bin_at - histograms.first[k]
        tree.left[0, node], tree.gain[0, node] = free, gain
        right = histograms.bins[k, own] > tree.cut[0, node]
        for child, part in ((free, own[~right]), (free + 1, own[right])):
            tree.value[0, child] = histograms.value(part)
        return own[~right], own[right]

    tree.value[0, 0] = histograms.value(rows)
    if growth.symmetric:
        level, free = [(0, rows, histograms.of(rows))], 1
        for _ in range(growth.depth):
            best, gain = histograms.best_split([histogram for _, _, histogram in level])
            if gain <= growth.min_gain:
                break
            below = []
            for node, own, histogram in level:
                parts = split(node, own, best, gain / len(level), free)
                small = int(len(parts[1]) < len(parts[0]))
                part = histograms.of(parts[small])
                pair = (histogram - part, part) if small else (part, histogram - part)
                below += [(free + k, parts[k], pair[k]) for k in (0, 1)]
                free += 2
            level = below
        return tree

    def offer(node: int, own: np.ndarray, histogram: np.ndarray | None, depth: int) -> None:
        if depth < growth.depth and len(own) >= 2 * max(growth.min_rows, 1):
            best, gain = (histograms.best_split_of_few(own) if len(own) <= FEW_ROWS
                          else histograms.best_split([histogram]))
            if gain > growth.min_gain:
                heapq.heappush(waiting, (-gain, node, best, depth, own, histogram))

    waiting: list[tuple] = []
    offer(0, rows, histograms.of(rows) if len(rows) > FEW_ROWS else None, 0)
    for free in range(1, 2 * growth.leaves - 1, 2):
        if not waiting:
            break
        gain, node, best, depth, own, histogram = heapq.heappop(waiting)
        parts = split(node, own, best, -gain, free)
        if depth + 1 < growth.depth and free < 2 * growth.leaves - 3:
            pair = [None, None]
            small = int(len(parts[1]) < len(parts[0]))
            if len(parts[1 - small]) > FEW_ROWS:  # the larger side's histogram is what the smaller one leaves
                pair[small] = histograms.of(parts[small])
                pair[1 - small] = histogram - pair[small]
            for k in (0, 1):
                offer(free + k, parts[k], pair[k], depth + 1)
    return tree
