"""Longest common extensions of a sequence in constant time, by a suffix tree and its Euler tour."""

from __future__ import annotations

import numpy as np

# Smaller than every symbol, and stands only at the end.
END = 0


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols``, positive integers, followed by ``END``."""

    def __init__(self, symbols: list[int]):
        self.text = text = [*symbols, END]
        size = len(text)
        # Per node: where its edge starts and ends in the text, its suffix link, and its children (None for a leaf).
        self.start, self.end, self.children = start, end, children = [0], [0], [{}]
        link = [0]
        node, edge, along, open_suffixes = 0, 0, 0, 0

        def new(first: int, last: int, below: dict | None) -> int:
            start.append(first)
            end.append(last)
            link.append(0)
            children.append(below)
            return len(start) - 1

        for i, symbol in enumerate(text):
            open_suffixes += 1
            unlinked = 0
            while open_suffixes:
                if not along:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = new(i, size, None)
                    link[unlinked], unlinked = node, 0
                else:
                    span = end[child] - start[child]
                    if along >= span and children[child] is not None:
                        node, edge, along = child, edge + span, along - span
                        continue
                    middle = start[child] + along
                    if text[middle] == symbol:
                        along += 1
                        link[unlinked] = node
                        break
                    split = new(start[child], middle, {text[middle]: child, symbol: 0})
                    children[split][symbol] = new(i, size, None)
                    children[node][text[edge]] = split
                    start[child] = middle
                    link[unlinked], unlinked = split, split
                open_suffixes -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = i - open_suffixes + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order in which an Euler tour meets them, and how many symbols each shares with the one before.

        That number is the depth of the shallowest node passed in between. ``descending`` turns the order of the
        symbols round, but for ``END``.
        """
        size, start, end, children = len(self.text), self.start, self.end, self.children
        suffixes, shared = [], []
        ahead = [(0, 0)]
        while ahead:
            node, depth = ahead.pop()
            passed = depth
            while below := children[node]:
                depth += end[node] - start[node]
                order = sorted(below, reverse=descending)
                if descending and order[-1] == END:
                    order.insert(0, order.pop())
                ahead.extend([(below[s], depth) for s in order[:0:-1]])
                node = below[order[0]]
            suffixes.append(start[node] - depth)
            shared.append(passed)
        return np.array(suffixes), np.array(shared, np.int32)


class Extensions:
    """How far two suffixes agree: the least depth on the tour between them, from a table of minima over powers of two."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.minima = [shared]
        while 2 << len(self.minima) - 1 <= len(shared):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of symbols that the different suffixes at ``a`` and ``b`` have in common, for each pair."""
        first, last = np.sort([self.rank[a], self.rank[b]], axis=0)
        power = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.zeros(len(first), np.int64)
        for p in np.unique(power):
            own = np.flatnonzero(power == p)
            level = self.minima[p]
            out[own] = np.minimum(level[first[own] + 1], level[last[own] + 1 - (1 << int(p))])
        return out
