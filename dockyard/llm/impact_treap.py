"""A K2-treap over a grid of terms and documents, and its ranked search.

The grid is cut into four quadrants again and again.  Each cell that holds
anything keeps a bit for each quadrant in use, the place of its first quadrant
and the greatest impact inside; empty regions take no room.  A search follows
one path per term.  All paths cover the same range of documents, so the sum of
their weighted maxima bounds every score in that range.  The ranges with the
highest bounds are halved first, and a range below the worst of the best
scores so far is never opened.
"""

from __future__ import annotations

import numpy as np

ROW_GAP_BITS = 6  # terms lie 64 rows apart, so that a cell for up to 64 documents belongs to one term
OPENED_AT_ONCE = 512

# how many of the lower quadrants are in use, by (bits in use, quadrant)
_BEFORE = np.array([[bin(bits & ((1 << q) - 1)).count("1") for q in range(4)] for bits in range(16)], np.int32)


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """The lower 32 bits of each value, with a zero after every bit."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTreap:
    """``term``, ``doc`` (0 to n - 1) and ``impact`` (over 0) of each posting."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        side = max((int(term.max(initial=0)) + 1) << ROW_GAP_BITS, int(doc.max(initial=0)) + 1)
        self.levels = (side - 1).bit_length()
        cell = _spread_bits(term.astype(np.int64) << ROW_GAP_BITS) << np.uint64(1) | _spread_bits(doc)
        order = np.argsort(cell)
        cell, most = cell[order], impact[order].astype(np.int64)
        # place 0 stands for an empty cell
        bits, first, greatest, size = [np.zeros(1 + len(cell), np.uint8)], [np.zeros(1 + len(cell), np.int32)], [np.zeros(1, np.int64), most], 1
        for _ in range(self.levels):
            above = cell >> np.uint64(2)
            opens = np.flatnonzero(np.diff(above, prepend=above[:1] + np.uint64(1)))
            bits.append(np.bitwise_or.reduceat(np.uint8(1) << (cell & np.uint64(3)).astype(np.uint8), opens) if len(opens) else np.zeros(0, np.uint8))
            first.append((size + opens).astype(np.int32))
            size += len(cell)
            most = np.maximum.reduceat(most, opens) if len(opens) else most
            greatest.append(most)
            cell = above[opens]
        self.bits, self.first, self.greatest = map(np.concatenate, (bits, first, greatest))
        self.root = size if len(cell) else 0

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this grid's documents, as (-score, id) in
        ascending order: highest scores first, equal ones by id."""
        rows, weights = terms.astype(np.int64) << ROW_GAP_BITS, weights.astype(np.int64)
        least = -best[-1][0] if len(best) == k else 1
        # open ranges of documents: bound, level, first document, and each term's cell
        bound, level, start = np.array([np.iinfo(np.int64).max]), np.array([self.levels]), np.zeros(1, np.int64)
        cells = np.full((1, len(rows)), self.root, np.int32)
        while len(bound):
            if len(bound) > OPENED_AT_ONCE:
                order = np.argpartition(-bound, OPENED_AT_ONCE)
                now, later = order[:OPENED_AT_ONCE], order[OPENED_AT_ONCE:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            below = level[now] - 1
            upper = (rows >> below[:, None] & 1) << 1
            held, first = self.bits[cells[now]], self.first[cells[now]]
            halves = [(bound[later], level[later], start[later], cells[later])]
            for half in (0, 1):
                quadrant = upper | half
                inner = np.where(held >> quadrant & 1, first + _BEFORE[held, quadrant], 0)
                total = (self.greatest[inner] * weights).sum(axis=1)
                at = start[now] + (half << below)
                done = (below == 0) & (total >= least)
                if done.any():
                    best = sorted([*best, *zip((-total[done]).tolist(), ids[at[done]].tolist())])[:k]
                    least = -best[-1][0] if len(best) == k else 1
                going = (below > 0) & (total >= least)
                halves.append((total[going], below[going], at[going], inner[going]))
            bound, level, start, cells = map(np.concatenate, zip(*halves))
            if len(bound) and bound.min() < least:
                going = bound >= least
                bound, level, start, cells = bound[going], level[going], start[going], cells[going]
        return best
