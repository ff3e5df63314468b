"""A grouping genetic algorithm for filling sequences of fixed capacity.

A solution says for each document in which sequence it lies.  Crossover works on
whole sequences: well-filled ones of one parent are put into the other, which
gives up its sequences that hold the same documents; documents displaced by that
go, longest first, where they leave the least room.
"""

from __future__ import annotations

import numpy as np

POPULATION, INJECTED, GENERATIONS = 6, 0.08, 60


def least(lengths: np.ndarray, capacity: int) -> int:
    """No solution has fewer sequences."""
    return -(-int(lengths.sum()) // capacity)


class BestFit:
    """Open sequences by free room; finds the tightest one in a few operations."""

    def __init__(self, free: list[int]):
        self.free, self.by_room, self.rooms = free, {}, 0
        for k, room in enumerate(free):
            if room:
                self._offer(k, room)

    def _offer(self, k: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(k)
        self.rooms |= 1 << room

    def put(self, length: int, capacity: int) -> int:
        """The sequence that takes ``length``, a new one if none has the room."""
        fits = self.rooms >> length
        if not fits:
            k, room = len(self.free), capacity
            self.free.append(0)
        else:
            room = length + (fits & -fits).bit_length() - 1
            k = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        self.free[k] = room - length
        if room > length:
            self._offer(k, room - length)
        return k


def _placed(solution: np.ndarray, displaced: np.ndarray, free: list[int], lengths: np.ndarray, capacity: int) -> np.ndarray:
    fit = BestFit(free)
    solution[displaced] = [fit.put(n, capacity) for n in lengths[displaced].tolist()]
    return solution


def fitness(solution: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, full sequences beside emptier ones,
    since those empty out in later generations."""
    fill = np.bincount(solution, lengths)
    return -len(fill), float(np.square(fill / capacity).sum())


def crossed(donor: np.ndarray, host: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``host`` with some well-filled sequences of ``donor``."""
    fill = np.bincount(donor, lengths)
    n = max(1, int(len(fill) * INJECTED))
    # the better filled, the likelier: the best of a draw by fill and chance
    chosen = np.argpartition(-(fill / capacity + rng.random(len(fill)) * 0.1), n - 1)[:n]
    given = np.zeros(len(fill), bool)
    given[chosen] = True
    injected = given[donor]
    lost = np.zeros(int(host.max()) + 1, bool)
    lost[host[injected]] = True
    displaced = np.flatnonzero(lost[host] & ~injected)
    kept = ~lost[host]
    child = np.full(len(host), -1)
    child[kept] = np.unique(host[kept], return_inverse=True)[1]
    child[injected] = np.unique(donor[injected], return_inverse=True)[1] + (child.max() + 1)
    free = (capacity - np.bincount(child[child >= 0], lengths[child >= 0])).astype(np.int64).tolist()
    # mostly longest first; a little disorder gives other fits each time
    order = np.argsort(-lengths[displaced] * (1 + 0.15 * rng.random(len(displaced)) * rng.integers(0, 2)), kind="stable")
    return _placed(child, displaced[order], free, lengths, capacity)


def first_solutions(lengths: np.ndarray, capacity: int, rng: np.random.Generator, n: int = POPULATION) -> list[np.ndarray]:
    """Best-fit packings: one longest first, the others nearly so."""
    orders = [np.argsort(-lengths * (1 + 0.1 * k * rng.random(len(lengths))), kind="stable") for k in range(n)]
    return [_placed(np.zeros(len(lengths), np.int64), order, [], lengths, capacity) for order in orders]


def evolved(lengths: np.ndarray, capacity: int, population: list[np.ndarray], rng: np.random.Generator, generations: int = GENERATIONS) -> list[np.ndarray]:
    """``population`` after some generations, best first; stops at a solution
    that nothing can better."""
    goal = least(lengths, capacity)
    ranked = sorted(((fitness(s, lengths, capacity), k, s) for k, s in enumerate(population)), key=lambda x: x[:2], reverse=True)
    for g in range(generations):
        if -ranked[0][0][0] <= goal:
            break
        a, b = sorted(rng.choice(len(ranked), 2, replace=False)) if len(ranked) > 1 else (0, 0)
        for donor, host in ((a, b), (b, a)):
            child = crossed(ranked[donor][2], ranked[host][2], lengths, capacity, rng)
            ranked.append((fitness(child, lengths, capacity), len(population) + 2 * g + (donor == a), child))
        ranked = sorted({x[0]: x for x in ranked}.values(), key=lambda x: x[:2], reverse=True)[:POPULATION]
    return [s for _, _, s in ranked]
