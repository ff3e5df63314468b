"""SuperMinHash signatures, computed for a whole block of sets at once.

Each element walks its own random permutation of the signature slots and
offers slot ``p[j]`` the value ``j + r`` with a fresh random ``r`` in [0, 1).
The ranks ``j`` of one element are correlated across slots, which gives the
similarity estimate a lower variance than independent minima.  Values offered
at rank ``j`` are at least ``j``, so a set is finished once all its slots hold
smaller values; large sets stop after one or two ranks.
"""

from __future__ import annotations

import numpy as np

from dockyard.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPARSE_RANKS = 4


def signatures(elements: np.ndarray, row: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """``elements``: 64-bit fingerprints, ``row``: the set each belongs to ->
    (n_rows, slots) signature; equal slots estimate the Jaccard similarity.
    An empty set keeps the value ``slots`` everywhere."""
    out = np.full((n_rows, slots), float(slots))
    state, cells = elements.astype(np.uint64), out.reshape(-1)
    swaps: list[tuple[np.ndarray, np.ndarray]] = []  # of the first ranks: (slot, what it holds since)
    order: np.ndarray | None = None  # afterwards: the whole permutation of each element left

    def held(at: np.ndarray) -> np.ndarray:
        value = at.copy()
        for slot, since in swaps:
            np.copyto(value, since, where=slot == at)
        return value

    for rank in range(slots):
        if not len(state):
            break
        if rank == _SPARSE_RANKS:
            order = np.tile(np.arange(slots), (len(state), 1))
            for k, (slot, since) in enumerate(swaps):
                order[np.arange(len(state)), slot] = since
        state = state + _STEP
        draw = mix(state)
        fraction = (draw >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        pick = rank + (mix(draw) % np.uint64(slots - rank)).astype(np.int64)
        if order is None:
            slot, here = held(pick), held(np.full(len(state), rank))
            swaps.append((pick, here))
        else:
            each = np.arange(len(state))
            slot, here = order[each, pick], order[:, rank]
            order[each, pick] = here
        np.minimum.at(cells, row * slots + slot, rank + fraction)
        going = (out.max(axis=1) > rank + 1)[row]
        if not going.all():
            state, row = state[going], row[going]
            swaps = [(a[going], b[going]) for a, b in swaps] if order is None else []
            order = None if order is None else order[going]
    return out


def band_codes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One fingerprint for each band of consecutive slots, distinct between
    bands; two sets meet in a band if all its slots are equal."""
    n, slots = signature.shape
    parts = mix(signature.view(np.uint64)).reshape(n, bands, slots // bands)
    factors = mix(np.arange(1, slots // bands + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    return mix((parts * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * _STEP)
