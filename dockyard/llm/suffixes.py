"""Suffix arrays over byte blocks, and the strings of a fixed length that
occur twice or more in them."""

from __future__ import annotations

import numpy as np


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like
    them; past the end count zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k:k + len(data)]
    return out


def suffix_array(words: np.ndarray) -> np.ndarray:
    """All positions, ordered by the bytes from there on (Larsson and
    Sadakane): groups of equal prefixes are refined by the group of the suffix
    that follows the prefix, which doubles the sorted length each time; groups
    of one are left alone."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.append(True, words[order][1:] != words[order][:-1])
    group = np.empty(n + 1, np.int64)
    group[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0)) + 1
    group[n] = 0  # the end sorts first
    length = 8
    while length < n:
        open_ = ~(heads & np.append(heads[1:], True))
        places = np.flatnonzero(open_)
        if not len(places):
            break
        suffixes = order[places]
        own, following = group[suffixes], group[np.minimum(suffixes + length, n)]
        key = own << 32 | following
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        order[places] = suffixes
        heads[places] = np.append(True, key[1:] != key[:-1])
        group[suffixes] = np.maximum.accumulate(np.where(heads[places], places, 0)) + 1
        length *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, limit: int, lanes: int = 256) -> np.ndarray:
    """For each place but the first, how many bytes (``limit`` at most) the
    suffix shares with the one before it in ``order``.

    Kasai's rule: going on by one position in the text shortens the common
    prefix by one byte at most, so each comparison starts where the last one
    ended.  The text is walked in many stretches at the same time."""
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    stretch = -(-n // max(1, min(lanes * 16, n)))
    starts = np.arange(0, n, stretch)
    length = np.zeros(len(starts), np.int64)
    for step in range(stretch):
        here = starts + step
        here = here[here < n]
        length = np.maximum(length[:len(here)] - 1, 0)
        other = before[here]
        length[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (length < limit))
        while len(going):
            a, b = here[going] + length[going], other[going] + length[going]
            inside = np.maximum(a, b) < n
            going, a, b = going[inside], a[inside], b[inside]
            differ = words[a] ^ words[b]
            equal = np.full(len(going), 8)
            for k in range(8):
                equal -= differ >= np.uint64(1) << np.uint64(8 * k)
            length[going] += np.minimum(equal, n - np.maximum(a, b))
            going = going[(equal == 8) & (length[going] < limit)]
        length = np.minimum(length, limit)
        shared[here] = length
    return shared[order[1:]]


def repeated_strings(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``valid`` start positions begin a string of ``length``
    bytes that another of them begins too (a mask over ``data``), and the valid
    positions in the order of their strings, one for each distinct string."""
    words = byte_words(data)
    order = suffix_array(words)
    equal = common_prefixes(words, order, length) >= length
    counted = valid[order]
    place = np.cumsum(np.append(True, ~equal))[counted]  # number of the string
    order = order[counted]
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.bincount(place)[place] > 1 if len(place) else False
    return repeated, order[np.append(True, place[1:] != place[:-1])] if len(place) else order
