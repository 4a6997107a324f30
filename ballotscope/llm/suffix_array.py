"""Suffix sorting by the difference-cover algorithm, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _named(*columns: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the rows of ``columns``; equal rows share one."""
    key = columns[0].astype("i8")
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // width:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    return np.unique(key, return_inverse=True)[1] + 1


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text``, symbols of 1 and more, in sorted order.

    The suffixes at positions not divisible by 3 are sorted first: by their
    leading triple, and where triples repeat by recursion on the triples'
    names. Each remaining suffix is one symbol before a sorted one, which
    sorts them and merges them in.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), "i8")
    s = np.concatenate([text, np.zeros(3, text.dtype)]).astype("i8")
    ones, twos, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    names = _named(s[sample], s[sample + 1], s[sample + 2])
    if names.max() < len(names):
        order = suffix_order(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, "i8")
    rank[sample[order]] = np.arange(1, len(order) + 1)
    ordered = sample[order]
    ordered = ordered[ordered < n]
    width = len(order) + 2

    def by_one(i: np.ndarray) -> np.ndarray:
        return s[i] * width + rank[i + 1]

    rest = rest[np.argsort(by_one(rest), kind="stable")]
    first, second = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = np.searchsorted(by_one(first), by_one(rest))
    both = _named(np.concatenate([s[second], s[rest]]), np.concatenate([s[second + 1], s[rest + 1]]), np.concatenate([rank[second + 2], rank[rest + 2]]))
    before += np.searchsorted(both[: len(second)], both[len(second) :])
    place = before + np.arange(len(rest))
    out = np.empty(n, "i8")
    free = np.ones(n, bool)
    free[place] = False
    out[place], out[free] = rest, ordered
    return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` symbols also follow another start.

    Equal prefixes are neighbours in suffix order, so each suffix is compared
    with the next one only. Every start must have ``length`` symbols after it.
    """
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text)
    order = order[wanted[order]]
    alive = np.arange(len(order) - 1) if len(order) else np.array([], "i8")
    for k in range(length):
        alive = alive[text[order[alive] + k] == text[order[alive + 1] + k]]
    return np.unique(np.concatenate([order[alive], order[alive + 1]])) if len(alive) else alive
