"""Suffix arrays by induced sorting, on whole numpy arrays.

A suffix is of type S if it is smaller than the next one, else of type L. The
leftmost suffixes of each run of type S cut the text into substrings. These are named by
their order, and the text of names, a third as long, is sorted in its turn. The order of all
other suffixes follows from it in two passes over the buckets of first characters.
"""

from __future__ import annotations

import numpy as np

SEPARATOR, FIRST_BYTE = 1, 2  # 0 ends the text
FIRST_MARK = 258  # after the bytes: numbers that stand for shared strings
ALPHABET = 508
_AFTER_END = 511


def s_types(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the last counts as such."""
    up = np.append(text[:-1] < text[1:], True)
    places = np.arange(len(text), dtype=np.int32)
    places[:-1][text[:-1] == text[1:]] = len(text) - 1  # equal characters: as the next suffix
    return up[np.minimum.accumulate(places[::-1])[::-1]]


def _refine(names: np.ndarray, todo: np.ndarray, key: np.ndarray) -> None:
    """Splits whole groups of equal names by ``key``. A name is the first place of its group."""
    order = np.lexsort((key, names[todo]))
    group, key = names[todo][order], key[order]
    old = np.append(True, group[1:] != group[:-1])
    new = old | np.append(True, key[1:] != key[:-1])
    places = np.arange(len(todo))
    names[todo[order]] = (group + np.maximum.accumulate(np.where(new, places, 0))
                          - np.maximum.accumulate(np.where(old, places, 0)))


def _sort_leftmost(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The suffixes at ``starts`` in the order of their first ``length`` characters."""
    ends = np.append(starts[1:], starts[-1])
    names = np.zeros(len(starts), np.int64)
    todo, done = np.arange(len(starts)), 0
    while len(todo):
        key = np.zeros(len(todo), np.uint64)
        for k in range(done, done + 7):
            here = starts[todo] + k
            char = np.where(here <= ends[todo], text[np.minimum(here, len(text) - 1)], _AFTER_END)
            key = key << np.uint64(9) | char.astype(np.uint64)
        _refine(names, todo, key)
        done += 7
        longer = np.zeros(len(starts), bool)
        longer[names[todo[starts[todo] + done <= ends[todo]]]] = True
        todo = todo[longer[names[todo]] & (np.bincount(names, minlength=len(names)) > 1)[names[todo]]]
    # Names of names: each step doubles the number of substrings that are compared.
    step = 1
    while 2 * step < length + 2:
        todo = np.flatnonzero((np.bincount(names, minlength=len(names)) > 1)[names])
        if not len(todo):
            break
        after = todo + step
        _refine(names, todo, np.where(after < len(names), names[np.minimum(after, len(names) - 1)], -1))
        step *= 2
    return starts[np.argsort(names, kind="stable")]


def suffix_array(text: np.ndarray, length: int) -> np.ndarray:
    """Places of all suffixes in the order of at least their first ``length`` characters.

    ``text`` holds numbers below ``ALPHABET`` and ends with its only 0.
    """
    n = len(text)
    is_s = s_types(text)
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    out = np.full(n, -1, np.int32)
    sizes = np.bincount(text, minlength=ALPHABET)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()

    def put(places: np.ndarray, free: np.ndarray, step: int) -> None:
        """Adds suffixes to their buckets in the given order, from the head up or the tail down."""
        chars = text[places]
        order = np.argsort(chars, kind="stable")
        counts = np.bincount(chars, minlength=ALPHABET)
        within = np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = np.repeat(free if step > 0 else free - 1, counts)
        out[first + step * within] = places[order]
        free += step * counts

    if len(leftmost):
        put(_sort_leftmost(text, leftmost, length)[::-1], tails, -1)
    first_s = tails.copy()
    used = np.flatnonzero(sizes)
    for c in used:  # L suffixes, each after the suffix that follows it in the text
        at = ends[c] - sizes[c]
        while at < heads[c]:
            upto = heads[c]
            before = out[at:upto] - 1
            before = before[before >= 0]
            put(before[~is_s[before]], heads, 1)
            at = upto
        before = out[first_s[c]:ends[c]] - 1
        before = before[before >= 0]
        put(before[~is_s[before]], heads, 1)
    tails = ends.copy()
    for c in used[::-1]:  # S suffixes from the greatest down
        at = ends[c]
        while at > tails[c]:
            downto = tails[c]
            before = out[downto:at][::-1] - 1
            before = before[before >= 0]
            put(before[is_s[before]], tails, -1)
            at = downto
        before = out[ends[c] - sizes[c]:heads[c]][::-1] - 1
        before = before[before >= 0]
        put(before[is_s[before]], tails, -1)
    out[0] = n - 1
    return out


def permuted_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each place, the length it shares with the suffix before it in ``order``.

    ``room`` is the distance from each place to the next separator, where every
    common prefix ends. Where the suffix before moves on by one character with the
    place, the length falls by one; only the other places are compared.
    """
    n = len(text)
    previous = np.full(n, -1, np.int32)
    previous[order[1:]] = order[:-1]
    places = np.arange(n)
    known = np.append(False, (previous[1:] == previous[:-1] + 1) & (previous[:-1] >= 0)
                      & (text[:-1] == text[previous[:-1]]) & (text[:-1] > SEPARATOR))
    todo = np.flatnonzero(~known & (previous >= 0))
    other = previous[todo]
    most = np.minimum(room[todo], room[other])
    shared = np.zeros(n, np.int32)
    words = np.ndarray((n + 1,), np.uint64, text.astype("<u2").tobytes() + b"\0" * 16, 0, (2,))  # four characters from each place
    while len(todo):
        at = shared[todo]
        differ = words[np.minimum(todo + at, n)] ^ words[np.minimum(other + at, n)]
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 4, (np.frexp(low.astype(float))[1] - 1) // 16)
        shared[todo] = np.minimum(at + equal, most)
        go = (differ == 0) & (shared[todo] < most)
        todo, other, most = todo[go], other[go], most[go]
    start = np.maximum.accumulate(np.where(known, 0, places))
    return np.maximum(shared[start] - (places - start), 0)
