"""Suffix arrays by induced sorting, with common prefixes, in numpy.

Suffixes are of type S if smaller than the next one, else L.  Sorting the S
suffixes that follow an L suffix induces the order of all others in two
linear passes (Nong, Zhang and Chan, "Two Efficient Algorithms for Linear
Time Suffix Array Construction", 2011).  The passes go through the text's 256
possible first bytes and treat all suffixes of one byte together, so they
need few steps if no byte repeats for long.
"""

from __future__ import annotations

import numpy as np

from weft.llm.textops import SubstringHashes


def _types(text: np.ndarray) -> np.ndarray:
    """True for suffixes of type S; the last one is L, as the end is least."""
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    decided = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    rises = np.append(text[1:] > text[:-1], False)
    return rises[decided]


def _deal(suffixes: np.ndarray, text: np.ndarray, piles: list[list[np.ndarray]]) -> None:
    """Append each suffix to the pile of its first byte, keeping their order."""
    if len(suffixes):
        first = text[suffixes]
        order = np.argsort(first, kind="stable")
        cuts = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=256))])
        dealt = suffixes[order]
        for byte in np.flatnonzero(np.diff(cuts)).tolist():
            piles[byte].append(dealt[cuts[byte]:cuts[byte + 1]])


def _induce(text: np.ndarray, is_s: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the order of ``seeds`` induces."""
    none = seeds[:0]

    def chain(byte: int, piles: list[list[np.ndarray]], wanted: bool) -> np.ndarray:
        found = []
        now = np.concatenate([none, *piles[byte]])
        while len(now):
            found.append(now)
            before = now[now > 0] - 1
            before = before[is_s[before] == wanted]
            same = text[before] == byte
            _deal(before[~same], text, piles)
            now = before[same]
        return np.concatenate([none, *found])

    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text, seeded)
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1], seeds.dtype))
    l_part = []
    for byte in range(256):
        l_part.append(chain(byte, larger, False))
        for pile in seeded[byte]:
            _deal(pile - 1, text, larger)
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    s_part = [none] * 256
    for byte in range(255, -1, -1):
        s_part[byte] = chain(byte, smaller, True)[::-1]
        before = l_part[byte][::-1]
        before = before[before > 0] - 1
        _deal(before[is_s[before]], text, smaller)
    return np.concatenate([part for pair in zip(l_part, s_part) for part in pair])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array, in order."""
    if not len(text):
        return np.zeros(0, np.int32)
    is_s = _types(text)
    leftmost = (np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1).astype(np.int32)
    if len(leftmost) < 2:
        return _induce(text, is_s, leftmost)
    # Order and name the substrings from one leftmost S suffix to the next.
    in_order = _induce(text, is_s, leftmost)
    place = np.full(len(text), -1, np.int32)
    place[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    in_order = place[in_order]
    in_order = in_order[in_order >= 0]
    ends = np.append(leftmost[1:] + 1, len(text))
    content = SubstringHashes(text).of(leftmost, ends)[in_order]
    content[in_order == len(leftmost) - 1] ^= np.uint64(1)  # it alone meets the end
    index = np.arange(len(leftmost))
    # A substring's name is the place of the first one equal to it.
    names = np.empty(len(leftmost), np.int64)
    names[in_order] = np.maximum.accumulate(np.where(np.append(True, content[1:] != content[:-1]), index, 0))
    # Order the suffixes of the string of names: each round doubles the names
    # that count, among those still equal.
    reach = 1
    while True:
        tied = np.flatnonzero(np.bincount(names, minlength=len(names))[names] > 1)
        if not len(tied):
            break
        later = np.zeros(len(tied), np.int64)
        far = tied + reach < len(names)
        later[far] = names[tied[far] + reach] + 1
        order = np.argsort(names[tied] * (len(names) + 1) + later)
        tied, later = tied[order], later[order]
        group, place_in = names[tied], index[:len(tied)]
        new_group = np.append(True, group[1:] != group[:-1])
        rank = group + place_in - np.maximum.accumulate(np.where(new_group, place_in, 0))
        new_name = new_group | np.append(True, later[1:] != later[:-1])
        names[tied] = rank[np.maximum.accumulate(np.where(new_name, place_in, 0))]
        reach *= 2
    return _induce(text, is_s, leftmost[np.argsort(names, kind="stable")])


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each start in text order, how many bytes its suffix shares with the
    one before it in ``suffixes``, up to ``most``.

    A start shares at least what the start before it shares, less one byte, so
    the count begins there; starts are filled in from every 64th to all.  That
    only holds if all suffixes are in their full order."""
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    previous[suffixes[0]] = -1
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (n + 8, 8), (1, 1))
    shared = np.zeros(n, np.int64)
    step = 64
    starts = np.arange(0, n, step)
    while True:
        active = starts[previous[starts] >= 0]
        while len(active):
            a, b = active + shared[active], previous[active] + shared[active]
            inside = (np.maximum(a, b) < n) & (shared[active] < most)
            active, a, b = active[inside], a[inside], b[inside]
            differs = words[a] != words[b]
            any_differs = differs.any(1)
            gain = np.where(any_differs, differs.argmax(1), 8)
            gain = np.minimum(gain, n - np.maximum(a, b))
            shared[active] = np.minimum(shared[active] + gain, most)
            active = active[gain == 8]
        if step == 1:
            return shared
        half = step // 2
        starts = np.arange(half, n, step)
        shared[starts] = np.maximum(shared[starts - half] - half, 0)
        step = half
