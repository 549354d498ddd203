"""Suffix arrays of many texts at once, by linear grouping.

Suffixes are grouped by their longest Lyndon prefix, the longest one that is
smaller than all its own proper suffixes.  It begins as the first symbol.  Groups
are taken in descending order.  Each suffix of a group points to the nearest
earlier suffix of a smaller group, whose prefix it extends; those extended most
move to the top of their own group and form new groups there.  No suffix is
renamed again and again as prefixes double.

Once all groups are final, what follows a suffix's prefix is itself a smaller
suffix, so the order within a group can be read off suffixes already placed.

All texts go through these steps side by side, one group of each at a time, so
that each step is a few operations on whole arrays.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def lyndon_groups(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix where its group begins in the suffix array, and the length of its longest Lyndon prefix.

    Text k is ``symbols[bounds[k]:bounds[k + 1]]``; it ends in its only smallest symbol.
    """
    count = len(symbols)
    # Small numbers are sorted faster.
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds))), np.diff(bounds))
    placed = np.lexsort((symbols, text))
    place = np.empty(count, np.int64)
    place[placed] = np.arange(count)
    new = changes(symbols[placed], text[placed])
    sizes = np.zeros(count + 1, np.int64)
    sizes[new] = np.diff(np.r_[new, count])
    # The entry behind the last one stands for what precedes the first text.
    group = np.full(count + 1, -1)
    group[placed] = np.repeat(new, sizes[new])
    length = np.ones(count, np.int64)
    smaller = np.zeros(count, np.int64)
    moves = np.zeros(count, bool)
    top = bounds[1:].copy()
    while True:
        top = top[top > bounds[text[placed[top - 1]]] + 1] if len(top) else top
        if not len(top):
            return group[:count], length
        current = group[placed[top - 1]]
        members = placed[ranges(current, sizes[current])]
        level = np.repeat(current, sizes[current])
        before = members - 1
        left = np.flatnonzero(group[before] >= level)
        while len(left):
            at = before[left]
            before[left] = np.where(group[at] > level[left], smaller[at], at - 1)
            left = left[group[before[left]] >= level[left]]
        smaller[members] = before
        inside = before >= bounds[text[members]]
        found, first, times = np.unique(before[inside], return_index=True, return_counts=True)
        if len(found):
            length[found] += times * length[members[inside][first]]
            order = np.lexsort((times, group[found]))
            found, times = found[order], times[order]
            home = group[found]
            new_home = changes(home)
            moved = np.diff(np.r_[new_home, len(found)])
            begin = home[new_home] + sizes[home[new_home]] - moved
            slots = ranges(begin, moved)
            # Those that stay give way to those that move up.
            moves[found] = True
            staying = placed[slots]
            staying = staying[~moves[staying]]
            freed = place[found][place[found] < np.repeat(begin, moved)]
            placed[freed], place[staying] = staying, freed
            placed[slots], place[found] = found, slots
            moves[found] = False
            sizes[home[new_home]] -= moved
            new = changes(home, times)
            new_sizes = np.diff(np.r_[new, len(found)])
            sizes[slots[new]] = new_sizes
            group[found] = np.repeat(slots[new], new_sizes)
        top = current


def suffix_arrays(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The start of every suffix, text by text, and in each text in ascending order of the suffixes."""
    group, length = lyndon_groups(symbols, bounds)
    members = np.bincount(group, minlength=len(symbols))
    rank = np.where(members[group] == 1, group, -1)
    open_ones = np.flatnonzero(rank < 0)
    # What follows the prefix, and how often the prefix repeats before that.
    rest, repeats = open_ones + length[open_ones], np.ones(len(open_ones), np.int64)
    again = np.flatnonzero(group[rest] == group[open_ones])
    while len(again):
        rest[again] += length[rest[again]]
        repeats[again] += 1
        again = again[group[rest[again]] == group[open_ones[again]]]
    waits = np.zeros(len(symbols), bool)
    while len(open_ones):
        own = group[open_ones]
        waiting = own[rank[rest] < 0]
        waits[waiting] = True
        ready = np.flatnonzero(~waits[own])
        waits[waiting] = False
        ready = ready[np.lexsort((rank[rest[ready]], repeats[ready], own[ready]))]
        homes = own[ready]
        first = changes(homes)
        rank[open_ones[ready]] = ranges(homes[first], np.diff(np.r_[first, len(homes)]))
        left = rank[open_ones] < 0
        open_ones, rest, repeats = open_ones[left], rest[left], repeats[left]
    order = np.empty(len(symbols), np.int64)
    order[rank] = np.arange(len(symbols))
    return order
