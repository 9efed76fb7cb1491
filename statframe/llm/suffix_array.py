"""Suffix arrays by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order.

    A suffix's longest Lyndon prefix ends where the next smaller suffix starts. Suffixes
    are first grouped by that prefix: groups are taken in descending order, and each tells
    the closest smaller suffixes before its members that their own prefix goes on with the
    group's. Within a group, order depends only on the suffixes that follow the shared
    prefix, which are all smaller, so one ascending pass puts every suffix in its place.
    """
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    # a group is named after the first place it takes up in the order
    group, members_of, last = [0] * size, [0] * size, -1
    for place, start in enumerate(order):
        if text[start] != last:
            last, name = text[start], place
        group[start] = name
        members_of[name] += 1
    place_of = [0] * size
    for place, start in enumerate(order):
        place_of[start] = place
    length, before = [1] * size, [-1] * size

    end = size
    while end:
        name = group[order[end - 1]]
        members = sorted(order[name:end])
        follows: dict[int, int] = {}
        for start in members:
            smaller = start - 1
            while smaller >= 0 and group[smaller] >= name:
                smaller = before[smaller]
            before[start] = smaller
            if smaller >= 0:
                follows[smaller] = follows.get(smaller, 0) + 1
        shared = length[members[0]]
        moved: dict[int, dict[int, list[int]]] = {}
        for start, times in follows.items():
            length[start] += times * shared
            moved.setdefault(group[start], {}).setdefault(times, []).append(start)
        for old, by_times in moved.items():
            # those that go on with more repeats are larger and take the group's last places
            to = old + members_of[old]
            for times in sorted(by_times, reverse=True):
                starts = by_times[times]
                new = to - len(starts)
                for start in starts:
                    to -= 1
                    other, place = order[to], place_of[start]
                    order[place], order[to] = other, start
                    place_of[other], place_of[start] = place, to
                members_of[old] -= len(starts)
                members_of[new] = len(starts)
                for start in starts:
                    group[start] = new
        end = name

    followers: list[list[int]] = [[] for _ in range(size + 1)]
    for start in range(size):
        followers[start + length[start]].append(start)
    out, free = [0] * size, list(range(size))
    for place in range(-1, size):
        for start in followers[out[place] if place >= 0 else size]:
            name = group[start]
            out[free[name]] = start
            free[name] += 1
    return out
