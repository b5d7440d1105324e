"""Suffix arrays in linear order of work, by grouping suffixes under their Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start places of all suffixes of ``text`` in sorted order.

    ``text`` must end with a symbol that is smaller than all others and occurs once.

    Suffixes start in groups by first symbol. The groups are visited in descending
    order. Each member points to the last place before it that lies in a smaller group;
    the places pointed to are longer by what follows them, so they move to new groups
    right after their old one, those with more pointers further up. In the end a group
    holds the suffixes with equal Lyndon prefixes. One ascending pass then writes
    the order: whoever stands before a written suffix, and the chain of its pointers, is
    the next in its group. Nothing is renamed or solved recursively.
    """
    n = len(text)
    symbols = sorted(set(text))
    number = {symbol: g for g, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[set[int]] = [set() for _ in symbols]
    for i, g in enumerate(group):
        members[g].add(i)
    lower = list(range(-1, len(symbols) - 1))
    upper = [*range(1, len(symbols)), -1]
    previous, done = [-1] * n, [False] * n

    g = len(symbols) - 1
    while g >= 0:
        own = sorted(members[g])
        for i in own:
            done[i] = True
        pointers: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and done[p]:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for p, count in pointers.items():
            moving.setdefault((-count, group[p]), []).append(p)
        for (_, old), places in sorted(moving.items()):
            if len(places) == len(members[old]):
                continue  # the whole group moves, so it can stay where it is
            new = len(members)
            members.append(set(places))
            members[old].difference_update(places)
            for p in places:
                group[p] = new
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = new
            upper[old] = new
        g = lower[g]

    front, at, g = [0] * len(members), 0, 0
    while g >= 0:
        front[g] = at
        at += len(members[g])
        g = upper[g]
    order, written = [-1] * n, [False] * n
    order[0], written[n - 1] = n - 1, True
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not written[j]:
            order[front[group[j]]] = j
            front[group[j]] += 1
            written[j] = True
            j = previous[j]
    return order


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """How many symbols each suffix shares with the one before it in ``order``."""
    rank = [0] * len(text)
    for i, start in enumerate(order):
        rank[start] = i
    shared, length = [0] * len(text), 0
    for start, r in enumerate(rank):
        if r == 0:
            length = 0
            continue
        other = order[r - 1]
        while (max(start, other) + length < len(text)
               and text[start + length] == text[other + length]):
            length += 1
        shared[r] = length
        length = max(0, length - 1)
    return shared
