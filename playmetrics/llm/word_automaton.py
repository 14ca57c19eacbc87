"""Periodic runs of a sequence, found with its suffix automaton.

The automaton's links form a tree in which the path from a prefix to the root holds all its suffixes. Visiting
the prefixes in order, each path is given the colour of its prefix, as the access operation of a link-cut tree
does. The old colours along the path tell where each suffix ended before: a suffix of ``size`` elements that
ended ``period`` elements earlier means that the last ``size + period`` elements repeat with that period.
"""

from __future__ import annotations


def suffix_automaton(sequence: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest string and link of each state, and the state of each prefix. State 0 is the root."""
    size, link, moves = [0], [-1], [{}]
    last, prefixes = 0, []
    for element in sequence:
        new = len(size)
        size.append(size[last] + 1)
        link.append(0)
        moves.append({})
        at, last = last, new
        prefixes.append(new)
        while at >= 0 and element not in moves[at]:
            moves[at][element] = new
            at = link[at]
        if at < 0:
            continue
        to = moves[at][element]
        if size[to] == size[at] + 1:
            link[new] = to
            continue
        half = len(size)
        size.append(size[at] + 1)
        link.append(link[to])
        moves.append(moves[to].copy())
        link[to] = link[new] = half
        while at >= 0 and moves[at].get(element) == to:
            moves[at][element] = half
            at = link[at]
    return size, link, prefixes


def path_tops(size: list[int], link: list[int]) -> list[int]:
    """Cut the link tree into paths such that few lie between any state and the root; top of each state's path."""
    states = sorted(range(1, len(size)), key=size.__getitem__)
    below, heavy = [1] * len(size), [0] * len(size)
    for state in reversed(states):
        up = link[state]
        below[up] += below[state]
        if not heavy[up] or below[state] > below[heavy[up]]:
            heavy[up] = state
    top = list(range(len(size)))
    for state in states:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def periodic_runs(sequence: list[int], min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a longest stretch with its smallest period, of at least ``min_length`` elements and
    ``min_repeats`` periods; ``min_repeats`` must be 2 or more.
    """
    size, link, prefixes = suffix_automaton(sequence)
    top = path_tops(size, link)
    # Colours of each path from its top down: the last entry is the top part, (size at its lower end, colour).
    colours: list[list[tuple[int, int]]] = [[] for _ in size]
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        below = -1
        while state > 0:
            parts, reach, topmost = colours[top[state]], size[state], -1
            while parts:
                end, before = parts[-1]
                topmost = before if topmost < 0 else topmost
                common, period = min(end, reach), now - before
                # A colour that goes on from the path below was seen there with its longest suffix.
                if before != below and common + period >= max(min_length, min_repeats * period):
                    ends[before - common + 1, period] = now
                if end > reach:
                    break
                parts.pop()
                if end == reach:
                    break
            parts.append((reach, now))
            below = topmost
            state = link[top[state]]
    return sorted(((start, end - start + 1, period) for (start, period), end in ends.items()),
                  key=lambda run: (run[0], run[2]))
