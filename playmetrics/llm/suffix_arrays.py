"""Suffix arrays of byte strings in numpy, ordered by their first ``depth`` bytes."""

from __future__ import annotations

import numpy as np

PACKED = 7


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes (at least ``PACKED``), and each suffix's group.

    Suffixes in one group agree in exactly these bytes, and stand in no order among themselves.

    Larsson-Sadakane refinement: groups of suffixes that agree in their first bytes are split by
    the groups of what follows, which doubles the depth; suffixes alone in a group are left alone.
    The last step looks less far ahead, so that it ends at ``depth``.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(PACKED, np.uint8))).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(PACKED):
        key = key << 8 | padded[k:k + n]
    order = np.argsort(key)
    group = np.full(n + 1, -1, np.int64)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    group[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    known = PACKED
    while known < depth:
        ahead = min(known, depth - known)
        groups = group[order]
        same = groups[1:] == groups[:-1]
        open_places = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same)))
        if not len(open_places):
            break
        suffixes = order[open_places]
        key = groups[open_places] << 32 | group[np.minimum(suffixes + ahead, n)] + 1
        again = np.argsort(key)
        suffixes, key = suffixes[again], key[again]
        order[open_places] = suffixes
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        group[suffixes] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        known += ahead
    return order, group[:n]
