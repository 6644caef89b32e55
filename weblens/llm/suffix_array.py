"""Suffix arrays by doubling: suffixes ordered by their first symbols are ordered by twice as many.

A group holds the suffixes that are equal so far. What follows such a suffix starts with a
suffix whose group is known, so one sort by these groups doubles the number of symbols
compared. Groups of one suffix are final and take no part in later sorts, so a text without
long repeats is done after a few.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _group_starts(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def suffix_array(text: Sequence[int] | np.ndarray) -> list[int]:
    """Start positions of all suffixes in order; the last symbol must be smaller than all others."""
    return sorted_suffixes(np.asarray(text)).tolist()


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """What ``suffix_array`` returns, as an array."""
    n, compared = len(text), 1
    order = np.argsort(text, kind="stable")
    starts = _group_starts(text[order])
    group = np.empty(n, np.int64)  # of a suffix: the first place of its group
    group[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    while True:
        places = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(places):
            return order
        suffixes = order[places]
        # The last symbol is unique, so a suffix that is still in a group is longer than what was compared.
        keys = group[suffixes] * n + group[suffixes + compared]
        by_key = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[places], starts[places] = suffixes, _group_starts(keys)
        group[suffixes] = np.maximum.accumulate(np.where(starts[places], places, 0))
        compared *= 2
