"""Burrows-Wheeler transforms of shards of short texts, and their merge.

A transform lists all suffixes of a shard in order and keeps the byte before each. To merge two, start with
all suffixes of the first before those of the second and refine: taken in the present order, every suffix moves
to the place of the one that is longer by the byte before it. After h rounds the suffixes are in order of their
first h bytes, and those that agree in them stand together. So the merge sorts no suffix again, and finds the
repeated strings on its way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loanlake.llm.words import Texts


class Transform(NamedTuple):
    """Suffixes in order, first the empty ones at the end of each text."""

    #: The byte before each suffix plus 1, and 0 at the start of a text. UTF-8 has no byte over 247.
    before: np.ndarray
    #: The text of each suffix.
    text: np.ndarray
    #: Where the suffix starts in its shard.
    at: np.ndarray
    #: Number of texts.
    size: int

    def only(self, chosen: np.ndarray) -> Transform:
        """The transform of the texts that the mask ``chosen`` names: the order of the rest stays."""
        stays = chosen[self.text]
        return Transform(self.before[stays], (np.cumsum(chosen) - 1)[self.text[stays]], self.at[stays], int(chosen.sum()))


def transform(t: Texts, span: int) -> tuple[Transform, np.ndarray]:
    """Transform of texts that follow each other and are not empty, and where strings of ``span`` bytes start that
    also start earlier. Ranks by 8 bytes are doubled until no two suffixes are equal; equal ones that reach the end
    of their texts are in order of the texts."""
    n, m = len(t.data), len(t.starts)
    owner = np.repeat(np.arange(m), t.ends - t.starts)
    place = np.arange(n)
    left = t.ends[owner] - place
    symbols = np.concatenate([t.data.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.where(left > i, symbols[i : n + i], np.uint64(0))
    # A rank is the first slot in the order that suffixes with equal beginnings share.
    order, slots, rank = np.argsort(key), np.arange(n), np.empty(n, np.int64)
    suffix, key = order, key[order]
    width, same = 8, None
    while True:
        opens = np.append(True, key[1:] != key[:-1])[: len(key)]
        rank[suffix] = np.maximum.accumulate(np.where(opens, slots, 0))
        slots = slots[~(opens & np.append(opens[1:], True)[: len(key)])]  # the others have their final place
        if same is None and (2 * width > span or not len(slots)):
            # A string is known by its first and its last ``width`` bytes.
            same = rank * n + rank[np.minimum(place + span - width, n - 1)]
        if not len(slots):
            break
        suffix = order[slots]
        key = rank[suffix] * (n + m) + np.where(left[suffix] > width, rank[np.minimum(suffix + width, n - 1)] + m, owner[suffix])
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[slots] = suffix
        width *= 2
    whole = order[left[order] >= span]
    opens = np.append(True, same[whole[1:]] != same[whole[:-1]])[: len(whole)]
    again = np.zeros(n, bool)
    if len(whole):
        earliest = np.minimum.reduceat(whole, np.flatnonzero(opens))
        again[whole] = earliest[np.cumsum(opens) - 1] != whole
    at = np.concatenate([t.ends, order])
    text = np.concatenate([np.arange(m), owner[order]])
    before = np.where(at > t.starts[text], t.data[at - 1] + np.uint8(1), 0).astype(np.uint8)
    return Transform(before, text, at, m), again


def merge(one: Transform, two: Transform, span: int) -> tuple[Transform, np.ndarray]:
    """The transform of the texts of both, those of ``one`` first, and where strings of ``span`` bytes start in the
    shard of ``two`` that occur in ``one``. Takes as many rounds as the longest common prefix has bytes."""
    n, ends = len(one.before) + len(two.before), one.size + two.size
    second = np.arange(n) >= len(one.before)
    end_of_second = np.arange(ends) >= one.size
    group = np.zeros(n, np.int64)  # suffixes with equal first bytes
    before, found, rounds = np.empty(n, np.uint8), np.zeros(0, np.int64), 0
    while True:
        before[~second], before[second] = one.before, two.before
        order = np.argsort(before, kind="stable")
        moved = second[order]
        moved[:ends] = end_of_second
        rounds += 1
        if rounds <= span:
            symbol, longer = before[order], group[order]
            opens = np.append(True, (symbol[1:] != symbol[:-1]) | (longer[1:] != longer[:-1]))
            opens[: ends + 1] = True  # each end of a text is a suffix of its own kind
            group = np.cumsum(opens) - 1
        if rounds == span:
            known = np.logical_or.reduceat(~moved, np.flatnonzero(opens))
            found = two.at[known[group[moved]]]
        settled = rounds >= span and (moved == second).all()
        second = moved
        if settled:
            break
    columns = []
    for a, b in ((one.before, two.before), (one.text, two.text + one.size), (one.at, two.at)):
        both = np.empty(n, a.dtype)
        both[~second], both[second] = a, b
        columns.append(both)
    return Transform(*columns, ends), found
