"""Transforms of text shards against sorted suffixes and a dictionary of strings."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import repeats, suffixes
from loanlake.llm.words import texts

SPAN = 12

shards = st.lists(st.text("ab\0é", min_size=1, max_size=60), min_size=1, max_size=8)


def shard(values):
    return next(texts(pa.array(values), 1 << 62))


def bytes_before(values):
    """By sorting whole suffixes: the byte before each, ends of texts in order of the texts."""
    rows = []
    for i, value in enumerate(v.encode() for v in values):
        rows += [([b + 1 for b in value[at:]] + [0, i], value[at - 1] + 1 if at else 0) for at in range(len(value) + 1)]
    return [before for _, before in sorted(rows)]


def repeated(values, seen):
    found, at = set(), 0
    for value in (v.encode() for v in values):
        for i in range(len(value)):
            string = value[i : i + SPAN]
            if len(string) == SPAN:
                found |= {at + i} if string in seen else set()
                seen.add(string)
        at += len(value)
    return found


@settings(max_examples=300, deadline=None)
@given(shards, shards)
def test_merged_transform_equals_that_of_all_texts(one, two):
    (a, again_a), (b, again_b) = (suffixes.transform(shard(x), SPAN) for x in (one, two))
    merged, found = suffixes.merge(a, b, SPAN)
    assert merged.before.tolist() == bytes_before(one + two)
    seen = set()
    assert set(np.flatnonzero(again_a).tolist()) == repeated(one, seen)
    assert set(np.flatnonzero(again_b).tolist()) | set(found.tolist()) == repeated(two, seen)


def test_texts_leave_a_transform():
    values = ["banana", "ananas", "bandana", "ananas"]
    whole, _ = suffixes.transform(shard(values), SPAN)
    part = whole.only(np.array([True, False, True, True]))
    assert part.before.tolist() == bytes_before([values[0], *values[2:]])
    assert part.size == 3


def test_a_gram_that_fills_several_batches():
    """However its runs are cut into batches, the same bytes are found."""
    rng = np.random.default_rng(3)
    parts = ["".join(rng.choice(list("abcdé"), 70)) for _ in range(6)]
    runs = [(parts[a] + parts[b] + parts[c]).encode() for a, b, c in rng.integers(0, 6, (40, 3))]
    runs[30:] = [run.upper() for run in runs[30:]]  # strings of another gram are others
    rows = pa.RecordBatch.from_pydict({"doc_id": range(40), "copy": [0] * 40, "gram": [5] * 30 + [9] * 10, "start": [7] * 40, "bytes": runs})
    expected, seen = set(), set()
    for i, run in enumerate(runs):
        for at in range(len(run) - repeats.SPAN + 1):
            string = run[at : at + repeats.SPAN]
            expected |= {(i, 7 + at)} if string in seen else set()
            seen.add(string)
    for size in (3, 7, 30, 40):
        found = set()
        for out in repeats._compare_strings(rows.slice(a, size) for a in range(0, 40, size)):
            for r in out.to_pylist():
                found |= {(r["doc_id"], at) for at in range(r["start"], r["end"] - repeats.SPAN + 1)}
        assert found == expected, size
