"""Periodic runs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from loanlake.llm.periodic import collapse_runs, find_runs, run_report


def brute_force(items: list) -> list[tuple[int, int, int]]:
    """Every stretch in which items one period apart are equal, tried period by period."""
    found, n = [], len(items)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and items[end] == items[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(items[k] == items[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_repetitive_lists():
    draw = random.Random(3)
    for _ in range(3000):
        items: list[int] = []
        for _ in range(draw.randint(0, 6)):
            items += [draw.randrange(3) for _ in range(draw.randint(1, 5))] * draw.randint(1, 6)
        assert find_runs(items) == brute_force(items), items


def test_texts_with_odd_rows(spark):
    texts = {
        1: None, 2: "", 3: " \n\t ", 4: "one two", 5: "ha " * 6 + "end", 6: "ha " * 5, 7: "a  b\nc " * 4, 8: "A a " * 3, 9: "x y " * 5 + "y " * 6,
        10: "é ü " * 30_000, 11: "fine words " + "no more   " * 8 + "and so on", 12: " ".join(map(str, range(500))) + " end" * 9,
    }
    rows = [(i, t, "k", 1, [0]) for i, t in texts.items()] + [(5, texts[5], None, None, None), (None, texts[7], "k", 1, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int, collapsed array<int>")
    expected = []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = brute_force(words) if len(words) < 5000 else [(0, len(words), 2)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    found = collapse_runs(documents)
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    report = {r.doc_id: r for r in run_report(found.where("doc_id IN (1, 9)")).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(report[1]) == (1, 0, None, None, None, None, empty, empty)
    assert tuple(report[9])[1:6] == (2, 0, 10, 2, 5000)
    assert report[9].runs_sha256 == hashlib.sha256(b"0,10,2\n9,7,1\n").hexdigest()
    assert run_report(collapse_runs(documents.where("false"))).count() == 0
