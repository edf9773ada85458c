"""Near copies against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

from loanlake.llm.near_copies import near_copies


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def test_groups_of_near_copies(spark):
    base, form, draw = prose(1, 200), prose(2, 150), random.Random(5)
    texts: dict[int, str | None] = {1: " ".join(base), 2: " ".join(base).upper(), 3: None, 4: "", 5: " \n", 6: "one two", 7: "One  two", 8: "one", 9: " ".join(prose(3, 20_000))}
    for i in range(10, 60):  # copies with one to six words changed, some of which link through others only
        words = list(base)
        for _ in range(i % 6 + 1):
            words[draw.randrange(200)] = "other"
        texts[i] = " ".join(words)
    for i in range(60, 120):  # form letters: half of the text in common, never alike enough
        texts[i] = " ".join(form + prose(i, 100))
    short = prose(4, 30)
    texts |= {200 + n: " ".join(short[n : 2 * n + n % 2]) for n in range(4, 15)} | {300 + n: " ".join(short[n : 2 * n + n % 2] + ["end"]) for n in range(4, 15)}

    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[a : a + 5]) for a in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                least, other = sorted((group[a], group[b]))
                group = {i: least if g == other else g for i, g in group.items()}
    documents = spark.createDataFrame([(i, t, 1, "k") for i, t in texts.items()], "doc_id long, text string, size int, key string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(documents).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(prose(6, 40))
    documents = spark.createDataFrame([(2, text), (2, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in near_copies(documents).collect()), key=repr)
    assert found == sorted([(2, 36, 1, False), (2, 36, 1, False), (1, 36, 1, True), (None, 36, 1, False), (None, 0, None, True)], key=repr)
    assert near_copies(documents.where("false")).count() == 0
