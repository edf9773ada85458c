"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import re

import pytest
from pyspark.sql import functions as F

from loanlake.llm.conversation_repair import repair, repair_report


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and result of the best edits, found by trying edits in order of their cost."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, result = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(result)
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + new[0], (*result, (new, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, result))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + cut, audit + "K", i + 1, roles + (role[:1] or "?"), (*result, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + cut + 1, audit + "R", i + 1, roles + new[0], (*result, (new, text))))


@pytest.fixture(scope="module")
def turns():
    """Every sequence of four turns out of whole, cut off and blank ones, and some odd conversations."""
    kinds = [("user", "Done {}."), ("assistant", "Yes {}!"), ("system", "Rule {}."), ("tool", "Out {}?"), ("assistant", "and then {}"), ("user", " \n")]
    rows = [(c, n, role, text.format(n)) for c, chosen in enumerate(itertools.product(kinds, repeat=4)) for n, (role, text) in enumerate(chosen)]
    rows += [(-1, 0, "user", "Same."), (-1, 0, "user", "Same."), (-1, 5, "assistant", "Ok."), (-2, None, None, None), (-3, None, "user", "Hi."), (-3, 2, "assistant", "Stop. ")]
    return rows + [(-4, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(3000)]


def test_repair(spark, turns):
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn int, role string, text string, signature string, seq int")
    found = {r.conv_id: r for r in repair(table).collect()}
    assert set(found) == {t[0] for t in turns}
    for conv_id, rows in itertools.groupby(turns, key=lambda t: t[0]):
        rows = sorted(rows, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        seen, marked = set(), []
        for _, _, role, text in rows:
            role, text = role or "", text or ""
            body = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
            seen.add((role, text))
            marked.append((role, text, fault))
        got, numbers = found[conv_id], {t[1] for t in rows} - {None}
        assert [got.blank, got.duplicate, got.truncated] == [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(marked))
        assert (got.cost, got.audit, [tuple(t) for t in got.repaired]) == cheapest(marked), marked


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi."), (None, 0, "user", "Hi.")], "conv_id long, turn int, role string, text string")
    ids = table.select("conv_id").distinct()
    nothing = repair_report(repair(table.where("false"), ids)).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.col("repaired_sha256") == F.sha2(F.lit("").cast("binary"), 256))
    assert sorted(map(tuple, nothing.collect()), key=repr) == [(1, *[0] * 6, "", True), (None, *[0] * 6, "", True)]
    assert repair(table, ids).count() == 2
    assert repair(table.where("false")).count() == 0
