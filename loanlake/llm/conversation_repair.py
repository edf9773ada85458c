"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong order.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that lead there depend on each turn's role and fault alone, not on its text, so
a conversation is first reduced to a signature of one character per turn. What the edits cost from some
turn on depends only on the rest of the signature and on the roles that may follow. So signatures are
read from the end, as paths of one acyclic word graph in which equal endings are one node, and each node
is solved once for every state of the role grammar: its least cost and the first of its best edits.

Distinct signatures are dealt out and sorted by their reversed text. Those with equal endings then follow
each other, and a task keeps the nodes of one path in memory, whatever the number of signatures.

The edits, by their letters: K keeps a turn, R gives it the role that is due, D deletes it, and I inserts
an empty turn of the role that is due.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import keep

DELETE, INSERT, REROLE = 2, 5, 1
#: Cost of a turn that stays though its end is missing.
CUT_OFF = 5
#: Solved signatures are sent to every task when they take no more bytes than this, else joined by shuffling.
BROADCAST_BYTES = 8 << 20

# Role grammar: nothing so far, after the system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: Signature of a turn that has to go: it is blank or repeats an earlier one.
_FAULTY = "-"


class _Node(NamedTuple):
    """An ending of signatures: by grammar state, the least cost and the first letter of the best edits."""

    costs: list[int]
    edits: list[str]


def _solve(options: list[dict[str, int]]) -> _Node:
    """Least costs where each state has ``options`` by letter, or an inserted turn."""
    costs = [min(o.values(), default=1 << 60) for o in options]
    for _ in costs:  # inserting costs something, so no state is worth returning to
        costs = [min(c, INSERT + costs[_DUE[state]]) for state, c in enumerate(costs)]
    for state, o in enumerate(options):
        if INSERT + costs[_DUE[state]] == costs[state]:
            o["I"] = costs[state]
    return _Node(costs, [min((letter for letter, cost in o.items() if cost == costs[state]), default="") for state, o in enumerate(options)])


_END = _solve([{"": 0}, {}, {}, {"": 0}])


def _before(turn: str, after: _Node) -> _Node:
    """The node of ``turn`` followed by the ending ``after``."""
    options = [{"D": DELETE + cost} for cost in after.costs]
    if turn != _FAULTY:
        cut_off = CUT_OFF if turn.isupper() else 0
        for state, o in enumerate(options):
            o["R"] = REROLE + cut_off + after.costs[_DUE[state]]
            kept = _KEPT.get(turn.lower(), {}).get(state)
            if kept is not None:
                o["K"] = cut_off + after.costs[kept]
    return _solve(options)


def _edits(signature: str, nodes: list[_Node]) -> tuple[str, list[dict]]:
    """The letters of the best edits and the turns that they leave. ``nodes`` are those of the signature's
    endings, the empty one first; a turn is its source, counted from 1 (0: inserted), and its new role, if any."""
    audit, turns, state, i = [], [], _EMPTY, 0
    while edit := nodes[len(signature) - i].edits[state]:
        audit.append(edit)
        if edit != "D":
            state = _KEPT[signature[i].lower()][state] if edit == "K" else _DUE[state]
            turns.append({"source": 0 if edit == "I" else i + 1, "role": None if edit == "K" else _ROLES[state]})
        i += edit != "I"
    return "".join(audit), turns


def _plan(batches):
    """Best edits of signatures that arrive in the order of their reversed text."""
    path, nodes = "", [_END]
    turn = pa.struct([("source", pa.int32()), ("role", pa.string())])
    for batch in batches:
        signatures, costs, audits, kept = batch.column("signature").to_pylist(), [], [], []
        for signature in signatures:
            ending = signature[::-1]
            common = 0
            for a, b in zip(path, ending):
                if a != b:
                    break
                common += 1
            del nodes[common + 1 :]
            for symbol in ending[common:]:
                nodes.append(_before(symbol, nodes[-1]))
            path = ending
            audit, turns = _edits(signature, nodes)
            costs.append(nodes[-1].costs[_EMPTY])
            audits.append(audit)
            kept.append(turns)
        yield pa.RecordBatch.from_arrays([batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(kept, pa.list_(turn))], ["signature", "cost", "audit", "plan"])


def best_edits(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of every distinct signature: cost, audit (of equal costs the least text) and plan."""
    reverse = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(reverse).sortWithinPartitions(reverse)
    return ordered.mapInArrow(_plan, "signature string, cost long, audit string, plan array<struct<source: int, role: string>>")


def describe(conversations: DataFrame) -> DataFrame:
    """Per conversation (conv_id, turn, role, text): its turns in order, signature and counts of faults.

    Turns are ordered by number, role and text, nulls first; null roles and texts count as empty. A turn's
    fault is the first that holds of: blank, duplicate (an earlier turn has its role and text), truncated
    (it does not end in a full stop, exclamation or question mark). ``gaps`` counts numbers without a turn
    between the least and the greatest, ``illegal`` the neighbours whose roles cannot follow each other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    space = r"\x20\x09-\x0D"
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "truncated").otherwise("")
    )
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
        .withColumn("seq", F.row_number().over(order))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .withColumn("neighbours", F.concat(F.lag(initial).over(order), initial))
        .withColumn("fault", fault)
        .withColumn("mark", F.when(F.col("fault").isin("blank", "duplicate"), _FAULTY).when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol))
    )
    ordered = lambda *names: F.array_sort(F.collect_list(F.struct("seq", *names)))
    return turns.groupBy("conv_id").agg(
        ordered("role", "text", "mark").alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("neighbours").isin("su", "ua", "au")).alias("illegal"),
    ).withColumn("signature", F.array_join(F.transform("turns", lambda t: t["mark"]), ""))


def repair(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every conversation with its faults (see :func:`describe`) and its cheapest repair.

    Columns: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit (the letters of the edits in
    order) and repaired, an array of role and text. With ``conv_ids``, a table of distinct ids, those
    without any turn are returned too: no faults, no edits, nothing repaired. Columns besides conv_id,
    turn, role and text are ignored; a null conv_id is a conversation of its own.
    """
    described = keep(describe(conversations))
    plans = keep(best_edits(described))
    # A signature, its letters and 16 bytes for each turn of its plan.
    size = plans.agg(F.sum(64 + F.length("signature") + F.length("audit") + 16 * F.size("plan"))).first()[0] or 0
    turn = lambda p: F.get("turns", p["source"] - 1)
    role = lambda p: F.coalesce(p["role"], turn(p)["role"])
    repaired = described.join(F.broadcast(plans) if size <= BROADCAST_BYTES else plans, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.transform("plan", lambda p: F.struct(role(p).alias("role"), F.coalesce(turn(p)["text"], F.lit("")).alias("text"))).alias("repaired"),
    )
    if conv_ids is None:
        return repaired
    missing = conv_ids.select(F.col("conv_id").alias("id")).join(described.select("conv_id"), F.col("id").eqNullSafe(F.col("conv_id")), "left_anti")
    counts = [F.lit(0).cast("long").alias(c) for c in repaired.columns[1:7]]
    return repaired.union(missing.select("id", *counts, F.lit(""), F.array().cast(repaired.schema["repaired"].dataType)))


def repair_report(repaired: DataFrame) -> DataFrame:
    """Rows of :func:`repair` with a digest of the repaired turns, one line for each, in place of them."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.select(*repaired.columns[:-1], F.sha2(lines, 256).alias("repaired_sha256"))
