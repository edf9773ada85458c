"""Periodic runs of words: phrases that a text repeats four times or more without a break.

A run is a maximal stretch of words with smallest period q and at least max(6, 4 q) words. Runs are
found while the words are appended, one by one, to a suffix automaton. Its suffix links form a tree,
and each state knows the last end of its strings. The states of all suffixes of the text so far are
one path to the root, where ends lie in segments: the longest string of a segment with end e that now
ends at i also has the distance i - e as a period, so far back as that string and the distance reach.
Appending a word gives the whole path the end i. A link-cut tree holds each segment as one splay tree,
so that a path is recoloured segment by segment rather than state by state.

Most texts hold no run. Every three words in a row inside one occur three times, and every five twice,
so the automaton only reads stretches of words for which this holds.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import NON_SPACE, Words, grams, mix, texts, words

#: A run has at least so many words, and repeats its period so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _LastEnds:
    """The suffix-link tree with the last end of every state's strings, as a link-cut tree.

    Each splay tree holds states of one end in order of depth; the end is kept at its root."""

    def __init__(self):
        self.upper, self.lower, self.parent, self.end = [0], [0], [0], [-1]

    def add(self, parent: int) -> int:
        """A new state below ``parent``."""
        self.upper.append(0)
        self.lower.append(0)
        self.parent.append(parent)
        self.end.append(-1)
        return len(self.end) - 1

    def _raise(self, x: int) -> None:
        """Rotate ``x`` above its parent in its splay tree."""
        upper, lower, parent = self.upper, self.lower, self.parent
        p = parent[x]
        g = parent[p]
        if upper[p] == x:
            moved = upper[p] = lower[x]
            lower[x] = p
        else:
            moved = lower[p] = upper[x]
            upper[x] = p
        if moved:
            parent[moved] = p
        if g:
            if upper[g] == p:
                upper[g] = x
            elif lower[g] == p:
                lower[g] = x
        parent[x], parent[p] = g, x

    def splay(self, x: int) -> None:
        """Bring ``x`` to the root of its splay tree, and the end with it."""
        upper, lower, parent = self.upper, self.lower, self.parent
        while True:
            p = parent[x]
            if not p or upper[p] != x and lower[p] != x:
                return
            g = parent[p]
            if g and (upper[g] == p or lower[g] == p):
                self.end[x] = self.end[g]
                self._raise(p if (upper[g] == p) == (upper[p] == x) else x)
            else:
                self.end[x] = self.end[p]
            self._raise(x)

    def insert_above(self, x: int) -> int:
        """A new state between ``x`` and its parent, with the end of ``x``."""
        self.splay(x)
        new = self.add(x)
        self.upper[new] = self.upper[x]
        if self.upper[x]:
            self.parent[self.upper[x]] = new
        self.upper[x] = new
        return new

    def recolour(self, x: int, end: int) -> list[tuple[int, int]]:
        """Set the end of ``x`` and all states above it; the deepest state of each former segment
        and its former end."""
        segments, below = [], 0
        while x:
            self.splay(x)
            segments.append((x, self.end[x]))
            if self.lower[x]:
                self.end[self.lower[x]] = self.end[x]
            self.lower[x] = below
            below, x = x, self.parent[x]
        self.end[below] = end
        return segments


def find_runs(items: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``items``, by start, then period."""
    ends, runs = _LastEnds(), {}
    root = ends.add(0)
    length, link, following = [0, 0], [0, 0], [{}, {}]
    last = root
    for i, item in enumerate(items):
        state, p = last, 0
        new = ends.add(0)
        length.append(length[last] + 1)
        link.append(root)
        following.append({})
        while state and item not in following[state]:
            following[state][item] = new
            state = link[state]
        if state:
            p = following[state][item]
            if length[p] != length[state] + 1:
                copy = ends.insert_above(p)
                length.append(length[state] + 1)
                link.append(link[p])
                following.append(dict(following[p]))
                link[p] = copy
                while state and following[state].get(item) == p:
                    following[state][item] = copy
                    state = link[state]
                p = copy
            link[new] = p
        ends.parent[new] = link[new]
        last = new
        for deepest, end in ends.recolour(new, i):
            period = i - end
            if end >= 0 and length[deepest] >= (LEAST_REPEATS - 1) * period and length[deepest] + period >= LEAST_WORDS:
                runs[i - period - length[deepest] + 1, period] = i
    return sorted((start, end - start + 1, period) for (start, period), end in runs.items())


def _covered(w: Words, size: int, times: int) -> np.ndarray:
    """Which words lie in ``size`` words in a row that their text has at least ``times`` times."""
    gram, within = grams(w, size)
    at = np.flatnonzero(within)
    keys = mix(gram[at] + w.owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    often = np.repeat(np.diff(np.append(first, len(ordered))) >= times, np.diff(np.append(first, len(ordered))))
    edges = np.zeros(len(w.hashes) + 1, np.int64)
    starts = at[order[often]]
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def _stretches(w: Words) -> dict[int, list[tuple[int, int]]]:
    """For each text that may hold runs, the stretches of words (from, to) in which they must lie."""
    maybe = _covered(w, 3, 3) & _covered(w, 5, 2)
    breaks = np.zeros(len(maybe) + 1, bool)
    breaks[w.first] = True
    begins = np.flatnonzero(maybe & (breaks[:-1] | ~np.append(False, maybe[:-1])[: len(maybe)]))
    stops = np.flatnonzero(maybe & (breaks[1:] | ~np.append(maybe[1:], False)[: len(maybe)])) + 1
    found: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(begins.tolist(), stops.tolist()):
        if b - a >= LEAST_WORDS:
            text = int(np.searchsorted(w.first, a, "right")) - 1
            found.setdefault(text, []).append((a - int(w.first[text]), b - int(w.first[text])))
    return found


def _collapse(batches):
    for batch in batches:
        for t in texts(batch.column("text")):
            stretches = _stretches(words(t, NON_SPACE))
            found, counts, collapsed, data = [], [], [], t.data.tobytes()
            for i, (a, b) in enumerate(zip(t.starts.tolist(), t.ends.tolist())):
                items = data[a:b].split()
                runs = [(begin + start, length, period) for begin, end in stretches.get(i, ()) for start, length, period in find_runs(items[begin:end])]
                if runs:
                    kept = np.ones(len(items), bool)
                    for start, length, period in runs:
                        kept[start + period : start + length] = False
                    items = [items[k] for k in np.flatnonzero(kept)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(items).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(t.rows.start, len(found)), pa.array(found, pa.list_(_RUN)), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
            )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its runs, and its words with each run cut to one period.

    ``runs`` lists start (in words, from 0), length and period, by start, then period. ``collapsed`` joins
    the words kept with one space; a word is dropped if any run has it after its first period. Words are
    what white space separates, compared exactly. Null and empty texts have no words and no runs; rows
    given twice are returned twice, and other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per row of :func:`collapse_runs`: the number of runs, the longest one (of equal ones the first, then
    that of least period; nulls without runs), and digests of the list of runs and of the words kept."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
