"""Benchmark decontamination by winnowing.

Of every window of consecutive word 5-grams the smallest hash is kept as a fingerprint, in
documents and benchmark items alike. A window spans ten words, so two texts that share ten words
in a row keep the same fingerprint inside them: joining fingerprints misses no shared span. Each
hit is then extended to the ten-word windows around it, compared word for word by their hashes.
An item of fewer than ten words is one window of its own length, with fingerprints to match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import keep, read_table, slot_filter
from loanlake.llm.words import ALNUM, Words, grams, lists, mix, signed, texts, words

SPAN = 10
GRAM = 5

#: Size of the bitmap of benchmark fingerprints that spares documents' others the join.
FILTER_BITS = 22

_MARKS = "array<struct<span: int, mark: long, pos: long, windows: array<long>>>"


def _winnow(w: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints that guarantee shared spans of ``span`` words,
    with the hashes of the windows of ``span`` words that start up to ``span - k`` words before."""
    k = min(GRAM, span)
    width = span - k + 1
    window, whole = grams(w, span)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, width), np.int64)
    gram, _ = grams(w, k)
    least, at = gram[: len(window)].copy(), np.zeros(len(window), np.int64)
    for j in range(1, width):
        ahead = gram[j : j + len(window)]
        better = ahead < least
        least[better], at[better] = ahead[better], j
    chosen = np.zeros(len(gram), bool)
    chosen[(np.arange(len(window)) + at)[whole]] = True
    pos = np.flatnonzero(chosen)
    return pos, mix(gram[pos] + np.uint64(span)), np.where(whole, signed(window), 0)


def _marks(spans: tuple[int, ...], wanted: np.ndarray | None):
    """Fingerprints per row; with a bitmap ``wanted``, only those it holds."""

    def run(batches):
        for batch in batches:
            for t in texts(batch.column("text")):
                w = words(t, ALNUM)
                found = []
                for span in spans:
                    pos, mark, window = _winnow(w, span)
                    if wanted is not None:
                        hit = wanted[mark & np.uint64(len(wanted) - 1)]
                        pos, mark = pos[hit], mark[hit]
                    found.append((span, pos, signed(mark), window))
                yield _batch(batch, t, w, found)

    return run


def _batch(batch: pa.RecordBatch, t, w: Words, found: list) -> pa.RecordBatch:
    span = np.concatenate([np.full(len(pos), s, np.int32) for s, pos, _, _ in found])
    pos = np.concatenate([pos for _, pos, _, _ in found])
    mark = np.concatenate([mark for _, _, mark, _ in found])
    around = []
    for s, at, _, window in found:
        back = at[:, None] - np.arange(s - min(GRAM, s) + 1)
        inside = (back >= 0) & (back < len(window))
        around.append(np.where(inside, window[np.clip(back, 0, max(len(window) - 1, 0))], 0) if len(at) else np.zeros((0, back.shape[1]), np.int64))
    sizes = np.concatenate([np.full(len(a), a.shape[1], np.int64) for a in around])
    starts = np.append(0, np.cumsum(sizes))
    flat = np.concatenate([a.ravel() for a in around])
    owner = np.searchsorted(w.first, pos, "right") - 1
    order = np.argsort(owner, kind="stable")
    windows = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat)).take(pa.array(order))
    marks = pa.StructArray.from_arrays(
        [pa.array(span[order]), pa.array(mark[order]), pa.array((pos - w.first[owner])[order]), windows], ["span", "mark", "pos", "windows"]
    )
    return pa.RecordBatch.from_arrays(
        [batch.column(0).slice(t.rows.start, len(t.starts)), pa.array(w.counts), lists(marks, np.bincount(owner, minlength=len(t.starts)))],
        ["id", "n_words", "marks"],
    )


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Windows of benchmark items (item_id, text) that occur in documents (doc_id, text).

    Returns the overlaps (row, doc_id, item_id, start, span: words from ``start`` that are also in the
    item, some repeated) and the word count of every document. ``row`` numbers the rows of ``documents``,
    so texts without an id, or several under one, are told apart. Null and empty texts have no words and
    overlap nothing; rows with a null item_id count as one item without a name.
    """
    item = f"id {benchmark.schema['item_id'].dataType.simpleString()}, n_words long, marks {_MARKS}"
    doc = f"id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, marks {_MARKS}"
    items = benchmark.select("item_id", "text")
    lengths = items.mapInArrow(_marks((SPAN,), None), item).where(f"n_words BETWEEN 1 AND {SPAN - 1}").select("n_words").distinct()
    short = sorted(r.n_words for r in lengths.collect())  # nine lengths at most
    spans = (SPAN, *short)
    marked = keep(items.mapInArrow(_marks(spans, None), item))
    # Only an item shorter than SPAN is matched over a shorter span, and only over its own length.
    item_marks = marked.select(F.col("id").alias("item_id"), "n_words", F.inline("marks")).where(f"span = least(n_words, {SPAN})")

    bits = item_marks.select(F.col("mark").bitwiseAND((1 << FILTER_BITS) - 1).alias("bit"))
    packed = documents.sparkSession.sparkContext.broadcast(slot_filter(bits, 1 << FILTER_BITS))

    def document_marks(batches):
        yield from _marks(spans, np.unpackbits(packed.value).view(bool))(batches)

    found = keep(documents.select("doc_id", "text").mapInArrow(document_marks, doc).withColumn("row", F.monotonically_increasing_id()))
    pairs = found.select("row", F.col("id").alias("doc_id"), F.inline("marks")).join(
        item_marks.select("item_id", "span", "mark", F.col("windows").alias("item_windows")), ["span", "mark"]
    )
    # Windows equal at the same distance before the fingerprint; 0 stands where a text has none.
    same = F.zip_with("windows", "item_windows", lambda a, b: (a == b) & (a != 0))
    overlaps = (
        pairs.select("row", "doc_id", "item_id", "pos", "span", F.posexplode(same).alias("back", "equal")).where("equal")
        .select("row", "doc_id", "item_id", (F.col("pos") - F.col("back")).alias("start"), "span")
    )
    return overlaps, found.select("row", F.col("id").alias("doc_id"), "n_words")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of documents: doc_id, n_words, n_hit (words inside overlaps) and item_ids (sorted as strings)."""
    overlaps, counts = find_overlaps(documents, benchmark)
    before = Window.partitionBy("row").orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce("reached", F.lit(0))))
    hit = (
        overlaps.groupBy("row", "start", "span").agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("items"))
        .withColumn("reached", F.max(end).over(before))
        .groupBy("row").agg(F.sum(fresh).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    )
    return counts.join(hit, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
