"""Removal of repeated passages: every byte of a SPAN-byte string that also starts earlier.

Strings of SPAN bytes start at nearly every byte, far too many to compare one by one. Neighbouring
starts are gathered into runs that end where the smallest hash of the short grams inside the string
changes. That depends on the bytes alone, so copies of a passage are cut alike. A run with
the same bytes as an earlier one is repeated as a whole. What is left are the runs at the edges of
repeated passages, which agree with others in part; only of these are the single strings compared, in
Burrows-Wheeler transforms of shards of runs, which are merged where a gram occurs in several.

A row that is given twice does not repeat itself: equal rows count as one document, and each comes back
with the same bytes removed. Different texts under one id are told apart by ``copy``, a hash of the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import keep, read_table, slot_filter
from loanlake.llm.suffixes import merge, transform
from loanlake.llm.words import Texts, mix, prefix_sums, signed, span_hash, texts

SPAN, GRAM = 100, 20
#: Slots of the filter that picks the runs whose strings are compared one by one.
FILTER_SLOTS = 1 << 25
#: Strings of a run that are compared as one text.
PIECE = 200
#: Runs in a shard.
SHARD = 1000
#: Stands for a null doc_id: the least 64-bit number.
NO_ID = -(1 << 63)
#: Slots of the filter that tells which ids may have several rows.
ID_SLOTS = 1 << 22


def _over(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of as many consecutive values as a string has grams."""
    width = 1
    while 2 * width <= SPAN - GRAM + 1:  # over 2, 4, 8 ... values
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = SPAN - GRAM + 1 - width
    return pick(values[: len(values) - rest], values[rest:])


def runs(t: Texts) -> tuple[np.ndarray, ...]:
    """Runs of string starts: text, first byte, end (of the last string), smallest gram, content hash,
    and whether that gram may occur twice in the run, without which no string can repeat inside it."""
    n = len(t.data) - SPAN + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    sums = prefix_sums(t.data)
    grams = np.arange(len(t.data) - GRAM + 1)
    grams = span_hash(sums, grams, grams + GRAM)
    least = _over(np.minimum, grams)
    size = t.ends - t.starts
    owner = np.repeat(np.arange(len(size)), size)[:n]
    whole = np.arange(n) + SPAN <= t.ends[owner]
    cut = np.ones(n, bool)
    cut[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    first = np.flatnonzero(cut & whole)
    stop = np.append(np.flatnonzero(cut | ~whole), n)
    stop = stop[np.searchsorted(stop, first, "right")]
    end = stop - 1 + SPAN
    # Places of smallest grams: those as small as the greatest minimum of the strings around them.
    margin = np.zeros(SPAN - GRAM, np.uint64)
    places = np.flatnonzero(grams == _over(np.maximum, np.concatenate([margin, least, margin])))
    twice = places[1:][grams[places[1:]] == grams[places[:-1]]]
    loops = np.searchsorted(twice, end - GRAM, "right") > np.searchsorted(twice, first, "right")
    return owner[first], first, end, least[first], span_hash(sums, first, end), loops


_RUN = "copy long, gram long, content long, start long, end long, loops boolean"


def _text_hashes(t: Texts) -> np.ndarray:
    """A hash of each whole text, never 0."""
    return signed(span_hash(prefix_sums(t.data), t.starts, t.ends) | np.uint64(1))


def _copies(t: Texts, ids: np.ndarray, several: np.ndarray) -> np.ndarray:
    """``copy`` of each text: its hash where the filter ``several`` has its id, else 0, which takes little space."""
    marked = several[_slots(ids, np.zeros(len(ids), np.int64)) & (ID_SLOTS - 1)]
    return np.where(marked, _text_hashes(t), 0) if marked.any() else np.zeros(len(ids), np.int64)


def _find_runs(packed):
    """Runs of every text. A run whose bytes occur earlier in the same batch is repeated already: it
    comes without ``content``, so a common passage reaches the shuffle once a batch."""

    def run(batches):
        several = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            for t in texts(batch.column("text")):
                ids = batch.column("doc_id").slice(t.rows.start, len(t.starts))
                numbers = ids.to_numpy(zero_copy_only=False)
                copy = _copies(t, numbers, several)
                by_id = np.lexsort((copy, numbers))
                rank = np.argsort(by_id)
                equal = np.zeros(len(rank), bool)  # to a row before it
                equal[by_id[1:]] = (numbers[by_id[1:]] == numbers[by_id[:-1]]) & (copy[by_id[1:]] == copy[by_id[:-1]])
                found = runs(t)
                owner, first, end, gram, content, loops = (x[~equal[found[0]]] for x in found)
                order = np.lexsort((first, rank[owner]))
                _, original = np.unique(content[order], return_index=True)
                again = np.ones(len(order), bool)
                again[order[original]] = False
                # Neighbouring repeated runs become one.
                joined = np.zeros(len(order), bool)
                joined[1:] = again[1:] & again[:-1] & (owner[1:] == owner[:-1])
                row = np.flatnonzero(~joined)
                last = np.append(row[1:], len(order))[: len(row)] - 1
                start = first[row] - t.starts[owner[row]]
                gram = np.where(again[row], mix(first[row].astype(np.uint64)), gram[row])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner[row])), pa.array(copy[owner[row]]), pa.array(signed(gram)), pa.array(signed(content[row]), mask=again[row]), pa.array(start), pa.array(end[last] - t.starts[owner[row]]), pa.array(loops[row])],
                    ["doc_id", "copy", "gram", "content", "start", "end", "loops"],
                )

    return run


def _slots(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return (mix(mix(doc.astype(np.int64).view(np.uint64)) + start.astype(np.uint64)) & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)


def _slots_of(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slots(batch.column("doc_id").to_numpy(), batch.column("start").to_numpy())))], ["slot"])


def _id_slots(batches):
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(_slots(ids, np.zeros(len(ids), np.int64)) & (ID_SLOTS - 1))], ["slot"])


def _shards(batches):
    """Runs in shards of about SHARD, small enough for a processor's cache. A gram's runs in a batch stay together."""
    before = None
    for batch in batches:
        if not len(batch):
            continue
        # Equal rows bring the same run, one after the other.
        place = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("gram", "doc_id", "copy", "start")])
        new = np.append(before is None or (place[:, 0] != before).any(), (place[:, 1:] != place[:, :-1]).any(0))
        before = place[:, -1]
        batch = batch.filter(pa.array(new))
        grams = batch.column("gram").to_numpy()
        changes = np.append(np.flatnonzero(grams[1:] != grams[:-1]) + 1, len(grams))
        cuts = np.unique(changes[np.searchsorted(changes, np.arange(SHARD, len(grams) + 1, SHARD))])
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(grams)]):
            if a < b:
                yield batch.slice(a, b - a)


def _compare_strings(batches):
    """Repeated strings of runs (doc_id, copy, gram, start, bytes) that come ordered by gram, document and start.

    Every shard has a transform of its own. Equal strings have equal grams, so shards are merged
    where a gram goes on from one to the next, and only in the texts of that gram that brought new strings."""
    known, current = None, None
    for batch in _shards(batches):
        grams, starts = batch.column("gram").to_numpy(), batch.column("start").to_numpy()
        t = next(texts(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string()), 1 << 62))
        shard, again = transform(t, SPAN)
        if grams[0] != current:
            known = None
        if known:
            merged, found = merge(known, shard.only(grams == current), SPAN)
            again[found] = True
        # Texts with a string that none before them has stay for the next shard.
        string = np.arange(len(t.data)) + SPAN <= np.repeat(t.ends, t.ends - t.starts)
        brings = np.logical_or.reduceat(string & ~again, t.starts)
        if known and grams[-1] == current:
            known = merged.only(np.append(np.ones(known.size, bool), brings[grams == current]))
        else:
            known, current = shard.only(brings & (grams == grams[-1])), grams[-1]
        # Consecutive repeated strings of a run become one range.
        begins, stops = again.copy(), again.copy()
        begins[1:] &= ~again[:-1]
        stops[:-1] &= ~again[1:]
        a, b = np.flatnonzero(begins), np.flatnonzero(stops)
        owner = np.searchsorted(t.starts, a, "right") - 1
        shift = starts[owner] - t.starts[owner]
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(owner)) for c in ("doc_id", "copy")), pa.array(a + shift), pa.array(b + shift + SPAN)], ["doc_id", "copy", "start", "end"])


def _with_ids(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


def find_repeats(documents: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, copy, start, end) of documents (doc_id integer, text) that repeat earlier text.

    Earlier means in a document of smaller id, or before in the same one; ranges may overlap. Different
    texts under one id are ordered by their hash. ``copy`` is that hash, or 0 where the id has one row.
    Strings lie within one text; null texts and those of fewer than SPAN bytes have none. Documents
    without an id come before all others and have NO_ID for one in the result."""
    kind = "long"
    documents = _with_ids(documents)
    ids = documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    several = documents.sparkSession.sparkContext.broadcast(slot_filter(ids.mapInArrow(_id_slots, "slot long"), ID_SLOTS))
    found = documents.mapInArrow(_find_runs(several), f"doc_id {kind}, {_RUN}")
    alike = Window.partitionBy("gram")
    as_before = lambda c: F.lag(c).over(alike.orderBy("content", "doc_id", "copy", "start")).eqNullSafe(F.col(c))
    marked = (
        # Of runs that equal rows bring alike the first one tells for all.
        found.withColumn("again", F.col("content").isNull() | (as_before("content") & ~(as_before("doc_id") & as_before("copy") & as_before("start"))))
        .withColumn("mixed", F.col("loops") | (F.min("content").over(alike) != F.max("content").over(alike)))
        .where("again OR mixed").select("doc_id", "copy", "start", "end", "again")
    )
    marked = keep(marked)
    slots = marked.where("NOT again").select("doc_id", "start").mapInArrow(_slots_of, "slot long")
    packed = documents.sparkSession.sparkContext.broadcast(slot_filter(slots, FILTER_SLOTS))

    def partly_alike(batches):
        flags, of_several = (np.unpackbits(x.value).view(bool) for x in (packed, several))
        for batch in batches:
            for t in texts(batch.column("text")):
                ids = batch.column("doc_id").slice(t.rows.start, len(t.starts))
                numbers = ids.to_numpy(zero_copy_only=False)
                copy = _copies(t, numbers, of_several)
                owner, first, end, gram, _, _ = runs(t)
                start = first - t.starts[owner]
                hit = np.flatnonzero(flags[_slots(numbers[owner], start)])
                # Pieces of at most PIECE strings, so that transforms merge in few rounds.
                pieces = -(-(end[hit] - first[hit] - SPAN + 1) // PIECE)
                skip = PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                hit = np.repeat(hit, pieces)
                first, end = first[hit] + skip, np.minimum(end[hit], first[hit] + skip + PIECE + SPAN - 1)
                data = memoryview(np.ascontiguousarray(t.data))
                parts = pa.array([bytes(data[a:b]) for a, b in zip(first.tolist(), end.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner[hit])), pa.array(copy[owner[hit]]), pa.array(signed(gram[hit])), pa.array(start[hit] + skip), parts], ["doc_id", "copy", "gram", "start", "bytes"])

    strings = documents.mapInArrow(partly_alike, f"doc_id {kind}, copy long, gram long, start long, bytes binary")
    edges = strings.repartition("gram").sortWithinPartitions("gram", "doc_id", "copy", "start").mapInArrow(_compare_strings, f"doc_id {kind}, copy long, start long, end long")
    return marked.where("again").select("doc_id", "copy", "start", "end").union(edges)


def remove_ranges(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the bytes in ``ranges`` (doc_id, copy, start, end): n_bytes, n_removed,
    n_spans (stretches removed) and ``kept``, the remaining bytes, which may split a character."""

    def cut(batches):
        for batch in batches:
            rows = []
            for t in texts(batch.column("text")):
                for i, (a, b, copy) in enumerate(zip(t.starts.tolist(), t.ends.tolist(), _text_hashes(t).tolist()), t.rows.start):
                    data, spans = t.data[a:b], batch.column("ranges")[i].values
                    depth = np.zeros(b - a + 1, np.int32)
                    if spans is not None and len(spans):
                        spans = spans.filter(pa.array(np.isin(spans.field("copy").to_numpy(), (0, copy))))
                        np.add.at(depth, spans.field("start").to_numpy(), 1)
                        np.add.at(depth, spans.field("end").to_numpy(), -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    n_spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                    rows.append((b - a, int(gone.sum()), n_spans, data[~gone].tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])] if rows else [pa.array([], k) for k in [pa.int64()] * 3 + [pa.binary()]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType
    grouped = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("copy", "start", "end")).alias("ranges"))
    whole = _with_ids(documents).join(grouped, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return whole.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)).cast(kind))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    documents = read_table(spark, tables_dir, "documents")
    cut = remove_ranges(documents, find_repeats(documents))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
