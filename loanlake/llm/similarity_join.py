"""Documents with nearly the same word n-grams, by token-combination prefixes.

A document is the set of its distinct shingles. Documents with equal sets are one class and compared
once. For the others shingles are put in one global order, rare ones first. Two sets that are alike
enough share two shingles or more near the front of that order, in prefixes two longer than the
number a set may lack. So each rare shingle of a prefix is an index key by itself, while frequent
ones, whose lists would be long, are keys only in pairs. Documents with a common key are candidates,
verified on their whole sets.

Thousands of near copies share their keys, and comparing all pairs of them would be wasteful:
each document is first compared with one other per key, the least. Only keys whose documents then
still lie in different components are looked at again, and there every pair across components
is compared, so no link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.components import components
from loanlake.llm.shared import keep, read_table, slot_filter
from loanlake.llm.words import NON_SPACE, Texts, Words, grams, lists, mix, signed, texts, words

#: Words in a shingle, unless asked otherwise.
SHINGLE = 3
#: Two sets link when their intersection is at least this percentage of their union, unless asked otherwise.
PERCENT = 90
#: Counters of shingles' frequencies, shared by shingles of equal hash: a table of fixed size.
COUNTERS = 1 << 18
#: Shingles are frequent when their counter is beyond the average by one in so many documents.
FREQUENT_SHARE = 200
#: Integers of 64 bits in the outline of a set, 1,024 slots in all.
OUTLINE_WORDS = 16
#: Slots of the filter that picks the documents whose sets are needed for verification.
FILTER_SLOTS = 1 << 22


def shingle_sets(t: Texts, shingle: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; all its words as one if they are too few for a shingle."""
    w = words(t, NON_SPACE)
    gram, _ = grams(w, shingle)
    found = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= shingle:
            s = np.sort(gram[a : b - shingle + 1])
            found.append(s[np.append(True, s[1:] != s[:-1])])
        else:
            found.append(grams(Words(w.hashes[a:b], np.array([0, b - a])), b - a)[0] if b > a else w.hashes[:0])
    return found


def least_size(percent: int) -> int:
    """The size from which a set can link with another than its equal: with itself and one shingle more."""
    return -(-percent // (100 - percent))


def outlines(sets: list[np.ndarray]) -> np.ndarray:
    """OUTLINE_WORDS integers for each set: for each of their bits, whether the number of shingles in that slot is odd."""
    slot = np.concatenate(sets) >> np.uint64(54)
    word = (slot >> np.uint64(6)).astype(np.int64) + OUTLINE_WORDS * np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found = np.zeros(OUTLINE_WORDS * len(sets), np.uint64)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])  # sets are sorted, and so are the words
    if len(first):
        found[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (slot & np.uint64(63)), first)
    return found.view(np.int64)


def outlines_allow(percent: int, size: str, outline: str, other_size: str, other_outline: str) -> Column:
    """Whether two sets can be alike enough by their outlines: each bit in which these differ stands for at
    least one shingle that only one of the sets has, and linked sets have few of these."""
    differing = sum((F.bit_count(F.col(outline)[i].bitwiseXOR(F.col(other_outline)[i])) for i in range(OUTLINE_WORDS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col(size) + F.col(other_size))


def _describe(shingle: int):
    """Set size, two checksums and an outline per document; at a task's end its counts of shingles."""

    def run(batches):
        counts = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "size", "sum", "mixed", "outline", "counts"]
        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for t in texts(batch.column("text")):
                sets = shingle_sets(t, shingle)
                counts += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
                size = np.array([len(s) for s in sets])
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64) for f in (lambda s: s, lambda s: mix(s + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(t.rows.start, len(sets)), pa.array(size), *(pa.array(signed(s)) for s in sums), lists(pa.array(outlines(sets)), np.full(len(sets), OUTLINE_WORDS)), pa.nulls(len(sets), pa.binary())], names
                )
        if counts.any():
            row = pa.array([counts.astype(np.int32).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), *(pa.nulls(1, pa.int64()) for _ in range(3)), pa.nulls(1, pa.list_(pa.int64())), row], names)

    return run


def _add_up(rows):
    """Sum of all counters that reach this task."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in rows:
        for row in batch.column("counts"):
            total += np.frombuffer(row.as_buffer(), np.int32 if len(row.as_buffer()) == 4 * COUNTERS else np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])


def _keys(t: Texts, counts: np.ndarray, limit: float, shingle: int, percent: int) -> tuple[pa.Array, np.ndarray]:
    """Index keys of each text's prefix, and its set size. ``at`` is the number of shingles before
    the key's first. Sets below the least size link with equal ones only and need no keys."""
    found, places, sizes, numbers = [], [], [], []
    for s in shingle_sets(t, shingle):
        sizes.append(len(s))
        if len(s) < least_size(percent):
            numbers.append(0)
            continue
        count = np.minimum(counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)], (1 << 24) - 1).astype(np.uint64)
        ranked = count << np.uint64(40) | s >> np.uint64(24)  # by count, then by hash
        length = len(s) - -(-percent * len(s) // 100) + 2
        ranked = np.sort(np.partition(ranked, length - 1)[:length])
        frequent = ranked >> np.uint64(40) > limit
        rare, often = ranked[~frequent], ranked[frequent]
        i, j = np.triu_indices(len(often), 1)
        found += mix(rare), mix(mix(often[i]) + often[j])
        places += np.arange(len(rare)), len(rare) + i
        numbers.append(len(rare) + len(i))
    if not found:
        found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    columns = [pa.array(signed(np.concatenate(found))), pa.array(np.concatenate(places).astype(np.int32))]
    return lists(pa.StructArray.from_arrays(columns, ["key", "at"]), np.array(numbers)), np.array(sizes)


def _may_link(percent: int, size: str, at: str, other_size: str, other_at: str) -> Column:
    """Whether two sets whose first common key has these places can be alike enough: what stands before
    it is in one of them only. Linked sets pass at their first common key, which is all they need."""
    most = F.least(F.col(size) - F.col(at), F.col(other_size) - F.col(other_at))
    return (100 + percent) * most >= percent * (F.col(size) + F.col(other_size))


def _split_keys(postings: DataFrame, percent: int) -> DataFrame:
    """Postings (key, size, at) with the ``part`` of their key, without those alone in theirs.

    By ``_may_link`` a document's place under a key bounds the size of its partners there. In order of
    size a new part begins where no earlier document reaches that far, so no link crosses parts."""
    by_size = Window.partitionBy("key").orderBy("size", "doc_id")
    reach = (100 + percent) * (F.col("size") - F.col("at")) - percent * F.col("size")
    earlier = F.max(reach).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    marked = postings.withColumn("begins", F.coalesce(earlier < percent * F.col("size"), F.lit(True)))
    part = F.sum(F.col("begins").cast("int")).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("part", part).withColumn("ends", F.lead("begins", 1, True).over(by_size)).where("NOT (begins AND ends)").drop("begins", "ends")


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_SLOTS))


def _similar_outlines(pairs: DataFrame, sized: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose outlines allow a link."""
    a, b = (sized.select(F.col("doc_id").alias(x), F.col("size").alias(f"{x}_size"), F.col("outline").alias(f"{x}_outline")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(outlines_allow(percent, "a_size", "a_outline", "b_size", "b_outline")).select("a", "b")


def verified_links(documents: DataFrame, pairs: DataFrame, sized: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets are alike enough.

    Sets are worked out again for the documents in question alone. A filter of fixed size picks them
    where the texts are read, so no text is shuffled; the joins drop what it lets through too much."""
    pairs = keep(_similar_outlines(pairs, sized, percent))
    slots = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(_slot("id").alias("slot"))
    packed = documents.sparkSession.sparkContext.broadcast(slot_filter(slots, FILTER_SLOTS))

    def run(batches):
        flags = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(flags[batch.column("slot").to_numpy()]))
            for t in texts(batch.column("text")):
                sets = shingle_sets(t, shingle)
                shingles = lists(pa.array(signed(np.concatenate(sets))), np.array([len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(t.rows.start, len(sets)), shingles], ["doc_id", "shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = keep(documents.select("doc_id", "text", _slot("doc_id").alias("slot")).mapInArrow(run, f"doc_id {kind}, shingles array<long>"))
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return keep(both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def similar_groups(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of similar documents (doc_id, text), by links between their sets of ``shingle`` words in a row.

    Two sets link when they have at least ``percent`` (51 to 99) of their union in common. Returns
    doc_id, n_shingles and component_id, the least doc_id that links lead to, for every document.
    Texts without words, null ones too, have an empty set and link with nothing; a text of fewer
    words than a shingle has is one shingle.
    """
    if not 50 < percent < 100:  # below, sets may link that have one shingle in common, and no pair
        raise ValueError(f"percent must be from 51 to 99, not {percent}")
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")
    described = keep(documents.mapInArrow(_describe(shingle), f"doc_id {kind}, size long, sum long, mixed long, outline array<long>, counts binary"))
    counters = described.where("counts IS NOT NULL").select("counts")
    partial = counters.repartition(8).mapInArrow(_add_up, "counts binary").collect()
    counts = spark.sparkContext.broadcast(sum((np.frombuffer(r.counts, np.int64) for r in partial), np.zeros(COUNTERS, np.int64)))

    # Documents with equal sets are one class, named after its least document.
    sized = described.where("counts IS NULL").select("doc_id", "size", "sum", "mixed", "outline")
    classes = sized.where("size > 0").groupBy("size", "sum", "mixed").agg(F.min("doc_id").alias("first"))

    usual = counts.value.mean()  # with its chance fluctuations
    limit = usual + 6 * usual**0.5 + max(100, sized.count() / FREQUENT_SHARE)

    def index(batches):
        for batch in batches:
            for t in texts(batch.column("text")):
                keys, sizes = _keys(t, counts.value, limit, shingle, percent)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(t.rows.start, len(keys)), pa.array(sizes), keys], ["doc_id", "size", "keys"])

    firsts = classes.where(F.col("size") >= least_size(percent)).select(F.col("first").alias("doc_id"))
    prefixes = documents.mapInArrow(index, f"doc_id {kind}, size long, keys array<struct<key: long, at: int>>").where(F.col("size") >= least_size(percent)).join(firsts, "doc_id", "left_semi")
    postings = prefixes.select("doc_id", "size", F.inline("keys"))
    shared = keep(_split_keys(postings, percent).withColumn("head", F.min("doc_id").over(Window.partitionBy("key", "part"))).withColumn("key", F.xxhash64("key", "part")).drop("part"))
    # Each document with the least one of each of its keys.
    heads = shared.where("doc_id = head").select("key", F.col("size").alias("head_size"), F.col("at").alias("head_at"))
    stars = shared.where("doc_id > head").join(heads, "key").where(_may_link(percent, "size", "at", "head_size", "head_at"))
    stars = keep(stars.select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = verified_links(documents, stars, sized, shingle, percent)
    joined = components(links)

    # What is left: pairs with a common key in different components. All but one of a pair's documents
    # lie outside the key's largest component, so those few are compared with all others.
    placed = shared.select("key", "doc_id", "size", "at").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = placed.groupBy("key", "component").count().groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    open_keys = keep(placed.join(largest, "key").join(sized.select("doc_id", "outline"), "doc_id"))
    few = open_keys.where("component != main").select("key", F.col("doc_id").alias("x"), *[F.col(c).alias(f"x_{c}") for c in ("size", "at", "component", "outline")])
    may_link = _may_link(percent, "size", "at", "x_size", "x_at") & outlines_allow(percent, "size", "outline", "x_size", "x_outline")
    across = (
        few.join(open_keys, "key").where((F.col("component") != F.col("x_component")) & may_link)
        .select(F.least("doc_id", "x").alias("a"), F.greatest("doc_id", "x").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    )
    joined = components(links.union(verified_links(documents, across, sized, shingle, percent)))

    members = sized.join(classes, ["size", "sum", "mixed"], "left").join(joined, F.col("first") == F.col("node"), "left")
    return members.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
