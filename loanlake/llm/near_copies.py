"""Near copies among documents, by MinHash with tensored banding.

A document is the set of its distinct word shingles. Two sets with a given share of shingles in common
agree in the minimum of a random order of all shingles with that probability, so documents that agree in
several minima at once are candidates. Instead of new minima for every table, two small collections of
minima are drawn, each of GROUPS groups of MINIMA, and each pair of groups, one from either collection,
is the key of a table: 64 tables from 32 minima where separate tables would take 256.

Two documents at the bound of 85 % miss each other in all tables with a probability of 7 in 100,000, more
alike ones far less often. Candidates are compared on their whole sets, so no wrong link is made.

Equal sets are compared once. Of each key's documents, first all are compared with the least one; where they
then still lie in different components, the rest of the pairs across components follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.components import components
from loanlake.llm.shared import keep, read_table
from loanlake.llm.similarity_join import OUTLINE_WORDS, least_size, outlines, outlines_allow, shingle_sets, verified_links
from loanlake.llm.words import lists, mix, signed, texts

#: Words in a shingle, and the percentage of their union that linked sets have in common at least.
SHINGLE, PERCENT = 5, 85
#: Groups in each of the two collections, and minima in each group.
GROUPS, MINIMA = 8, 2

_ORDERS = np.random.default_rng(11).integers(1, 1 << 63, (2, 2 * GROUPS * MINIMA), dtype=np.uint64)


def group_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """For each set one hash for each of the 2 * GROUPS groups of minima; empty sets get zeros."""
    filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    hashes = np.zeros((len(sets), 2 * GROUPS), np.uint64)
    if len(filled):
        shingles = np.concatenate(sets)
        firsts = np.append(0, np.cumsum([len(sets[i]) for i in filled])[:-1])
        for k, (change, factor) in enumerate(_ORDERS.T):
            least = np.minimum.reduceat((shingles ^ change) * (factor | np.uint64(1)), firsts)
            hashes[filled, k // MINIMA] = mix(hashes[filled, k // MINIMA] + least)
    return hashes


def _describe(shingle: int):
    """Set size, two checksums, an outline and the hashes of the groups of minima of every document."""

    def run(batches):
        for batch in batches:
            for t in texts(batch.column("text")):
                sets = shingle_sets(t, shingle)
                size = np.array([len(s) for s in sets])
                sums = [pa.array(signed(np.array([x.sum(dtype=np.uint64) for x in xs], np.uint64))) for xs in (sets, [mix(s + np.uint64(1)) for s in sets])]
                hashes = [lists(pa.array(signed(h.ravel())), np.full(len(sets), GROUPS)) for h in (np.ascontiguousarray(half) for half in np.hsplit(group_hashes(sets), 2))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(t.rows.start, len(sets)), pa.array(size), *sums, lists(pa.array(outlines(sets)), np.full(len(sets), OUTLINE_WORDS)), *hashes],
                    ["doc_id", "size", "sum", "mixed", "outline", "one", "other"],
                )

    return run


def _across_components(members: DataFrame, described: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents with a common key whose components differ and whose sizes and outlines allow a link.

    All but one of a pair's documents lie outside the key's largest component, so only those are compared
    with the others."""
    placed = members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = placed.groupBy("key", "component").count().groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    still_open = keep(placed.join(largest, "key").join(described.select("doc_id", "size", "outline"), "doc_id"))
    few = still_open.where("component != main").select("key", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "size", "outline", "component")])
    may_link = (100 * F.least("size", "x_size") >= percent * F.greatest("size", "x_size")) & outlines_allow(percent, "size", "outline", "x_size", "x_outline")
    pairs = few.join(still_open, (few["key"] == still_open["key"]) & (F.col("component") != F.col("x_component")) & may_link)
    return pairs.select(F.least("doc_id", "x_doc_id").alias("a"), F.greatest("doc_id", "x_doc_id").alias("b")).distinct()


def near_copies(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of near copies among ``documents`` (doc_id, text), by links between their shingle sets.

    Two sets link when they have at least ``percent`` of their union in common. Returns doc_id, n_shingles,
    component_id (the least doc_id that links lead to, its own included) and kept (whether it is that one),
    for every row. Words are what white space separates, A-Z taken as a-z. Null texts and those without words
    have an empty set and link with nothing; a text of fewer words than a shingle is one shingle. Ids should
    be unique: texts under one id share their links, and a row without an id only joins the group of equal
    texts. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")
    described = keep(documents.mapInArrow(_describe(shingle), f"doc_id {kind}, size long, sum long, mixed long, outline array<long>, one array<long>, other array<long>"))
    classes = described.where("size > 0").groupBy("size", "sum", "mixed").agg(F.min("doc_id").alias("first"))
    # Smaller sets link with equal ones only.
    firsts = keep(described.where(F.col("size") >= least_size(percent)).join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"))

    tables = F.flatten(F.transform("one", lambda x, i: F.transform("other", lambda y, j: F.xxhash64(x, y, i * GROUPS + j))))
    postings = firsts.select("doc_id", F.explode(tables).alias("key"))
    shared = keep(postings.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("n > 1 AND head != last"))
    members = keep(postings.join(shared.where("n > 2").select("key", "head"), "key"))
    stars = keep(shared.where("n = 2").select("head", "last").union(members.where("doc_id != head").select("head", "doc_id")).toDF("a", "b").distinct())
    links = verified_links(documents, stars, described, shingle, percent)
    joined = components(links)
    across = _across_components(members.drop("head"), firsts, joined, percent).join(stars, ["a", "b"], "left_anti")
    joined = components(links.union(verified_links(documents, across, described, shingle, percent)))

    # Classes are few per document of a large group, so they take their component before the documents do.
    grouped = classes.join(joined, F.col("first") == F.col("node"), "left").select("size", "sum", "mixed", F.coalesce("component", "first").alias("component"))
    members = described.select("doc_id", "size", "sum", "mixed").join(grouped, ["size", "sum", "mixed"], "left")
    found = members.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it is the one to keep."""
    return near_copies(read_table(spark, tables_dir, "documents"))
