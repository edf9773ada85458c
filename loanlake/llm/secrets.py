"""Secret scans with character Markov models.

Credentials written as assignments, cloud access keys and long hexadecimal strings have patterns
of their own. Other secrets look like nothing but random characters: every long run of key
characters is scored by two first-order Markov models, one of random strings and one of ordinary
identifiers, and counts as a secret when the first explains it better by a wide margin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import read_table

#: Kinds of patterned secrets in the order in which spans are listed: pattern, the group whose length
#: counts, and the least length. The bounds within `access` and `hex` leave the same matches as
#: their lengths do, and spare the matching of every short run.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]
#: Runs of the characters that keys are made of, long enough to judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Bits per character by which the model of random strings must win.
MARGIN = 1.5
#: Documents whose words and checksums the models are trained on at most, chosen by a hash of the id.
SAMPLE_DOCS = 5_000

_PART = "array<struct<kind:int,n:int,gap:int,size:int,hit:boolean>>"


def samples(documents: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Labelled samples from documents (doc_id, text): their words as ordinary identifiers, and
    base-64 and hexadecimal checksums of their ids as random strings."""
    few = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    # Patterned secrets are cut out first, so that they don't pass for ordinary words.
    clean = F.col("text")
    for pattern, _, _ in PATTERNS.values():
        clean = F.regexp_replace(clean, pattern, " ")
    words = documents.select("doc_id", "text").join(F.broadcast(few), "doc_id", "left_semi").select(
        F.explode(F.regexp_extract_all(clean, F.lit(r"[A-Za-z0-9+/_=-]{2,}"), F.lit(0))).alias("sample"), F.lit(False).alias("random")
    )
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    drawn = few.select(F.explode(F.array(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), digest)).alias("sample"), F.lit(True).alias("random"))
    return words.union(drawn)


def fit(labelled: DataFrame) -> list[float]:
    """For each pair of characters of ALPHABET, row by row, the bits by which the second follows the
    first more readily in random strings than in identifiers. ``labelled`` has sample and random."""
    letters = F.split("sample", "")
    pairs = labelled.select("random", F.explode(F.zip_with(letters, F.slice(letters, 2, F.length("sample")), lambda a, b: F.concat(a, b))).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.where("pair IS NOT NULL").groupBy("random", "pair").count().collect()}  # one row a pair
    size, table = len(ALPHABET), []
    for a in ALPHABET:
        whole = [sum(counts.get((kind, a + b), 0) for b in ALPHABET) for kind in (False, True)]
        for b in ALPHABET:
            plain, random = ((counts.get((kind, a + b), 0) + 1) / (whole[kind] + size) for kind in (False, True))
            table.append(math.log2(random / plain))
    return table


def _parts(text: Column, kind: int, pattern: str, hit) -> Column:
    """Matches of ``pattern`` in order, each with the length of the text since the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.transform(
        F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"), found.alias("match"), hit(found).alias("hit")),
        lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("n"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"), p["hit"].alias("hit")),
    )
    return F.when(text.rlike(pattern), parts).otherwise(F.array().cast(_PART))


def _looks_random(table: list[float]):
    """Whether each string of an array is better explained as random, by more than MARGIN."""
    bits = F.split(F.lit(",".join(f"{x:.3f}" for x in table)), ",").cast("array<double>")

    def one(s: Column) -> Column:
        codes = F.transform(F.split(s, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        steps = F.zip_with(codes, F.slice(codes, 2, F.length(s)), lambda a, b: F.coalesce(F.get(bits, a * len(ALPHABET) + b), F.lit(0.0)))
        return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) > MARGIN * F.length(s)

    return lambda found: F.transform(found, one)


def find_secrets(documents: DataFrame, table: list[float]) -> DataFrame:
    """Secrets of documents (doc_id, text): doc_id, text_hash, kind (a place in KINDS), start and end in
    code points, end exclusive. ``random`` spans that overlap a patterned one are left out. Null and
    empty texts have none; a secret that occurs again is reported again, but equal rows report
    theirs once. ``text_hash`` tells different texts under one id apart."""
    text = F.coalesce("text", F.lit(""))
    parts = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        parts.append(_parts(text, kind, pattern, lambda found, p=pattern, g=group, n=least: F.transform(F.regexp_extract_all(text, F.lit(p), F.lit(g)), lambda m: F.length(m) >= n)))
    parts.append(_parts(text, len(PATTERNS), CANDIDATE, _looks_random(table)))
    matches = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(F.concat(*parts)))
    along = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("n")
    # Equal rows bring every match again, right after the first.
    matches = matches.withColumn("before", F.lag("n").over(along)).where("before IS NULL OR before != n").drop("before")
    spans = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(along)).where("hit").select(
        "doc_id", "text_hash", "kind", (F.col("end") - F.col("size")).alias("start"), "end"
    )
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "kind")
    patterned = F.col("kind") < len(PATTERNS)
    reached = F.max(F.when(patterned, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(patterned, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    alone = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(ahead >= F.col("end"), F.lit(True))
    return spans.withColumn("wanted", patterned | alone).where("wanted").drop("wanted")


def redact(documents: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret's characters replaced by ``mark``; other columns stay."""
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        secrets.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))).where("from < end")
        .groupBy(F.col("doc_id").alias("secret_doc"), F.col("text_hash").alias("secret_text")).agg(F.array_sort(F.collect_list(F.struct(F.col("from"), F.col("end")))).alias("secret_cuts"))
    )
    pieces = F.expr(
        "array_join(transform(sequence(0, size(secret_cuts)), i -> substring(text, coalesce(get(secret_cuts, i - 1).end, 0) + 1,"
        " coalesce(get(secret_cuts, i).from, length(text)) - coalesce(get(secret_cuts, i - 1).end, 0))), :mark)".replace(":mark", "'" + mark.replace("'", "\\'") + "'")
    )
    same = F.col("doc_id").eqNullSafe(F.col("secret_doc")) & (F.xxhash64("text") == F.col("secret_text"))
    return documents.join(cuts, same, "left").withColumn(
        "text", F.when(F.col("secret_cuts").isNull(), F.col("text")).otherwise(pieces)
    ).select(*documents.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the patterned ones, all spans."""
    documents = read_table(spark, tables_dir, "documents")
    names = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    spans = find_secrets(documents, fit(samples(documents))).withColumn("span", F.concat_ws(":", names, "start", "end"))
    listed = lambda which: F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.when(which, F.struct("start", "kind", "span")))), lambda s: s["span"]))
    found = spans.groupBy(F.col("doc_id").alias("secret_doc"), F.col("text_hash").alias("secret_text")).agg(
        *(F.count_if(F.col("kind") == i).alias(f"n_{name}") for i, name in enumerate(PATTERNS)),
        listed(F.col("kind") < len(PATTERNS)).alias("base"), listed(F.lit(True)).alias("spans"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("secret_doc")) & (F.col("text_hash") == F.col("secret_text"))
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, same, "left").select(
        "doc_id", *(F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name in PATTERNS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
