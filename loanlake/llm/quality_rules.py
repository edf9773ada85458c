"""Quality rules whose thresholds follow the data.

Fixed cutoffs suit one language or source and fail another. Here each measure of a document is
compared with a fence drawn from quantiles of its own language and source: an upper quartile plus
a multiple of the spread. The quantiles come from mergeable sketches, built per language and
source in one pass: counts of documents per range of values, which merge by addition and give the
same thresholds on every run. The fewer documents a group has, the more its thresholds lean on those
of its language, and these on those of all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import keep, read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: A measure fails above q3 + SPREADS * (q3 - q1) + its slack, which keeps a group of equal values.
SPREADS = 4
SLACK = {"symbol_share": 0.05, "loud_share": 0.05, "dup_line_share": 0.4, "repeat_share": 0.3}

#: Ranges of a sketch. They are equally wide in the square root of a share, so small shares, where
#: most documents lie, are told apart best; no quantile is off by more than 0.002.
RANGES = 1000

#: Documents with which a group's own quantiles weigh as much as those of the level above it.
EVEN_WEIGHT = 50

_SPACE = r"[\x20\x09-\x0D]+"

#: Positions of windows found twice or more, from hashes in order of position. `transform` over an
#: array of one element names an intermediate result, so that it is worked out once.
_REPEATED = """
transform(array(array_sort(transform(windows, (h, i) -> struct(h, i)))), s ->
  array_sort(transform(
    filter(transform(s, (x, i) -> struct(x.i AS i, get(s, i - 1).h <=> x.h OR get(s, i + 1).h <=> x.h AS twice)), x -> x.twice),
    x -> x.i)))[0]
"""


def measure(documents: DataFrame) -> DataFrame:
    """Counts and shares of every document (doc_id, text, lang, source), without the text.

    Words stand between white space. A null or empty text has no words and zeros throughout."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.select("doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"), lines.alias("lines"))
        .select(
            "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit(r"[!?]")).alias("n_loud"), F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr("CASE WHEN size(words) < 8 THEN CAST(array() AS array<bigint>) ELSE transform(sequence(1, size(words) - 7), i -> xxhash64(slice(words, i, 8))) END").alias("windows"),
        )
        .withColumn("places", F.expr(f"CASE WHEN size(array_distinct(windows)) < size(windows) THEN {_REPEATED} ELSE CAST(array() AS array<int>) END"))
        # A window covers eight words, or as many as there are up to the next one.
        .withColumn("n_repeat_words", F.expr("aggregate(places, struct(0L AS n, -8 AS last), (a, p) -> struct(a.n + least(8, p - a.last) AS n, p AS last), a -> a.n)"))
        .drop("windows", "places")
    )
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _share("n_symbols", "word_chars").alias("symbol_share"), _share("n_loud", "word_chars").alias("loud_share"),
        _share("n_dup_lines", "n_lines").alias("dup_line_share"), _share("n_repeat_words", "n_words").alias("repeat_share"),
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def _fences(sketches: DataFrame, *keys: str) -> DataFrame:
    """Documents ``n`` and the fence of every measure, for each group of ``keys``, from merged sketches."""
    along = Window.partitionBy(*keys, "measure").orderBy("range")
    quartile = lambda q: F.min(F.when(F.col("reached") >= q * F.col("n"), F.pow((F.col("range") + 1) / RANGES, F.lit(2))))
    each = (
        sketches.groupBy(*keys, "measure", "range").agg(F.sum("n").alias("n"))
        .withColumn("reached", F.sum("n").over(along))
        .withColumn("n", F.sum("n").over(Window.partitionBy(*keys, "measure")))
        .groupBy(*keys, "measure").agg(F.first("n").alias("n"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    )
    fence = F.col("q3") + SPREADS * (F.col("q3") - F.col("q1"))
    return each.groupBy(*keys).agg(F.first("n").alias("n"), *(F.max(F.when(F.col("measure") == c, fence + slack)).alias(c) for c, slack in SLACK.items()))


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per language and source: ``max_`` and the name of each measure."""
    parts = [F.struct(F.lit(c).alias("measure"), F.floor(F.sqrt(c) * RANGES).alias("range")) for c in SLACK]
    sketches = measured.select("lang", "source", F.inline(F.array(*parts))).groupBy("lang", "source", "measure", "range").agg(F.count("*").alias("n"))
    own, of_lang, of_all = (_fences(sketches, *keys).alias(name) for name, keys in {"own": ("lang", "source"), "of_lang": ("lang",), "of_all": ()}.items())
    # The second join adds the single row of all documents.
    levels = own.join(of_lang, F.col("own.lang").eqNullSafe(F.col("of_lang.lang"))).join(F.broadcast(of_all))

    def blended(measure: str) -> Column:
        def lean(above: Column, level: str) -> Column:
            n = F.col(f"{level}.n")
            return (n * F.col(f"{level}.{measure}") + EVEN_WEIGHT * above) / (n + EVEN_WEIGHT)

        return reduce(lean, ("of_lang", "own"), F.col(f"of_all.{measure}"))

    return levels.select(F.col("own.lang").alias("in_lang"), F.col("own.source").alias("in_source"), *(blended(c).alias(f"max_{c}") for c in SLACK))


def judge(documents: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed`` (too few words, or too many repeated) and
    ``kept``: neither that nor any measure beyond the threshold of its language and source."""
    measured = keep(measure(documents))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for c in SLACK:
        within &= F.col(c) <= F.col(f"max_{c}")
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    return measured.join(thresholds(measured), same, "left").withColumn("base_failed", base).withColumn("kept", ~base & within)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the rules keep it."""
    judged = judge(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
