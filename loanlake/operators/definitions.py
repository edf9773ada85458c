"""Reports across label definitions: bad rates per definition and month, and pairwise
agreement of definitions on which loans are bad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_rate_by_snapshot(labels: DataFrame) -> DataFrame:
    """Labels, bad labels and bad rate per definition and month."""
    return (
        labels.groupBy("label_def", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("labels"), F.sum("label").cast("long").alias("bad"))
        .withColumn("bad_rate", (F.col("bad") / F.col("labels")).cast("double"))
    )


def definition_agreement(labels: DataFrame, names: list[str]) -> DataFrame:
    """Pairwise agreement of definitions over loans labelled under both.

    Each loan is reduced to an array holding, per definition, 0 (unlabelled), 1 (good) or
    2 (bad). Loans are then counted per distinct array, whose number is bounded by the
    definition list rather than by the portfolio, and only those counted combinations are
    expanded into definition pairs. No loan is paired with another loan, and no per-loan
    row is multiplied by the number of pairs.
    """
    names = sorted(set(names))
    schema = "def_a string, def_b string, both_bad bigint, only_a bigint, only_b bigint, neither bigint"
    if len(names) < 2:
        return labels.sparkSession.createDataFrame([], schema)
    index = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    per_def = (
        labels.where(F.col("loan_id").isNotNull())
        .select("loan_id", index[F.col("label_def")].alias("i"), "label")
        .where(F.col("i").isNotNull())
        .groupBy("loan_id", "i")
        .agg((F.max("label") + 1).alias("state"))
    )
    per_loan = per_def.groupBy("loan_id").agg(F.collect_list(F.struct("i", "state")).alias("s"))
    states = F.transform(
        F.sequence(F.lit(0), F.lit(len(names) - 1)),
        lambda i: F.coalesce(F.get(F.filter(F.col("s"), lambda x: x["i"] == i), 0)["state"], F.lit(0)),
    )
    combos = per_loan.select(states.alias("states")).groupBy("states").agg(F.count(F.lit(1)).alias("loans"))
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("def_a"), F.lit(b).alias("def_b"), F.lit(i + 1).alias("ia"), F.lit(j + 1).alias("ib"))
            for i, a in enumerate(names)
            for j, b in enumerate(names)
            if i < j
        ]
    )
    expanded = combos.select("loans", "states", F.explode(pairs).alias("p")).select(
        "p.def_a",
        "p.def_b",
        "loans",
        F.element_at("states", F.col("p.ia")).alias("a"),
        F.element_at("states", F.col("p.ib")).alias("b"),
    )
    both = (F.col("a") > 0) & (F.col("b") > 0)

    def loans_where(cond):
        return F.coalesce(F.sum(F.when(both & cond, F.col("loans"))), F.lit(0)).cast("long")

    return (
        expanded.groupBy("def_a", "def_b")
        .agg(
            loans_where((F.col("a") == 2) & (F.col("b") == 2)).alias("both_bad"),
            loans_where((F.col("a") == 2) & (F.col("b") == 1)).alias("only_a"),
            loans_where((F.col("a") == 1) & (F.col("b") == 2)).alias("only_b"),
            loans_where((F.col("a") == 1) & (F.col("b") == 1)).alias("neither"),
            F.max(F.col("a") > 0).alias("has_a"),
            F.max(F.col("b") > 0).alias("has_b"),
        )
        .where(F.col("has_a") & F.col("has_b"))
        .select("def_a", "def_b", "both_bad", "only_a", "only_b", "neither")
    )
