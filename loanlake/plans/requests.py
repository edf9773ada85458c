"""Backfill requests: their month calendars, validation and execution.

A request names a date range, a layer (``bronze``, ``silver``, ``gold`` or ``all``) and, for
gold, a label definition. Identical repeated rows count once. Requests are validated
before anything runs; valid requests are executed together, one write per layer for the
union of requested months (gold covers every requested definition in the same pass), and
the report lists, per request, layer and month, the rows that layer then holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_sequence
from loanlake.functions.parsing import parse_date
from loanlake.params import LabelDefinition
from loanlake.plans.silver_sql import with_silver
from loanlake.plans.medallion import build_bronze, build_gold_pairs, build_silver
from loanlake.session import new_workspace
from loanlake.sources.feed import read_definitions, read_feed, read_requests
from loanlake.sources.layers import LayerStore

LAYER_ORDER = ("bronze", "silver", "gold")


def _parsed(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates().withColumns(
        {"start": parse_date("start_date"), "end": parse_date("end_date")}
    )


def request_months(requests: DataFrame) -> DataFrame:
    """(request_id, month_date) for every first-of-month date a request covers."""
    p = _parsed(requests)
    return (
        p.select("request_id", F.explode(month_sequence(F.col("start"), F.col("end"))).alias("month_date"))
        .where(F.col("month_date").isNotNull())
        .distinct()
    )


def validate_requests(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """One row per request id with problems: sorted distinct codes among 'bad_start',
    'bad_end', 'reversed', 'no_definition' and 'repeated'."""
    known = definitions.select(F.col("def_id").alias("known_def")).distinct()
    copies = requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"))
    p = _parsed(requests).join(copies, "request_id").join(known, F.col("def_id") == F.col("known_def"), "left")
    codes = F.array(
        F.when(F.col("start").isNull(), F.lit("bad_start")),
        F.when(F.col("end").isNull(), F.lit("bad_end")),
        F.when(F.trunc("start", "month") > F.col("end"), F.lit("reversed")),
        F.when(F.col("layer").isin("gold", "all") & F.col("known_def").isNull(), F.lit("no_definition")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    )
    per_row = p.select("request_id", F.filter(codes, lambda c: c.isNotNull()).alias("codes"))
    return (
        per_row.groupBy("request_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("problems"))
        .where(F.size("problems") > 0)
    )


def runnable_work(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """(request_id, layer, snapshot_date, label_def) for every layer and month of every
    request that can run: dates parse and bounds are in order. Without a known definition only
    gold is skipped.
    A repeated request runs once."""
    defs = definitions.select(
        F.col("def_id").alias("known_def"),
        F.concat(F.col("dpd").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")).alias("def_name"),
        "dpd",
        "mob",
    )
    p = _parsed(requests).join(defs, F.col("def_id") == F.col("known_def"), "left")
    ok = (
        F.col("start").isNotNull()
        & F.col("end").isNotNull()
        & (F.trunc("start", "month") <= F.col("end"))
        & F.col("layer").isin("bronze", "silver", "gold", "all")
    )
    layers = F.when(F.col("layer") == "all", F.array(*[F.lit(x) for x in LAYER_ORDER])).otherwise(F.array(F.col("layer")))
    return (
        p.where(ok)
        .select("request_id", F.explode(layers).alias("layer"), month_sequence(F.col("start"), F.col("end")).alias("months"), "def_name", "dpd", "mob")
        .select(
            "request_id",
            "layer",
            F.explode("months").alias("snapshot_date"),
            F.when(F.col("layer") == "gold", F.col("def_name")).alias("label_def"),
            F.when(F.col("layer") == "gold", F.col("dpd")).alias("dpd"),
            F.when(F.col("layer") == "gold", F.col("mob")).alias("mob"),
        )
        .where("layer != 'gold' OR label_def IS NOT NULL")
        .distinct()
    )


def run_requests(spark: SparkSession, store: LayerStore, feed: DataFrame, work: DataFrame) -> None:
    """Write every requested layer and month. Bronze is written for all months any layer
    needs and silver for all months silver or gold need, since each layer is built from the
    one before it."""
    plan = work.select("layer", "snapshot_date", "dpd", "mob").distinct().collect()  # months of a calendar by definitions
    need: dict[str, set[dt.date]] = {x: set() for x in LAYER_ORDER}
    gold: dict[LabelDefinition, set[dt.date]] = {}
    for r in plan:
        layer, month = r["layer"], r["snapshot_date"]
        need["bronze"].add(month)
        if layer in ("silver", "gold"):
            need["silver"].add(month)
        if layer == "gold":
            gold.setdefault(LabelDefinition(int(r["dpd"]), int(r["mob"])), set()).add(month)
    if need["bronze"]:
        build_bronze(store, feed, sorted(need["bronze"]))
    if need["silver"]:
        build_silver(store, sorted(need["silver"]))
    pairs = [(d, m) for d, months in gold.items() for m in sorted(months)]
    if pairs:
        build_gold_pairs(store, pairs)


# -- jobs over a tables folder ------------------------------------------------------------


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-of-month dates each backfill request covers."""
    return request_months(read_requests(spark, tables_dir))


def backfill_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill requests that cannot run as asked, with the reasons."""
    return validate_requests(read_requests(spark, tables_dir), read_definitions(spark, tables_dir))


def backfill_request_runs(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Run every valid request and report the rows each requested layer and month holds."""
    store = LayerStore(spark, workspace or new_workspace(spark, "backfill_requests"))
    work = runnable_work(read_requests(spark, tables_dir), read_definitions(spark, tables_dir))
    run_requests(spark, store, read_feed(spark, tables_dir), work)
    if not store.has_counts():
        return work.select("request_id", "layer", "snapshot_date", "label_def", F.lit(0).cast("long").alias("row_count"))
    counts = store.row_counts()
    on = (
        (work["layer"] == counts["layer"])
        & (work["snapshot_date"] == counts["snapshot_date"])
        & work["label_def"].eqNullSafe(counts["label_def"])
    )
    return work.join(counts, on, "left").select(
        work["request_id"],
        work["layer"],
        work["snapshot_date"],
        work["label_def"],
        F.coalesce(counts["row_count"], F.lit(0)).cast("long").alias("row_count"),
    )


_DASH_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast({c} AS DATE) END"

# First-of-month dates covered by each request.
MONTH_SPINE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM backfill_requests),
p AS (SELECT request_id, {_DASH_DATE.format(c='trim(start_date)')} AS s, {_DASH_DATE.format(c='trim(end_date)')} AS e FROM r)
SELECT DISTINCT request_id, CAST(m AS DATE) AS month_date
FROM p, LATERAL (SELECT unnest(range(date_trunc('month', s), e + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m)
WHERE s IS NOT NULL AND e IS NOT NULL AND date_trunc('month', s) <= e
"""

# Requests that cannot run as asked, with their sorted problem codes.
BACKFILL_REQUEST_VALIDATION_SQL = f"""
WITH c AS (SELECT request_id, count(*) AS copies FROM backfill_requests GROUP BY request_id),
r AS (SELECT DISTINCT * FROM backfill_requests),
p AS (SELECT r.*, c.copies, {_DASH_DATE.format(c='trim(start_date)')} AS s, {_DASH_DATE.format(c='trim(end_date)')} AS e,
             (SELECT count(*) FROM label_definitions d WHERE d.def_id = r.def_id) AS known
      FROM r JOIN c USING (request_id)),
codes AS (
    SELECT request_id, 'bad_start' AS code FROM p WHERE s IS NULL
    UNION SELECT request_id, 'bad_end' FROM p WHERE e IS NULL
    UNION SELECT request_id, 'reversed' FROM p WHERE date_trunc('month', s) > e
    UNION SELECT request_id, 'no_definition' FROM p WHERE layer IN ('gold', 'all') AND known = 0
    UNION SELECT request_id, 'repeated' FROM p WHERE copies > 1)
SELECT request_id, list_sort(list(DISTINCT code)) AS problems FROM codes GROUP BY request_id
"""

# Rows each requested layer and month holds after every valid request has run.
BACKFILL_REQUEST_RUNS_SQL = with_silver(
    f""", r AS (SELECT DISTINCT * FROM backfill_requests),
    p AS (SELECT r.request_id, r.layer, d.dpd, d.mob,
                 {_DASH_DATE.format(c='trim(r.start_date)')} AS s, {_DASH_DATE.format(c='trim(r.end_date)')} AS e
          FROM r LEFT JOIN label_definitions d ON d.def_id = r.def_id
          WHERE r.layer IN ('bronze', 'silver', 'gold', 'all')),
    ok AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND date_trunc('month', s) <= e),
    lm AS (SELECT request_id, l.layer, dpd, mob, CAST(m AS DATE) AS snapshot_date
           FROM ok, LATERAL (SELECT unnest(range(date_trunc('month', s), e + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m),
                LATERAL (SELECT unnest(CASE WHEN ok.layer = 'all' THEN ['bronze', 'silver', 'gold'] ELSE [ok.layer] END) AS layer) l),
    work AS (SELECT DISTINCT request_id, layer, snapshot_date,
                    CASE WHEN layer = 'gold' THEN dpd END AS dpd, CASE WHEN layer = 'gold' THEN mob END AS mob FROM lm
             WHERE layer != 'gold' OR dpd IS NOT NULL),
    months AS (SELECT snapshot_date, count(*) AS n FROM silver GROUP BY snapshot_date)
    SELECT w.request_id, w.layer, w.snapshot_date,
           CASE WHEN w.layer = 'gold' THEN w.dpd || 'dpd_' || w.mob || 'mob' END AS label_def,
           CASE WHEN w.layer = 'gold'
                THEN (SELECT count(*) FROM silver s WHERE s.snapshot_date = w.snapshot_date AND s.mob = w.mob)
                ELSE coalesce((SELECT n FROM months WHERE months.snapshot_date = w.snapshot_date), 0) END AS row_count
    FROM work w"""
)
