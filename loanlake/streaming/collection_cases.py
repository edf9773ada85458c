"""Collections cases that open and close by themselves while extracts stream in.

After each extract with rows of a loan, its arrears are those of its latest snapshot so far, as the newest
extract has them. A case opens when they become positive. It closes as cured when they end, or as silent
when no extract has shown the loan for SILENT_DAYS.

Each trigger carries all loans on at once: what is known of them is a table, which the trigger reads, folds
the new extracts into and writes again. A loan that fell silent is closed and left out of it. Two folders
take turns, so a trigger that is repeated after a failure still finds the table that it began with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlake.operators.arrears import to_silver
from loanlake.sources.feed import FEED_COLUMNS

SILENT_DAYS = 90
_SILENT = SILENT_DAYS * 86_400_000_000

# Times are microseconds, so that no time zone matters; 0 is no time yet.
_CASE = "opened_by long, opened_at long, closed_at long, peak_overdue float, outcome string, seen_at long"
# A loan's rows in an extract sort by time and batch, then from the latest snapshot and largest arrears down.
_EXTRACT = "at long, batch long, days_back int, credit float"
# Latest snapshot, its arrears, the last extract and its time, and the open case, if any.
_LOAN = f"snapshot int, arrears float, batch long, seen_at long, open struct<{_CASE}>"


def _struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _case(opened_by: Column, opened_at: Column, closed_at: Column, peak: Column, outcome: str, seen_at: Column) -> Column:
    values = zip((opened_by, opened_at, closed_at, peak, F.lit(outcome), seen_at), _struct(_CASE))
    return F.struct(*[value.cast(field.dataType).alias(field.name) for value, field in values])


def _closed(case: Column, at: Column, outcome: str, seen_at: Column) -> Column:
    return _case(case["opened_by"], case["opened_at"], at, case["peak_overdue"], outcome, seen_at)


def _follow(known: Column, extract: Column) -> Column:
    """A loan and its cases closed so far, after one more of its rows."""
    loan, at, batch, day, overdue = known["loan"], extract["at"], extract["batch"], -extract["days_back"], -extract["credit"]
    silent = F.coalesce(at - loan["seen_at"] > _SILENT, F.lit(False))
    snapshot, case = F.when(~silent, loan["snapshot"]), F.when(~silent, loan["open"])
    newer = snapshot.isNull() | (day > snapshot) | ((day == snapshot) & (batch != loan["batch"]))
    # A row of the same snapshot and extract is the rest of one that came in parts.
    arrears = F.when(newer, overdue).when(day == snapshot, F.greatest(loan["arrears"], overdue)).otherwise(loan["arrears"])
    carried = _case(F.coalesce(case["opened_by"], batch), F.coalesce(case["opened_at"], at), F.lit(0), F.greatest(case["peak_overdue"], arrears), "open", at)
    ended = F.when(silent & loan["open"].isNotNull(), F.array(_closed(loan["open"], loan["seen_at"] + _SILENT, "silent", loan["seen_at"])))
    ended = ended.when(case.isNotNull() & (arrears <= 0), F.array(_closed(case, at, "cured", at)))
    after = F.struct(F.when(newer, day).otherwise(snapshot).alias("snapshot"), arrears.alias("arrears"), batch.alias("batch"), at.alias("seen_at"), F.when(arrears > 0, carried).alias("open"))
    return F.struct(after.alias("loan"), F.when(ended.isNotNull(), F.concat(known["ended"], ended)).otherwise(known["ended"]).alias("ended"))


def _carry_on(rows: DataFrame, before: int | None, now: int) -> DataFrame:
    """Every loan after the new extracts, with the cases that changed. ``rows`` are known loans and rows of
    extracts; ``before`` and ``now`` are the times of the newest extract without the new ones and with them."""
    if before is not None:  # a loan that was forgotten is not opened again by what comes too late
        rows = rows.where(F.col("extract").isNull() | (F.col("extract.at") > before - _SILENT))
    cases = T.ArrayType(_struct(_CASE))
    start = F.struct(F.col("loan"), F.array().cast(cases).alias("ended"))
    loans = rows.groupBy("loan_id").agg(F.array_sort(F.collect_set("extract")).alias("extracts"), F.first("loan", ignorenulls=True).alias("loan"))
    followed = loans.select("loan_id", F.size("extracts").alias("n"), F.aggregate("extracts", start, _follow).alias("known")).select("loan_id", "n", "known.*")
    is_open, seen_at = F.col("loan.open").isNotNull(), F.col("loan.seen_at")
    silent = now - seen_at > _SILENT
    last = F.when(is_open & silent, F.array(_closed(F.col("loan.open"), seen_at + _SILENT, "silent", seen_at))).when(is_open & (F.col("n") > 0), F.array("loan.open"))
    changed = F.concat("ended", F.coalesce(last, F.array().cast(cases)))
    return followed.select("loan_id", F.when(~silent, F.col("loan")).alias("loan"), changed.alias("cases")).where("loan IS NOT NULL OR size(cases) > 0")


def start_case_stream(feed: DataFrame, manifest: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow the loans of the ``feed`` stream and write changed cases to ``root``/cases.

    Extracts must come in the order of their extraction. ``manifest`` is a table that gives their times; it is
    read when the stream starts, and rows of extracts that it lacks are ignored."""
    silver = to_silver(feed.select(*FEED_COLUMNS)).where("loan_id IS NOT NULL AND snapshot_date IS NOT NULL")
    timed = silver.join(manifest.select("batch_id", "extracted_at"), "batch_id")
    extract = F.struct(F.unix_micros("extracted_at").alias("at"), F.col("batch_id").alias("batch"), (-F.unix_date("snapshot_date")).alias("days_back"), (-F.col("overdue_amt")).alias("credit"))
    rows = timed.select("loan_id", extract.cast(_struct(_EXTRACT)).alias("extract"), F.lit(None).cast(_struct(_LOAN)).alias("loan"))
    schema = T.StructType([T.StructField("loan_id", T.StringType()), T.StructField("loan", _struct(_LOAN)), T.StructField("cases", T.ArrayType(_struct(_CASE)))])

    def write_batch(batch: DataFrame, epoch: int) -> None:
        table = lambda number: batch.sparkSession.read.schema(schema).parquet(f"{root}/loans/turn={number % 2}")
        if epoch:
            batch = batch.unionByName(table(epoch - 1).where("loan IS NOT NULL").select("loan_id", F.lit(None).cast(_struct(_EXTRACT)).alias("extract"), "loan"))
        before, new = batch.agg(F.max("loan.seen_at"), F.max("extract.at")).first()
        now = max(before or 0, new or 0)
        _carry_on(batch, before, now).write.mode("overwrite").parquet(f"{root}/loans/turn={epoch % 2}")
        table(epoch).select("loan_id", F.inline("cases")).write.mode("overwrite").parquet(f"{root}/cases/epoch={epoch}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_cases(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Every case as it stands at the last extraction that ``manifest`` lists."""
    schema = T.StructType([T.StructField("loan_id", T.StringType()), *_struct(_CASE), T.StructField("epoch", T.LongType())])
    latest = spark.read.schema(schema).parquet(f"{root}/cases").groupBy("loan_id", "opened_by").agg(F.max_by(F.struct("opened_at", "closed_at", "peak_overdue", "outcome", "seen_at"), "epoch").alias("case")).select("loan_id", "opened_by", "case.*")
    silent_at = F.col("seen_at") + _SILENT
    now = manifest.agg(F.max(F.unix_micros("extracted_at")).alias("now"))
    silent = (F.col("outcome") == "open") & (F.col("now") > silent_at)
    return latest.crossJoin(F.broadcast(now)).select(
        "loan_id", "opened_by", F.timestamp_micros("opened_at").alias("opened_at"), F.timestamp_micros(F.when(silent, silent_at).otherwise(F.nullif("closed_at", F.lit(0)))).alias("closed_at"),
        "peak_overdue", F.when(silent, "silent").otherwise(F.col("outcome")).alias("outcome"),
    )
