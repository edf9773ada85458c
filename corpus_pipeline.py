"""From raw documents to training tokens.

Five stages, each a function of (spark, docs, tables_dir): quality rules drop poor documents, the
similarity join keeps one of each group of near copies, decontamination drops documents that hold
benchmark passages, secret scans blank out credentials, and the rest is encoded as tokens. Every
stage is written before the next one reads it, so a stopped run loses one stage at most. Documents
without an id go through all stages like any others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.llm import bpe, decontamination, quality_rules, secrets, similarity_join
from loanlake.llm.shared import read_table
from loanlake.session import new_workspace


def _row_key(docs: DataFrame) -> Column:
    """What tells rows apart: doc_id, where ids are repeated or null together with a hash of the whole row."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    return F.col("doc_id") if unclear.isEmpty() else F.struct("doc_id", F.xxhash64(*docs.columns).alias("row"))


def _spare_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have: longer than all of its own."""
    return "_" * (1 + max(map(len, docs.columns)))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    key, name = _row_key(docs), _spare_name(docs)
    kept = quality_rules.judge(docs.withColumn("doc_id", key)).where("kept").select(F.col("doc_id").alias(name))
    return docs.withColumn(name, key).join(kept, name, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of least id from each group whose word 5-grams are at least 80 % alike.

    Of equal rows one is kept; different texts under one id are documents of their own."""
    key, name = _row_key(docs), _spare_name(docs)
    groups = similarity_join.similar_groups(docs.select(key.alias("doc_id"), "text"), shingle=5, percent=80)
    firsts = docs.withColumn(name, key).join(groups.where("component_id = doc_id").select(F.col("doc_id").alias(name)), name, "left_semi")
    repeated = isinstance(firsts.schema[name].dataType, StructType)
    return (firsts.dropDuplicates([name]) if repeated else firsts).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    key, name = _row_key(docs), _spare_name(docs)
    overlaps, _ = decontamination.find_overlaps(docs.withColumn("doc_id", key), read_table(spark, tables_dir, "benchmark"))
    return docs.withColumn(name, key).join(overlaps.select(F.col("doc_id").alias(name)).distinct(), name, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and their lengths counted anew."""
    clean = secrets.redact(docs, secrets.find_secrets(docs, secrets.fit(secrets.samples(docs))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decoded=True)


STAGES = [
    ("quality_rules", drop_poor),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
