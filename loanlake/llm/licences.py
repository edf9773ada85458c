"""Licence scans by diagonal voting.

Every run of three words of every document is hashed and joined with the same runs of a fixed
set of licence phrases and texts. A match votes for its diagonal, the word offset between
document and template; a copy of a template piles its votes on one diagonal, and a copy with
words put in or left out on a few neighbouring ones, which are merged. A merged run counts when
it covers enough of its template: all of a phrase, four fifths of a longer text and there also the
words that tell the licence from others with nearly the same text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import keep, read_table
from loanlake.llm.words import ALNUM, grams, lists, signed, texts, words

GRAM = 3

#: Phrases that name a licence, found only where all their words stand in a row.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening terms of common licences and notices, found also when slightly changed. Where licences differ
#: in a word or two, the third value names the words that must be there unchanged.
TERMS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons attribution 4"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike 4"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license", "attribution noderivatives 4"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial 4"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license", "noncommercial sharealike 4"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license", "noncommercial noderivatives 4"),
]

#: Share of a text's word runs that must be found, and the offset change that still joins diagonals.
TERMS_COVERAGE, TERMS_SLACK = 0.8, 4

_FILTER_BITS = 16


def _grams_of(text: str) -> np.ndarray:
    t = next(texts(pa.array([text])))
    return signed(grams(words(t, ALNUM), GRAM)[0])


def templates(spark: SparkSession) -> DataFrame:
    """One row per word run of every phrase and text: a table of fixed size."""
    rows = []
    for n, (label, text, *telling) in enumerate(PHRASES + TERMS):
        phrase = n < len(PHRASES)
        runs = _grams_of(text)
        needed = set(_grams_of(telling[0]).tolist()) if telling else set()
        for at, gram in enumerate(runs.tolist()):
            rows.append((gram, n, label, phrase, at, len(runs), gram in needed, len(needed), 1.0 if phrase else TERMS_COVERAGE, 0 if phrase else TERMS_SLACK))
    return spark.createDataFrame(rows, "gram long, template int, label string, phrase boolean, at long, runs int, telling boolean, n_telling int, coverage double, slack int")


def _matching_grams(batches):
    """Per document its words and the word runs that may occur in a template.

    A bitmap of the templates' hashes drops the others before they leave the task; the join
    decides about the rest."""
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    for _, text, *_ in PHRASES + TERMS:
        wanted[_grams_of(text) & (len(wanted) - 1)] = True
    for batch in batches:
        for t in texts(batch.column("text")):
            w = words(t, ALNUM)
            gram, within = grams(w, GRAM)
            gram = signed(gram)
            at = np.flatnonzero(within & wanted[gram & (len(wanted) - 1)])
            owner = np.searchsorted(w.first, at, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array(gram[at]), pa.array(at - w.first[owner])], ["gram", "pos"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(t.rows.start, len(t.starts)), pa.array(w.counts), lists(runs, np.bincount(owner, minlength=len(t.starts)))],
                ["doc_id", "n_words", "runs"],
            )


def scan(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Licence spans of documents (doc_id, text), and the word count of every document.

    Spans have row, doc_id, label, phrase, first_word, last_word (inclusive) and coverage. Words are
    runs of ASCII letters, digits and non-ASCII characters, without regard to ASCII case; a null
    text has none. ``row`` numbers the rows of ``documents``, so texts without an id, or several
    under one, are told apart.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = documents.select("doc_id", "text").mapInArrow(_matching_grams, f"doc_id {kind}, n_words long, runs array<struct<gram: long, pos: long>>")
    runs = keep(runs.withColumn("row", F.monotonically_increasing_id()))
    votes = (
        runs.select("row", "doc_id", F.inline("runs")).join(F.broadcast(templates(documents.sparkSession)), "gram")
        .withColumn("diagonal", F.col("pos") - F.col("at"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal", "pos")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(along))
        .groupBy("row", "template", "band")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("label").alias("label"), F.first("phrase").alias("phrase"), F.first("coverage").alias("needed"),
            F.min("pos").alias("first_word"), (F.max("pos") + GRAM - 1).alias("last_word"),
            (F.size(F.collect_set("at")) / F.first("runs")).alias("coverage"),
            (F.size(F.collect_set(F.when(F.col("telling"), F.col("at")))) == F.first("n_telling")).alias("told_apart"),
        )
        .where("coverage >= needed AND told_apart").drop("template", "band", "needed", "told_apart")
    )
    return spans, runs.select("row", "doc_id", "n_words")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document and the places of the phrases that name one."""
    spans, counts = scan(read_table(spark, tables_dir, "documents"))
    join = lambda labels: F.concat_ws(",", F.array_sort(labels))
    found = spans.groupBy("row").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).alias("last_word"),
        join(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base_labels"),
        join(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    found = counts.join(found, "row", "left").drop("row")
    return found.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
