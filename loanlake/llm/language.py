"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of zero to three bytes counts which byte followed.
The probability of a byte comes from the longest context seen in training; a byte that did not
follow it pays the context's escape probability (distinct followers over all events) and is
looked up under the next shorter context, down to 1/256. Statistics are frozen after training,
so each context's code lengths are worked out once, and scoring a text adds up table entries.
The language that codes the whole text in the fewest bits wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.shared import held_out, read_table
from loanlake.llm.words import texts

#: Training documents taken per language: a bounded sample, chosen by a hash of the id.
DOCS_PER_LANGUAGE = 500
ORDER = 3
UNKNOWN = "und"


@dataclass
class ContextModel:
    """Code lengths in bits under every known context. Each language has a table of the contexts that
    its own documents hold, so the model grows with what was learned, not with the number of languages."""

    languages: list[str]
    byte_class: np.ndarray  # 256 bytes -> class; 0 for bytes never seen and for text starts
    node: np.ndarray  # the last three classes -> longest context known to any language
    rows: list[np.ndarray]  # per language: that context -> start of the longest one it knows itself
    bits: list[np.ndarray]  # per language: start of a context + class of the next byte -> bits


def _contexts(classes: np.ndarray, starts: np.ndarray, n_classes: int, order: int = ORDER) -> np.ndarray:
    """The code of the ``order`` classes before each byte; class 0 stands before a text's start."""
    code = np.zeros(len(classes), np.int64)
    for back in range(order, 0, -1):
        before = np.zeros(len(classes), np.int64)
        before[back:] = classes[:-back] if back < len(classes) else 0
        for ahead in range(back):
            at = starts + ahead
            before[at[at < len(classes)]] = 0
        code = code * n_classes + before
    return code


def _count_grams(batches):
    """Occurrences of each byte with the three bytes before it, per language and batch."""
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for t in texts(batch.column("text")):
            # Bytes count from 1 so that 0 stays free for the start of a text.
            classes = t.data.astype(np.int64) + 1
            code = _contexts(classes, _starts(t), 257) * 257 + classes
            for lang in dict.fromkeys(languages[t.rows]):
                mine = np.repeat([x == lang for x in languages[t.rows]], t.ends - t.starts)
                grams, n = np.unique(code[mine], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n})


def _starts(t) -> np.ndarray:
    """Starts of the texts in order, the later ones applied last so short texts stay apart."""
    return t.starts[t.ends > t.starts]


def fit(documents: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextModel:
    """Learn context trees from documents (doc_id, text, lang); rows without text or lang are left out."""
    usable = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language)
    # A fixed number of ids for each language is small enough to broadcast, so no text is shuffled.
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    counts = (
        sample.select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    return _tables(counts["lang"].to_numpy(), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64))


def _tables(lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextModel:
    languages = sorted(set(lang))
    if not languages:
        return ContextModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), [], [])
    language = np.searchsorted(languages, lang)
    symbols = [gram // 257**back % 257 for back in range(ORDER, -1, -1)]  # oldest first
    seen = np.unique(symbols[-1])
    byte_class = np.zeros(257, np.int64)
    byte_class[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    symbols = [byte_class[s] for s in symbols]

    known = np.zeros(size**ORDER, np.int32)  # filled from the shortest context to the longest
    rows = [np.zeros(1, np.int64) for _ in languages]
    tables = [np.full((1, size), 1 / 256) for _ in languages]  # under the empty context's own escape
    total = 0
    for order in range(ORDER + 1):
        code = np.zeros(len(gram), np.int64)
        for s in symbols[ORDER - order : ORDER]:
            code = code * size + s
        real = np.flatnonzero(symbols[ORDER - order]) if order else np.arange(len(gram))
        contexts, at = np.unique(code[real], return_inverse=True)
        parents = known.reshape(-1, size ** (order - 1))[0][contexts % size ** (order - 1)] if order else np.zeros(1, np.int64)
        for i in range(len(languages)):
            mine = language[real] == i
            own, place = np.unique(at[mine], return_inverse=True)
            cells = place * size + symbols[-1][real[mine]]
            count = np.bincount(cells, n[real[mine]], len(own) * size).reshape(len(own), size)
            distinct = (count > 0).sum(1, keepdims=True)
            whole = count.sum(1, keepdims=True) + distinct
            longest = rows[i][parents]  # what stands in where the language lacks the context
            below = tables[i][longest[own]]
            longest[own] = len(tables[i]) + np.arange(len(own))
            rows[i] = np.append(rows[i], longest) if order else longest
            tables[i] = np.concatenate([tables[i], np.where(count > 0, count / whole, distinct / whole * below)])
        known.reshape(-1, size**order)[:, contexts] = total + np.arange(len(contexts))
        total += len(contexts)
    return ContextModel(languages, byte_class[1:], known, [(r * size).astype(np.int32) for r in rows], [-np.log2(t).astype(np.float32).ravel() for t in tables])


def code_lengths(model: ContextModel, t) -> np.ndarray:
    """Bits that each language's model needs for each whole text."""
    out = np.zeros((len(t.starts), len(model.languages)))
    full = t.ends > t.starts
    if full.any():
        size = int(round(len(model.node) ** (1 / ORDER)))
        classes = model.byte_class[t.data]
        at = model.node[_contexts(classes, t.starts[full], size)]
        for i, (rows, bits) in enumerate(zip(model.rows, model.bits)):
            out[full, i] = np.add.reduceat(bits[rows[at] + classes], t.starts[full], dtype=np.float64)
    return out


def predict(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Language of every document (doc_id, text): columns doc_id, lang_pred and score.

    ``score`` is the winner's share when each language weighs 2 to the minus its bits. A text that
    is null, empty or without letters is ``und`` with score 0, as is every text when nothing was
    learned. Ties go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            best, share = np.full(len(batch), len(m.languages)), np.zeros(len(batch))
            for t in texts(batch.column("text")) if m.languages else ():
                bits = code_lengths(m, t)
                best[t.rows] = bits.argmin(1)
                share[t.rows] = 1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            best[~letters], share[~letters] = len(m.languages), 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", letters).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return predict(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
