"""A quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins. Boosting goes round the features in turn, each time fitting a
tree of a few leaves to one feature's bins and adding it to that feature's lookup table; then
it does the same for the pairs of features that explain most of what is left. A score is
the sum of one table entry per feature and pair, passed through the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.shared import held_out, read_table
from loanlake.llm.words import NON_SPACE, mix, texts, words

#: Labelled documents that training takes at most, chosen by a hash of the id.
TRAINING_DOCS = 20_000
BINS, ROUNDS, RATE, PAIRS, PAIR_ROUNDS = 32, 120, 0.1, 4, 60
#: Score from which a document counts as good.
GOOD = 0.3

FEATURES = ["words", "word_length", "upper_share", "symbol_share", "loud_share", "digit_share", "line_length", "distinct_share", "echo_share"]


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


_CLASSES = [_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("#*$%&|<>{}[]\\^~_=+@"), _bytes("!?"), _bytes("0123456789"), _bytes("\n")]


def features(t) -> np.ndarray:
    """One row of features per text; an empty text has zeros."""
    n = len(t.starts)
    w = words(t, NON_SPACE)
    sums = []
    for table in _CLASSES:
        running = np.append(0, np.cumsum(table[t.data], dtype=np.int64))
        sums.append(running[t.ends] - running[t.starts])
    upper, symbols, loud, digits, lines = sums
    running = np.append(0, np.cumsum(NON_SPACE[t.data], dtype=np.int64))
    inside = np.maximum(running[t.ends] - running[t.starts], 1)
    count, owner = w.counts, w.owner
    keyed = w.hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))  # equal words of different texts stay apart
    order = np.argsort(keyed)
    fresh = np.ones(len(keyed), bool)
    fresh[1:] = keyed[order[1:]] != keyed[order[:-1]]
    distinct = np.bincount(owner[order[fresh]], minlength=n)
    echo = np.bincount(owner[1:][keyed[1:] == keyed[:-1]], minlength=n)
    some = np.maximum(count, 1)
    size = t.ends - t.starts
    return np.column_stack(
        [np.log1p(count), inside / some * (count > 0), upper / inside, symbols / inside, loud / inside, digits / inside, np.log1p(size / (lines + 1)), distinct / some, echo / some]
    )


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs of them."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[b[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best place to cut a row of bins in two, with what it gains."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree grown on gradient sums ``g`` and weights ``h``."""
    if depth and len(g) > 1:
        gain, at = _cut(g, h)
        if gain > 1e-6:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts one feature of a pair, then the other on either side."""
    best = (-1.0, np.zeros_like(g))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        _, at = _cut(a.sum(1), b.sum(1))
        values, gain = np.zeros_like(a), 0.0
        for side in (slice(None, at), slice(at, None)):
            gained, cut = _cut(a[side].sum(0), b[side].sum(0))
            gain += gained
            for other in (slice(None, cut), slice(cut, None)):
                values[side, other] = a[side, other].sum() / (b[side, other].sum() + 1)
        if gain > best[0]:
            best = (gain, values.T if turned else values)
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from feature rows and labels 0 or 1; without rows every score is a half."""
    if not len(y):
        return AdditiveModel(0.0, [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1])
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) for i in range(x.shape[1])]
    prior = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, [np.zeros(len(e) + 1) for e in edges])
    b = model.bins(x)
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(b[:, i], v, len(table)) for v in slopes())
            step = RATE * _tree(g, h)
            table += step
            total += step[b[:, i]]

    def pair_sums(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return [np.bincount(b[:, i] * shape[1] + b[:, j], v, shape[0] * shape[1]).reshape(shape) for v in slopes()]

    usable = [(i, j) for i, j in combinations(range(len(edges)), 2) if min(len(model.tables[i]), len(model.tables[j])) > 1]
    model.pairs = sorted(usable, key=lambda p: -_pair_tree(*pair_sums(*p))[0])[:PAIRS]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = RATE * _pair_tree(*pair_sums(i, j))[1]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def _feature_rows(batches):
    for batch in batches:
        for t in texts(batch.column("text")):
            x = pa.array(features(t).ravel())
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(t.starts) + 1, dtype=np.int32) * len(FEATURES)), x)
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(t.rows.start, len(t.starts)), rows], ["label", "x"])


def train(documents: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> AdditiveModel:
    """Learn from documents (doc_id, text) and labels (doc_id, label); null labels are left out."""
    sample = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    found = rows.mapInArrow(_feature_rows, "label int, x array<double>").toPandas()
    x = np.stack(found["x"].to_list()) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(x, found["label"].to_numpy(np.float64))


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """The score of every document (doc_id, text), from 0 to 1; null texts score as empty ones."""

    def run(batches):
        for batch in batches:
            for t in texts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(t.rows.start, len(t.starts)), pa.array(model.score(features(t)))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    scored = score(documents, train(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
