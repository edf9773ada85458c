"""Byte-pair encoding and decoding with a given vocabulary.

A word starts as a doubly linked list of symbols. A priority queue holds the rank of every
neighbouring pair that can merge; the best is merged, its new neighbours are queued, and entries
whose symbols have since changed are skipped when they come up. Decoding joins vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.shared import read_table
from loanlake.llm.words import lists, texts

#: Encoded words, and as many pieces of text between spaces, that a task remembers.
REMEMBERED_WORDS = 300_000
#: Characters from which words and pieces are not remembered, which bounds the memory.
LONG_WORD = 100

#: Bytes of text encoded at a time: each distinct piece among them is looked up once.
CHUNK_BYTES = 4 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where it is
    printable Latin-1, else the next free character from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts by the rules in a tokenizer file's JSON text.

    Encoded words are kept as the bytes of their 32-bit ids, which take less memory than tuples."""

    def __init__(self, rules: str):
        spec = json.loads(rules)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.vocabulary[a], self.vocabulary[b]): (rank, self.vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = [self.vocabulary[c] for c in characters]
        self.last = [self.vocabulary[c + self.suffix] for c in characters]
        strings = {i: s for s, i in (self.vocabulary | self.special).items()}
        self.strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)])
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def remember(known: dict[str, bytes], text: str, ids: bytes) -> None:
        """Keep what ``text`` is encoded as; long texts, which seldom return, are not kept."""
        if len(text) < LONG_WORD:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            known[text] = ids

    def word(self, word: str) -> bytes:
        """Encode one word."""
        ids = self.words.get(word)
        if ids is None:
            ids = self.merge(word)
            self.remember(self.words, word, ids)
        return ids

    def merge(self, word: str) -> bytes:
        """Merge one word's symbols, the lowest rank first and the leftmost of equals."""
        data = word.encode()
        symbols = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        n, merges = len(symbols), self.merges
        left, right = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(m[0], i, m[1], a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (m := merges.get((a, b)))]
        heapq.heapify(queue)
        while queue:
            _, i, merged, a, b = heapq.heappop(queue)
            j = right[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue  # stale: one of the two has merged with another since
            symbols[i], symbols[j] = merged, -1
            right[i] = after = right[j]
            if after >= 0:
                left[after] = i
                if m := merges.get((merged, symbols[after])):
                    heapq.heappush(queue, (m[0], i, m[1], merged, symbols[after]))
            if (before := left[i]) >= 0 and (m := merges.get((symbols[before], merged))):
                heapq.heappush(queue, (m[0], before, m[1], symbols[before], merged))
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def piece(self, text: str) -> bytes:
        """Encode any text: special tokens first, then its normalised words."""
        if text.isascii():  # a plain word, also before a comma or full stop, needs no further rules
            if text.isalpha():
                return self.word(text.lower())
            if text[-1:] in (",", ".") and text[:-1].isalpha():
                return self.word(text[:-1].lower()) + self.word(text[-1])
        if self.special_pattern and "<|" in text:
            parts = self.special_pattern.split(text)
        else:
            parts = [text]
        ids: list[bytes] = []
        for n, part in enumerate(parts):
            if n % 2:
                ids.append(array("i", [self.special[part]]).tobytes())
                continue
            # Lower case character by character: a final sigma gets no form of its own.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            ids += map(self.word, self.word_pattern.findall(part))
        return b"".join(ids)

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids of every text. Words never cross spaces or line ends, so texts are cut there
        and each distinct piece of a run of texts is encoded once."""
        values, counts = [], []
        for t in texts(column, CHUNK_BYTES):
            part = column.slice(t.rows.start, len(t.starts)).fill_null("")
            cut = pc.split_pattern(pc.replace_substring(part, "\n", " "), " ")
            pieces = cut.flatten().dictionary_encode()
            encoded = []
            for piece in pieces.dictionary.to_pylist():
                ids = self.pieces.get(piece)
                if ids is None:
                    ids = self.piece(piece)
                    self.remember(self.pieces, piece, ids)
                encoded.append(ids)
            size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            each = lists(pa.array(np.frombuffer(b"".join(encoded), np.int32)), size)
            values.append(each.take(pieces.indices).flatten())
            reached = np.append(0, np.cumsum(size[pieces.indices.to_numpy()]))
            counts.append(np.diff(reached[cut.offsets.to_numpy() - cut.offsets[0].as_py()]))
        if not values:
            return pa.array([], pa.list_(pa.int32()))
        return lists(pa.concat_arrays(values), np.concatenate(counts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The vocabulary strings of each row's ids with a space between, as a vocabulary without
        a decoder of its own is read."""
        first = ids.offsets[0].as_py()
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), self.strings.take(ids.flatten())), " ")


def _read_rules(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(documents: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Token ids of every document (doc_id, text) as an int array, with ``decoded`` also the text
    that they decode to. Null and empty texts have no tokens. Special tokens written out in a text
    become their ids. The file is read where the job is planned and sent to the tasks."""
    rules = documents.sparkSession.sparkContext.broadcast(_read_rules(tokenizer_file))

    def run(batches):
        encoder = Encoder(rules.value)
        for batch in batches:
            for t in texts(batch.column("text"), CHUNK_BYTES):
                ids = encoder.encode(batch.column("text").slice(t.rows.start, len(t.starts)))
                row = [batch.column("doc_id").slice(t.rows.start, len(t.starts)), ids]
                yield pa.RecordBatch.from_arrays([*row, encoder.decode(ids)] if decoded else row, ["doc_id", "ids", "decoded"][: 2 + decoded])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decoded)


def token_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    return encode(documents, tokenizer_file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token digests of every document, by default with the lower-case word vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_table(spark, tables_dir, "documents"), file)
