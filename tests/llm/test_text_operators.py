"""Corpus operators against brute force on small rows, odd ones included.

All texts, chat turns and credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlake.llm import bpe, chat, decontamination, language, licences, quality_model, quality_rules, repeats, secrets, similarity_join
from loanlake.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, key string, size long, n long"
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    return {
        1: base, 2: base, 3: base.replace(" ", "  ", 3) + " end", 4: prose(2, 200) + " " + base[200:900], 5: None, 6: "", 7: " \n\t ",
        8: "one", 9: "one", 10: "one two", 11: "x y " * 400, 12: prose(3, 20_000), 13: "é" * 150 + " ü ß", 14: base[:800],
        15: "Under the MIT License. CC-BY-NC, under the mit\nlicense " + base[300:420], 16: "a" * 500,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "xx" if i % 2 else None, "s", "k", 1, 2) for i, t in texts.items()], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert similarity_join.similar_groups(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert repeats.remove_ranges(none, repeats.find_repeats(none)).count() == 0
    assert quality_rules.judge(none).count() == 0
    assert licences.scan(none)[1].count() == 0
    assert language.predict(none, language.fit(none)).count() == 0
    assert secrets.find_secrets(none, secrets.fit(secrets.samples(none))).count() == 0
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("shingle, percent", [(3, 90), (5, 80)])
def test_similar_groups(spark, texts, shingle, percent):
    # Short texts with one word more or fewer, at the bounds from which unequal sets can link; the
    # last ones have the same words in another order.
    short = prose(4, 40).split()
    sizes = [(20 * n + extra, " ".join(short[n : 2 * n + extra])) for n in range(3, 15) for extra in (0, 1)]
    texts = texts | {100 + i: t for i, t in sizes} | {900: "a b c d", 901: "a c b d"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[a : a + shingle]) for a in range(len(w) - shingle + 1)} if len(w) >= shingle else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows(similarity_join.similar_groups(documents, shingle, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_the_corpus_keeps_one_of_texts_with_two_words_changed(spark):
    changed = prose(30, 100).split()
    changed[30] = changed[70] = "other"
    docs = spark.createDataFrame([(1, prose(30, 100)), (2, " ".join(changed)), (3, prose(31, 100))], "doc_id long, text string")
    assert set(rows(corpus_pipeline.drop_near_copies(spark, docs, ""))) == {1, 3}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_repeated_strings_are_removed(documents, texts):
    seen, found = set(), rows(repeats.remove_ranges(documents, repeats.find_repeats(documents)))
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = [True] * 100
            seen.add(data[p : p + 100])
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone) if not g), i
        assert found[i].n_removed == sum(gone)


def test_rows_given_twice_keep_their_text(spark):
    one, two, three = prose(20, 60), prose(21, 60), prose(22, 60)
    given = [(1, one), (2, two + one), (1, one), (3, three), (3, two + " and more"), (2, two + one)]
    for parts in (1, 6):  # equal rows in one batch, and apart
        docs = spark.createDataFrame(given, "doc_id long, text string").repartition(parts)
        found = repeats.remove_ranges(docs, repeats.find_repeats(docs)).collect()
        kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in found)
        assert kept == sorted([(1, one), (1, one), (2, two), (2, two), (3, three), (3, " and more")])


def test_benchmark_overlaps(spark, documents, texts):
    words = {i: ALNUM.findall((t or "").lower()) for i, t in texts.items()}
    items = {1: " ".join(words[1][20:45]), 2: " ".join(words[4][5:14]), 3: "one two", 4: None, 5: "", 6: "ONE", 7: prose(9, 30)}
    found = rows(decontamination.contamination(documents, spark.createDataFrame(list(items.items()), "item_id long, text string")))
    for i, w in words.items():
        hit, names = set(), set()
        for name, text in items.items():
            item = ALNUM.findall((text or "").lower())
            n = min(10, len(item))
            windows = {tuple(item[a : a + n]) for a in range(len(item) - n + 1)} if n else set()
            for a in range(len(w) - n + 1):
                if tuple(w[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(w), len(hit), sorted(names)), i


def test_licence_phrases(documents):
    spans, _ = licences.scan(documents)
    found = {(r.doc_id, r.label, r.first_word, r.last_word) for r in spans.where("phrase").collect()}
    assert found == {(15, "mit", 0, 3), (15, "cc-by-nc", 4, 6), (15, "mit", 7, 10)}


def test_changed_licence_text_is_still_found(spark):
    text = licences.TERMS[0][1].replace("free of charge", "free of any charge")
    spans, _ = licences.scan(spark.createDataFrame([(1, "start " + text + " end")], "doc_id long, text string"))
    assert [(r.label, r.first_word) for r in spans.collect()] == [("mit", 1)]


@pytest.mark.parametrize("notice, label", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "agpl"),
])
def test_notices_of_near_alike_licences(spark, notice, label):
    spans, _ = licences.scan(spark.createDataFrame([(1, f"See: {notice}, as published")], "doc_id long, text string"))
    assert {r.label for r in spans.collect()} == {label}


def test_rows_without_an_id_and_several_under_one(spark, tmp_path):
    """Each row is judged by its own text."""
    passage, notice = prose(60, 30), "under the mit license"
    given = [(None, passage), (None, notice), (None, passage), (1, passage + " end"), (1, "two words"), (1, notice + " " + notice)]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = decontamination.contamination(docs, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 4, 0), (0, 30, 30), (0, 30, 30), (1, 2, 0), (1, 8, 0), (1, 31, 30)]
    labels = licences.document_licences(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in labels) == [(0, 4, 1), (0, 30, 0), (0, 30, 0), (1, 2, 0), (1, 8, 2), (1, 31, 0)]
    # Equal rows count as one document, so the passage stays in both that have no id.
    kept = repeats.remove_ranges(docs, repeats.find_repeats(docs)).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in kept) == sorted((i or 0, " end" if t == passage + " end" else t) for i, t in given)


def test_each_language_has_tables_of_its_own(spark):
    """Languages learned beside many others are told apart as well as alone."""
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "äöüßé", "абвгд", "ежзий", "αβγδε", "ζηθικ"]

    def text(n, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters[n]) for _ in range(5)) for _ in range(30))

    docs = [(100 * n + i, text(n, 100 * n + i), f"l{n}") for n in range(10) for i in range(6)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    few, many = language.fit(frame.where("lang < 'l2'")), language.fit(frame)
    assert {r.doc_id // 100: r.lang_pred for r in language.predict(frame, many).collect()} == {n: f"l{n}" for n in range(10)}
    assert [len(b) // (many.byte_class.max() + 1) for b in many.bits[:2]] == [len(b) // (few.byte_class.max() + 1) for b in few.bits]


def test_thresholds_follow_the_group_and_never_jump(spark):
    """A source full of symbols keeps its own, another loses the same text; one more document changes little."""
    def row(i, symbols, source):
        return i, " ".join(["#" * symbols, *prose(i, 40).split()]), "xx", source

    plain = [row(i, 0, "plain") for i in range(600)]
    code = [row(1000 + i, 20 + i % 40, "code") for i in range(600)]
    docs = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = docs([*plain, *code, row(5000, 60, "plain"), row(5001, 60, "code")])
    runs = [{r.doc_id: r.kept for r in quality_rules.judge(mixed.repartition(n)).collect()} for n in (1, 7)]
    assert runs[0] == runs[1] and (runs[0][5000], runs[0][5001]) == (False, True) and all(runs[0][i] for i in range(600))
    limit = lambda n: quality_rules.thresholds(quality_rules.measure(docs(plain + plain + code[:n]))).where("in_source = 'code'").first().max_symbol_share
    steps = [limit(n) for n in (198, 199, 200, 201)]
    assert max(steps) - min(steps) < 0.02


def test_language_and_quality_on_held_out_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    right = language.document_languages(spark, tables).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    good = quality_model.document_scores(spark, tables).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert good > 0.95


def test_texts_without_letters_have_no_language(documents):
    found = rows(language.predict(documents, language.fit(documents)))
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {5, 6, 7}


def test_bpe_equals_the_tokenizers_library(spark, documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(file)
    odd = {101: "<|endoftext|> a<|startoftext|>b", 102: "ΣΑΣ İ don't I'LL", 103: "x\x1cy\x85q 　r", 104: "½ ² 𝔘 क्षि", 105: "!!!???…"}
    more = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    found = rows(bpe.encode(documents.select("doc_id", "text").union(more), file, decoded=True))
    for i, t in (texts | odd).items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == library.decode(ids, skip_special_tokens=False), i


def test_bpe_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    texts = [" ".join(f"{chr(97 + i)}{chr(97 + j)}x," for j in range(26)) for i in range(26)]
    together, alone = encoder.encode(pa.array(texts)).to_pylist(), [encoder.encode(pa.array([t])).to_pylist()[0] for t in texts]
    assert together == alone and max(len(encoder.words), len(encoder.pieces)) <= 50


def test_secrets_are_found_and_blanked(spark, data_dir):
    key = "Zq8vT3xLp0RkW7yNs2Jd"
    docs = spark.createDataFrame([(1, f"é {key} and Password: 'abc123'", 5), (2, None, 5), (3, "secret=token: abcdefgh internationalization", 5)], "doc_id long, text string, kind long")
    table = secrets.fit(secrets.samples(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))
    found = secrets.find_secrets(docs, table)
    assert {(r.doc_id, secrets.KINDS[r.kind], r.start, r.end) for r in found.collect()} == {(1, "random", 2, 22), (1, "assign", 27, 44)}
    assert rows(secrets.redact(docs, found))[1].text == "é [secret] and [secret]'"


def test_secrets_of_rows_given_twice(spark, tmp_path):
    first, other = "mine: password = abc123 and token=xyz7890 end", "another text, api_key: qwerty99"
    docs = spark.createDataFrame([(1, first), (1, first), (1, other), (2, "none")], "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.fit(secrets.samples(docs)))
    blanked = sorted(r.text for r in secrets.redact(docs, found).collect())
    assert blanked == ["another text, [secret]", *["mine: [secret] and [secret] end"] * 2, "none"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.doc_id, r.n_assign) for r in secrets.document_secrets(spark, str(tmp_path)).collect()) == [(1, 1), (1, 2), (1, 2), (2, 0)]


def test_the_corpus_keeps_one_of_equal_rows(spark):
    given = [(1, prose(40, 60)), (1, prose(40, 60)), (1, prose(41, 60)), (2, prose(40, 60)), (3, prose(42, 60))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(given, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted({given[0], given[2], given[4]})


def test_documents_without_an_id_stay_in_the_corpus(spark, tmp_path):
    given = [(None, prose(50, 90)), (None, prose(51, 90)), (None, "too short"), (1, prose(52, 90)), (None, prose(53, 90))]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t), "mine") for i, t in given], "doc_id long, text string, lang string, source string, n_chars long, row_key string")
    spark.createDataFrame([(1, prose(53, 90)[:300])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.text, r.row_key) for r in docs.collect()) == sorted((given[i][1], "mine") for i in (0, 1, 3))


def test_long_chats_come_back_whole(spark):
    turns = [(1, 0, "system", "be kind </s>")] + [(1, n, "assistant" if n % 2 == 0 else "user", f"{n} <\\s> [INST]" * 40) for n in range(1, 60)] + [(2, None, None, None)]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), span_tokens=500, history_tokens=200)
    spans = chats.where("conv_id = 1").orderBy("span").collect()
    assert len(spans) > 5 and all(s.text.startswith("<s>system\nbe kind <\\/s></s>") for s in spans)
    learned = [s.text[a.start : a.end] for s in spans for a in s.loss]
    expected = [t.replace("[INST]", "[\\INST]").replace("<\\s>", "<\\\\s>") for _, _, r, t in turns if r == "assistant"]
    assert learned == expected
    assert rows(chat.read_back(chats), "conv_id")[1].n_turns == 60


def test_chat_spans_keep_to_the_budget(spark):
    """Made-up chats of turns of all lengths; tokens are counted as the formatter counts them."""
    draw = random.Random(3)
    turns = []
    for conv, prompt in enumerate((0, 40, 900, 1300, 5000)):
        turns += [(conv, 0, "system", "s" * prompt)] * bool(prompt)
        turns += [(conv, n, ("assistant", "user")[n % 2], "w" * draw.choice((3, 80, 400, 1100, 2500))) for n in range(1, 120)]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), span_tokens=500, history_tokens=120)
    repeated = 0
    for span in chats.collect():
        parts = [p.split("\n", 1) for p in span.text.split("</s>")[:-1]]
        tokens = [-(-len(body) // chat.TOKEN_CHARS) + chat.TURN_TOKENS for _, body in parts]
        prompt = parts[0][0] == "<s>system"
        assert sum(tokens) <= 500 or len(parts) <= 1 + prompt, (span.conv_id, span.span, tokens)
        repeated += span.n_repeated > prompt
    assert repeated > 20
    assert {r.conv_id: r.n_turns for r in chat.read_back(chats).collect()} == {c: 119 + (c > 0) for c in range(5)}


def test_repeated_words_are_counted(documents, texts):
    found = rows(quality_rules.measure(documents))
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[a : a + 8]) for a in range(len(w) - 7)]
        many = {x for x in set(windows) if windows.count(x) > 1} if len(w) < 2000 else set()
        covered = {a + b for a, x in enumerate(windows) if x in many for b in range(8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(covered)), i
