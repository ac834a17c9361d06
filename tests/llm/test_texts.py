"""Operators that judge each text alone, against plain Python on odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickseg.llm import language_mixture, licence_notices, line_rules, quality_views, token_counts
from clickseg.llm.merge_automaton import encode
from clickseg.llm.queries import byte_vocabulary

ODD = [None, "", " \n\t ", "a", "<|endoftext|> x<|endoftext|>", "we're  'sam's \n\n x", "é" * 70_000, "a b " * 9000,
       "x\x00y 中文 \U0001f600", "one two three four five six seven eight " * 3]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # made up for the test: random pieces that word splitting treats in different ways
    draw = random.Random(1)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "the", "é", "12", "!", "...", " ", "<|", "'ve", "ing", "|", "#"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(500)]
    rows = [(i, t, "en", "s", i) for i, t in enumerate(texts)] + [(0, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, kept string, score long").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_ids_and_round_trip(odd_docs, vocabulary, library):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = encode(odd_docs, vocabulary).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]
    assert encode(odd_docs.limit(0), vocabulary).collect() == []


@pytest.mark.parametrize("chunk", [5, 64, 1 << 15])
def test_token_counts_whatever_the_chunks(vocabulary, library, monkeypatch, chunk):
    from clickseg.llm import textbytes
    import pyarrow as pa
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", chunk)
    texts = [(t or "")[:3000] for t in ODD]
    machine = token_counts.Transducer(vocabulary)
    got = [n for block in textbytes.blocks(pa.array(texts), 4000) for n in token_counts.count_block(machine, block)]
    assert got == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_line_and_word_counts(odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in line_rules.clean_lines(odd_docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_bad_lines_are_cut_and_documents_that_lose_much_rejected(spark):
    # made up for the test
    prose = "\n".join(f"Line {i} tells a quiet story about the number {i * 7} and its friends." for i in range(6))
    menu = "Home | News | Shop | Help | Login"
    rows = [(1, prose), (2, f"{menu}\n{prose}"), (3, "\n".join([menu + str(i) for i in range(9)])), (4, "BUY NOW!! " * 30)]
    got = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[2].clean_text == prose


def test_boilerplate_repeats_and_lines_without_an_end_are_cut(spark):
    # made up for the test
    story = [f"Line {i} tells a quiet story about the number {i * 7} and its friends." for i in range(6)]
    page = ["Home", "Latest offers", "We use cookies to improve your visit.", "Subscribe to our newsletter!", "Copyright 2020 Example Ltd."]
    wrapped = ["Der Weg am Fluss ist lang und führt uns bis", "Köln, wo wir am Abend in einem alten Haus", "essen und (wie immer) „gut schlafen.“"]
    rows = [(1, "\n".join(page[:2] + story + page[2:] + story[:1])), (2, "\n".join(page * 5)), (3, "\n".join(wrapped)),
            (4, "他说今天天气很好。\n" + "\n".join(story)), (5, "\n".join(story[:2] * 3))]
    got = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].clean_text == "\n".join(story)
    assert (got[2].kept, got[2].n_failed_lines, got[2].clean_text) == (False, 25, "")
    assert (got[3].kept, got[3].clean_text) == (True, rows[2][1])
    assert got[4].clean_text == rows[3][1]
    assert (got[5].n_failed_lines, got[5].kept) == (4, False)


def test_languages_of_held_out_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_mixture.fit(docs.where("doc_id % 4 <> 2"))
    held = docs.where("doc_id % 4 = 2").select("doc_id", "lang")
    right = language_mixture.predict(docs, model).join(held, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.97 * held.count()
    odd = {r.doc_id: r for r in language_mixture.predict(odd_docs, model).where("doc_id < 5").collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[3].lang_pred != "und"
    nothing = language_mixture.fit(docs.limit(0))
    assert {r.lang_pred for r in language_mixture.predict(docs.limit(5), nothing).collect()} == {"und"}


def test_a_language_does_not_depend_on_the_rows_beside_it(spark, sf001):
    model = language_mixture.fit(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = [(1, "é"), (2, "a"), (3, "the cat"), (4, "der Hund und"), (5, "?"), (6, "ß ist")]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    together = sorted(map(tuple, language_mixture.predict(docs.coalesce(1), model).collect()))
    alone = sorted(tuple(r) for i, _ in rows for r in language_mixture.predict(docs.where(f"doc_id = {i}"), model).collect())
    assert together == alone
    assert [r[1] == "und" for r in alone] == [False, False, False, False, True, False]


def test_quality_of_held_out_documents(spark, sf001, odd_docs):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    models = quality_views.fit(docs, labels.where("doc_id % 3 <> 0"))
    held = labels.where("doc_id % 3 = 0")
    right = quality_views.score(docs, models).join(held, "doc_id").where("kept = (quality = 1)").count()
    assert right >= 0.95 * held.count()
    again = quality_views.fit(docs.repartition(7).orderBy(F.rand(3)), labels.where("doc_id % 3 <> 0").orderBy(F.desc("doc_id")))
    assert all((a.weights == b.weights).all() and (a.slope, a.shift) == (b.slope, b.shift) for a, b in zip(models, again))
    assert quality_views.fit(docs, labels.limit(0)) is None
    assert {r.quality_score for r in quality_views.score(docs.limit(5), None).collect()} == {0.5}


def test_quality_learns_from_every_unlabelled_document(spark):
    # made up for the test: the labels know one source only, the others show their quality in the text alone
    good, bad = "The river runs past the old mill, and people walk there. ", "BUY $$$ ### 99 | WIN | %%% 77 "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 3), "seen" if i < 400 else ("clean" if i % 2 else "spam"), "en", 50) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(5)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    text, metadata = quality_views.fit(docs, labels)
    others = docs.where("doc_id >= 400")
    seen = quality_views.score(others, (text, metadata), ["doc_id", "source"]).groupBy("source").agg(F.avg("metadata_odds")).collect()
    learned = dict(map(tuple, seen))
    sums = quality_views.taught_sums(quality_views._features(others, []), (text, metadata), (text, metadata))
    assert sums[1][0][0] == sums[1][1][0] == 800
    assert metadata.weights[quality_views.crc32(b"clean") % quality_views.SOURCES] > 0.1
    assert metadata.weights[quality_views.crc32(b"spam") % quality_views.SOURCES] < -0.1
    assert learned["clean"] >= learned["spam"]


def test_licence_notices_and_mere_mentions(spark):
    # made up for the test
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "Data under CC BY-SA 4.0."), (3, "My licence plate is red."),
            (4, "Licensed under the Foobar Public License, version 9."), (5, None), (6, ""), (7, "Alle gehen mit.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licence_notices.find_notices(docs, licence_notices.fit(spark)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1, 1, "mit"), (2, 0, "cc-by-sa"), (4, 0, "unknown")]


def test_licence_notices_without_a_general_cue_and_wrapped_ones(spark):
    # made up for the test, after the usual wording of such notices
    lgpl = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
            "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:")
    rows = [(1, "Released under Apache-2.0."), (2, "Distributed under MIT."), (3, "Published under BSD-2-Clause\nThe town is old."),
            (4, f"A small library.\n\n{lgpl}"), (5, bsd), (6, "License: MIT\nLicense: Apache-2.0"),
            (7, "Sooner or later the public finds out.\nEr kam mit der Bahn.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licence_notices.find_notices(docs, licence_notices.fit(spark)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [
        (1, 0, "apache"), (2, 0, "mit"), (3, 0, "bsd"), (4, 2, "lgpl"), (5, 0, "bsd"), (6, 0, "mit"), (6, 1, "apache")]


def test_licence_notices_confirmed_and_in_other_words(spark):
    # made up for the test: sentences that are in none of the templates
    notices = {
        "mit": ["Lizenziert unter der MIT-Lizenz.", "All code in this folder is licensed under the MIT License.", "The tool is released under MIT."],
        "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"],
        "apache": ["Our samples are distributed under the Apache License, Version 2.0.", "Ce logiciel est publié sous licence Apache 2.0."],
        "cc-by-sa": ["Photos on this site are licensed under CC BY-SA 4.0, unless stated."],
        "gpl": ["The game is released under GPLv3 and comes with its maps."],
        "unknown": ["This work is licensed under the Sleepycat License."]}
    mentions = ["The MIT License is older than the Apache License, says the article.", "Students asked why GPL-3.0 was written at all.",
                "Is the Apache License better for a small firm?", "He read the Mozilla Public License on the train."]
    texts = [(family, text) for family, own in notices.items() for text in own] + [(None, text) for text in mentions]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, (_, text) in enumerate(texts)], "doc_id long, text string, family string, line int")
    model = licence_notices.fit(spark)
    found = {r.doc_id: r for r in licence_notices.find_notices(docs, model).collect()}
    for i, (family, text) in enumerate(texts):
        if family is None:
            assert i not in found or not found[i].confirmed, text
        else:
            assert found[i].family == family, (text, found[i])
            assert found[i].confirmed == (family != "unknown"), (text, found[i])
    assert licence_notices.find_notices(docs.limit(0), model).count() == 0
    long = spark.createDataFrame([(1, "word " * 200_000 + "\n\nReleased under the MIT License.")], "doc_id long, text string")
    assert [r.family for r in licence_notices.find_notices(long, model).collect()] == ["mit"]
