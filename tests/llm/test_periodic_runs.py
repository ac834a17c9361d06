"""Runs of repeated words against a plain search over all periods."""

import random
import re

import numpy as np
import pytest

from clickseg.llm.periodic_runs import find_runs, word_runs


def all_runs(words):
    n, longest = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                longest.setdefault((start, i + q - start), q)
    return sorted((*span, q) for span, q in longest.items())


@pytest.mark.parametrize("letters", [1, 2, 9])
def test_runs_of_random_sequences(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(10, 150):
            unit = [draw.randint(0, letters) for _ in range(draw.randint(1, 8))]
            words += (unit * draw.randint(1, 12))[:draw.randint(1, 60)]
        assert find_runs(np.array(words)) == all_runs(words)


def test_texts_through_spark(spark):
    # made up for the test
    texts = [None, "", " \t\n", "a", "buy now " * 40, "so " * 23, "so  " * 24 + "far", "é\x00 中\n" * 30 + "end",
             "x " + "one two three " * 9 + "y " + "b a " * 20, "ab " * 30_000, " ".join(map(str, range(40)))]
    rows = [(i if i else None, t, "kept") for i, t in enumerate(texts)] + [(4, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = word_runs(docs.repartition(2), keep=docs.columns[:1] + ["runs"]).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id or 0] or "")
        runs = [(0, 30_000, 1)] if r.doc_id == 9 else all_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert word_runs(docs.limit(0)).collect() == []
