"""Operators that compare documents, against brute force."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickseg.llm import benchmark_leaks, near_duplicates, repeated_passages, virtual_slots
from clickseg.llm import textbytes as tb


def _groups(rows, size, percent):
    sets = [near_duplicates.shingle_set((text or "").encode(), size) for _, text in rows]
    parent = {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, own in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            common = len(own & other)
            if common and 100 * common >= percent * (len(own) + len(other) - common):
                a, b = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[b] = a
    return {i: root(i) for i, _ in rows}


def test_near_copies_of_one_text_with_few_and_many_changes(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    base, rows = draw.choices(words, k=120), [(0, None), (1, ""), (2, "one"), (3, "ONE")]
    for i in range(4, 400):
        text = list(base)
        for _ in range(draw.randint(1, 14)):
            text[draw.randrange(120)] = draw.choice(words)
        rows.append((i, " ".join(text)))
    rows += [(i + 1000, text) for i, text in rows[:20]]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, key int").repartition(4)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 2, 80).collect()}
    assert {i: r.component_id for i, r in got.items()} == _groups(rows, 2, 80)
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert near_duplicates.near_duplicates(docs.limit(0), 2, 80).count() == 0


@pytest.mark.parametrize("chunk", [3000, 1 << 23])
def test_repeated_strings_are_removed_from_later_documents(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_passages, "STRIDE", 700)
    draw = random.Random(5)
    passages = ["".join(draw.choices("ab é", k=draw.randint(40, 130))) for _ in range(12)] + ["a" * 120, "xy" * 60]
    texts = [None, ""] + ["".join(draw.choices(passages, k=3)) + str(i) for i in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    first: dict[bytes, int] = {}
    data = [(t or "").encode() for t in texts]
    for i, raw in enumerate(data):
        for p in range(len(raw) - 49):
            first.setdefault(raw[p:p + 50], i)
    rows = repeated_passages.remove_repeats(docs.repartition(5)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = data[r.doc_id]
        gone = {q for p in range(len(raw) - 49) if first[raw[p:p + 50]] < r.doc_id for q in range(p, p + 50)}
        assert bytes(r.kept) == bytes(b for q, b in enumerate(raw) if q not in gone)
        assert {q for span in r.removed for q in range(span.start, span.end)} == gone
    assert repeated_passages.cut_repeats(docs).columns == docs.columns


def test_benchmark_items_with_edits(spark):
    draw = random.Random(9)
    words = [f"word{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(12, 50)))) for i in range(40)] + [(99, None), (98, "too short")]
    rows, planted = [(-1, None), (-2, ""), (-3, " ".join(draw.choices(words, k=500)))], set()
    for i in range(300):
        item, text = items[i % 40]
        text = text.split()
        for _ in range(len(text) // 8):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((i, " ".join(draw.choices(words, k=30) + text + draw.choices(words, k=30))))
        planted.add((i, item))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, table).collect()}
    assert found <= planted and len(found) >= 0.99 * len(planted)
    assert {r.doc_id for r in benchmark_leaks.drop_leaks(docs, table).collect()} >= {-1, -2, -3}
    assert benchmark_leaks.find_leaks(docs, table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [15, 120, 500, 1000])
def test_changed_items_are_found_at_any_length(size):
    draw = random.Random(size)
    words = [f"word{i}" for i in range(5000)]
    items = [draw.choices(words, k=size) for _ in range(150)]
    texts = []
    for item in items:
        text = list(item)
        for place in draw.sample(range(size), size // 5):
            text[place] = "changed"
        texts.append(" ".join(draw.choices(words, k=30) + text + draw.choices(words, k=30)))
    index = benchmark_leaks.ItemIndex(range(150), [_word_hashes(" ".join(item)) for item in items], 0.2, 8)
    found = {(b.first + row, item) for b in tb.blocks(pa.array(texts)) for row, item, _ in index.matches(b)}
    assert found <= {(i, i) for i in range(150)} and len(found) >= 0.99 * 150


def _word_hashes(text):
    return next(benchmark_leaks.word_hashes(b)[1] for b in tb.blocks(pa.array([text])))


def test_short_items_and_items_without_spaces(spark):
    items = [(1, "What is the capital of France?"), (2, "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e00\u4e2a\u57ce\u5e02\uff1f"), (3, "too short"), (None, "What is it that we see?")]
    texts = [(1, "Quiz: what is the capital, of France - and why?"), (2, "What is the old capital of France?"), (None, items[0][1]),
             (3, "\u95ee\u9898\uff1a\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e00\u4e2a\u57ce\u5e02\u5462"), (4, "This is too short. What is it that we see?"),
             (5, "of France? What is the capital"), (6, "What is the capital"), (7, "of France")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, 1, 0), (3, 2, 0)}


def test_shards_are_even_and_rebalancing_moves_little(spark, scratch_dir):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 97 as int))").alias("text"))
    slots = virtual_slots.measure_slots(docs)
    placed = virtual_slots.place_slots(slots, 6)
    version = virtual_slots.save_map(spark, slots, placed, f"{scratch_dir}/map")
    rows = virtual_slots.assign(docs, virtual_slots.load_map(spark, version)).collect()
    places = Counter()
    size = Counter()
    for r in rows:
        places[r.shard] += 1
        size[r.shard] += len(r.text) + 8
    assert max(size.values()) - min(size.values()) <= 110
    assert all({r.slot for r in rows if r.shard == s} == set(range(n)) for s, n in places.items())
    grown = virtual_slots.place_slots(slots, 7, placed)
    moved = sum(slots[i].bytes for i in range(len(slots)) if grown[i] != placed[i])
    assert moved <= 1.1 * sum(s.bytes for s in slots) / 7
