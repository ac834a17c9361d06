"""The trie of conversations against a plain one made of dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clickseg.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    rows = set()
    for node, convs in members.items():
        inside = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in inside if x)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(x != () and x[:-1] == node for x in members), sum(x not in parents for x in inside), saved,
                  hashlib.sha256(listed.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [1, 3, 4])
def test_random_conversations(spark, block):
    # made up for the test
    draw = random.Random(block)
    conversations, rows = {}, []
    for conv in range(-5, 90):
        other = conversations.get(draw.choice([-5, 0, 7, conv - 1]), [])
        turns = other[:draw.randint(0, 9)] + [(draw.choice(["user", "tool"]), draw.choice(["", "hi", "so be it", "a\tb  c"]))
                                              for _ in range(draw.choice([0, 0, 1, 3, 14]))]
        conversations[conv] = turns
        rows += [(conv, None if i == 0 else i, role, text or None, "x") for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []
    same = spark.createDataFrame([(c, 1, None, None) for c in (3, 3, None, 8, 8)], schema)
    assert {tuple(r) for r in prefix_trie(same).collect()} == plain_trie({3: [("", "")] * 2, 8: [("", "")] * 2})
    turnless = spark.createDataFrame([(5,), (4,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame([], schema), turnless).collect()} == plain_trie({4: [], 5: []})
