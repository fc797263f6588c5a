"""The prefix trie against one built node by node; all conversations are made up for the tests."""

import hashlib

import numpy as np
import pytest

from macrolens.llm import trie

COLUMNS = "conv_id long, turn long, role string, text string, depth int"


def node_by_node(conversations):
    members, children, leaves, saved = {}, {}, {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children.get(p, [])), leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items())


def built(spark, conversations, shard_turns=1 << 20):
    rows = [(c, k, r, t, 0) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    df = trie.prefix_trie(spark.createDataFrame(rows, COLUMNS).repartition(3), ids, shard_turns)
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("seed, shard_turns", [(0, 1 << 20), (1, 40), (2, 3), (3, 700)])
def test_equals_a_trie_built_node_by_node(spark, seed, shard_turns):
    random = np.random.default_rng(seed)
    said = [("user", ""), ("user", "héllo"), ("assistant", "日本"), ("", "a" * 50)]
    conversations = {int(c): [said[k] for k in random.integers(0, 4, random.integers(0, 7))] for c in random.choice(5000, 300, replace=False) - 1000}
    conversations |= {c: [said[1]] * 40 for c in range(9000, 9100)}
    assert built(spark, conversations, shard_turns) == node_by_node(conversations)


def test_one_conversation_repeated_very_often_and_a_long_one(spark):
    conversations = {c: [("user", "same"), ("assistant", "answer")] for c in range(5000)} | {6000: [("user", str(k % 3)) for k in range(2000)]}
    assert built(spark, conversations, 500) == node_by_node(conversations)


def test_nothing_and_nothing_said(spark):
    assert built(spark, {}) == []
    assert built(spark, {7: [], 5: []}) == node_by_node({7: [], 5: []})


def test_nulls_and_repeated_turns(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, None, None, 0), (1, 1, "user", "a", 0), (1, 1, "user", "a", 0), (None, 1, "user", "a", 0)]
    got = trie.prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()
    want = node_by_node({1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]})
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == want


def test_parentheses_close_where_a_stack_says():
    random = np.random.default_rng(4)
    steps, level = [1], 1
    while level:
        steps.append(1 if level < 60 and len(steps) < 5000 and random.random() < 0.52 else -1)
        level += steps[-1]
    open_now, want = [], {}
    for place, step in enumerate(steps):
        if step > 0:
            open_now.append(place)
        else:
            want[open_now.pop()] = place
    opens = np.array(sorted(want))
    assert trie.find_close(np.cumsum(steps), opens).tolist() == [want[p] for p in opens.tolist()]
