import hashlib
import random

import pytest
from pyspark.sql import functions as F

from candlewick.llm import prefix_trie as trie_module
from candlewick.llm.prefix_trie import member_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes by walking every conversation and every subtree."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = sorted(x for x in convs if len(conversations[x]) == len(node))
        rows.add(
            (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
             saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
        )
    return rows


def found(turns, ids=None) -> list[tuple]:
    trie = prefix_trie(turns, ids)
    empty = F.sha2(F.lit(""), 256)
    nodes = trie.nodes.join(member_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", empty),
    )
    return [tuple(x) for x in nodes.collect()]


@pytest.mark.parametrize("width", [1 << 16, trie_module.BLOCK])
def test_nodes_equal_a_walk_over_all_subtrees(spark, monkeypatch, width):
    # Made-up chat turns; few distinct ones, so that beginnings are often shared.
    monkeypatch.setattr(trie_module, "LEAST_WIDTH", width)
    random.seed(3)
    say = [("user", "hello there"), ("user", "hi"), ("assistant", "what can I do"), ("", ""), ("system", "be kind ")]
    conversations = {}
    for conv in range(300):
        turns = [random.choice(say) for _ in range(random.randint(0, 5))]
        if conv % 3 == 0:
            turns.append(("user", f"only {conv}\tonce"))
            turns += [("user", f"more {i} {conv}") for i in range(conv % 4)]
        conversations[conv] = turns
    conversations |= {1000 + i: [("user", "one two three"), ("user", "all the same")] for i in range(200)}
    rows = [
        (conv, turn or None, role or None, text or None, 7)
        for conv, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    random.shuffle(rows)
    ids = spark.createDataFrame([(x,) for x in conversations], "conv_id long")
    got = found(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert len(got) == len(set(got))
    assert set(got) == expected(conversations)


def test_missing_ids_repeated_turns_and_no_rows(spark):
    # Made-up chat turns.
    rows = [(None, 1, "user", "lost", 1), (4, 1, "user", "same", 1), (4, 1, "user", "same", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert set(found(turns)) == expected({4: [("user", "same")] * 2})
    assert found(turns.limit(0)) == []


def test_lone_turns_that_look_shared_keep_their_parent(spark, monkeypatch):
    # A narrow sketch takes many turns for shared ones. Made-up chat turns.
    monkeypatch.setattr(trie_module, "LEAST_WIDTH", trie_module.BLOCK)
    monkeypatch.setattr(trie_module, "MOST_WIDTH", trie_module.BLOCK)
    conversations = {conv: [("user", f"line {turn} of {conv}") for turn in range(12)] for conv in range(300)}
    rows = [(conv, n, *turn, 7) for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    parents = {x[:3] for x in found(spark.createDataFrame(rows, SCHEMA))}
    assert parents == {(0, 0, None)} | {
        (conv, depth, conv if depth > 1 else 0) for conv in conversations for depth in range(1, 13)
    }
