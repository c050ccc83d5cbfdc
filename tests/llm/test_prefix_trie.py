import hashlib
import random
from collections import defaultdict

from tickweave.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard int, node string"


def expected(conversations):
    """All nodes by plain dictionaries, from conversation id -> list of (role, text)."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node])
        saved += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = leaves, saved
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations, **options):
    rows = [(c, i, role, text, 1, "n") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options)
    return sorted(map(tuple, nodes.collect()), key=str)


def test_nodes_equal_brute_force_in_one_shard_and_in_many(spark):
    random.seed(4)
    conversations = {0: [], 1: [], 2: [("user", "é")] * 40, 3: [("user", "é")] * 39}
    for conv in range(4, 120):  # made-up turns; a third of the conversations are equal
        conversations[conv] = ([("user", "same"), ("assistant", "answer")] if conv % 3 == 0 else
                               [(random.choice("ab"), random.choice(["", "x", "yy"])) for _ in range(random.randint(0, 5))])
    for size in (1 << 17, 30, 1):
        assert found(spark, conversations, shard_turns=size) == expected(conversations)


def test_nulls_and_empty_tables(spark):
    rows = [(7, None, None, "first"), (7, 0, "user", None), (8, 3, "", "first"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1, "n") for r in rows], SCHEMA)
    got = sorted(map(tuple, prefix_trie(turns).collect()), key=str)
    assert got == expected({7: [("", "first"), ("user", "")], 8: [("", "first")]})
    assert prefix_trie(turns.where("false")).collect() == []
