"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import collections
import hashlib
import random

from sparkledger.llm.conversations import ordered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, parent_conv_id string"


def plain_trie(rows):
    convs = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in convs.items():
        path = tuple(turn[2:] for turn in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs_here in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs_here) - 1) * len(path[-1][1]) if path else 0
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


def test_every_node_of_the_trie(spark):
    # Made-up turns; few different ones, so that conversations share beginnings of all lengths.
    rng = random.Random(2)
    rows = [
        (conv, turn, rng.choice(["user", None]), rng.choice(["Hi", "Hello there", "ünd", "", None]), "x")
        for conv in [*range(-3, 150), 10**12]
        for turn in [None, *range(rng.randint(0, 6))][rng.randint(0, 1):] or [0]
    ]
    rows += rows[:20] + [(None, 1, "user", "Hi", "x")]
    found = prefix_trie(ordered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    want = plain_trie(rows)
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_conversations_without_turns(spark):
    turns = ordered_turns(spark.createDataFrame([(1, 0, "user", "Hi", "x")], SCHEMA))
    empty = spark.createDataFrame(
        [(0, None, None, 0), (5, None, None, 0)], "conv_id long, place int, turn_key binary, n_chars long"
    )
    root, node = sorted(prefix_trie(turns.unionByName(empty)).collect(), key=lambda r: r.depth)
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (0, 3, 1, 1)
    assert root.ends_sha256 == hashlib.sha256(b"0,5").hexdigest()
    assert (node.conv_id, node.parent_conv_id) == (1, 0)
    assert prefix_trie(turns.limit(0)).count() == 0
