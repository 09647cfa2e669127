"""The prefix trie against a plain dictionary of all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

from kinship.llm.conversation_trie import number_turns, prefix_trie


def brute_force(conversations):
    """``conversations``: ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(i)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ends = sorted(i for i in convs if len(conversations[i]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
                     sum(x not in parents for x in below), sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie(spark):
    rng = random.Random(3)
    conversations = {}
    for i in range(300):  # made-up turns, drawn from few so that beginnings are shared
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "a b", "b\n\nc d", "a"])) for _ in range(rng.randrange(5))]
        conversations[i * 9973 - 5] = turns
    conversations[-7] = [("user", "a b")] * 3000  # reaches over several cells
    conversations[10**12] = [("user", "a b")] * 3000
    conversations[10**12 + 1] = [("user", "a b")] * 2500
    rows = [(t, i, r or None, x or None, 0) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + [(1, None, "user", "lost", 0)], "turn int, conv_id long, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    deep = {i: t for i, t in conversations.items() if len(t) > 100}
    got = sorted(map(tuple, prefix_trie(df, ids).collect()), key=str)
    shallow = [r for r in got if r[1] <= 4]
    want = brute_force({i: t[:4] if i in deep else t for i, t in conversations.items()})
    assert [r[:5] for r in shallow if r[1] < 4] == [r[:5] for r in want if r[1] < 4]
    assert {r[1]: r[0] for r in got if r[1] > 100} == {d: -7 for d in range(101, 3001)}
    last = {r[1]: r for r in got if r[1] > 100}
    assert last[2500][3:7] == (3, 1, 1, 2 * 2 + 500 * 2)
    assert last[3000][3:] == (2, 0, 1, 2, hashlib.sha256(b"-7,1000000000000").hexdigest())
    few = {i: t for i, t in conversations.items() if i not in deep}
    got = prefix_trie(df.filter("conv_id not in (-7, 1000000000000, 1000000000001)"), ids.filter("conv_id not in (-7, 1000000000000, 1000000000001)"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(few)


def test_order_of_turns(spark):
    rows = [(1, 2, "user", "x"), (1, None, "user", "first"), (1, 2, "user", None), (1, 2, "assistant", "z"), (1, 1, None, "y"), (1, 1, None, "y"), (1, 5000, "user", "last")]
    got = number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("at").collect()
    assert [tuple(r)[1:] for r in got] == [(1, "user", "first"), (2, "", "y"), (3, "", "y"), (4, "assistant", "z"), (5, "user", ""), (6, "user", "x"), (7, "user", "last")]


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
