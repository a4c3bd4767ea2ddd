"""The conversation trie against one built in memory."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from aidledger.llm.conversations import prefix_trie


def brute_force(rows):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    nodes, ends = {}, {}
    for conv, turns in own.items():
        head = zlib.crc32(str(conv).encode()) % 6
        rebuilt = tuple(own.get(conv - conv % 100, [])[:head] + turns[head:])
        for depth in range(len(rebuilt) + 1):
            nodes.setdefault(rebuilt[:depth], []).append(conv)
        ends.setdefault(rebuilt, []).append(conv)
    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children),
                    len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(frame):
    conv = F.col("conv_id")
    found = prefix_trie(frame, conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6)
    return sorted(map(tuple, found.collect()), key=str)


def test_equals_brute_force(spark):
    """Made-up turns: few different texts, so that many prefixes agree; nulls, ties, repeated rows, a long one."""
    chance, rows = random.Random(5), []
    for conv in [*range(0, 60), *range(100, 130), 201, 202, 70000, 70001, 140000]:
        for turn in range(chance.randint(1, 8)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", chance.choice(["ja", "né", "hm", ""])))
    rows += [(300, None, None, None), (300, 1, "user", None), (300, 1, "user", "b"), (300, 1, "user", "a"), (None, 1, "user", "x"),
             *rows[:5], *[(3, 10 + i, "user", f"text {i % 3}") for i in range(300)]]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    assert trie(frame) == brute_force(rows)


def test_empty_table(spark):
    assert trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == []
