import hashlib
import random

import pytest

import biorecords.llm.prefix_trie as pt

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, words int, path string"


def plain_trie(rows):
    """Every node with its members, found by listing all first turns of all conversations."""
    rows = [(i, [(r or "", t or "") for r, t in turns or []]) for i, turns in rows if i is not None]
    members = {}
    for i, turns in rows:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((i, len(turns) == d))
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = hashlib.sha256(",".join(map(str, sorted(i for i, e in own if e))).encode()).hexdigest()
        above = min(i for i, _ in members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.append((min(i for i, _ in own), len(node), above, len(own), children, sum(n not in parents for n in below), saved, ends))
    return sorted(out, key=str)


# Made-up turns.
def made_conversations(rng):
    says = [("user", "a b"), ("user", "c"), ("assistant", "d e f"), ("assistant", ""), (None, "g"), ("user", None), ("use", "ra b")]
    rows = [(None, [says[0]]), (90001, None), (90002, []), (-3, [says[1]] * 30)]
    for i in range(250):
        rows.append((i * 7000, [says[1]] * 3 if i % 3 == 0 else [rng.choice(says) for _ in range(rng.randrange(0, 7))]))
    return rows + rows[4:8]


@pytest.mark.parametrize("turns", [100_000, 60, 5])
def test_trie_equals_listing_of_all_prefixes(spark, monkeypatch, turns):
    monkeypatch.setattr(pt, "SHARD_TURNS", turns)
    rows = made_conversations(random.Random(6))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(5)
    out = [tuple(r) for r in pt.prefix_trie(df).collect()]
    assert sorted(out, key=str) == plain_trie(rows)


def test_no_conversations(spark):
    assert pt.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    # Made-up turns.
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "assistant", "b"), (2, 0, "user", "x"), (1, 2, "user", "c")]
    got = pt.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), "conv_id").collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {
        1: [("", "a"), ("assistant", "b"), ("user", ""), ("user", "c"), ("user", "c")], 2: [("user", "x")]
    }
