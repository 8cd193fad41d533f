import random

import pytest

import biorecords.llm.near_duplicates as nd
from biorecords.operators.components import connected_components


def shingles(text, size):
    w = [x.lower() for x in (text or "").encode().split()]
    return {tuple(w)} if 0 < len(w) < size else {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                label = [label[i] if x == label[j] else x for x in label]
    out = []
    for (i, _), s, own in zip(rows, sets, label):
        ids = [r[0] for r, x in zip(rows, label) if x == own and r[0] is not None]
        name = (min(ids) if ids else None) if s else i
        out.append((i, len(s), name, name is None or i == name))
    return sorted(out, key=str)


def made_texts(rng):
    """Made-up texts: copies, chains of small edits, short texts and rows without id or text."""
    rows = [(500, None), (501, ""), (502, "A b"), (503, "a B"), (504, "a b c"), (None, "a b"), (None, "only here without an id"), (None, None)]
    for g in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 150))]
        for i in range(12):
            rows.append((g * 20 + i, " ".join(words)))
            words = list(words)
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(3000)}"
    rng.shuffle(rows)
    return rows + rows[:4]


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    rows = made_texts(random.Random(block))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int").repartition(6)
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(df, size=4).collect()]
    assert sorted(got, key=str) == brute_force(rows, 4, 80)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (502, 501), (700, 700), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500, 502: 500, 700: 700}
