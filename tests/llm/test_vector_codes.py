import math
import random

import numpy as np
import pytest

from biorecords.llm.vector_codes import encode_vectors, fit_codebooks, nearest

SCHEMA = "vec_id long, embedding array<float>, codes string"


def plain(rows, parts, entries, rounds, steps):
    """Lloyd's method over whole numbers, one comparison after the other."""
    kept = [(i, [math.floor(np.float32(x) * steps) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    kept = [r for r in kept if len(r[1]) == parts * width]
    cut = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [c[:entries] for c in cut]

    def assign(p):
        away = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in books[p]] for x in cut[p]]
        return [(d.index(min(d)), min(d)) for d in away]

    for _ in range(rounds):
        for p in range(parts):
            near = [i for i, _ in assign(p)]
            groups = [[x for x, i in zip(cut[p], near) if i == e] for e in range(len(books[p]))]
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, books[p])]
    final = [assign(p) for p in range(parts)]
    return books, sorted((str(i), [f[n][0] for f in final], sum(f[n][1] for f in final)) for n, (i, _) in enumerate(kept))


@pytest.mark.parametrize("entries,spread", [(5, 1.0), (16, 0.02), (64, 0.3)])
def test_codes_equal_plain_lloyd(spark, entries, spread):
    rng = random.Random(entries)
    rows = [(i, [rng.gauss(0, spread) for _ in range(8)]) for i in range(300)]
    rows += [(900 + i, rows[i % 3][1]) for i in range(90)]
    rows += [(-1, None), (-2, []), (-3, [1.0] * 7 + [None]), (-4, [math.nan] * 8), (-5, [math.inf] * 8), (500, [0.5] * 4), (None, [0.1] * 8), (7, [0.1] * 8)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    books, coded = plain(rows, 4, entries, 2, 256)
    found = fit_codebooks(df, parts=4, entries=entries, rounds=2)
    assert found.tolist() == books
    got = [(str(r.vec_id), r.codes, r.error) for r in encode_vectors(df, found).collect()]
    assert sorted(got) == coded


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert encode_vectors(none, fit_codebooks(none)).count() == 0


def test_clustered_points_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(4)
    entries = rng.integers(-1000, 1000, (2, 32, 3))
    points = np.repeat(entries, 64, axis=1) + rng.integers(-2, 3, (2, 2048, 3))
    tree, *runs = nearest(points, entries)
    assert sum((stop - start).max(initial=0) >= 16 for _, start, stop, _ in runs) > 0
    best = np.square(points[:, :, None] - entries[:, None]).sum(3).argmin(2)
    for part, start, stop, entry in runs:
        for p, a, b, e in zip(part, start, stop, entry):
            assert (best[p, tree.order[p, a:b]] == e).all()
