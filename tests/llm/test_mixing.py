import random
from collections import defaultdict

from biorecords.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, key int"


def plain_targets(sizes, weights, share, limit):
    """Deal the words by weight, again and again, and take back what is above a source's limit."""
    target, left, open_sources = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-6 and open_sources:
        total = sum(weights[s] for s in open_sources)
        target |= {s: target[s] + left * weights[s] / total for s in open_sources}
        left = 0.0
        for s in list(open_sources):
            if target[s] >= limit * sizes[s]:
                left += target[s] - limit * sizes[s]
                target[s] = limit * sizes[s]
                open_sources.remove(s)
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), "hot" if i % 3 else rng.choice(["a", "b", "c", None]), "x", 1) for i in range(4000)]
    rows += [(9000, None, "a", "x", 1), (9001, " \t\n", "b", "x", 1), (None, "no id", "b", "x", 1), (9002, "", "wordless", "x", 1), (1, rows[1][1], "hot", "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    weights = {"hot": 1.0, "a": 3.0, "b": 1.0, "c": 2.0, None: 0.5, "wordless": 4.0}
    out = mix_sources(df, spark.createDataFrame(list(weights.items()), "source string, weight double")).collect()
    assert len(out) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
    for r in out:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - plain_targets(sizes, weights, 1.5, 2.0)[r.source]) < 1e-3
    for s, n in taken.items():
        assert abs(n - next(r.target for r in out if r.source == s)) <= 60
    again = mix_sources(df.repartition(3), spark.createDataFrame(list(weights.items()), "source string, weight double")).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_odd_mixes(spark):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mix_sources(spark.createDataFrame([], SCHEMA), weights).count() == 0
    rows = spark.createDataFrame([(1, "one two", "a", "x", 1), (2, "three", "b", "x", 1), (3, None, None, "x", 1)], SCHEMA)
    assert {r.doc_id: (r.target, r.taken) for r in mix_sources(rows, weights).collect()} == {1: (4.0, 4), 2: (0.0, 0), 3: (0.0, 0)}
