import itertools
import random

from pyspark.sql import functions as F

from biorecords.operators.clusters import cluster_points
from biorecords.operators.taxon_graph import resolve_synonyms, subtree_counts, taxon_lineage
from biorecords.plans.estimates import heavy_hitters, stratified_sample


def _taxa(spark):
    rows = [
        (1, None, None, "KINGDOM"), (2, 1, None, "GENUS"), (3, 2, None, "SPECIES"), (4, 2, None, "SPECIES"),
        (10, None, 3, "SPECIES"), (11, None, 10, "SPECIES"),   # chain of two links
        (12, None, 13, "SPECIES"), (13, None, 12, "SPECIES"),  # two synonyms pointing at each other
        (14, None, 99, "SPECIES"),                             # accepted key missing
        (20, 21, None, "GENUS"), (21, 20, None, "GENUS"),      # parent cycle
        (30, 98, None, "SPECIES"),                             # parent missing
    ]
    return spark.createDataFrame(rows, "taxonKey long, parentKey long, acceptedKey long, rank string")


def test_synonym_chains(spark):
    got = {r["taxonKey"]: tuple(r)[1:] for r in resolve_synonyms(_taxa(spark)).collect()}
    assert got[10] == (3, 1, False, False)
    assert got[11] == (3, 2, False, False)
    assert got[12] == (None, 2, True, False)
    assert got[14] == (None, 1, False, True)
    assert len(got) == 5


def test_lineage_and_subtrees(spark):
    taxa = _taxa(spark)
    lin = {r["taxonKey"]: r for r in taxon_lineage(taxa).collect()}
    assert lin[3]["lineage"] == [1, 2, 3] and lin[3]["depth"] == 2 and lin[3]["root_rank"] == "KINGDOM"
    assert lin[1]["lineage"] == [1] and not lin[1]["cyclic"]
    assert lin[20]["cyclic"] and lin[20]["lineage"] == [21, 20]
    assert lin[30]["lineage"] == [30]
    attached = spark.createDataFrame([(3,), (3,), (4,), (2,), (None,)], "acceptedKey long")
    sub = {r["taxonKey"]: r for r in subtree_counts(taxa, attached).collect()}
    assert (sub[1]["direct_records"], sub[1]["subtree_records"], sub[1]["descendants"]) == (0, 4, 3)
    assert (sub[2]["direct_records"], sub[2]["subtree_records"], sub[2]["descendants"]) == (1, 4, 2)
    assert sub[3]["subtree_records"] == 2 and sub[3]["descendants"] == 0


def test_clusters_match_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    for i in range(120):
        sp = rnd.choice([1, 2])
        lat = round(rnd.uniform(0, 0.01), 4)
        lon = round(rnd.uniform(0, 0.01), 4)
        pts.append((f"r{i:03d}", sp, lat, lon))
    pts.append(("r900", 1, 0.0, 0.0))
    pts.append(("r901", 1, 0.001, 0.001))   # exactly on the link distance, across a corner
    df = spark.createDataFrame(pts, "id string, sp long, lat double, lon double")
    got = {r["id"]: r["cluster_id"] for r in cluster_points(df, ["sp"], "lat", "lon", 0.001).collect()}
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(pts, 2):
        if a[1] == b[1] and abs(a[2] - b[2]) <= 0.001 and abs(a[3] - b[3]) <= 0.001:
            ra, rb = find(a[0]), find(b[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for p in pts:
        members.setdefault(find(p[0]), []).append(p[0])
    expected = {m: min(ms) for ms in members.values() for m in ms}
    assert got == expected


def test_heavy_hitters_bounds(spark):
    names = ["a"] * 500 + ["b"] * 120 + ["c"] * 30 + [f"n{i}" for i in range(2000)]
    random.Random(1).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(4)
    got = {r["name"]: r["count_estimate"] for r in heavy_hitters(df).collect()}
    n = len(names)
    assert set(got) >= {"a", "b"} and "n1" not in got
    assert abs(got["a"] - 500) <= 0.001 * n and abs(got["b"] - 120) <= 0.001 * n


def test_stratified_sample_counts(spark):
    rows = [(f"{s}-{i}", s) for s, m in (("big", 1000), ("mid", 150), ("small", 7)) for i in range(m)]
    df = spark.createDataFrame(rows, "id string, ds string")
    s1 = stratified_sample(df, "ds", 100, seed=42)
    counts = {r["ds"]: r["count"] for r in s1.groupBy("ds").count().collect()}
    assert counts == {"big": 100, "mid": 100, "small": 7}
    s2 = stratified_sample(df, "ds", 100, seed=42)
    assert sorted(r["id"] for r in s1.collect()) == sorted(r["id"] for r in s2.collect())
    assert s1.select(F.countDistinct("id")).first()[0] == 207
