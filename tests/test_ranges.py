import math
import random

import numpy as np

from biorecords.operators.isolation import isolated_points
from biorecords.operators.ranges import convex_hull, polygon_area, range_sizes

SCHEMA = "id string, species long, lat double, lon double, x int"


def distance(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_isolated_points_equal_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    rows = [(1, 0, 180.0), (1, 0, -180.0), (2, 0, 179.0), (2, 0, -179.5), (3, 90.0, 10.0), (3, 88.0, -170.0), (4, -90.0, 0.0), (4, -89.9, 77.0), (4, 60.0, 5.0),
            (5, 10.0, 10.0), (6, 10.0, 20.0), (6, -10.0, -160.0), (7, 1.0, 1.0), (7, 1.0, 1.0), (None, 5.0, 5.0), (8, None, 5.0), (8, 3.0, 3.0)]
    rows += [(20 + i % 5, math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(300)]
    rows += [(9, rng.gauss(50, 3), rng.gauss(10, 3)) for _ in range(400)] + [(9, -40.0, 100.0), (9, -43.0, 104.0), (9, 20.0, -60.0)]
    rows = [(f"r{i}", s, None if a is None else float(a), o, 1) for i, (s, a, o) in enumerate(rows)]
    want = {}
    for i, s, a, o, _ in rows:
        others = [distance((a, o), (c, d)) for j, t, c, d, _ in rows if s is not None and t == s and j != i and None not in (a, c)]
        if others and min(others) > 500:
            want[i, s] = min(others)
    out = isolated_points(spark.createDataFrame(rows, SCHEMA).repartition(5), "species", "lat", "lon", 500.0).collect()
    got = {(r.id, r.species): r.nearest_km for r in out}
    assert got.keys() == want.keys() and len(got) == len(out) > 20
    assert all(abs(got[k] - want[k]) < 1e-3 for k in want)


def plain_area(points):
    """Half the cross products over all edges that have every point on their left."""
    total = 0.0
    for a in points:
        for b in points:
            if a != b and all((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) > 0 for c in points if c not in (a, b)):
                total += (a[0] * b[1] - b[0] * a[1]) / 2
    return total


def test_hull_area():
    rng = random.Random(2)
    for n in (3, 7, 40, 130):
        points = [(rng.gauss(0, 50), rng.gauss(9, 5)) for _ in range(n)]
        assert abs(polygon_area(convex_hull(np.array(points + points[:2]))) - plain_area(points)) < 1e-6
    line = np.array([(float(i), 2.0 * i) for i in range(300)])
    assert len(convex_hull(line)) == 2 and len(convex_hull(line[:1])) == 1 and polygon_area(convex_hull(line)) == 0


def test_range_sizes(spark):
    rng = random.Random(3)
    rows = [(1, rng.uniform(-60, 60), rng.uniform(-170, 170)) for _ in range(60)]
    rows += [(2, 10.0, 10.0)] * 4 + [(3, 0.5, float(i)) for i in range(9)] + [(None, 1.0, 1.0), (4, None, 1.0)]
    df = spark.createDataFrame([(str(i), *r, 1) for i, r in enumerate(rows)], SCHEMA).repartition(6)
    out = {r.species: (r.records, r.eoo_km2, r.aoo_km2) for r in range_sizes(df, "species", "lat", "lon").collect()}
    flat = [(6371.0072 * math.radians(o), 6371.0072 * math.sin(math.radians(a))) for s, a, o in rows if s == 1]
    squares = {(x // 2, y // 2) for x, y in flat}
    assert out.keys() == {1, 2, 3}
    assert out[1][0] == 60 and out[1][2] == 4 * len(squares) and abs(out[1][1] / plain_area(flat) - 1) < 1e-9
    assert out[2] == (4, 0.0, 4.0) and out[3] == (9, 0.0, 36.0)
