import math
import random

import pytest
from pyspark.sql import functions as F

from biorecords.interpret import location, taxonomy
from biorecords.interpret.location import interpret_location
from biorecords.interpret.taxonomy import interpret_taxonomy
from biorecords.operators import geocode, taxon_match
from biorecords.operators.geocode import geocode_points
from biorecords.operators.taxon_match import match_forms, with_canonical_form

RINGS = "array<array<struct<lon:double,lat:double>>>"


def _box(x0, y0, x1, y1):
    return [(float(x0), float(y0)), (float(x1), float(y0)), (float(x1), float(y1)), (float(x0), float(y1)),
            (float(x0), float(y0))]


def _countries(spark):
    # Made-up boundaries: AA holds a hole filled by the small country CC; BB sits north of AA.
    rows = [
        ("AA", "Aland", [_box(0, 0, 10, 10), _box(4, 4, 6, 6)]),
        ("CC", "Ceeland", [_box(4, 4, 6, 6)]),
        ("BB", "Beeland", [_box(0, 10, 10, 20)]),
    ]
    return spark.createDataFrame(
        [(c, n, [[{"lon": x, "lat": y} for x, y in ring] for ring in rings]) for c, n, rings in rows],
        f"countryCode string, countryName string, rings {RINGS}",
    )


def test_geocode_holes_and_edges(spark):
    pts = spark.createDataFrame(
        [(1.0, 1.0), (5.0, 5.0), (10.0, 5.0), (0.0, 5.0), (10.0, 5.0), (30.0, 30.0), (4.0, 5.0)],
        "latitude double, longitude double",
    )
    got = {(r["latitude"], r["longitude"]): r["countryCode"] for r in geocode_points(pts, _countries(spark)).collect()}
    assert got[(1.0, 1.0)] == "AA"
    assert got[(5.0, 5.0)] == "CC"      # inside AA's hole
    assert got[(10.0, 5.0)] == "BB"     # shared edge: the country to the north
    assert got[(0.0, 5.0)] == "AA"      # south edge is inside
    assert got[(30.0, 30.0)] is None
    assert got[(4.0, 5.0)] == "CC"      # hole's south edge belongs to the small country
    assert len(got) == 6


@pytest.mark.parametrize("cell", [0.7, 5.0, 100.0])
def test_geocode_equals_a_test_of_all_edges(spark, cell):
    rng = random.Random(3)

    def star(x, y, size, corners):
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
        return [(x + size * rng.uniform(0.3, 1) * math.cos(t), y + size * rng.uniform(0.3, 1) * math.sin(t)) for t in turns]

    shapes = [("AA", [star(0, 0, 9, 300), star(1, 0, 2, 9)]), ("BB", [star(4, 3, 6, 40)]), ("CC", [star(-4, -8, 3, 5), []]), ("DD", [[(-3.0, 1.0), (2.0, 1.0), (2.0, 5.0), (-3.0, 5.0)]])]
    corners = [p for _, rings in shapes for ring in rings for p in ring]
    points = [(rng.uniform(-10, 10), rng.uniform(-12, 10)) for _ in range(1500)] + corners + [(rng.choice(corners)[0], rng.choice(corners)[1]) for _ in range(200)]

    def inside(rings, x, y):
        edges = [(*a, *b) for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])]
        return sum((b > y) != (d > y) and x < (c - a) * (y - b) / (d - b) + a for a, b, c, d in edges) % 2 == 1

    countries = spark.createDataFrame([(c, c, [[{"lon": x, "lat": y} for x, y in r] for r in rings]) for c, rings in shapes + shapes[:1]], f"countryCode string, countryName string, rings {RINGS}")
    got = geocode_points(spark.createDataFrame(points, "longitude double, latitude double"), countries, cell=cell).collect()
    want = {p: min((c for c, rings in shapes if inside(rings, *p)), default=None) for p in points}
    assert {(r.longitude, r.latitude): r.countryCode for r in got} == want


def test_location_rules(spark):
    rows = [
        ("1", "120", "45", None, None),
        ("2", "95", "120", None, None),
        ("3", "NaN", "5", None, None),
        ("4", "0", "0", "aa", None),
        ("5", "1", "1", None, None),
        ("6", "1", "1", "BB", None),
        ("7", "1", "1", "??", "ceeland"),
    ]
    df = spark.createDataFrame(rows, "id string, decimalLatitude string, decimalLongitude string, countryCode string, "
                                     "country string")
    got = {r["id"]: r["location"] for r in interpret_location(df, _countries(spark)).collect()}
    assert (got["1"]["latitude"], got["1"]["longitude"]) == (45.0, 120.0) and "COORDINATE_SWAPPED" in got["1"]["issues"]
    assert got["2"]["latitude"] is None and got["2"]["issues"] == ["COORDINATE_OUT_OF_RANGE"]
    assert got["3"]["latitude"] is None and got["3"]["issues"] == ["COORDINATE_INVALID"]
    assert got["4"]["countryCode"] == "AA" and got["4"]["issues"] == ["COORDINATE_ZERO"]
    assert got["5"]["countryCode"] == "AA" and got["5"]["issues"] == ["COUNTRY_DERIVED"]
    assert got["6"]["countryCode"] == "BB" and got["6"]["issues"] == ["COUNTRY_MISMATCH"]
    assert got["7"]["countryCode"] == "CC" and got["7"]["issues"] == ["COUNTRY_INVALID", "COUNTRY_MISMATCH"]


def _taxa(spark):
    rows = [
        (1, None, None, "Redus", "GENUS", "Plantae", "Redus"),
        (2, 1, None, "Redus widget", "SPECIES", "Plantae", "Redus"),
        (3, 1, None, "Redus widgeta", "SPECIES", "Plantae", "Redus"),
        (4, None, 2, "Redus oldname", "SPECIES", None, "Redus"),
        (5, None, None, "Bluus", "GENUS", "Animalia", "Bluus"),
        (6, 5, None, "Bluus twin", "SPECIES", "Animalia", "Bluus"),
        (7, 5, None, "Bluus twin", "SPECIES", "Animalia", "Bluus"),
    ]
    return spark.createDataFrame(
        rows, "taxonKey long, parentKey long, acceptedKey long, canonicalName string, rank string, kingdom string, "
              "genus string",
    ).withColumns({c: F.lit(None).cast("string") for c in ("phylum", "class", "order", "family")})


def test_taxon_tiers(spark):
    names = ["Redus widget Smith, 1900", "Redus widgex", "Redus sp.", "Zzz qqq", "Redus oldname", "Bluus twin",
             "Redus widgetb", None]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "id string, scientificName string")
    got = {r["id"]: r["taxon"] for r in interpret_taxonomy(df, _taxa(spark)).collect()}
    assert got["0"]["matchType"] == "EXACT" and got["0"]["taxonKey"] == 2 and got["0"]["issues"] == []
    assert got["0"]["classification"][-1]["name"] == "Redus widget"
    assert got["1"]["matchType"] == "FUZZY" and got["1"]["taxonKey"] == 2
    assert got["2"]["matchType"] == "HIGHER_RANK" and got["2"]["taxonKey"] == 1
    assert got["3"]["matchType"] == "NONE" and got["3"]["taxonKey"] is None
    assert got["4"]["taxonKey"] == 4 and got["4"]["acceptedKey"] == 2
    assert got["4"]["classification"][-1] == ("SPECIES", "Redus widget")
    assert got["5"]["matchType"] == "AMBIGUOUS" and got["5"]["taxonKey"] is None
    assert got["6"]["matchType"] == "AMBIGUOUS"      # one edit from two species
    assert got["7"]["matchType"] is None and got["7"]["issues"] == []


def test_fuzzy_matches_equal_a_comparison_with_all_species(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    species = sorted({f"{genus} {word(rng.randrange(1, 6))}" for genus in ("Aba", "Cab") for _ in range(40)})
    forms = sorted({f"{genus} {word(rng.randrange(1, 7))}" for genus in ("Aba", "Cab", "Bbb") for _ in range(60)})

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    ranks = ("kingdom", "phylum", "class", "order", "family", "genus")
    taxa = spark.createDataFrame([(i, None, n, "SPECIES") for i, n in enumerate(species)], "taxonKey long, acceptedKey long, canonicalName string, rank string")
    taxa = taxa.withColumns({r: F.lit(None).cast("string") for r in ranks})
    got = {r.canonicalName: (r.matchType, r.taxonKey) for r in match_forms(spark.createDataFrame([(f,) for f in forms], "canonicalName string"), taxa, 2).collect()}
    for form in forms:
        away = {i: distance(form, n) for i, n in enumerate(species) if n[:3] == form[:3]}
        near = [i for i, d in away.items() if d == min(away.values()) <= 2]
        want = ("NONE", None) if not near else ("AMBIGUOUS", None) if len(near) > 1 else ("EXACT" if away[near[0]] == 0 else "FUZZY", near[0])
        assert got[form] == want, form


def test_lookups_read_records_without_joins_made_since(spark, monkeypatch):
    records = spark.createDataFrame([("a", "Abies alba", "1", "2")], "id string, scientificName string, decimalLatitude string, decimalLongitude string")
    interpreted = records.join(spark.createDataFrame([("a", 1)], "_id string, aspect int"), F.col("id") == F.col("_id"), "left")
    plans = []

    def noted(df, *_, **__):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        raise InterruptedError

    for module, step in ((taxonomy, "materialize"), (taxon_match, "materialize"), (location, "geocode")):
        monkeypatch.setattr(module, step, noted)
    for look_up in (taxonomy.taxon_lookup, location.countries_of_points):
        with pytest.raises(InterruptedError):
            look_up(interpreted, None)
    assert len(plans) == 2 and not any("Join" in p for p in plans)


def test_canonical_form_needs_the_first_two_words_only(spark):
    names = spark.createDataFrame([(" abies alba  Mill.",), ("Abies sp. x",), (" ",), (None,)], "name string")
    forms = with_canonical_form(names, "name", "form").collect()
    assert [r.form for r in forms] == ["Abies alba", "Abies", None, None]


def test_records_are_located_in_place_while_the_polygon_index_is_small(spark, monkeypatch):
    places = [("1", "1"), ("5", "5"), ("0", "0"), ("-0.0", "0"), ("10", "5"), ("30", "30"), ("95", "120"), (None, None)]
    df = spark.createDataFrame([(str(i), *p) for i, p in enumerate(places)], "id string, decimalLatitude string, decimalLongitude string")

    def located():
        return {r.id: r.location for r in interpret_location(df, _countries(spark)).collect()}

    monkeypatch.setattr(geocode, "MAX_BROADCAST_EDGES", 0)
    by_distinct_points = located()
    monkeypatch.undo()
    monkeypatch.setattr(location, "geocode", None)
    in_place = located()
    assert in_place == by_distinct_points
    assert [in_place[str(i)].countryCode for i in range(len(places))] == ["AA", "CC", None, None, "BB", None, None, None]
