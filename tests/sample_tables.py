"""A few made-up records and the tables around them, small enough to work results out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from biorecords.plans import loads

RINGS = "array<array<struct<lon:double,lat:double>>>"
PHOTO = "http://m.org/a.jpg"
# r1 has an equal copy, r6 has two that differ, and one row has no id.
RECORDS = [
    dict(id="r1", dataset_key="d1", scientificName="Redus widget", eventDate="2001-02-03", decimalLatitude="5", decimalLongitude="5",
         basisOfRecord="specimen", sex="male", individualCount="3", minimumElevationInMeters="100", maximumElevationInMeters="200",
         coordinateUncertaintyInMeters="5", typeStatus="holotype", establishmentMeans="introduced", associatedMedia=PHOTO),
    dict(id="r2", dataset_key="d2", scientificName="Redus oldname", eventDate="2001-02-03", decimalLatitude="5.0001", decimalLongitude="5",
         countryCode="BB", sex="f", individualCount="2"),
    dict(id="r3", dataset_key="d1", scientificName="Bluus bird", eventDate="1999", decimalLatitude="15", decimalLongitude="5",
         basisOfRecord="nonsense", sex=" ??? "),
    dict(id="r4", dataset_key="d2"),
    dict(id="r5", dataset_key="d1", scientificName="Zzz qqq Smith", eventDate="2001-13", sex="???"),
    dict(id="r6", dataset_key="d1", sex="male"),
    dict(id="r6", dataset_key="d1", sex="female"),
    dict(id=" ", dataset_key="d2"),
]
MEASUREMENTS = [("r1", "mass", "2", "g", None), ("r1", "Mass ", "4", "G", None), ("r3", "mass", "x", None, None), ("zz", "mass", "9", "g", None)]
MEDIA = [("r2", PHOTO, None, "Leaf", None, None), ("r2", None, "image/png", None, None, None)]


def write_tables(spark, root):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    terms = [c for c in loads.RAW_ORDER if c != "ingested_at"]
    rows = [(*[r.get(c) for c in terms], dt.datetime(2026, 1, 1, i)) for i, r in enumerate([*RECORDS, RECORDS[0]])]
    write("occurrence_raw", rows, ", ".join(f"{c} string" for c in terms) + ", ingested_at timestamp")
    write("measurement_raw", MEASUREMENTS, "coreid string, measurementType string, measurementValue string, measurementUnit string, measurementDeterminedDate string")
    write("multimedia_raw", MEDIA, "coreid string, identifier string, format string, title string, license string, creator string")
    write("term_vocabulary", [("basisOfRecord", "specimen", "PRESERVED_SPECIMEN"), ("sex", "male", "MALE"), ("sex", "F", "FEMALE"), ("sex", "female", "FEMALE"),
                              ("typeStatus", "holotype", "HOLOTYPE"), ("establishmentMeans", "introduced", "INTRODUCED")], "field string, alias string, canonical string")

    write("measurement_units", [("g", "kg", 0.001, 0.0), ("t", "kg", 1000.0, 0.0)], "unit string, canonicalUnit string, factor double, offset double")

    def box(south):
        return [[dict(lon=float(x), lat=float(y)) for x, y in ((0, south), (10, south), (10, south + 10), (0, south + 10))]]

    write("country_polygons", [("AA", "Aland", box(0)), ("BB", "Beeland", box(10))], f"countryCode string, countryName string, rings {RINGS}")
    taxa = [
        (1, None, None, "Redus", "GENUS", "Plantae", "Rosa", "Redus"), (2, 1, None, "Redus widget", "SPECIES", "Plantae", "Rosa", "Redus"),
        (3, 1, 2, "Redus oldname", "SPECIES", "Plantae", "Rosa", "Redus"), (5, None, None, "Bluus", "GENUS", "Animalia", None, "Bluus"),
        (6, 5, None, "Bluus bird", "SPECIES", "Animalia", "Aves", "Bluus"),
    ]
    schema = "taxonKey long, parentKey long, acceptedKey long, canonicalName string, rank string, kingdom string, class string, genus string"
    backbone = spark.createDataFrame(taxa, schema).withColumns({c: F.lit(None).cast("string") for c in ("phylum", "order", "family")})
    backbone.write.parquet(f"{root}/taxon_backbone.parquet")
    write("indexed_docs", [("r4", '{"id": "r4"}', dt.datetime(2020, 1, 1)), ("old", "{}", dt.datetime(2020, 1, 1))], "id string, json string, indexed_at timestamp")
