import datetime as dt

import pytest
from pyspark.sql import functions as F

from biorecords.interpret.basic import interpret_basic
from biorecords.interpret.measurement import interpret_measurement
from biorecords.interpret.multimedia import interpret_multimedia
from biorecords.interpret.temporal import interpret_temporal

AS_OF = "2025-01-01"


def _one(spark, schema, rows, fn, aspect):
    df = spark.createDataFrame(rows, schema)
    return [r[aspect] for r in fn(df).orderBy("id").collect()]


def test_basic_terms_and_counts(spark):
    rows = [
        ("1", "preserved specimen", "7.5"),
        ("2", "???", "-3"),
        ("3", " Preserved-Specimen ", "99999999999"),
        ("4", None, "0"),
        ("5", "", "+12"),
    ]
    got = _one(spark, "id string, basisOfRecord string, individualCount string", rows, interpret_basic, "basic")
    assert got[0]["basisOfRecord"] == "PRESERVED_SPECIMEN" and got[0]["individualCount"] is None
    assert got[0]["issues"] == ["INDIVIDUAL_COUNT_INVALID"]
    assert got[1]["basisOfRecord"] is None
    assert got[1]["issues"] == ["BASIS_OF_RECORD_INVALID", "INDIVIDUAL_COUNT_INVALID"]
    assert got[2]["basisOfRecord"] == "PRESERVED_SPECIMEN"
    assert got[2]["issues"] == ["INDIVIDUAL_COUNT_INVALID"]
    assert got[3]["individualCount"] == 0 and got[3]["issues"] == []
    assert got[4]["basisOfRecord"] is None and got[4]["individualCount"] == 12 and got[4]["issues"] == []


@pytest.mark.parametrize(
    "event, year, expect",
    [
        ("2000-02", None, (dt.date(2000, 2, 1), dt.date(2000, 2, 29), "MONTH", 2000, 2, None, [])),
        ("2001-02-03T23:30:00-05:00", None, (dt.date(2001, 2, 3), dt.date(2001, 2, 3), "DAY", 2001, 2, 3, [])),
        ("2001-02-30", None, (None, None, None, None, None, None, ["DATE_INVALID"])),
        ("2002/2001", None, (None, None, None, None, None, None, ["DATE_INVALID"])),
        ("2001-02-03", "1900", (dt.date(2001, 2, 3), dt.date(2001, 2, 3), "DAY", 2001, 2, 3, ["DATE_MISMATCH"])),
        ("2001/2002", None, (dt.date(2001, 1, 1), dt.date(2002, 12, 31), "RANGE", None, None, None, [])),
        ("03/02/2001", "2001", (dt.date(2001, 1, 1), dt.date(2001, 12, 31), "YEAR", 2001, None, None, ["DATE_INVALID"])),
        ("1500", None, (None, None, None, None, None, None, ["DATE_UNLIKELY"])),
        (None, None, (None, None, None, None, None, None, [])),
    ],
)
def test_temporal_cases(spark, event, year, expect):
    rows = [("1", event, year)]
    got = _one(spark, "id string, eventDate string, year string", rows, lambda d: interpret_temporal(d, AS_OF), "temporal")[0]
    assert (got["eventStart"], got["eventEnd"], got["precision"], got["year"], got["month"], got["day"],
            got["issues"]) == expect


def test_multimedia_dedup_and_invalid(spark):
    ext = [("https://x.org/a.JPG", None, "t", None, None), ("https://x.org/a.JPG", "image/png", None, None, None),
           ("not a url", None, None, None, None)]
    df = spark.createDataFrame(
        [("1", "https://x.org/a.JPG | ftp://h/s.mp3", ext)],
        "id string, associatedMedia string, ext_multimedia array<struct<identifier:string,format:string,"
        "title:string,license:string,creator:string>>",
    )
    m = interpret_multimedia(df).first()["multimedia"]
    ids = [i["identifier"] for i in m["items"]]
    assert ids == ["ftp://h/s.mp3", "https://x.org/a.JPG"]
    assert m["items"][0]["format"] == "audio/mpeg" and m["items"][0]["type"] == "Sound"
    assert m["items"][1]["format"] == "image/jpeg" and m["items"][1]["title"] is None
    assert m["issues"] == ["MEDIA_URI_INVALID"]


def test_measurement_facts_and_empties(spark):
    ext = [("colour", "brown", None, "unknown"), (None, " ", None, None), ("mass", "1,5", "g", "2001"),
           ("mass", "2.5e1", "g", "2001-02")]
    df = spark.createDataFrame(
        [("1", ext)],
        "id string, ext_measurement array<struct<measurementType:string,measurementValue:string,"
        "measurementUnit:string,measurementDeterminedDate:string>>",
    )
    m = interpret_measurement(df).first()["measurement"]
    assert [(i["type"], i["value"], i["numericValue"]) for i in m["items"]] == [
        ("colour", "brown", None), ("mass", "1,5", None), ("mass", "2.5e1", 25.0)]
    assert m["items"][2]["determinedDate"] == dt.date(2001, 2, 1)
    assert m["issues"] == ["MEASUREMENT_DATE_INVALID", "MEASUREMENT_EMPTY"]


def test_any_text_keeps_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.text(max_size=12), min_size=1, max_size=6))
    def check(values):
        rows = [(str(i), v, v, v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "id string, eventDate string, individualCount string, sex string")
        out = interpret_temporal(interpret_basic(df), AS_OF)
        assert out.select(F.col("temporal.issues"), F.col("basic.issues")).count() == len(values)

    check()
