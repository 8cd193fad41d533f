"""The loads and reports over a few made-up records, against results worked out by hand."""

import datetime as dt
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from biorecords.plans import loads, pipelines, reports
from biorecords.plans.common import AS_OF
from sample_tables import PHOTO, RECORDS


def _documents(df):
    return {r.id: json.loads(r.json) for r in df.collect()}


def _full_document():
    """What the full load makes of r1."""
    row = RECORDS[0]
    ranks = [("KINGDOM", "Plantae"), ("CLASS", "Rosa"), ("GENUS", "Redus"), ("SPECIES", "Redus widget")]
    return {
        "id": "r1",
        "basic": {"basisOfRecord": "PRESERVED_SPECIMEN", "sex": "MALE", "establishmentMeans": "INTRODUCED", "typeStatus": "HOLOTYPE", "individualCount": 3, "issues": []},
        "temporal": {"eventStart": "2001-02-03", "eventEnd": "2001-02-03", "precision": "DAY", "year": 2001, "month": 2, "day": 3, "issues": []},
        "location": {"latitude": 5.0, "longitude": 5.0, "countryCode": "AA", "elevation": 150.0, "uncertaintyMeters": 5.0, "issues": ["COUNTRY_DERIVED"]},
        "taxon": {"taxonKey": 2, "acceptedKey": 2, "canonicalName": "Redus widget", "rank": "SPECIES", "matchType": "EXACT",
                  "classification": [{"rank": r, "name": n} for r, n in ranks], "issues": []},
        "multimedia": {"items": [{"identifier": PHOTO, "type": "StillImage", "format": "image/jpeg"}], "issues": []},
        "measurement": {"items": [{"type": "Mass", "value": "4", "unit": "G", "numericValue": 4.0}, {"type": "mass", "value": "2", "unit": "g", "numericValue": 2.0}], "issues": []},
        "issues": ["COUNTRY_DERIVED"],
        "verbatim": {
            "core": {k: v for k, v in row.items() if k != "id"},
            "extensions": {"multimedia": [], "measurement": [
                {"measurementType": "Mass ", "measurementValue": "4", "measurementUnit": "G"}, {"measurementType": "mass", "measurementValue": "2", "measurementUnit": "g"}]},
        },
    }


def _without(document, aspects):
    """The document that a load without some aspects makes of the same record."""
    out = {k: v for k, v in document.items() if k not in aspects}
    out["issues"] = sorted({i for v in out.values() if isinstance(v, dict) for i in v.get("issues", [])})
    if "measurement" in aspects:
        out["verbatim"] = {**out["verbatim"], "extensions": {"multimedia": document["verbatim"]["extensions"]["multimedia"]}}
    return out


def test_documents_of_the_three_loads(spark, base):
    full = _documents(loads.measurement_index_load(spark, base))
    assert set(full) == {"r1", "r2", "r3", "r4", "r5"}
    assert full["r1"] == _full_document()
    empty, listed = {"issues": []}, {"items": [], "issues": []}
    assert full["r4"] == {
        "id": "r4", "basic": empty, "temporal": empty, "location": empty, "taxon": empty, "multimedia": listed, "measurement": listed, "issues": [],
        "verbatim": {"core": {"dataset_key": "d2"}, "extensions": {"multimedia": [], "measurement": []}},
    }
    assert full["r2"]["issues"] == ["COUNTRY_MISMATCH", "MEDIA_URI_INVALID"]
    assert full["r3"]["issues"] == ["BASIS_OF_RECORD_INVALID", "COUNTRY_DERIVED", "SEX_INVALID"]
    standard = _documents(loads.standard_index_load(spark, base))
    assert standard == {k: _without(d, {"measurement"}) for k, d in full.items()}
    serviceless = _documents(loads.serviceless_index_load(spark, base))
    assert serviceless == {k: _without(d, {"measurement", "location", "taxon"}) for k, d in full.items()}
    # Merged aspects leave out the basic aspect of records that state no basis of record.
    rendered = _documents(loads.render_documents(spark, base))
    assert set(rendered) == {"r1", "r2", "r3", "r5"} and rendered["r2"]["basic"] == empty
    assert [rendered[k] for k in ("r1", "r3")] == [serviceless[k] for k in ("r1", "r3")]
    upserted = {r.id: r for r in loads.incremental_index_upsert(spark, base).collect()}
    assert {k: json.loads(r.json) for k, r in upserted.items()} == full | {"old": {}}


def test_an_archive_becomes_a_document_table(spark, base, tmp_path):
    terms = ["id", "dataset_key", "scientificName", "eventDate", "decimalLatitude", "decimalLongitude"]
    line = lambda cells: "\t".join(c or "" for c in cells) + "\n"
    folder = tmp_path / "archive"
    folder.mkdir()
    (folder / "core.txt").write_text("made up\n" + line(terms) + "".join(line(r.get(t) for t in terms) for r in RECORDS[:4]))
    (folder / "media.txt").write_text(f"coreid\tidentifier\nr1\t{PHOTO}\n")

    def table(tag, kind, file, key, cols, header):
        fields = "".join(f'<field index="{i}" term="http://e.org/{c}"/>' for i, c in enumerate(cols) if i)
        return (f'<{tag} rowType="http://e.org/{kind}" fieldsTerminatedBy="\\t" linesTerminatedBy="\\n" fieldsEnclosedBy="" ignoreHeaderLines="{header}">'
                f'<files><location>{file}</location></files><{key} index="0"/>{fields}</{tag}>')

    meta = table("core", "Occurrence", "core.txt", "id", terms, 2) + table("extension", "Multimedia", "media.txt", "coreid", ["coreid", "identifier"], 1)
    (folder / "meta.xml").write_text(f"<archive>{meta}</archive>")
    with zipfile.ZipFile(tmp_path / "archive.zip", "w") as z:
        for f in folder.iterdir():
            z.write(f, f.name)
    vocab, countries, taxa = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("term_vocabulary", "country_polygons", "taxon_backbone"))
    index_one = lambda path, target: _documents(pipelines.index_archive(spark, str(path), f"{tmp_path}/{target}", vocab, countries, taxa, AS_OF))
    from_folder = index_one(folder, "a")
    assert set(from_folder) == {"r1", "r2", "r3", "r4"} and "measurement" not in from_folder["r1"]
    for aspect in ("temporal", "taxon", "multimedia"):
        assert from_folder["r1"][aspect] == _full_document()[aspect]
    assert from_folder["r1"]["location"] == {"latitude": 5.0, "longitude": 5.0, "countryCode": "AA", "issues": ["COUNTRY_DERIVED"]}
    assert index_one(tmp_path / "archive.zip", "b") == from_folder
    with pytest.raises(FileExistsError):
        index_one(folder, "a")
    (folder / "media.txt").unlink()
    with pytest.raises(FileNotFoundError):
        index_one(folder, "c")


DAY = dt.date(2001, 2, 3)


def test_reports_of_terms_and_sizes(spark, base):
    filled = {(r.dataset_key, r.term): (r.records, r.filled, r.share) for r in reports.term_completeness_by_dataset(spark, base).collect()}
    assert filled["d1", "scientificName"] == (3, 3, 1.0) and filled["d2", "sex"] == (2, 1, 0.5) and filled["d2", "lifeStage"] == (2, 0, 0.0)
    verbatim = {(r.id, r.term): r.value for r in loads.verbatim_records(spark, base).collect()}
    assert verbatim == {(r["id"], t): v for r in RECORDS[:5] for t, v in r.items() if t != "id"}
    sizes = {r.dataset_key: r for r in reports.document_size_by_dataset(spark, base).collect()}
    bytes_of = [len(r.json.encode()) for r in loads.measurement_index_load(spark, base).where("id IN ('r2', 'r4')").collect()]
    assert (sizes["d2"].documents, sizes["d2"].total_bytes, sizes["d2"].max_bytes, sizes["d2"].over_limit) == (2, sum(bytes_of), max(bytes_of), 0)
    nested = {r.id: ([m.measurementValue for m in r.ext_measurement], len(r.ext_multimedia)) for r in loads.attach_extensions_job(spark, base).collect()}
    assert nested == {"r1": (["4", "2"], 0), "r2": ([], 2), "r3": (["x"], 0), "r4": ([], 0), "r5": ([], 0)}


def test_decimal_places(spark):
    texts = {"12": 0, "12.00": 0, "1.2e1": 0, "12.50": 1, "-0.125": 3, "1200e-2": 0, "5e-3": 3, "0.0": 0, ".5": 1, "1e-3000000000": 10**9, "1e99999999999999999999": 0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in df.select("t", reports.decimal_places(F.col("t")).alias("n")).collect()} == texts


def test_reporting_rate_counts_visits_that_missed_the_species(spark, base, tmp_path):
    # Two species in one cell on two days of 2001, one of them on a single day; a second cell has neither.
    sightings = [("a", "Redus widget", "2001-05-01"), ("b", "Bluus bird", "2001-05-01"), ("c", "Bluus bird", "2001-05-02"), ("d", "Bluus bird", "2001-05-02")]
    old = spark.read.parquet(f"{base}/occurrence_raw.parquet")
    new = spark.createDataFrame([(*s, "5", "5") for s in sightings], "id string, scientificName string, eventDate string, decimalLatitude string, decimalLongitude string")
    old.limit(0).unionByName(new, allowMissingColumns=True).write.parquet(f"{tmp_path}/occurrence_raw.parquet")
    for t in ("country_polygons", "taxon_backbone"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    assert {tuple(r) for r in reports.species_reporting_rate(spark, str(tmp_path)).collect()} == {(2, 2001, 2, 1, 0.5), (6, 2001, 2, 2, 1.0)}
