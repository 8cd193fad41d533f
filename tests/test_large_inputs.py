"""Cases that used to depend on the size of the input: long chains, repeated ids and rows without an id."""

import pytest
from pyspark.sql import functions as F

from biorecords.interpret.location import interpret_location
from biorecords.interpret.multimedia import interpret_multimedia
from biorecords.interpret.taxonomy import interpret_taxonomy
from biorecords.operators.clusters import cluster_points
from biorecords.operators.components import connected_components
from biorecords.operators.taxon_graph import resolve_synonyms
from biorecords.plans import loads, reports
from biorecords.plans.estimates import stratified_sample


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_a_transect_of_many_cells_is_one_cluster(spark):
    rows = [(f"r{i:04d}", "s", 10.0, 20 + i * 0.0009) for i in range(150)] + [("far", "s", 50.0, 20.0)]
    df = spark.createDataFrame(rows, "id string, species string, lat double, lon double")
    got = {r.id: r.cluster_id for r in cluster_points(df, ["species"], "lat", "lon", 0.001).collect()}
    assert got == {r[0]: "r0000" for r in rows[:-1]} | {"far": "far"}


def test_synonyms_that_lead_back(spark):
    rows = [(1, 1), (2, 3), (3, 2), (4, 2), (5, 6), (6, None), (7, 99)]
    out = {r.taxonKey: r for r in resolve_synonyms(spark.createDataFrame(rows, "taxonKey long, acceptedKey long")).collect()}
    assert {k: (r.resolvedKey, r.steps, r.cyclic, r.broken) for k, r in out.items()} == {
        1: (None, 1, True, False), 2: (None, 2, True, False), 3: (None, 2, True, False), 4: (None, 3, True, False),
        5: (6, 1, False, False), 7: (None, 1, False, True),
    }


def test_repeated_and_missing_ids_keep_their_aspects(spark, data_dir):
    taxa = spark.read.parquet(f"{data_dir}/sf0.001/taxon_backbone.parquet")
    countries = spark.read.parquet(f"{data_dir}/sf0.001/country_polygons.parquet")
    name = taxa.where("rank = 'SPECIES' AND acceptedKey IS NULL").first().canonicalName
    rows = [("a", name, "1", "2"), ("a", None, "3", "4"), (None, name, "5", "6")]
    df = spark.createDataFrame(rows, "id string, scientificName string, decimalLatitude string, decimalLongitude string")
    taxon = {(r.id, r.scientificName): r.taxon for r in interpret_taxonomy(df, taxa).collect()}
    assert len(taxon) == 3 and taxon[None, name].canonicalName == name
    assert taxon["a", None].classification is None and taxon["a", None].issues == []
    located = [(r.id, r.location.latitude) for r in interpret_location(df, countries).collect()]
    assert sorted(located, key=str) == [("a", 1.0), ("a", 3.0), (None, 5.0)]


def test_media_row_without_identifier_is_an_issue(spark):
    ext = "array<struct<identifier:string,format:string,title:string,license:string>>"
    rows = [(1, [(None, "image/png", None, None)], None), (2, [], "http://a.org/x.png; "), (3, [("http://a.org/x.png", None, None, None)], None)]
    df = spark.createDataFrame(rows, f"id int, ext_multimedia {ext}, associatedMedia string")
    got = {r.id: r.multimedia for r in interpret_multimedia(df).collect()}
    assert got[1].issues == ["MEDIA_URI_INVALID"] and got[1]["items"] == []
    assert got[2].issues == got[3].issues == [] and len(got[2]["items"]) == 1


def test_filtered_media_items_are_sorted_once_per_record(spark):
    ext = "array<struct<identifier:string,format:string,title:string,license:string>>"
    rows = [(1, [(f"http://a.org/{i % 200}.png", None, None, None) for i in range(400)], None), (2, [], None)]
    df = spark.createDataFrame(rows, f"id int, ext_multimedia {ext}, associatedMedia string")
    found = interpret_multimedia(df).where(F.size("multimedia.items") > 0).select("id", F.explode("multimedia.items.identifier").alias("link"))
    assert sorted((r.id, r.link) for r in found.collect()) == sorted((1, f"http://a.org/{i}.png") for i in range(200))
    # Sorting anew for each item would make the work grow with the square of a record's links.
    assert "true)[" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_every_stratum_is_sampled(spark):
    df = spark.range(900).select(F.col("id").cast("string"), F.when(F.col("id") < 880, "big").otherwise("small").alias("s"))
    got = {r.s: r["count"] for r in stratified_sample(df, "s", 25, seed=1, oversample=0.01).groupBy("s").count().collect()}
    assert got == {"big": 25, "small": 20}


def test_shared_media_identifiers_sorts_links_once_per_record(spark, base):
    plan = reports.shared_media_identifiers(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "true)[" not in plan


def test_render_documents_sorts_links_once_per_record(spark, base):
    plan = loads.render_documents(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "true)[" not in plan


def test_media_format_summary_sorts_links_once_per_record(spark, base):
    plan = reports.media_format_summary(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "sort_array(" in plan and "true)[" not in plan
