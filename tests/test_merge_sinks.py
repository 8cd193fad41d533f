import json

import pytest

from biorecords.operators.merge import merge_by_id


def test_merge_defaults_and_order(spark):
    a = spark.createDataFrame([("1", ("x", ["I"]))], "id string, a struct<v:string,issues:array<string>>")
    b = spark.createDataFrame([("2", (5,))], "id string, b struct<n:int>")
    m1 = sorted(map(lambda r: r.asDict(recursive=True), merge_by_id({"a": a, "b": b}).collect()), key=str)
    m2 = sorted(map(lambda r: r.asDict(recursive=True), merge_by_id({"b": b, "a": a}).collect()), key=str)
    assert m1 == m2
    by_id = {r["id"]: r for r in m1}
    assert by_id["2"]["a"] == {"v": None, "issues": []}
    assert by_id["1"]["b"] == {"n": None}


def test_merge_repeated_id_fails(spark):
    a = spark.createDataFrame([("1", ("x",)), ("1", ("y",))], "id string, a struct<v:string>")
    with pytest.raises(Exception, match="duplicate id '1' in aspect 'a'"):
        merge_by_id({"a": a}).collect()
