"""Jobs that write: loads, exports, public documents and rebuilt documents, over made-up records."""

import json

import pytest
from biorecords.plans import loads
from biorecords.plans.common import AS_OF, LOAD_TS


def documents(df):
    return {r.id: json.loads(r.json) for r in df.collect()}


def test_a_load_keeps_an_existing_target(spark, base, tmp_path):
    target = f"{tmp_path}/documents"
    first = documents(loads.serviceless_index_load(spark, base, target))
    with pytest.raises(FileExistsError):
        loads.serviceless_index_load(spark, base, target)
    assert documents(spark.read.parquet(target)) == first
    # A load that was stopped leaves files without the mark of a complete table.
    (tmp_path / "documents" / "_SUCCESS").unlink()
    assert documents(loads.serviceless_index_load(spark, base, target, mode="overwrite")) == first


def test_rejected_rows_and_their_reasons_are_written(spark, base, tmp_path):
    rows = loads.quarantine_rejected_records(spark, base, f"{tmp_path}/q").collect()
    reasons = {r.reason: r.rows for r in spark.read.parquet(f"{tmp_path}/q/reasons").collect()}
    assert reasons == {"BLANK_ID": 1, "CONFLICT": 2, "COPY": 1} and len(rows) == 4


def test_bulk_bodies_are_written_as_one_stream(spark, base, tmp_path):
    batches = loads.bulk_request_export(spark, base, str(tmp_path / "bulk")).collect()
    lines = [r.value for r in spark.read.text(f"{tmp_path}/bulk/bodies").collect()]
    assert sorted(lines) == sorted(line for b in batches for line in b.body.splitlines())
    ids = {json.loads(x)["index"]["_id"] for x in lines if x.startswith('{"index"')}
    assert ids == {"r1", "r2", "r3", "r4", "r5"} and len(lines) == 10
