import glob
import os

import pyarrow.parquet as pq
import pytest

from biorecords.sinks import delivery


def test_a_stopped_delivery_resumes_where_it_was(spark, tmp_path, monkeypatch):
    rows = [(i, 2, f"body {i}\n") for i in range(40)]
    batches = spark.createDataFrame(rows, "batch_id long, n_docs int, body string").repartition(3)
    folder, acks = str(tmp_path / "index"), str(tmp_path / "acks")
    os.mkdir(folder)

    def sender(refused):
        def send(body):
            number = body.split()[1]
            if number in refused:
                raise ConnectionError("refused")
            with open(f"{folder}/{number}", "a") as f:
                f.write(body)

        return send

    with pytest.raises(Exception, match="refused"):
        delivery.deliver(batches, sender({"7", "20", "33"}), acks)
    known = {r.batch_id for r in delivery.acknowledged(spark, acks).collect()}
    assert known == {int(f) for f in os.listdir(folder)} and 0 < len(known) < 40
    delivery.deliver(batches, sender(set()), acks)
    delivery.deliver(batches, sender({str(i) for i in range(40)}), acks)
    assert sorted(r.batch_id for r in delivery.acknowledged(spark, acks).collect()) == list(range(40))
    # Nothing was sent twice.
    assert {f: open(f"{folder}/{f}").read() for f in os.listdir(folder)} == {str(i): f"body {i}\n" for i in range(40)}
