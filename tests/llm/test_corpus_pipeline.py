import random

import corpus_pipeline
from biorecords.llm.storage import stored


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"w{rng.randrange(90_000)}" for _ in range(n))
    item, near, line = fresh(40), fresh(120).split(), fresh(12)
    texts = {i: fresh(60) for i in range(20)}
    texts |= {30: " ".join(near), 31: " ".join([*near[:-2], "other", "end"]), 32: "too short", 33: fresh(30) + "\n" + item}
    texts |= {40: f"{fresh(20)}\n{line}\nsecond line\n{fresh(9)}", 41: f"{fresh(30)}\n{line}\nsecond line", 42: texts[3] + "\n" + texts[4], 43: texts[3] + "\n" + texts[4]}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(50, None, None, None, None), (None, fresh(50), "en", "s", 1)]
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        after[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "piece encoding" or docs.columns == columns
    assert set(after["quality rules"]) == {*texts, None} - {32}
    lines = after["line dedup"]
    assert 43 not in lines and "second line" in lines[40].text and "second line" not in lines[41].text
    assert lines[41].n_chars == len(lines[41].text)
    assert set(lines) - set(after["near dedup"]) == {31}
    assert set(after["near dedup"]) - set(after["decontamination"]) == {33}
    assert all(r.ids and r.exact for r in after["piece encoding"].values())
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert all(stage(spark, empty, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
