"""Exact substring deduplication: passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from biorecords.llm.repeats import keyed, merged, repeated_windows
from biorecords.llm.tokens import NOT_SPACE, slices

# Words in a passage that counts as repeated, and in a seed.
PASSAGE_WORDS, SEED_WORDS = 50, 8


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            out = []
            for text, spans in zip(rows["text"].cast(pa.binary()), rows["spans"]):
                found = (text.as_py() or b"").split()
                start, stop = merged(spans, window, len(found))
                kept, at = [], 0
                for a, b in zip(start.tolist(), stop.tolist()):
                    kept += found[at:a]
                    at = b
                kept += found[at:]
                repeats = [{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist())]
                out.append((len(found), len(found) - len(kept), b" ".join(kept), repeats))
            total, removed, kept, repeats = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "repeats"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = PASSAGE_WORDS, seed: int = SEED_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`(doc_id, n_words, n_removed, kept_text, repeats)` for each row of `docs`.

    A word goes if a window of `window` words around it also occurs in a document with a smaller doc_id,
    whatever happens to that document. `repeats` lists the maximal runs of such words, `stop` exclusive, and
    `kept_text` has the other words joined by single spaces. Words are separated by ASCII white space.

    Null and empty texts have no words. A row without doc_id stays whole and takes nothing from others; rows
    that repeat a doc_id do not count as earlier than one another. Other columns of `docs` are ignored.
    """
    docs = keyed(docs, doc_id, text)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_windows(docs, NOT_SPACE, window, seed, within=False)
    return docs.join(spans, ["doc_id", "text_hash"], "left").mapInArrow(
        _cut(window),
        f"doc_id {id_type}, n_words long, n_removed long, kept_text string, repeats array<struct<start:long,stop:long>>",
    )
