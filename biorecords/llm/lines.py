"""Line deduplication: runs of lines, and single long or common lines, that occurred before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biorecords.llm.repeats import keyed, merged, repeated_windows
from biorecords.llm.storage import stored
from biorecords.llm.tokens import NOT_NEWLINE, mix, signed, slices, words

# Lines in a run that counts as repeated.
RUN_LINES = 2
# A line of this many bytes, about eight words, doesn't repeat by chance, so it counts alone.
LONG_LINE = 40
# So does a shorter one that this many rows have: a menu entry or a closing phrase.
COMMON_ROWS = 200


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with its place, whether it is long, and whether it is the first of its kind in its text."""
    for rows in slices(batches):
        found = words(rows["text"], NOT_NEWLINE)
        lines = found.hashes()
        text = np.repeat(np.arange(len(found.counts)), found.counts)
        new = np.zeros(len(lines), np.int64)
        new[np.unique(mix(lines + mix(text.astype(np.uint64))), return_index=True)[1]] = 1
        yield pa.RecordBatch.from_arrays(
            [
                rows["doc_id"].take(pa.array(text)),
                rows["text_hash"].take(pa.array(text)),
                signed(lines),
                pa.array((np.arange(len(lines)) - found.bounds[text]).astype(np.int32)),
                pa.array(found.stop - found.start >= LONG_LINE),
                pa.array(new),
            ],
            names=["doc_id", "text_hash", "line", "start", "long", "new"],
        )


def _single_lines(parts: DataFrame) -> DataFrame:
    """Long or common lines that also occur earlier: `(doc_id, text_hash, single)` with an array of their places."""
    parts = parts.where("doc_id IS NOT NULL")
    id_type = parts.schema["doc_id"].dataType.simpleString()
    lines = parts.mapInArrow(_lines, f"doc_id {id_type}, text_hash long, line long, start int, long boolean, new long")
    place = F.struct("doc_id", "start")
    repeated = lines.groupBy("line").agg(F.min(place).alias("lo"), F.max(place).alias("hi"), F.max("long").alias("long"), F.sum("new").alias("rows"))
    repeated = stored(repeated.where((F.col("lo") < F.col("hi")) & (F.col("long") | (F.col("rows") >= COMMON_ROWS))).select("line", "lo"), "repeated-lines")
    later = lines.select("doc_id", "text_hash", "line", "start").join(repeated, "line").where(F.col("lo") < place)
    return later.groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("single"))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            total, removed, kept = [], [], []
            for text, spans, single in zip(rows["text"].cast(pa.binary()), rows["spans"], rows["single"]):
                text = text.as_py()
                lines = (text or b"").split(b"\n")
                filled = [i for i, line in enumerate(lines) if line]
                start, stop = merged(spans, window, len(filled))
                gone = {filled[i] for a, b in zip(start.tolist(), stop.tolist()) for i in range(a, b)}
                gone.update(filled[i] for i in single.as_py() or ())
                total.append(len(filled))
                removed.append(len(gone))
                kept.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            yield pa.RecordBatch.from_arrays(
                [
                    rows["row"],
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["row", "n_lines", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`(row, n_lines, n_removed, kept_text)` for each row of `docs`; `row` holds all its columns.

    A line goes if a run of `run_lines` lines around it occurs in a document with a smaller doc_id, or further
    up in its own. One line is enough if it has LONG_LINE bytes or if COMMON_ROWS rows have it. Only lines with characters count, and they must match exactly; empty lines neither break a
    run nor go. Null texts stay null. A row without doc_id stays whole and takes nothing from others; exact
    repeats of a row count as one document.
    """
    parts = keyed(docs, doc_id, text)
    spans = repeated_windows(parts, NOT_NEWLINE, run_lines, 1, within=True)
    found = spans.join(_single_lines(parts), ["doc_id", "text_hash"], "full")
    whole = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    schema = f"row {whole.schema['row'].dataType.simpleString()}, n_lines long, n_removed long, kept_text string"
    joined = whole.join(found, ["doc_id", "text_hash"], "left")
    return joined.select("row", F.col("row")[text].alias("text"), "spans", "single").mapInArrow(_cut(run_lines), schema)
