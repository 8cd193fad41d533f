"""Near-duplicate groups of documents: SuperMinHash signatures, banding, exact verification, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biorecords.llm.signatures import SLOTS, band_hashes, shingle_sets, superminhash
from biorecords.llm.storage import stored
from biorecords.llm.tokens import SLICE_BYTES, mix, signed, slices
from biorecords.operators.components import connected_components

_U = np.uint64

# Slots in a band. With 24 bands of 4, two sets with a similarity of 0.8 share none in 3 of a million cases.
BAND_SLOTS = 4
# Standard errors by which a signature may underrate a pair that is still verified.
SLACK = 4.5
# Shingles of a bucket that are compared in one task; larger buckets are compared block by block.
BLOCK_SHINGLES = 1_000_000


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            elements, bounds = shingle_sets(rows["text"], size)
            n = np.diff(bounds)
            sums = np.zeros((2, len(elements) + 1), _U)
            np.cumsum(elements, out=sums[0, 1:])
            np.cumsum(mix(elements + _U(1)), out=sums[1, 1:])
            sums = mix(sums[:, bounds[1:]] - sums[:, bounds[:-1]])
            bands = band_hashes(superminhash(elements, bounds), BAND_SLOTS)
            offsets = np.arange(len(n) + 1, dtype=np.int32) * bands.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    rows["text_hash"],
                    pa.array(n),
                    signed(sums[0] ^ mix(sums[1])),
                    pa.ListArray.from_arrays(pa.array(offsets), signed(bands.reshape(-1))),
                ],
                names=["doc_id", "text_hash", "n_shingles", "node", "bands"],
            )

    return run


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows with equal keys, from rows that are sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links(size: int, percent: int):
    """Links that join the documents of each group, verified on their whole shingle sets."""
    share = percent / 100
    least = SLOTS * share - SLACK * (SLOTS * share * (1 - share)) ** 0.5

    def linked(group: pa.Table) -> list[tuple[int, int]]:
        nodes = group["node"].to_numpy()
        side = group["side"].to_numpy()
        sets, signatures = [], []
        for rows in slices(group.to_batches()):
            elements, bounds = shingle_sets(rows["text"], size)
            sets += [elements[a:b] for a, b in zip(bounds, bounds[1:])]
            signatures.append(superminhash(elements, bounds).astype(np.uint32))
        signatures = np.concatenate(signatures)
        length = np.array([len(s) for s in sets])
        label, out = np.arange(len(nodes)), []
        for i in range(1, len(nodes)):
            other = np.flatnonzero((label[:i] != label[i]) & (side[:i] | side[i] == 3))
            other = other[(signatures[other] == signatures[i]).sum(axis=1) >= least]
            if not len(other):
                continue
            everything = np.concatenate([sets[j] for j in other])
            at = np.minimum(np.searchsorted(sets[i], everything), len(sets[i]) - 1)
            ends = np.cumsum(length[other])
            both = np.add.reduceat((sets[i][at] == everything).astype(np.int64), np.append(0, ends[:-1]))
            for j in other[100 * both >= percent * (length[other] + length[i] - both)]:
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    out.append((nodes[i], nodes[j]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, "block"):
            if pairs := linked(group):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`(doc_id, text_hash, n_shingles, component_id, chosen, kept)` for each row of `docs`.

    Two documents are linked if their sets of `size`-word shingles (ASCII letters in lower case) share at least
    `percent` per cent of their union; linked documents form a component, named by its smallest doc_id, and
    only that document is kept. Equal sets are joined first, so copies cost one comparison in all. Sets that
    share a band meet in its bucket, where all of them are compared, by signature and then in full.

    A text of fewer than `size` words has one shingle, its whole sequence. Null and empty texts have none and
    are linked with nothing. Rows without doc_id are linked like others but name no component; where no row of
    a component has one, `component_id` is null and the rows are kept. `chosen` marks one text of each component,
    also where several rows share the smallest doc_id.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    features = stored(
        docs.mapInArrow(_features(size), f"doc_id {id_type}, text_hash long, n_shingles long, node long, bands array<long>"),
        "signatures",
    )
    filled = features.where("n_shingles > 0")

    # One document stands for each distinct set.
    chosen = filled.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bands")).alias("s")).select("node", "s.*")
    members = chosen.select("node", "doc_id", "text_hash", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    members = members.withColumn("bucket", F.xxhash64("band", "hash"))
    # Buckets with the same members need one comparison only.
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")
    )
    buckets = buckets.where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles"))
    buckets = buckets.select("bucket", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = stored(members.join(buckets, "bucket").select("node", "doc_id", "text_hash", "bucket", "blocks"), "buckets")

    # Each row goes to all pairs of blocks that hold its own, so every two members of a bucket meet once.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    members = members.select(
        "node", F.col("doc_id").alias("member"), F.col("text_hash").alias("member_text"),
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
        F.when(F.col("own") == F.col("other"), 3).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("member")) & (F.col("text_hash") == F.col("member_text"))
    placed = members.join(docs, same).select("block", "side", "node", "text").repartition("block").sortWithinPartitions("block")
    links = stored(placed.mapInArrow(_links(size, percent), "a long, b long"), "links")
    groups = connected_components(links)

    labelled = filled.select("doc_id", "text_hash", "n_shingles", "node").join(groups, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    head = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(head).alias("head"))
    columns = ["doc_id", "text_hash", "n_shingles", "component_id", "chosen"]
    whole = labelled.join(names, "component").withColumn("chosen", head.eqNullSafe(F.col("head"))).select(columns)
    empty = features.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "chosen": F.lit(True)}).select(columns)
    return whole.union(empty).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
