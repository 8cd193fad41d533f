"""Shared beginnings of conversations: one node for each distinct sequence of first turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biorecords.llm.mixing import WORD
from biorecords.llm.storage import stored

# Turns of the distinct conversations that one search tree holds, give or take the last conversation.
SHARD_TURNS = 100_000
# Ids are listed in pieces that span this many numbers.
ID_SPAN = 1 << 16
CODE_BYTES = 16

_PART = "depth int, members long, least long, children long, leaves long, saved long, ends string"
_NODE = "key binary, waits_for binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SPINE = f"path binary, words array<long>, parts array<struct<{_PART.replace(' ', ':').replace(',:', ',')}>>"
_PARTS = pa.list_(pa.struct([(n, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[t]) for n, t in (x.split() for x in _PART.split(", "))]))
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(turns: DataFrame, *keys: str, turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct `keys` with `turns`, its `(role, text)` pairs in order.

    Null turn numbers come first; turns with equal numbers follow role and text. A null role or text is empty.
    """
    said = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    listed = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), *said)))
    return turns.groupBy(*keys).agg(F.transform(listed, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


@dataclass
class Path:
    """A sequence of turn codes, and what is known of the nodes along it."""

    codes: list[bytes]
    words: list[int]
    parts: list[dict] = field(default_factory=list)


class TernaryTree:
    """A trie whose nodes keep their children in a binary search tree over numbered turns. Node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.turn, self.words, self.depth, self.parent = [-1], [0], [0], [-1]
        self.lower, self.higher, self.below = [0], [0], [0]
        self.members, self.least, self.children, self.leaves, self.saved, self.ends = [0], [None], [0], [0], [0], [NO_ENDS]

    def _add(self, parent: int, turn: int, words: int) -> int:
        fresh = ((self.turn, turn), (self.words, words), (self.depth, self.depth[parent] + 1), (self.parent, parent), (self.least, None), (self.ends, NO_ENDS))
        for values, value in fresh:
            values.append(value)
        for values in (self.lower, self.higher, self.below, self.members, self.children, self.leaves, self.saved):
            values.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes along a sequence, made where they are missing."""
        nodes = [0]
        for turn, n in zip(turns, words):
            parent = nodes[-1]
            links, at = self.below, parent
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.lower if turn < self.turn[at] else self.higher
            else:
                links[at] = self._add(parent, turn, n)
                at = links[at]
            nodes.append(at)
        return nodes

    def add(self, node: int, members: int, least: int | None, children: int = 0, leaves: int = 0, saved: int = 0, ends: str = NO_ENDS, depth: int = 0) -> None:
        """Add what is known of a node to it."""
        self.members[node] += members
        if self.least[node] is None or least is not None and least < self.least[node]:
            self.least[node] = least
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved
        if ends != NO_ENDS:
            self.ends[node] = ends

    def close(self, open_nodes: set[int]) -> None:
        """Sum up every subtree from its leaves; open nodes keep to themselves what they have so far."""
        for node in range(len(self.turn) - 1, -1, -1):
            if node in open_nodes:
                continue
            self.leaves[node] += not self.children[node]
            self.saved[node] += (self.members[node] - 1) * self.words[node]
            if node:
                self.add(self.parent[node], self.members[node], self.least[node], 1, self.leaves[node], self.saved[node])


def _build(paths: list[Path], whole: bool, merging: bool) -> Iterator[pa.RecordBatch]:
    """Nodes of a run of sorted paths, then the two outer paths with the nodes that the neighbouring runs may share."""
    number = {code: i for i, code in enumerate(sorted({c for p in paths for c in p.codes}))}
    tree, spans, outer = TernaryTree(), [(0, len(paths))], {}
    while spans:
        start, stop = spans.pop()
        middle = (start + stop) // 2
        path = paths[middle]
        nodes = tree.insert([number[c] for c in path.codes], path.words)
        for part in path.parts:
            tree.add(nodes[part["depth"]], **part)
        if middle in (0, len(paths) - 1):
            outer[middle] = nodes
        spans += [s for s in ((start, middle), (middle + 1, stop)) if s[0] < s[1]]
    open_nodes = set() if whole else {n for nodes in outer.values() for n in nodes}
    tree.close(open_nodes)

    codes, key = list(number), {0: bytes(CODE_BYTES)}
    for node in range(1, len(tree.turn)) if merging else sorted(open_nodes - {0}):
        key[node] = hashlib.md5(key[tree.parent[node]] + codes[tree.turn[node]]).digest()
    done = [n for n in range(len(tree.turn)) if n not in open_nodes]
    above = [tree.parent[n] for n in done]
    columns = {
        "key": [key.get(n) if merging else None for n in done], "waits_for": [key[p] if p in open_nodes else None for p in above],
        "conv_id": [tree.least[n] for n in done], "depth": [tree.depth[n] for n in done],
        "parent_conv_id": [None if p < 0 or p in open_nodes else tree.least[p] for p in above],
        "n_convs": [tree.members[n] for n in done], "n_children": [tree.children[n] for n in done],
        "n_leaves": [tree.leaves[n] for n in done], "saved_tokens": [tree.saved[n] for n in done], "ends_sha256": [tree.ends[n] for n in done],
    }
    kinds = {"key": pa.binary(), "waits_for": pa.binary(), "ends_sha256": pa.string()}
    arrays = {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()}
    spines, told = {"path": [], "words": [], "parts": []}, set()
    for at, nodes in sorted(outer.items()) if open_nodes else []:
        spines["path"].append(b"".join(paths[at].codes))
        spines["words"].append(paths[at].words)
        names = ("members", "least", "children", "leaves", "saved", "ends")
        spines["parts"].append([{"depth": d} | {x: getattr(tree, x)[n] for x in names} for d, n in enumerate(nodes) if n not in told])
        told |= set(nodes)
    types = {"path": pa.binary(), "words": pa.list_(pa.int64()), "parts": _PARTS}
    ends = {name: pa.array(values, types[name]) for name, values in spines.items()}
    yield pa.record_batch(arrays | {name: pa.nulls(len(done), t) for name, t in types.items()})
    yield pa.record_batch({name: pa.nulls(len(spines["path"]), a.type) for name, a in arrays.items()} | ends)


def _codes(path: bytes) -> list[bytes]:
    return [path[i : i + CODE_BYTES] for i in range(0, len(path), CODE_BYTES)]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    """Distinct conversations with the digest of their ids, which arrive in ascending pieces."""
    last = None
    for batch in batches:
        for path, words, members, least, ids in zip(*(batch[c].to_pylist() for c in ("path", "words", "members", "least", "ids"))):
            if path != last:
                if last is not None:
                    yield Path(_codes(last), kept, [part | {"ends": digest.hexdigest()}])
                last, kept, digest = path, words, hashlib.sha256(ids.encode())
                part = {"depth": len(words), "members": members, "least": least}
            else:
                digest.update(b"," + ids.encode())
                part["members"] += members
    if last is not None:
        yield Path(_codes(last), kept, [part | {"ends": digest.hexdigest()}])


def _spines(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    for batch in batches:
        for row in batch.to_pylist():
            yield Path(_codes(row["path"]), row["words"], row["parts"])


def _nodes(rows: DataFrame, merging: bool, whole: bool = False) -> DataFrame:
    """Build the trees of sorted rows, one for each run of about SHARD_TURNS turns, or a single one."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, turns = [], 0
        for path in (_spines if merging else _conversations)(batches):
            paths.append(path)
            turns += len(path.codes)
            if turns >= SHARD_TURNS and not whole:
                yield from _build(paths, whole, merging)
                paths, turns = [], 0
        if paths:
            yield from _build(paths, whole, merging)

    return rows.mapInArrow(build, f"{_NODE}, {_SPINE}")


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The trie of all conversations: a node for each distinct sequence of first turns, from the empty one down.

    `conversations` has an integer id and an array of `(role, text)` turns. Each node returns `conv_id`, the smallest
    id of its members, which are the conversations that begin with its turns; `depth`; `parent_conv_id`, that of the node one
    turn shorter; the numbers of members, children and childless nodes in its subtree, itself included;
    `saved_tokens`, the words that storing every shared turn in the subtree once would save; and `ends_sha256`, a digest of the
    comma-joined ids of the members that end there, in ascending order.

    Turns get a 128-bit code. Distinct conversations are sorted by code and cut into runs; each run numbers its turns and
    puts its conversations into a ternary search tree, the middle one first, so that the tree is balanced. Only nodes on the outer
    paths of a run can be shared with the next one. These paths are merged in the same way until one run holds them all.
    Copies are counted before the sort, with their ids in pieces, so no task holds a large group of them.

    Rows without an id are left out; null turns count as an empty conversation, null roles and texts as empty ones. Repeated
    rows count as members of their own. An empty table has no nodes. One conversation must fit in a task.
    """
    empty = F.lit("")
    body = F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), lambda t: F.struct(
        F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text")))
    coded = F.transform(body, lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    words = F.transform(body, lambda t: F.regexp_count(t["text"], F.lit(WORD)).cast("long"))
    rows = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("id"), F.unhex(F.array_join(coded, "")).alias("path"), words.alias("words"))
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    rows = stored(rows.groupBy("path", "words", F.expr(f"id DIV {ID_SPAN}").alias("span")).agg(
        F.count("*").alias("members"), F.min("id").alias("least"), listed.alias("ids")), "conversation-paths")

    found = stored(_nodes(rows.repartitionByRange("path").sortWithinPartitions("path", "span"), merging=False), "trie-nodes")
    levels, before = [found], None
    while True:
        spines = found.where("path IS NOT NULL")
        n_turns, n_paths = spines.agg(F.coalesce(F.sum(F.octet_length("path")), F.lit(0)) / CODE_BYTES, F.count("*")).first()
        whole = n_turns <= SHARD_TURNS or n_paths == before
        runs = spines.coalesce(1) if whole else spines.repartitionByRange(int(n_turns // SHARD_TURNS) + 1, "path")
        found, before = stored(_nodes(runs.sortWithinPartitions("path"), merging=True, whole=whole), "trie-nodes"), n_paths
        levels.append(found)
        if whole:
            break

    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    nodes = nodes.where("path IS NULL").drop("path", "words", "parts")
    shared = nodes.where("key IS NOT NULL").select(F.col("key").alias("waits_for"), F.col("conv_id").alias("above"))
    waiting = nodes.where("waits_for IS NOT NULL").join(shared, "waits_for").withColumn("parent_conv_id", F.col("above"))
    columns = [c for c in nodes.columns if c not in ("key", "waits_for")]
    return nodes.where("waits_for IS NULL").select(columns).union(waiting.select(columns))
