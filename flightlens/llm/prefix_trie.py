"""The trie of all conversations: which openings they share, and what caching them would save.

A node is a distinct sequence of first turns.  Conversations are cut into shards by ranges of their
turns; a node can lie in several shards only if it begins one of the paths that separate them.
These paths form the skeleton, a small trie that every task knows.  Each shard finishes all other
nodes by itself, and gives the skeleton's nodes partial sums, which are reduced and rolled up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored

#: Turns in a shard, about; a task holds the nodes of one shard.
TURNS_PER_SHARD = 250_000
#: Conversations looked at for each shard to find the paths that separate shards.
SAMPLED_PER_SHARD = 30
#: Bytes that stand for a turn in a path, and the longest run of ids that is kept as one text.
KEY = 16
RUN = 1 << 20
_LOWEST = -(1 << 63)

_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODES = f"skeleton int, parent int, conv_id long, depth long, parent_conv_id long, {_COUNTS}, words long, ends string, shard int, run int"


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD
) -> DataFrame:
    """Every distinct opening of the conversations, with what lies below it.

    ``turns`` has ``conv_id, turn, role, text``; turns are in order of ``turn``, null first (equal
    numbers in an order that depends on role and text alone).  Two turns are equal if role and text
    are; null counts as empty.  ``conversations`` may list ids in ``conv_id``, for conversations
    without turns.  Rows without conv_id belong to no conversation.

    Returns a row for each node:

    - ``conv_id``, ``depth``: the smallest conversation that begins with it, and its turns, so its
      text can be found; the root, of depth 0, is the empty opening;
    - ``parent_conv_id``: the same of the node one turn shorter (null for the root);
    - ``n_convs``: conversations that begin with it; ``n_children``: nodes one turn longer;
      ``n_leaves``: nodes at or below it that no conversation continues;
    - ``saved_tokens``: words that need not be read again if each opening at or below it is read
      once: for each such node the words of its last turn, times its conversations but one;
    - ``ends_sha256``: fingerprint of the conversations that end at it, their ids in order, joined
      by commas.  Equal conversations end at the same node.

    Without conversations there are no nodes.  Any number of conversations may be equal: they are
    spread over shards by their ids.  A task holds one conversation's turns as 16 bytes each.
    """
    paths = stored(_paths(turns, conversations), "paths")
    size = paths.agg(F.count("*").alias("convs"), F.sum(F.size("words")).alias("turns")).first()
    if not size.convs:
        return paths.sparkSession.createDataFrame([], _result_schema())
    parallel = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(max(parallel, size.turns // turns_per_shard), size.convs)
    skeleton = _Skeleton(_splitters(paths, wanted, size.convs))
    shards = len(skeleton.splitters) + 1
    nodes = stored(
        paths.mapInArrow(_assigned(skeleton), "conv_id long, path binary, words array<int>, shard int")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(_grown(skeleton), _NODES),
        "trie_nodes",
    )
    finished = _finished_skeleton(nodes.where("skeleton is not null"), skeleton)
    parents = finished.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("of_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Both sides are as small as the skeleton, whose nodes the driver has at hand.
    others = (
        nodes.where("skeleton is null")
        .join(F.broadcast(parents), "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "of_parent"))
    )
    ends = [F.col("ends").alias("ends_sha256")]
    return others.select(*columns, *ends).unionByName(finished.select(*columns, *ends))


def _result_schema() -> str:
    return f"conv_id long, depth long, parent_conv_id long, {_COUNTS}, ends_sha256 string"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, words``: a key for each turn, end to end, and the words of each turn.

    Texts are replaced by their keys before any row is moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn"),
            F.substring(key, 1, 2 * KEY).alias("key"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("at"),
    )
    if conversations is not None:
        nothing = F.lit(None).cast(own.schema["at"].dataType)
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), nothing.alias("at"))
        own = own.unionByName(ids)
    return (
        own.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("at")).alias("at"))
        .select("conv_id", F.unhex(F.array_join("at.key", "")).alias("path"), F.col("at.words").alias("words"))
    )


def _splitters(paths: DataFrame, shards: int, convs: int) -> list[tuple[bytes, int]]:
    """At most ``shards - 1`` places that cut the sorted conversations into near equal parts.

    They come from a sample of about ``SAMPLED_PER_SHARD`` conversations for each shard.  A place is
    the shortest opening that tells a conversation from the one before it in the sample, so the
    skeleton stays small; only equal conversations are told apart by their ids.
    """
    share = min(1.0, shards * SAMPLED_PER_SHARD / convs)
    chosen = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = paths.where(chosen).select("path", "conv_id").collect()
    sample = sorted((bytes(r.path), r.conv_id) for r in rows)
    found = set()
    for k in range(1, shards):
        at = k * len(sample) // shards
        if at:
            path, conv = sample[at]
            before = sample[at - 1][0]
            found.add((path, conv) if path == before else (path[: KEY * (_common(before, path) + 1)], _LOWEST))
    return sorted(found)


def _common(a: bytes, b: bytes) -> int:
    """How many turns two paths share before they part."""
    turns = 0
    while turns * KEY < len(a) and a[turns * KEY : turns * KEY + KEY] == b[turns * KEY : turns * KEY + KEY]:
        turns += 1
    return turns


class _Skeleton:
    """The trie of the splitters.  Node 0 is the root; nodes follow their parents."""

    def __init__(self, splitters: list[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents = [-1]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), KEY):
                step = node, path[at : at + KEY]
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                node = self.children[step]


def _assigned(skeleton: _Skeleton) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            shards = pa.array([bisect_right(skeleton.splitters, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], [*batch.schema.names, "shard"])

    return assign


class _Node:
    """An opening whose conversations are being read."""

    __slots__ = ("skeleton", "words", "conv", "convs", "children", "leaves", "saved", "ends", "waiting", "run", "size")

    def __init__(self, skeleton: int | None, words: int) -> None:
        self.skeleton, self.words = skeleton, words
        self.conv, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = None  # a hash; ids themselves in the skeleton
        self.waiting: list[tuple] = []  # finished children, which lack this node's conv_id
        self.run = self.size = 0

    def take(self, conv: int, convs: int, leaves: int, saved: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs, self.leaves, self.saved = self.convs + convs, self.leaves + leaves, self.saved + saved


class _Shard:
    """Reads the sorted conversations of a shard and lists its nodes as rows of ``_NODES``."""

    def __init__(self, skeleton: _Skeleton, number: int) -> None:
        self.skeleton, self.number = skeleton, number
        self.rows: list[tuple] = []
        self.path, self.open = b"", [_Node(0, 0)]

    def read(self, conv: int, path: bytes, words: list[int]) -> None:
        if path != self.path:
            same = _common(self.path, path)
            self.close(same)
            for depth in range(same, len(words)):
                above = self.open[-1].skeleton
                known = self.skeleton.children.get((above, path[depth * KEY : depth * KEY + KEY]))
                self.open.append(_Node(None if above is None else known, words[depth]))
            self.path = path
        node = self.open[-1]
        node.take(conv, 1, 0, 0)
        if node.skeleton is None:
            text = str(conv) if node.ends is None else f",{conv}"
            node.ends = node.ends or hashlib.sha256()
            node.ends.update(text.encode())
        else:
            node.ends = node.ends or []
            node.ends.append(str(conv))
            node.size += len(node.ends[-1]) + 1
            if node.size >= RUN:
                self.partial(node, len(self.open) - 1)

    def close(self, depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            node, own_depth = self.open.pop(), len(self.open)
            if node.skeleton is not None:
                self.partial(node, own_depth)
                continue
            leaves = node.leaves or 1
            saved = node.saved + (node.convs - 1) * node.words
            ends = (node.ends or hashlib.sha256()).hexdigest()
            self.rows.extend((*row[:4], node.conv, *row[5:]) for row in node.waiting)
            above = self.open[-1]
            counts = node.convs, node.children, leaves, saved, node.words
            row = (None, above.skeleton, node.conv, own_depth, None, *counts, ends, self.number, 0)
            (self.rows if above.skeleton is not None else above.waiting).append(row)
            above.take(node.conv, node.convs, leaves, saved)
            above.children += 1

    def partial(self, node: _Node, depth: int) -> None:
        """What this shard adds to a node of the skeleton, without the skeleton's nodes below it."""
        counts = node.convs, node.children, node.leaves, node.saved, node.words
        ends = ",".join(node.ends) if node.ends else None
        self.rows.append((node.skeleton, None, node.conv, depth, None, *counts, ends, self.number, node.run))
        run = node.run + 1
        node.__init__(node.skeleton, node.words)
        node.run = run

    def finish(self) -> list[tuple]:
        self.close(0)
        self.partial(self.open[0], 0)
        return self.rows


def _grown(skeleton: _Skeleton) -> Callable:
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("shard", "conv_id", "path", "words"))
            for number, conv, path, words in zip(*columns, strict=True):
                if shard is None or shard.number != number:
                    if shard is not None:
                        yield from _batches(shard.finish())
                    shard = _Shard(skeleton, number)
                shard.read(conv, path, words)
            yield from _batches(shard.rows if shard else [])
            if shard:
                shard.rows = []
        if shard is not None:
            yield from _batches(shard.finish())

    return grow


_ARROW = pa.schema(
    [("skeleton", pa.int32()), ("parent", pa.int32())]
    + [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")]
    + [("ends", pa.string()), ("shard", pa.int32()), ("run", pa.int32())]
)


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), 10_000):
        columns = zip(*rows[start : start + 10_000], strict=True)
        arrays = [pa.array(c, t) for c, t in zip(columns, _ARROW.types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, schema=_ARROW)


def _finished_skeleton(partial: DataFrame, skeleton: _Skeleton) -> DataFrame:
    """The nodes of the skeleton: partial sums are reduced by node, then passed up to the root."""
    sums = partial.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.max("words").alias("words"),
        *[F.sum(n).alias(n) for n in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    found = {row.skeleton: row.asDict() for row in sums.collect()}  # as many as the driver's skeleton
    for node in range(len(skeleton.parents) - 1, -1, -1):  # children come before their parents
        own = found[node]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["words"]
        if node:
            above = found[skeleton.parents[node]]
            above["conv_id"] = min(own["conv_id"], own["conv_id"] if above["conv_id"] is None else above["conv_id"])
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += own[name]
    for node, own in found.items():
        own["parent_conv_id"] = found[skeleton.parents[node]]["conv_id"] if node else None
    rolled = partial.sparkSession.createDataFrame(
        [tuple(own[n] for n in _ROLLED) for own in found.values()],
        f"skeleton int, conv_id long, depth long, parent_conv_id long, {_COUNTS}",
    )
    ends = partial.select("skeleton", "shard", "run", "ends").repartition("skeleton")
    hashes = ends.sortWithinPartitions("skeleton", "shard", "run").mapInArrow(
        _hashed_ends, "skeleton int, ends string"
    )
    return rolled.join(hashes, "skeleton")


_ROLLED = ("skeleton", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One fingerprint for each node, from its runs of ids in order, which pass by one at a time."""
    node, digest, begun = None, hashlib.sha256(), False
    done = []
    for batch in batches:
        for own, ids in zip(batch["skeleton"].to_pylist(), batch["ends"], strict=True):
            if own != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest, begun = own, hashlib.sha256(), False
            if ids.is_valid:
                digest.update(b"," * begun + ids.as_py().encode())
                begun = True
    if node is not None:
        done.append((node, digest.hexdigest()))
    nodes, hashes = zip(*done, strict=True) if done else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int32()), pa.array(hashes, pa.string())], ["skeleton", "ends"]
    )
