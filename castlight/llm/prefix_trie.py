"""The trie of conversation beginnings, with totals over every subtree.

A node stands for a sequence of first turns that some conversation begins with. Nodes are
named by a hash chained from turn to turn, so equal beginnings meet without their texts.

Totals are passed upward by time-forward processing. Nodes are sorted by reverse level order;
each one takes what its children sent to it from a priority queue and sends its own totals to
its parent through the same queue, which spills to the shared folder when it grows. Nodes that
more than ``limit`` conversations pass through are shared: the subtrees below them are the
shards, each handled whole within one task, and what the shard roots send is summed and passed
on among the shared nodes. The limit is about the square root of the number of turns, and so is
the greatest possible number of shared nodes.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import md5, sha256
from itertools import chain, groupby, islice
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.llm.corpus import fresh_folder, stored

ROOT = bytes(16)
LEAST_LIMIT = 500           # conversations through a node that is not shared, at least
QUEUE_MESSAGES = 1_000_000  # kept in memory by a priority queue
_JOINED_IDS = 50_000        # that travel together
_MESSAGE = np.dtype([("height", "<i8"), ("node", "S16"), ("leaves", "<i8"), ("saved", "<i8")])
_PATH = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()),
                   ("parent", pa.binary()), ("size", pa.int64())])
_NODE = pa.schema([(name, pa.binary()) for name in ("node", "parent", "shard")]
                  + [(name, pa.int64()) for name in ("depth", "conv_id", "n_convs", "n_children",
                                                     "n_leaves", "saved")])


class SpillingQueue:
    """Messages to nodes, taken in the order of ``(height, node)``.

    What does not fit in memory is written to ``folder`` in sorted runs, which are merged
    again as they are read. Each run is removed once it is used up.
    """

    def __init__(self, folder: str, limit: int = QUEUE_MESSAGES):
        self._folder, self._limit = folder, limit
        self._heap: list[tuple] = []
        self._runs: list[Iterator[tuple]] = []
        self._heads: list[tuple] = []  # the next message of each run, and which run it is

    def send(self, message: tuple[int, bytes, int, int]) -> None:
        heapq.heappush(self._heap, message)
        if len(self._heap) > self._limit:
            self._runs.append(self._written(sorted(self._heap)))
            self._heap = []
            self._advance(len(self._runs) - 1)

    def _written(self, messages: list[tuple]) -> Iterator[tuple]:
        store, root = pa.fs.FileSystem.from_uri(self._folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(path) as out:
            for at in range(0, len(messages), 10_000):
                out.write(np.array(messages[at:at + 10_000], _MESSAGE).tobytes())
        return self._read(store, path)

    @staticmethod
    def _read(store: pa.fs.FileSystem, path: str) -> Iterator[tuple]:
        with store.open_input_stream(path) as source:
            while part := source.read(10_000 * _MESSAGE.itemsize):
                for height, node, leaves, saved in np.frombuffer(part, _MESSAGE).tolist():
                    yield height, node.ljust(16, b"\0"), leaves, saved
        store.delete_file(path)

    def _advance(self, run: int) -> None:
        if (message := next(self._runs[run], None)) is not None:
            heapq.heappush(self._heads, (message, run))

    def take(self, height: int, node: bytes) -> Iterator[tuple[int, int]]:
        """``leaves, saved`` of every message sent to a node."""
        key = (height, node)
        while self._heap and self._heap[0][:2] == key:
            yield heapq.heappop(self._heap)[2:]
        while self._heads and self._heads[0][0][:2] == key:
            message, run = heapq.heappop(self._heads)
            self._advance(run)
            yield message[2:]


def _passed_up(nodes: Iterator[dict], queue: SpillingQueue) -> Iterator[tuple]:
    """``nodes``, deepest first, then by name, with ``n_children, n_leaves, saved`` of each.

    ``below``, if any, is what came from the shards under a node.
    """
    for node in nodes:
        children, leaves, saved = node["below"].values() if node["below"] else (0, 0, 0)
        saved += (node["n_convs"] - 1) * node["size"]
        for more, spared in queue.take(-node["depth"], node["node"]):
            children, leaves, saved = children + 1, leaves + more, saved + spared
        if node["sends"]:
            queue.send((1 - node["depth"], node["parent"], leaves or 1, saved))
        yield (*(node[name] for name in _NODE.names[:-3]), children, leaves or 1, saved)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*some), schema.types)), schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _mapped(df: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]],
            schema: pa.Schema, size: int = 10_000) -> DataFrame:
    """``df`` with its partitions turned into other rows by ``step``, as streams."""
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return df.mapInArrow(lambda batches: _batches(step(_rows(batches)), schema, size),
                         ", ".join(f"{f.name} {names[f.type]}" for f in schema))


def _paths(turns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``conv_id, depth, node, parent, size``: the node that each turn leads to."""
    conv, turn, role, text = map(F.col, columns)
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = turns.where(conv.isNotNull()).select(
        conv.cast("long").alias("conv_id"), turn.alias("turn"), F.unhex(F.md5(F.concat_ws(
            ":", F.octet_length(role).cast("string"), role, text).cast("binary"))).alias("said"),
        F.octet_length(text).cast("long").alias("size"))

    def chained(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            node = ROOT
            for depth, (_, said, size) in enumerate(own, 1):
                parent, node = node, md5(node + said).digest()
                yield conv_id, depth, node, parent, size

    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said")
    return _mapped(ordered.select("conv_id", "said", "size"), chained, _PATH)


def _with_shards(paths: DataFrame, shared: set[bytes]) -> DataFrame:
    """``paths`` with ``shard``: the highest node of each path that is not shared."""
    def placed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(rows, itemgetter(0)):
            shard = None
            for row in own:
                shard = shard or (None if row[2] in shared else row[2])
                yield *row, shard

    ordered = paths.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return _mapped(ordered, placed, _PATH.append(pa.field("shard", pa.binary())))


def _totals(nodes: DataFrame, folder: str) -> DataFrame:
    """Totals of nodes whose subtrees, as far as they are in ``nodes``, share a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _batches(_passed_up(rows, SpillingQueue(folder)), _NODE)

    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(
        run, "node binary, parent binary, shard binary, depth long, conv_id long, n_convs long,"
             " n_children long, n_leaves long, saved long")


def listed_ids(members: DataFrame) -> DataFrame:
    """``node, ends``: SHA-256 of each node's ascending, comma-joined ids.

    Ids are sorted and joined in many tasks, even those of one node. What meets in one task
    are long stretches of the joined text, hashed one after another.
    """
    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, own in groupby(rows, itemgetter(0)):
            while some := [conv_id for _, conv_id in islice(own, _JOINED_IDS)]:
                yield node, some[0], ",".join(map(str, some))

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, own in groupby(rows, itemgetter(0)):
            machine = sha256(next(own)[2].encode())
            for _, _, ids in own:
                machine.update(b"," + ids.encode())
            yield node, machine.hexdigest()

    ordered = (members.select("node", "conv_id").repartitionByRange("node", "conv_id")
               .sortWithinPartitions("node", "conv_id"))
    stretches = _mapped(ordered, joined, pa.schema(
        [("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]), size=100)
    return _mapped(stretches.repartition("node").sortWithinPartitions("node", "first"), hashed,
                   pa.schema([("node", pa.binary()), ("ends", pa.string())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
                limit: int | None = None) -> DataFrame:
    """One row for each sequence of first turns (role and text) that a conversation begins with.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``depth`` the
    number of turns, ``parent_conv_id`` the ``conv_id`` of the sequence without its last turn.
    ``n_children`` longer sequences follow directly; ``n_leaves`` of those from here on are not
    continued. ``saved`` counts the bytes of text that need not be stored again if shared
    beginnings are stored once, from here on. ``ends`` is the SHA-256 of the comma-joined ids of
    conversations that end here.

    Turns come in the order of their number, null first; those with equal numbers in a fixed
    order of their own. Null role or text counts as empty. Turns without a conversation id are
    left out. ``conversations`` may name more ids, of conversations without turns. Without any
    conversation there are no rows.
    """
    folder = fresh_folder(turns.sparkSession, "prefix-trie")
    paths = stored(_paths(turns, columns), "prefix-trie")
    limit = limit or max(LEAST_LIMIT, isqrt(paths.count()))
    # Each conversation passes a level once, so at most turns / limit nodes are shared.
    shared = paths.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    shared = {bytes(row["node"]) for row in shared.select("node").collect()}
    nodes = stored(_with_shards(paths, shared).groupBy("node", "parent", "depth", "size", "shard")
                   .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")),
                   "prefix-trie")

    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        ids = conversations.select(F.col(columns[0]).cast("long").alias("conv_id"))
        last = last.unionByName(ids.where("conv_id is not null").distinct().join(
            last, "conv_id", "left_anti").withColumn("node", F.lit(ROOT)))
    last = stored(last, "prefix-trie")

    none = F.lit(None).cast("struct<n_children: long, n_leaves: long, saved: long>")
    in_shards = nodes.where("shard is not null").repartition("shard").withColumns(
        {"sends": F.col("node") != F.col("shard"), "below": none})
    in_shards = stored(_totals(in_shards, folder), "prefix-trie")
    below = in_shards.where("node = shard").groupBy(F.col("parent").alias("node")).agg(F.struct(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved")).alias("below"))
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(
        "n_convs > 0").withColumns({
            "node": F.lit(ROOT), "parent": F.lit(None).cast("binary"), "depth": F.lit(0).cast("long"),
            "size": F.lit(0).cast("long"), "shard": F.lit(None).cast("binary")})
    top = nodes.where("shard is null").unionByName(root).join(below, "node", "left")
    top = _totals(top.withColumn("sends", F.col("depth") > 0).coalesce(1), folder)

    found = stored(in_shards.unionByName(top), "prefix-trie")
    parents = found.where("n_children > 0").select(F.col("node").alias("parent"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    return (found.join(parents, "parent", "left").join(listed_ids(last), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends")))
