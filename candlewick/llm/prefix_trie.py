"""The trie of conversations that begin with the same turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import save

#: Rows of the count-min sketch, and the bounds of their width in counters. The width follows
#: the number of turns between them, so a sketch has at most 128 MB of counters in a task
#: and 16 MB once it is a bit for each counter.
SKETCH_ROWS = 2
LEAST_WIDTH = 1 << 16
MOST_WIDTH = 1 << 26
#: Counters that travel together when the tasks' sketches are added up.
BLOCK = 1 << 14
DIGEST = 16


class Trie(NamedTuple):
    """``nodes``, one row each, and ``ends``: each conversation's last node."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Every distinct sequence of first turns as a node, with what its subtree shares.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``,
    nulls first, ties by role and text. ``conversations`` may add ids without turns.

    ``nodes`` has ``node`` (a digest of the turns), ``conv_id`` (the smallest member),
    ``depth`` (turns, 0 for the root), ``parent_conv_id``, ``n_convs`` (members), ``n_ends``
    (members with no further turn), ``n_children``, ``n_leaves`` and ``saved_tokens``: summed
    over the subtree, the words that members but the first need not store again. ``ends``
    has ``conv_id`` and ``node``.

    Null roles and texts count as empty. Rows without a ``conv_id`` take no part, repeated
    rows are repeated turns, and other columns are ignored. Without conversations there
    are no nodes.

    Texts never leave the task that reads them: a prefix travels as a digest. A count-min
    sketch over all prefixes never counts too few, so a prefix that it counts once belongs to
    one conversation; what follows such a prefix is finished where it lies. Only prefixes
    that may be shared are shuffled and grouped exactly.
    """
    prefixes = save(_prefixes(turns, conversations), "prefixes")
    screened = _screened(prefixes)
    alone = screened.where("alone").select(
        "node",
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        F.col("ends").cast("long").alias("n_ends"),
        (~F.col("ends")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
    )
    shared = save(screened.where("not alone").drop("alone"), "shared-prefixes")
    return Trie(_exact_nodes(shared).union(alone), prefixes.where("ends").select("conv_id", "node"))


def member_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are hashed as they stream by in order, so a node's members never meet in memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if x != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = x, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield _batch(done, ["node", "ends_sha256"], [pa.binary(), pa.string()])
        if node is not None:
            yield _batch([(node, digest.hexdigest())], ["node", "ends_sha256"], [pa.binary(), pa.string()])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digests, "node binary, ends_sha256 string")


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and number of first turns, 0 included."""
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    rows = turns.select(
        "conv_id",
        F.lit(True).alias("is_turn"),
        "turn",
        role.alias("role"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"))).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True
        )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "depth", "node", "parent", "words", "ends"]

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, types = None, None
        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            done = []
            columns = (batch.column(x).to_pylist() for x in ("conv_id", "is_turn", "content", "words"))
            for conv, is_turn, content, words in zip(*columns, strict=True):
                if last is None or last[0] != conv:
                    if last is not None:
                        done.append((*last, True))
                    last = (conv, 0, bytes(DIGEST), None, 0)
                if is_turn:
                    done.append((*last, False))
                    node = hashlib.blake2b(last[2] + content, digest_size=DIGEST).digest()
                    last = (conv, last[1] + 1, node, last[2], words)
            yield _batch(done, names, types)
        if last is not None:
            yield _batch([(*last, True)], names, types)

    ordered = (
        rows.where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "content")
        .select("conv_id", "is_turn", "content", "words")
    )
    return ordered.mapInArrow(
        chain, f"conv_id {id_type}, depth long, node binary, parent binary, words long, ends boolean"
    )


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([] for _ in names)
    return pa.RecordBatch.from_arrays(
        [pa.array(x, type=t) for x, t in zip(columns, types, strict=True)], names=names
    )


def _slots(column: pa.Array, width: int) -> np.ndarray:
    """The counters of each digest, one in each row of the sketch."""
    digests = b"".join(column.fill_null(bytes(DIGEST)).to_pylist())
    parts = np.frombuffer(digests, dtype=np.uint64).reshape(-1, DIGEST // 8)[:, :SKETCH_ROWS]
    return (parts % np.uint64(width)).astype(np.int64) + np.arange(SKETCH_ROWS) * width


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``alone``: this prefix and its parent both surely have one member."""
    width = LEAST_WIDTH
    turns = prefixes.count()
    while width < min(4 * turns, MOST_WIDTH):
        width *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, dtype=np.uint8)
        for batch in batches:
            slots, found = np.unique(_slots(batch.column("node"), width), return_counts=True)
            counts[slots] = np.minimum(counts[slots] + found, 2)
        yield from _blocks({n: x for n, x in enumerate(counts.reshape(-1, BLOCK)) if x.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, x in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts = np.frombuffer(x, dtype=np.uint8)
                sums[n] = np.minimum(sums[n] + counts, 2) if n in sums else counts
        yield from _blocks({n: np.packbits(x > 1) for n, x in sums.items()})

    schema = "block int, counts binary"
    sketch = prefixes.select("node").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    repeated = np.zeros((SKETCH_ROWS * width // BLOCK, BLOCK // 8), dtype=np.uint8)
    for n, bits in sketch.toLocalIterator():
        repeated[n] = np.frombuffer(bits, dtype=np.uint8)
    repeated = repeated.ravel()

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alone = np.ones(batch.num_rows, dtype=bool)
            for name in ("node", "parent"):
                slots = _slots(batch.column(name), width)
                bits = repeated[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1
                alone &= ~bits.all(axis=1)
            alone &= batch.column("parent").is_valid().to_numpy(zero_copy_only=False)
            yield batch.append_column("alone", pa.array(alone))

    fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in prefixes.schema)
    return prefixes.mapInArrow(screen, f"{fields}, alone boolean")


def _blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for n, x in blocks.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([n], type=pa.int32()), pa.array([x.tobytes()], type=pa.binary())], names=["block", "counts"]
        )


def _exact_nodes(prefixes: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared, grouped by their digests.

    A node's smallest member is also the smallest member of every node further down its own
    path. What a node adds to its ancestors is therefore noted on its smallest member's
    path, and each node sums up the notes of its members.

    A parent that isn't among these prefixes surely has one member, the node's own.
    """
    nodes = save(
        prefixes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.first("words").alias("words"),
            F.count("*").alias("n_convs"),
            F.count_if("ends").alias("n_ends"),
        ),
        "shared-nodes",
    )
    own = nodes.select(
        "conv_id",
        "depth",
        F.lit(True).alias("first"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        ((F.col("n_convs") == 1) | (F.col("n_ends") == F.col("n_convs"))).alias("leaf"),
    )
    path = Window.partitionBy("conv_id")
    notes = prefixes.join(own, ["conv_id", "depth"], "left").select(
        "node",
        F.sum("saved").over(path.orderBy(F.desc("depth"))).alias("saved"),
        F.coalesce(F.max("leaf").over(path), F.lit(False)).alias("leaf"),
        (~F.col("ends") & (F.min(F.when(F.col("first"), F.col("depth"))).over(path) <= F.col("depth") + 1)).alias("child"),
    )
    sums = notes.groupBy("node").agg(
        F.count_if("child").alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"),
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    only = F.when(F.col("depth") > 0, F.col("conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", only))
        .join(sums, "node")
        .select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"
        )
    )
