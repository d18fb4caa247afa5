"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.groups import group_components, known_places, new_links, whole_groups
from candlewick.llm.shingles import shingle_sets, signature
from candlewick.llm.tables import save
from candlewick.llm.texts import lists, mix, text_runs

#: 20 bands of 4 coordinates miss a pair at similarity 0.8 three times in 100,000.
BANDS = 20
BAND_ROWS = 4
#: Coordinates whose lowest bytes estimate a similarity, with a standard error of 0.035 at 0.8.
COORDINATES = 128
#: Pairs estimated this far below the threshold are not compared: four standard errors.
MARGIN = 0.14


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (long), ``component_id`` (the
    smallest key reachable by links) and ``kept`` (true for that smallest document).

    Documents with equal sets form a class with one representative. Representatives that
    share a band of their MinHash signatures are compared by signature, in blocks of
    bounded size, first with a few pivots of their group; those estimated to be near form
    loose clusters; inside a cluster the full sets decide. Each set is moved only with its
    cluster, however many bands it shares.

    Null and empty texts, and texts of blanks, have empty sets and are linked with nothing.
    Rows that share a key count as one document. A null key is kept, in no component.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_runs(batch):
                yield _signatures(part.column("id"), shingle_sets(data, offsets, words))

    signs = save(
        rows.mapInArrow(
            signed,
            f"id {id_type}, n_shingles bigint, first bigint, second bigint, "
            "sketch binary, bands array<bigint>",
        ),
        "signatures",
    )
    full = signs.where("n_shingles > 0 and id is not null")
    equal = ["n_shingles", "first", "second"]
    classes = save(
        full.groupBy(*equal)
        .agg(F.min("id").alias("a"), F.count("*").alias("size"))
        .where("size > 1")
        .drop("size"),
        "classes",
    )
    copies = full.join(classes, equal).where("id <> a").select("a", F.col("id").alias("b"))
    copies = save(copies.distinct(), "copies")
    single = full.join(copies.select(F.col("b").alias("id")), "id", "left_anti")
    clusters = _loose_clusters(single, percent)

    members = save(clusters.select("id", F.col("component").alias("cluster")), "clusters")
    groups = _confirmed(rows.join(members, "id"), id_type, words, percent).withColumnRenamed("id", "a")
    found = F.coalesce("component", "a", "id")
    return (
        signs.select("id", "n_shingles")
        .join(copies.withColumnRenamed("b", "id"), "id", "left")
        .withColumn("a", F.coalesce("a", "id"))
        .join(groups, "a", "left")
        .select(
            F.col("id").alias(key),
            "n_shingles",
            found.alias("component_id"),
            found.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def _signatures(ids: pa.Array, sets: Iterator[np.ndarray]) -> pa.RecordBatch:
    """Set size, a 128-bit digest of the set, a sketch of 128 bytes and the band hashes."""
    sizes, first, second, sketches, bands = [], [], [], [], []
    weights = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(BAND_ROWS)], np.uint64)
    for shingles in sets:
        sizes.append(len(shingles))
        first.append(shingles.sum(dtype=np.uint64))
        second.append(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))) if len(shingles) else 0)
        if len(shingles):
            least = signature(shingles, COORDINATES)
            sketches.append(least.astype(np.uint8).tobytes())
            bands.append(least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) @ weights)
        else:
            sketches.append(b"")
    numbered = np.array(bands, dtype=np.uint64).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(sizes, type=pa.int64()),
            pa.array(np.array(first, dtype=np.uint64).view(np.int64)),
            pa.array(np.array(second, dtype=np.uint64).view(np.int64)),
            pa.array(sketches, type=pa.binary()),
            lists(mix(numbered.ravel()).view(np.int64), BANDS * (np.array(sizes) > 0)),
        ],
        names=["id", "n_shingles", "first", "second", "sketch", "bands"],
    )


def _loose_clusters(signs: DataFrame, percent: int) -> DataFrame:
    """Components of the representatives which share a band and look near by their sketches."""
    banded = signs.select("id", F.explode("bands").alias("band"))
    shared = save(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").drop("size"), "bands")
    members = save(banded.join(shared, "band").select("id", "band"), "band-members")
    least = COORDINATES * (percent / 100 - MARGIN)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "block"):
            sizes = batch.column("n_shingles").to_numpy()
            joined = b"".join(batch.column("sketch").to_pylist())
            sketches = np.frombuffer(joined, dtype=np.uint8).reshape(-1, COORDINATES)
            known = known_places(batch)
            top = np.arange(len(sizes))
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                size, sketch = sizes[low:high], sketches[low:high]

                def linked(i: int, size=size, sketch=sketch) -> np.ndarray:
                    fits = 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
                    return fits & ((sketch == sketch[i]).sum(axis=1) >= least)

                top[low:high] = low + new_links(high - low, linked, None if known is None else known[low:high])
            yield _links(batch.column("id"), top)

    sketches = signs.select("id", "n_shingles", "sketch")
    return group_components(members, "band", sketches, "id", close, 500)


def _confirmed(members: DataFrame, id_type: str, words: int, percent: int) -> DataFrame:
    """Components inside clusters by the full sets."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_runs(batch):
                packed = [x.tobytes() for x in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("cluster"), pa.array(packed, type=pa.binary())],
                    names=["id", "cluster", "shingles"],
                )

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "block"):
            packed = batch.column("shingles").to_pylist()
            known = known_places(batch)
            top = np.arange(len(packed))
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                sizes = np.array([len(x) // 8 for x in packed[low:high]])
                values = np.frombuffer(b"".join(packed[low:high]), dtype=np.uint64)
                distinct, place = np.unique(values, return_inverse=True)
                begins = np.r_[0, np.cumsum(sizes)]

                def linked(
                    i: int, sizes=sizes, place=place, begins=begins, count=len(distinct)
                ) -> np.ndarray:
                    own = np.zeros(count, dtype=np.int64)
                    own[place[begins[i] : begins[i + 1]]] = 1
                    common = np.add.reduceat(own[place], begins[:-1])
                    return 100 * common >= percent * (sizes + sizes[i] - common)

                top[low:high] = low + new_links(high - low, linked, None if known is None else known[low:high])
            yield _links(batch.column("id"), top)

    id_and_set = members.mapInArrow(sets, f"id {id_type}, cluster {id_type}, shingles binary")
    full = save(id_and_set.where("length(shingles) > 0"), "sets")
    return group_components(full, "cluster", full.drop("cluster"), "id", similar, 50)


def _links(ids: pa.Array, top: np.ndarray) -> pa.RecordBatch:
    """A link from each row to the first of its component, where that is another row."""
    rows = np.flatnonzero(top != np.arange(len(top)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(top[rows])), ids.take(pa.array(rows))], names=["a", "b"])
