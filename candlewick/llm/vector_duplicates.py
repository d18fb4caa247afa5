"""Near-duplicate vectors by collision counting on one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.groups import components, in_blocks, roots, whole_groups
from candlewick.llm.tables import save

#: Share of linked pairs, at the threshold itself, that the cells may miss.
MISSED = 1e-4
#: Vectors that a cell holds when they lie evenly.
CELL_ROWS = 48
#: Projections on which the window collisions of a pair are counted.
PROJECTIONS = 32


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def collision_count(cosine: float) -> tuple[float, int]:
    """A window half-width, and the least collisions that a linked pair has.

    On a random direction, unit vectors at this cosine lie apart by a normal value of
    deviation sqrt(2 - 2 cosine). The window holds two deviations (95.4% of pairs), and
    the count stands 4.5 deviations below its mean.
    """
    share = math.erf(2 / math.sqrt(2))
    mean, spread = PROJECTIONS * share, math.sqrt(PROJECTIONS * share * (1 - share))
    return 2 * math.sqrt(2 - 2 * cosine), math.floor(mean - 4.5 * spread)


def vector_duplicates(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns one row per row of ``vectors``: the key, ``n_links`` (long, other vectors linked
    directly), ``component_id`` (the smallest key reachable by links) and ``kept`` (true
    for that smallest one).

    Sorting on a single projection leaves a fixed share of all pairs in every window, so
    each table first cuts the order of several projections in half and only compares
    vectors on the same side of all of them; the number of tables follows from the share
    of pairs that may be missed, the number of cuts from the number of vectors. Inside a
    cell, the windows of two vectors must meet on enough projections before their cosine
    is computed in double precision. A pair that meets in several tables counts in the
    first. Equal vectors are compared once, with their number as weight.

    Vectors that are null, zero or hold null or non-finite components, and rows with a null
    key, are linked with nothing; vectors of different lengths are never linked. Keys must
    be unique.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    good = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    classes = save(
        good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vectors"
    )
    copied = classes.where("weight > 1").select("vector", F.col("id").alias("first"))
    copies = save(good.join(copied, "vector").select("id", "first"), "copies")

    cuts = min(24, max(1, round(math.log2(max(2, classes.count()) / CELL_ROWS))))
    meet = (1 - math.acos(cosine) / math.pi) ** cuts
    tables = math.ceil(math.log(MISSED) / math.log(1 - meet))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, cells = batch.column("id"), []
            for values in batch.column("vector").to_pylist():
                cells.append(_cells(np.array(values)[None], tables, cuts)[0])
            yield pa.RecordBatch.from_arrays([names, pa.array(cells, pa.list_(pa.int64()))], names=["id", "cells"])

    cells = save(
        classes.select("id", "vector").mapInArrow(placed, f"id {id_type}, cells array<bigint>"), "cells"
    )
    members = cells.select("id", F.explode("cells").alias("cell"))
    payload = classes.join(cells, "id")
    met = save(
        in_blocks(members, "cell", payload, "id").mapInArrow(
            _linker(cosine), f"a {id_type}, b {id_type}, n bigint"
        ),
        "met",
    )
    counts = met.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = components(met.select("a", "b")).withColumnRenamed("id", "first")
    weights = classes.select(F.col("id").alias("first"), "weight")
    found = F.coalesce("component", "first")
    return (
        rows.select("id")
        .join(copies, "id", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(weights, "first", "left")
        .join(counts, "first", "left")
        .join(groups, "first", "left")
        .select(
            F.col("id").alias(key),
            (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            found.alias("component_id"),
            found.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


@lru_cache(maxsize=64)
def _directions(size: int, count: int, seed: int) -> np.ndarray:
    """``count`` random normal directions for vectors of ``size`` components."""
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def _cells(vectors: np.ndarray, tables: int, cuts: int) -> np.ndarray:
    """For each vector and table, the cell's number: its sides of the table's cuts."""
    size = vectors.shape[1]
    sides = vectors @ _directions(size, tables * cuts, 1) > 0
    numbers = sides.reshape(-1, tables, cuts) @ (1 << np.arange(cuts, dtype=np.int64))
    return (numbers << 24) + (np.arange(tables) << 12) + size % 4096


def _linker(cosine: float):
    """Per block: each vector's linked weight, and links that join all that are linked."""
    window, least = collision_count(cosine)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "block"):
            vectors, cells = _rows(batch.column("vector")), _rows(batch.column("cells"))
            weight = batch.column("weight").to_numpy()
            cell, part = batch.column("cell").to_numpy(), batch.column("part").to_numpy()
            diagonal = batch.column("diagonal").to_numpy(zero_copy_only=False)
            top, total = np.arange(len(weight)), np.zeros(len(weight), dtype=np.int64)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                pairs = _pairs(vectors(low, high).astype(np.float64), cosine, window, least)
                if not diagonal[low]:
                    pairs &= part[low:high, None] != part[None, low:high]
                if not pairs.any():
                    continue
                # Only the first table in which two vectors share a cell counts their link.
                own = cells(low, high)
                one, two = np.nonzero(pairs)
                meeting = np.argmax(own[one] == own[two], axis=1)
                first = own[one, meeting] == cell[low]
                pairs[one[~first], two[~first]] = False
                total[low:high] = pairs @ weight[low:high]
                top[low:high] = low + roots(high - low, lambda i, pairs=pairs: pairs[i].copy())
            found = np.flatnonzero(total)
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(found)), ids.take(pa.array(top[found])), pa.array(total[found])],
                names=["a", "b", "n"],
            )

    return linked


def _rows(column: pa.ListArray) -> Callable[[int, int], np.ndarray]:
    """Rows of lists of the same length as a matrix."""
    values, ends = column.flatten().to_numpy(), np.r_[0, np.cumsum(column.value_lengths().to_numpy())]
    return lambda low, high: values[ends[low] : ends[high]].reshape(high - low, -1)


def _pairs(vectors: np.ndarray, cosine: float, window: float, least: int) -> np.ndarray:
    """Which pairs pass the collision count and have at least this cosine."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    places = (unit @ _directions(unit.shape[1], PROJECTIONS, 2)).astype(np.float32)
    count = np.zeros((len(unit), len(unit)), dtype=np.int8)
    for place in places.T:
        count += np.abs(place[:, None] - place[None]) <= window
    pairs = count >= least
    np.fill_diagonal(pairs, False)
    one, two = np.nonzero(pairs)
    pairs[one, two] = np.einsum("ij,ij->i", unit[one], unit[two]) >= cosine
    return pairs
