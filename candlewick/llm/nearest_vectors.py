"""Exact top-k search over integer vectors with a vector-approximation scan."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.groups import whole_groups

#: Width of a cell of the approximation, as a power of two: four neighbouring integers.
CELL_BITS = 2
#: Exact vectors read at a time, in the order of their bounds.
STEP = 32
#: Vectors and queries that meet in one block.
BLOCK_VECTORS = 1000
BLOCK_QUERIES = 2000


def scaled(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x); null where a component is null or not finite."""
    odd = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    )
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return F.when(~odd, values)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner products.

    ``vector`` is an array of integers. Returns ``query_id``, ``rank`` (from 1), the other
    row's key and ``score`` (long); ties go to the smaller key, and a query with fewer
    than ``k`` other rows gets them all.

    Queries meet all rows in blocks of bounded size. Inside a block the cells of all rows
    give an upper bound for every score; exact vectors are then read from the highest
    bound down until no bound reaches the kth score. Only ``k`` rows a query leave a block.

    Null vectors and null keys take no part. Vectors are compared with those of the same length.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where("id is not null and vector is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    size = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, query_parts = (max(1, -(-n // m)) for n, m in zip(size, (BLOCK_VECTORS, BLOCK_QUERIES), strict=True))

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    query_part = F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = rows.select("id", "vector", F.lit(False).alias("asks"), part.alias("x"), each(query_parts).alias("y"))
    asking = rows.where("asks").select("id", "vector", "asks", each(parts).alias("x"), query_part.alias("y"))
    blocks = (
        stored.union(asking)
        .withColumn("block", F.xxhash64("x", "y", F.size("vector")))
        .drop("x", "y")
        .repartition("block")
        .sortWithinPartitions("block", "id")
    )

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches, "block"):
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                group = batch.slice(low, high - low)
                flat = group.column("vector").flatten().to_numpy()
                values = flat.reshape(high - low, -1)
                query = np.flatnonzero(asks[low:high])
                data = np.flatnonzero(~asks[low:high])
                if not len(query) or not len(data):
                    continue
                ids = group.column("id")
                found = _scan(values[query], values[data], k, _same(ids, query, data))
                asked = np.repeat(query, [len(x) for x, _ in found])
                got = data[np.concatenate([x for x, _ in found])]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(asked)),
                        ids.take(pa.array(got)),
                        pa.array(np.concatenate([x for _, x in found])),
                    ],
                    names=["query_id", "id", "score"],
                )

    found = blocks.mapInArrow(best, f"query_id {id_type}, id {id_type}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _same(ids: pa.Array, query: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each query, where its own row stands among the data, or -1."""
    where = dict(zip(ids.take(pa.array(data)).to_pylist(), range(len(data)), strict=True))
    return np.array([where.get(x, -1) for x in ids.take(pa.array(query)).to_pylist()])


def _scan(
    queries: np.ndarray, data: np.ndarray, k: int, own: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, the positions and scores of its ``k`` best rows; ``data`` is ordered by key."""
    width = (1 << CELL_BITS) - 1
    cells = (data >> CELL_BITS << CELL_BITS).astype(np.float64)
    # The product with a cell's low corner, and what its far corner can add. Rounding to
    # double adds less than the last term.
    bounds = queries.astype(np.float64) @ cells.T
    bounds += width * np.maximum(queries, 0).sum(axis=1, dtype=np.float64)[:, None]
    reach = np.abs(queries).astype(np.float64) @ np.abs(cells).max(axis=0, initial=0)
    bounds += (1 + reach * 1e-12)[:, None]
    asked = np.flatnonzero(own >= 0)
    bounds[asked, own[asked]] = -np.inf
    order = np.argsort(-bounds, axis=1)
    result = []
    for query, bound, places in zip(queries, bounds, order, strict=True):
        if bound[places[-1]] == -np.inf:
            places = places[:-1]
        read, scores, at = places[:0], np.empty(0, dtype=np.int64), 0
        while at < len(places) and (len(read) < k or bound[places[at]] >= scores[-1]):
            more = places[at : at + STEP]
            read, scores = np.r_[read, more], np.r_[scores, data[more] @ query]
            best = np.lexsort((read, -scores))[:k]
            read, scores, at = read[best], scores[best], at + STEP
        result.append((read, scores))
    return result
