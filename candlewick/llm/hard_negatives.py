"""Hard negatives for contrastive training, found with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import save
from candlewick.llm.texts import lists

#: Rows that the two codebooks are fitted on; every row is then indexed.
SAMPLE_ROWS = 20_000
#: Codes of a half follow the number of rows, up to this many; cells are their pairs.
MOST_CODES = 256
CELL_ROWS = 500
#: Rows of neighbouring cells that meet the searching anchors at a time, and anchors at a time.
#: An anchor travels once to each block it visits, however many of its cells it visits there.
BLOCK_ROWS = 10_000
BLOCK_ANCHORS = 250
#: Rows that an anchor visits in the first round; each further round visits up to 16 times more.
FIRST_ROWS = 4000
ROUND_GROWTH = 16


class Cells(NamedTuple):
    """What bounds the scores in a cell: its two halves' centres and radii, and its rows' number."""

    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    key: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, close rows of other labels.

    Rows are compared by the inner product of ``vector``, an array of integers; ties go to
    the smaller key. An anchor's positives are its ``positives`` best other rows with its
    label. The negatives of a pair are the ``negatives`` best rows with another label whose
    score is between ``least_percent`` and ``most_percent`` of the positive's. Where there
    are fewer, all are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    The result is exact. Rows lie in cells, pairs of codes for the two halves of a vector.
    An anchor visits cells from the highest bound on their scores down, until no cell left
    can change its result.

    Rows with a null key, vector or label take no part. Short vectors count as if filled up
    with zeros. Rows that repeat a key each stand for themselves but are not their own
    positives. Other columns are ignored.
    """
    rows = vectors.select(
        F.col(key).alias("id"),
        F.col(label).alias("label"),
        F.col(vector).cast("array<bigint>").alias("vector"),
        is_anchor.alias("asks"),
    ).where("id is not null and label is not null and vector is not null")
    rows, cells = _build(rows)
    anchors = save(
        rows.where("asks").select(
            F.monotonically_increasing_id().alias("ask"), "id", "label", "vector"
        ),
        "anchors",
    )
    any_score = F.array(F.lit(None).cast("bigint"))
    near = _search(
        rows, cells, anchors.select("*", any_score.alias("low"), any_score.alias("high")), positives, same_label=True
    )
    # A window of scores for each positive, in the order of their ranks.
    windows = near.groupBy("ask").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    least = F.transform("found", lambda x: F.ceil(_share(x["score"], least_percent)).cast("bigint"))
    most = F.transform("found", lambda x: F.floor(_share(x["score"], most_percent)).cast("bigint"))
    asks = anchors.join(windows, "ask").select(anchors["*"], least.alias("low"), most.alias("high"))
    far = _search(rows, cells, save(asks, "negative-windows"), negatives, same_label=False)
    pairs = near.select(
        "ask", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        far.join(pairs, ["ask", "window"])
        .join(anchors.select("ask", F.col("id").alias("anchor_id")), "ask")
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def _share(score: Column, percent: int) -> Column:
    """Exactly so many hundredths of an integer."""
    return score.cast("decimal(20,0)") * F.lit(percent).cast("decimal(3,0)") / F.lit(100).cast("decimal(3,0)")


def _build(rows: DataFrame) -> tuple[DataFrame, Cells]:
    """Assign every row to a cell and measure how far a cell's rows are from its centre."""
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    filler = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", filler))
    codes = max(1, min(MOST_CODES, int((size["n"] / CELL_ROWS) ** 0.5)))
    sample = rows.orderBy(F.xxhash64("id"), "vector").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    points = np.array(sample.tolist(), dtype=np.float64).reshape(len(sample), width)
    middle = width // 2
    centres = _codebook(points[:, :middle], codes), _codebook(points[:, middle:], codes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch).astype(np.float64)
            for n, half in enumerate((values[:, :middle], values[:, middle:])):
                code, distance = _nearest(half, centres[n])
                batch = batch.append_column(f"code{n}", pa.array(code.astype(np.int32)))
                batch = batch.append_column(f"distance{n}", pa.array(distance))
            yield batch

    fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in rows.schema)
    schema = f"{fields}, code0 int, distance0 double, code1 int, distance1 double"
    stored = save(rows.mapInArrow(assign, schema), "indexed-vectors")
    radii = np.zeros(codes), np.zeros(codes)
    counts = np.zeros((codes, codes), dtype=np.int64)
    sizes = stored.groupBy("code0", "code1").agg(F.count("*"), F.max("distance0"), F.max("distance1"))
    for a, b, n, far0, far1 in sizes.collect():
        counts[a, b] = n
        radii[0][a] = max(radii[0][a], far0)
        radii[1][b] = max(radii[1][b], far1)
    cell = (F.col("code0") * codes + F.col("code1")).alias("cell")
    return stored.select("id", "label", "vector", "asks", cell), Cells(centres, radii, counts)


def _codebook(points: np.ndarray, codes: int, turns: int = 8) -> np.ndarray:
    """Centres of the points by k-means, from evenly spaced points of the sample."""
    if not len(points):
        return np.zeros((codes, points.shape[1]))
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(turns):
        code, _ = _nearest(points, centres)
        members = np.bincount(code, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and its distance from it."""
    code = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
    return code, np.sqrt(((points - centres[code]) ** 2).sum(axis=1))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy()
    return flat.reshape(batch.num_rows, len(flat) // max(batch.num_rows, 1))


def _search(rows: DataFrame, cells: Cells, asks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows in each window of scores of each ask.

    ``low`` and ``high`` are arrays with the ends of the windows, null where open. Returns
    ``ask``, ``window``, ``rank``, ``id`` and ``score``.
    """
    sizes = cells.counts.ravel()
    begins = np.cumsum(sizes) - sizes
    spans = begins // BLOCK_ROWS, (begins + sizes - 1) // BLOCK_ROWS
    places = asks.sparkSession.createDataFrame(
        [(n, int(begins[n]), int(sizes[n])) for n in np.flatnonzero(sizes).tolist()], "cell int, begins long, size long"
    )
    place = F.col("begins") + F.pmod(F.xxhash64("id"), "size")
    stored = rows.join(places, "cell").select(*rows.columns, F.floor(place / BLOCK_ROWS).cast("int").alias("block"))
    waiting = asks.withColumn("seen", F.lit(0))
    best, limit = None, FIRST_ROWS
    while best is None or not waiting.isEmpty():

        def visit(batches: Iterator[pa.RecordBatch], limit: int = limit) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                plans = [
                    _next_cells(half_bounds, cells.counts, seen, _floor(lows), limit)
                    for half_bounds, seen, lows in zip(
                        _half_bounds(_matrix(batch).astype(np.float64), cells),
                        batch.column("seen").to_pylist(),
                        batch.column("low").to_pylist(),
                        strict=True,
                    )
                ]
                visited, seen, rest = zip(*plans, strict=True) if plans else ([], [], [])
                batch = batch.drop_columns(["seen"])
                batch = batch.append_column("seen", pa.array(seen, type=pa.int32()))
                batch = batch.append_column("rest", pa.array(rest, type=pa.float64()))
                yield batch.append_column("visits", _by_block(visited, *spans))

        fields = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in asks.schema)
        visits = "visits array<struct<block: int, cells: array<int>>>"
        visiting = save(waiting.repartition("ask").mapInArrow(visit, f"{fields}, seen int, rest double, {visits}"), "visits")
        visits = visiting.select(*asks.columns, F.inline("visits"))
        blocks = (
            stored.join(visiting.select(F.inline("visits")).select("block").distinct(), "block", "left_semi")
            .select("id", "label", "vector", "cell", "block")
            .unionByName(visits, allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block", F.asc_nulls_first("ask"), "id")
        )
        id_type = asks.schema["id"].dataType.simpleString()
        found = blocks.mapInArrow(
            lambda batches: _meet(batches, k, same_label), f"ask long, window int, id {id_type}, score long"
        )
        if best is not None:
            found = found.union(best.drop("rank"))
        order = Window.partitionBy("ask", "window").orderBy(F.desc("score"), "id")
        best = save(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-rows")
        waiting = save(_still_open(visiting.drop("visits"), best, k), "open-asks")
        limit *= ROUND_GROWTH
    return best.select("ask", "window", "rank", "id", "score")


def _still_open(asks: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Asks with a window that a cell not yet visited could change.

    A window that has its ``k`` rows now begins at the last one's score.
    """
    last = best.where(F.col("rank") == k).groupBy("ask").agg(
        F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("last")
    )
    raised = F.transform("low", lambda low, n: F.greatest(low, F.try_element_at("last", n)))
    open_end = F.exists("low", lambda low: low.isNull())
    return (
        asks.join(last, "ask", "left")
        .withColumn("low", raised)
        .where(F.col("rest") > float("-inf"))
        .where(open_end | (F.col("rest") >= F.array_min("low")))
        .drop("last", "rest")
    )


def _floor(lows: list[int | None]) -> float:
    """The least score that still matters to any window."""
    return min((float("-inf") if x is None else x for x in lows), default=float("inf"))


def _half_bounds(values: np.ndarray, cells: Cells) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector, the highest score that each code of either half can give it."""
    middle = cells.centres[0].shape[1]
    bounds = []
    for half, centres, radii in zip((values[:, :middle], values[:, middle:]), cells.centres, cells.radii, strict=True):
        length = np.sqrt((half**2).sum(axis=1))[:, None]
        reach = length * (np.sqrt((centres**2).sum(axis=1)) + radii)
        # The last term covers rounding.
        bounds.append(half @ centres.T + length * radii + reach * 1e-9)
    return zip(*bounds, strict=True)


def _next_cells(
    half_bounds: tuple[np.ndarray, np.ndarray], counts: np.ndarray, seen: int, floor: float, limit: int
) -> tuple[list[int], int, float]:
    """The next cells to visit, from the highest summed half bound down.

    Skips the first ``seen`` cells, and stops below ``floor`` or after ``limit`` rows. Returns
    the cells that hold rows, how many have been seen by then, and the bound of the rest.
    """
    orders = [np.argsort(-x, kind="stable") for x in half_bounds]
    first, second = (x[order].tolist() for x, order in zip(half_bounds, orders, strict=True))
    heap, reached = [(-first[0] - second[0], 0, 0)], 0
    cells, at, rows = [], 0, 0
    while heap:
        bound, a, b = heap[0]
        if at >= seen and (-bound < floor or rows >= limit):
            return cells, at, -bound
        heapq.heappop(heap)
        # Each pair enters once: down the first column, and along each row.
        if b + 1 < len(second):
            heapq.heappush(heap, (-first[a] - second[b + 1], a, b + 1))
        if b == 0 and a + 1 < len(first):
            heapq.heappush(heap, (-first[a + 1] - second[0], a + 1, 0))
        cell = int(orders[0][a]), int(orders[1][b])
        if at >= seen and counts[cell]:
            cells.append(cell[0] * len(second) + cell[1])
            rows += int(counts[cell])
        at += 1
    return cells, at, float("-inf")


def _by_block(visited: Iterable[list[int]], first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The blocks that each ask visits, with its cells there; a cell lies in its ``first`` to ``last`` block."""
    cells, blocks, cuts, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    for own in visited:
        own = np.sort(np.array(own, dtype=np.int64))
        # Cells lie one after another, so their blocks ascend too.
        times = last[own] - first[own] + 1
        block = np.repeat(first[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
        block, n = np.unique(block, return_counts=True)
        cells.append(np.repeat(own, times))
        blocks.append(block)
        cuts.append(n)
        sizes.append(len(block))
    inner = lists(np.concatenate(cells).astype(np.int32), np.concatenate(cuts))
    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(blocks).astype(np.int32)), inner], ["block", "cells"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], type=pa.int32()), pairs)


def _meet(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Score asks against the rows of their block, which come before them."""
    place, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        places = batch.column("block").to_numpy(zero_copy_only=False)
        asks = batch.column("ask").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((places[1:] != places[:-1]) | (asks[1:] != asks[:-1])) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for low, high in zip(bounds, bounds[1:], strict=False):
            if place != places[low]:
                place, held = places[low], []
            if not asks[low]:
                held.append(batch.slice(low, high - low))
                continue
            if not held:
                # Rows that repeat a key lie together and can leave a block empty.
                continue
            if len(held) > 1:
                held = [pa.concat_batches(held)]
            for start in range(low, high, BLOCK_ANCHORS):
                yield _best(batch.slice(start, min(BLOCK_ANCHORS, high - start)), held[0], k, same_label)


def _best(asks: pa.RecordBatch, rows: pa.RecordBatch, k: int, same_label: bool) -> pa.RecordBatch:
    """The best ``k`` rows in each window of each ask, among those of the block's cells that it visits."""
    left, right = _matrix(asks), _matrix(rows)
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(left.shape[1], 1)
    if largest < 2**53:
        scores = (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    else:
        scores = left @ right.T
    ids, labels = (rows.column(x).to_numpy(zero_copy_only=False) for x in ("id", "label"))
    own_ids, own_labels = (asks.column(x).to_numpy(zero_copy_only=False) for x in ("id", "label"))
    lows, highs = asks.column("low").to_pylist(), asks.column("high").to_pylist()
    cells, cell = np.unique(rows.column("cell").to_numpy(zero_copy_only=False), return_inverse=True)
    found = []
    for n, ask in enumerate(asks.column("ask").to_pylist()):
        visited = np.isin(cells, asks.column("cells")[n].values.to_numpy())
        fits = visited[cell] & ((labels == own_labels[n]) == same_label) & (ids != own_ids[n])
        fits = np.flatnonzero(fits & (scores[n] >= _floor(lows[n])))
        fits = fits[np.argsort(-scores[n, fits], kind="stable")]
        falling = -scores[n, fits]
        for window, (low, high) in enumerate(zip(lows[n], highs[n], strict=True)):
            start = 0 if high is None else int(np.searchsorted(falling, -high, side="left"))
            end = len(fits) if low is None else int(np.searchsorted(falling, -low, side="right"))
            for x in fits[start : min(end, start + k)].tolist():
                found.append((ask, window, x, scores[n, x]))
    ask, window, at, score = zip(*found, strict=True) if found else ([], [], [], [])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ask, type=pa.int64()),
            pa.array(window, type=pa.int32()),
            rows.column("id").take(pa.array(at, type=pa.int64())),
            pa.array(score, type=pa.int64()),
        ],
        names=["ask", "window", "id", "score"],
    )
