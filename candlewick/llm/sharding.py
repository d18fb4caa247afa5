"""Documents in shards of near equal size, with groups that must stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import save

#: Leading binary digits of a group's size that its size class keeps. Sizes below 4,096 are
#: classes of their own, larger ones share theirs with sizes at most 0.05% away, so there
#: are never more than about 110,000 classes.
CLASS_DIGITS = 12
#: Rows that are numbered in one task.
NUMBERED_ROWS = 100_000


def shard(
    docs: DataFrame,
    shards: int = 16,
    key: str = "doc_id",
    text: str = "text",
    together: Column | None = None,
) -> DataFrame:
    """Deal all documents to ``shards`` shards of near equal size in bytes.

    Groups of rows with an equal ``together`` (by default the text) always share a shard.
    Groups go from the largest to the smallest to the shard with the least bytes so far.
    Returns the rows of ``docs`` with ``size`` (bytes of the text in UTF-8, plus one),
    ``shard`` (from 0) and ``slot``, a gapless position from 0 within the shard, ordered by a
    hash of the key so that neighbours in the input are spread.

    Null and empty texts have size 1 and are one group; nulls in ``together`` are one group
    as well. A group larger than a shard's fair share fills a shard of its own. Rows with
    null or repeated keys, and equal rows, each have their own slot. Input columns named
    ``size``, ``shard`` or ``slot`` are replaced.
    """
    kept = [F.col(f"`{x}`") for x in docs.columns if x not in ("size", "shard", "slot")]
    content = F.coalesce(F.col(text), F.lit(""))
    rows = save(
        docs.select(
            F.struct(*kept).alias("row"),
            F.monotonically_increasing_id().alias("id"),
            F.xxhash64(content if together is None else together).alias("group"),
            (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
            F.xxhash64(key).alias("spread"),
        ),
        "unsharded",
    )
    groups = save(
        rows.groupBy("group").agg(F.sum("size").alias("bytes")).withColumn("class", _size_class()),
        "shard-groups",
    )
    classes = groups.groupBy("class").agg(F.count("*").alias("groups"), F.sum("bytes").alias("bytes"))
    sizes = [(x["class"], x["groups"], x["bytes"]) for x in classes.collect()]
    dealt = docs.sparkSession.createDataFrame(deal(sizes, shards), "class long, ends array<long>")
    homes = (
        _numbered(groups, "class", "group", "group")
        .join(dealt, "class")
        .select("group", F.size(F.filter("ends", lambda end: end <= F.col("number"))).alias("shard"))
    )
    placed = save(rows.select("id", "group", "spread").join(homes, "group").drop("group"), "shard-homes")
    places = _numbered(placed, "shard", "spread", "id").select("id", "shard", F.col("number").alias("slot"))
    return rows.join(places, "id").select("row.*", "size", "shard", "slot")


def deal(sizes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Deal groups to shards, largest first, each to the shard with the least load.

    ``sizes`` has a size class, its number of groups and their bytes. Returns for each class
    how many of its groups go to the shards up to each shard, so the groups numbered from
    the end before to a shard's own end are that shard's.
    """
    loads = [(0.0, x) for x in range(shards)]
    dealt = []
    for name, count, total in sorted(sizes, reverse=True):
        size = total / count
        given = [0] * shards
        if count > shards:
            # Whatever stays two groups below the common level is dealt in any case.
            level = _level([load for load, _ in loads], total)
            for at, (load, x) in enumerate(loads):
                given[x] = max(0, int((level - load) / size) - 1)
                loads[at] = (load + given[x] * size, x)
            heapq.heapify(loads)
        for _ in range(count - sum(given)):
            load, x = loads[0]
            given[x] += 1
            heapq.heapreplace(loads, (load + size, x))
        ends, end = [], 0
        for n in given:
            end += n
            ends.append(end)
        dealt.append((name, ends))
    return dealt


def _level(loads: list[float], total: float) -> float:
    """The height that ``total`` reaches when poured over the lowest loads."""
    below = 0.0
    loads = sorted(loads)
    for n, load in enumerate(loads, 1):
        below += load
        level = (below + total) / n
        if n == len(loads) or level <= loads[n]:
            break
    return level


def _size_class() -> Column:
    """``bytes`` with all but its leading binary digits set to zero."""
    low = f"greatest(length(bin(bytes)) - {CLASS_DIGITS}, 0)"
    return F.expr(f"shiftleft(shiftright(bytes, {low}), {low})")


def _numbered(rows: DataFrame, within: str, order: str, key: str) -> DataFrame:
    """Add ``number``, from 0 within each ``within``, in blocks of bounded size.

    Rows are ordered by block, ``order`` and the unique ``key``.
    """
    blocks = -(-max(rows.count(), 1) // NUMBERED_ROWS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(order, key), F.lit(blocks)))
    earlier = Window.partitionBy(within).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(within, "block")
        .agg(F.count("*").alias("n"))
        .select(within, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy(within, "block").orderBy(order, key)
    return (
        rows.withColumn("number", F.row_number().over(inside) - 1)
        .join(starts, [within, "block"])
        .withColumn("number", F.col("number") + F.col("start"))
        .drop("block", "start")
    )
