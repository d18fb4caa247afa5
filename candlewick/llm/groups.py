"""Comparing the members of groups in blocks of bounded size, and joining links into components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import save

#: Members of a large group that all its parts are compared with first.
PIVOTS = 8
#: Rounds of ``components`` that step to smaller ids before the order becomes a random one.
_ID_ROUNDS = 3


def in_blocks(
    members: DataFrame, group: str, payload: DataFrame, key: str, part_rows: int = 100
) -> DataFrame:
    """Spread each group of two or more members over blocks in which any two of them meet.

    A group is cut into parts of about ``part_rows`` members by a hash of ``key``, and each
    two parts make a block, so no task ever holds more than two parts of a hot group.
    ``payload`` has what the comparison needs for each key; it is joined once the small
    (group, key) rows are spread. Adds ``block`` (a 64-bit id), ``part`` (the row's own
    part) and ``diagonal`` (true where the block is a single part). The result is
    partitioned by block and sorted by block and key.
    """
    sizes = save(
        members.groupBy(group)
        .agg(F.count("*").alias("size"))
        .where("size > 1")
        .select(group, F.ceil(F.col("size") / part_rows).cast("int").alias("parts")),
        "group-sizes",
    )
    blocks = (
        members.select(group, key)
        .join(sizes, group)
        .withColumn("part", F.pmod(F.xxhash64(F.lit(7), key), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            group,
            key,
            "part",
            F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")).alias("block"),
            (F.col("part") == F.col("other")).alias("diagonal"),
        )
    )
    return blocks.join(payload, key).repartition("block").sortWithinPartitions("block", key)


def group_components(
    members: DataFrame,
    group: str,
    payload: DataFrame,
    key: str,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    part_rows: int,
) -> DataFrame:
    """Components of the members that ``compare`` links within their groups, as ``id, component``.

    A group is cut into parts of about ``part_rows`` members, and each part is compared
    together with the same few pivots of its group. Near copies are joined through the pivots
    then, so a group of them costs work in proportion to its size. Only members outside their
    group's largest component still have to meet the other parts, in blocks of two parts.

    ``compare`` gets batches sorted by ``block`` with the columns of ``payload``, and in later
    blocks ``known``, a key shared by all that are already joined. It returns links ``a, b`` that
    join the members of each block that belong together.
    """
    links_type = "a {0}, b {0}".format(members.schema[key].dataType.simpleString())

    def compared(meetings: DataFrame) -> DataFrame:
        blocks = meetings.join(payload, key).repartition("block").sortWithinPartitions("block", key)
        return save(blocks.mapInArrow(compare, links_type), "group-links")

    parted = save(in_parts(members, group, key, part_rows), "group-parts")
    links = compared(meetings_with_pivots(parted, group, key))
    joined = components(links)
    large = parted.where("parts > 1")
    if large.isEmpty():
        return joined
    placed = large.join(joined.withColumnRenamed("id", key), key, "left").withColumn(
        "known", F.coalesce("component", key)
    )
    placed = save(placed.drop("component"), "group-places")
    largest = placed.groupBy(group, "known").count().groupBy(group).agg(F.max_by("known", "count").alias("main"))
    apart = placed.join(largest, group).where("known <> main").groupBy(group).agg(
        F.first("main").alias("main"), F.ceil(F.count("*") / part_rows).cast("int").alias("slots")
    )
    apart = save(apart, "groups-apart")
    if apart.isEmpty():
        return joined
    return components(links.union(compared(meetings_of_the_apart(placed.join(apart, group), group, key))))


def in_parts(members: DataFrame, group: str, key: str, part_rows: int) -> DataFrame:
    """Members of groups of two or more, with their ``part`` and the group's number of ``parts``."""
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    parts = sizes.select(group, F.ceil(F.col("size") / part_rows).cast("int").alias("parts"))
    place = F.pmod(F.xxhash64(F.lit(7), key), "parts").cast("int")
    return members.select(group, key).join(parts, group).withColumn("part", place)


def meetings_with_pivots(parted: DataFrame, group: str, key: str) -> DataFrame:
    """``block`` and key of every member in its own part, and of the pivots in all other parts."""
    slot = F.pmod(F.xxhash64(F.lit(11), key), F.lit(PIVOTS)).alias("slot")
    pivots = (
        parted.where("parts > 1")
        .groupBy(group, "parts", slot)
        .agg(F.min(F.struct(key, "part")).alias("pivot"))
        .select(group, f"pivot.{key}", F.col("pivot.part").alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .where("part <> own")
    )
    rows = parted.select(group, key, "part").union(pivots.select(group, key, "part"))
    return rows.select(key, F.xxhash64(group, "part").alias("block"))


def meetings_of_the_apart(placed: DataFrame, group: str, key: str) -> DataFrame:
    """Blocks in which members outside the group's ``main`` component meet every part of it."""
    slot = F.when(F.col("known") != F.col("main"), F.pmod(F.xxhash64(F.lit(13), key), "slots").cast("int"))
    rows = placed.withColumn("own", slot)
    asking = rows.where("own is not null").select(
        group, key, "known", F.col("own").alias("slot"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    asked = rows.select(
        group, key, "known", "own", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), "part"
    ).where("own is null or own <> slot")
    both = asking.unionByName(asked.drop("own"))
    return both.select(key, "known", F.xxhash64(group, "slot", "part").alias("block"))


def whole_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut sorted batches so that none ends inside a group; yields each with its groups' bounds."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        rest = batch.slice(last)
        if last:
            yield batch.slice(0, last), np.r_[0, cuts]
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def known_places(batch: pa.RecordBatch) -> np.ndarray | None:
    """Numbers that are equal for members joined before, or nothing where none were compared yet."""
    if "known" not in batch.schema.names:
        return None
    return batch.column("known").dictionary_encode().indices.to_numpy()


def new_links(size: int, linked_to: Callable[[int], np.ndarray], known: np.ndarray | None) -> np.ndarray:
    """The member that each member of a block gets linked with; itself where nothing new joins it."""
    if known is None:
        return roots(size, linked_to)
    _, first, place = np.unique(known, return_index=True, return_inverse=True)
    start, own = first[place], np.arange(size)
    return np.where(start == own, roots(size, linked_to, start), own)


def roots(size: int, linked_to: Callable[[int], np.ndarray], start: np.ndarray | None = None) -> np.ndarray:
    """The first member of each member's component, in a group of ``size`` members.

    ``linked_to(i)`` marks the members linked with member i; ``start`` has the components known
    before, as their first members. Members are compared with all
    others until everyone not yet compared is in one component, where the links between
    them no longer matter; a group of close copies takes few comparisons, not all pairs.
    """
    root = np.arange(size) if start is None else start.copy()
    done = np.zeros(size, dtype=bool)
    while True:
        largest = int(np.argmax(np.bincount(root, minlength=size)))
        left = np.flatnonzero(~done & (root != largest))
        if not len(left):
            return root
        member = int(left[0])
        done[member] = True
        near = linked_to(member)
        near[member] = True
        joined = np.zeros(size, dtype=bool)
        joined[root[near]] = True
        root[joined[root]] = int(np.argmax(joined))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: every linked id with its component's least id.

    Each round moves every node to the least of itself and its neighbours and keeps the
    links between the places moved to, until none is left. Least means by id in the first
    rounds, which settles stars at once, and by a new random order after that, so long
    chains shrink by a constant factor a round.
    """
    least = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = save(links.where("a <> b").select(*least).distinct(), "links")
    places = None
    turn = 0
    while places is None or not links.isEmpty():

        def order(column: str, turn: int = turn):
            first = F.lit(0) if turn < _ID_ROUNDS else F.xxhash64(F.lit(turn), column)
            return F.struct(first.alias("rank"), F.col(column).alias("id"))

        both = links.union(links.select("b", "a"))
        moves = save(
            both.groupBy("a")
            .agg(F.min(order("b")).alias("near"))
            .select(F.col("a").alias("from"), F.least(order("a"), "near")["id"].alias("to")),
            "moves",
        )
        if places is None:
            places = moves.select(F.col("from").alias("id"), F.col("to").alias("place"))
        else:
            places = places.join(moves, places["place"] == moves["from"], "left").select(
                "id", F.coalesce("to", "place").alias("place")
            )
            places = save(places, "places")
        to_a = moves.select(F.col("from").alias("a"), F.col("to").alias("new_a"))
        to_b = moves.select(F.col("from").alias("b"), F.col("to").alias("new_b"))
        moved = links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
        links = save(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    names = save(places.groupBy("place").agg(F.min("id").alias("component")), "components")
    return places.join(names, "place").select("id", "component")
