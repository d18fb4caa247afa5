"""Members of large groups are joined completely without meeting each other in all blocks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm.groups import (
    group_components,
    in_parts,
    known_places,
    meetings_with_pivots,
    new_links,
    whole_groups,
)


def near(batches):
    """Links numbers of a block that lie at most 1 apart."""
    for batch, bounds in whole_groups(batches, "block"):
        values, known = batch.column("value").to_numpy(), known_places(batch)
        top = np.arange(len(values))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = values[low:high]
            places = None if known is None else known[low:high]
            top[low:high] = low + new_links(high - low, lambda i, own=own: np.abs(own - own[i]) <= 1, places)
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(top)), ids], names=["a", "b"])


@pytest.mark.parametrize("spread", [0, 40, 400, 4000])
def test_components_of_a_large_group_match_a_plain_walk(spark, spread):
    random.seed(spread)
    values = {i: random.randint(0, spread) for i in range(600)}
    payload = spark.createDataFrame(list(values.items()), "id long, value long")
    members = spark.createDataFrame([("large", i) for i in values] + [("small", 1), ("small", 2)], "name string, id long")
    found = {x.id: x.component for x in group_components(members, "name", payload, "id", near, 25).collect()}
    order = sorted(values, key=lambda i: (values[i], i))
    runs = [[order[0]]]
    for before, i in zip(order, order[1:]):
        if values[i] - values[before] > 1:
            runs.append([])
        runs[-1].append(i)
    expected = {i: min(run) for run in runs for i in run}
    assert {i: found.get(i, i) for i in values} == expected


def test_rows_sent_grow_with_the_group(spark):
    def sent(size: int) -> int:
        members = spark.range(size).selectExpr("'all' AS name", "id")
        return meetings_with_pivots(in_parts(members, "name", "id", 50), "name", "id").count()

    assert sent(1_000) < 1_200
    assert sent(16_000) < 1_200 * 16
