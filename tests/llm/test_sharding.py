import heapq

import pytest
from pyspark.sql import functions as F

from candlewick.llm.sharding import deal, shard


def greedy(sizes: list[int], shards: int) -> list[int]:
    """Loads after each size, largest first, went to the least loaded shard."""
    loads = [(0, x) for x in range(shards)]
    for size in sorted(sizes, reverse=True):
        load, x = loads[0]
        heapq.heapreplace(loads, (load + size, x))
    return sorted(load for load, _ in loads)


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_dealing_whole_classes_equals_dealing_one_by_one(shards):
    sizes = [5000, 900, 900, *[40] * 700, *[7] * 333, *[1] * 5]
    classes = [(x, sizes.count(x), x * sizes.count(x)) for x in set(sizes)]
    loads = [0] * shards
    for size, ends in deal(classes, shards):
        assert ends[-1] == sizes.count(size)
        for x in range(shards):
            loads[x] += size * (ends[x] - (ends[x - 1] if x else 0))
    assert sorted(loads) == greedy(sizes, shards)


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    texts = [f"text {i} " + "x" * (i * 7 % 400) for i in range(900)]
    texts += ["many copies"] * 300 + ["", None, "é" * 9000] + ["twice"] * 2
    rows = [(i if i % 50 else None, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1], rows[1]], "doc_id long, text string, size int")
    found = shard(docs, 4).toPandas()
    assert len(found) == len(texts) + 2
    assert found["text"].value_counts(dropna=False).to_dict() == docs.toPandas()["text"].value_counts(dropna=False).to_dict()
    sizes = found["text"].fillna("").str.encode("utf-8").str.len() + 1
    assert (found["size"] == sizes).all()
    assert (found.groupby(found["text"].fillna(""))["shard"].nunique() == 1).all()
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    by_group = found.groupby(found["text"].fillna(""))["size"].sum().tolist()
    assert sorted(found.groupby("shard")["size"].sum()) == greedy(by_group, 4)


def test_a_given_column_keeps_rows_together(spark):
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), (F.col("id") % 40).alias("site")
    )
    found = shard(docs, 8, together=F.col("site")).toPandas()
    assert (found.groupby("site")["shard"].nunique() == 1).all()
    assert found.groupby("shard").size().tolist() == [50] * 8


def test_no_documents_and_fewer_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert shard(docs.limit(0)).count() == 0
    assert sorted(x["slot"] for x in shard(docs).collect()) == [0, 0]
