import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import hard_negatives as module
from candlewick.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, score string"


def expected(rows: list[tuple], every: int) -> set[tuple]:
    """All pairs of an anchor and a positive with their negatives, by sorting all rows."""
    rows = [x for x in rows if None not in x[:3]]
    width = max((len(x[1]) for x in rows), default=0)
    values = np.array([x[1] + [0] * (width - len(x[1])) for x in rows], dtype=object)
    result = set()
    for anchor in (x for x in range(len(rows)) if rows[x][0] % every == 0):
        scores = [int(values[anchor] @ x) for x in values]
        order = sorted(range(len(rows)), key=lambda x: (-scores[x], rows[x][0]))
        order = [x for x in order if rows[x][0] != rows[anchor][0]]
        same = [x for x in order if rows[x][2] == rows[anchor][2]]
        for positive in same[:5]:
            top = scores[positive]
            fits = [x for x in order if rows[x][2] != rows[anchor][2] and 50 * top <= 100 * scores[x] <= 95 * top]
            for rank, negative in enumerate(fits[:3], 1):
                result.add((rows[anchor][0], rows[positive][0], rank, rows[negative][0], top, scores[negative]))
    return result


def found(spark, rows: list[tuple], every: int) -> list[tuple]:
    vectors = spark.createDataFrame([(*x, "clash") for x in rows], SCHEMA).repartition(3)
    return [tuple(x) for x in hard_negatives(vectors, F.col("vec_id") % every == 0).collect()]


@pytest.mark.parametrize(("first_rows", "block_rows"), [(4000, 2000), (20, 7)])
def test_negatives_equal_a_full_sort(spark, monkeypatch, first_rows, block_rows):
    monkeypatch.setattr(module, "FIRST_ROWS", first_rows)
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "CELL_ROWS", 20)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8)) * 40
    rows = []
    for n in range(500):
        label = int(random.integers(5))
        vector = centres[random.integers(6)] + random.normal(size=8) * 12
        rows.append((n, [int(x) for x in vector], label))
    rows += [(1000 + n, rows[3][1], n % 2) for n in range(90)]
    rows += [(2000, None, 1), (2010, [1] * 8, None), (2020, [5, 7], 3), (2030, [0] * 8, 2), (2040, [9] * 8, 77)]
    got = found(spark, rows, 10)
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 10)


def test_huge_values_repeated_keys_and_no_rows(spark):
    big = 1 << 29
    rows = [(0, [big, 1], 1), (1, [big, 3], 1), (2, [big // 2 + 1, 2], 2), (3, [big // 2, 2], 2), (3, [big // 2, 2], 2)]
    got = found(spark, rows, 50)
    assert set(got) == expected(rows, 50)
    assert found(spark, rows[:1], 50) == []
    assert found(spark, [(None, None, None)], 50) == []


def test_rows_of_one_key_leave_other_blocks_empty(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 5)
    rows = [(0, [9, 1], 1), (1, [8, 3], 1), *[(3, [6, 2], 2)] * 40]
    assert set(found(spark, rows, 50)) == expected(rows, 50)


def test_an_anchor_travels_once_to_each_block(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 5)
    sent = []
    save = module.save

    def kept(df, name):
        saved = save(df, name)
        if name == "visits":
            sent.append(saved)
        return saved

    monkeypatch.setattr(module, "save", kept)
    random = np.random.default_rng(6)
    rows = [(n, random.integers(-90, 90, 8).tolist(), n % 3) for n in range(400)]
    assert set(found(spark, rows, 40)) == expected(rows, 40)
    # All rows fit into one block, and many cells are visited there.
    assert sent and all(x.where("size(visits) > 1").isEmpty() for x in sent)
    assert sent[0].selectExpr("max(size(visits[0].cells))").first()[0] > 10
