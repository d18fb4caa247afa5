"""Two-pass numbering and ranged running sums against plain pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candlewick.operators.series import chunk_with_halo, number_rows, running_sums


def test_running_sums_match_cumsum_with_ties(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in ("hot", "cold"):
        n = 5000 if g == "hot" else 40
        vals = np.round(rng.normal(size=n), 2)  # rounding makes many ties
        for v in np.unique(vals):
            rows.append((g, float(v), int((vals == v).sum()), int(rng.integers(0, 3))))
    df = spark.createDataFrame(rows, "g string, v double, a long, b long")
    got = running_sums(df, ["g"], "v", ["a", "b"], range_rows=100).toPandas().sort_values(["g", "v"])
    exp = pd.DataFrame(rows, columns=["g", "v", "a", "b"]).sort_values(["g", "v"])
    exp["cum_a"] = exp.groupby("g").a.cumsum()
    exp["cum_b"] = exp.groupby("g").b.cumsum()
    exp["total_a"] = exp.groupby("g").a.transform("sum")
    for c in ("cum_a", "cum_b", "total_a"):
        assert got[c].tolist() == exp[c].tolist()


def test_number_rows_and_halo(spark):
    ts = sorted(np.random.default_rng(1).choice(10_000_000, 3000, replace=False).tolist())
    df = spark.createDataFrame([("s", int(t) * 60_000) for t in ts], "k string, t long")
    numbered = number_rows(df, ["k"], "t", F.floor(F.col("t") / 86_400_000), pos="pos", total="n").toPandas()
    numbered = numbered.sort_values("t")
    assert numbered.pos.tolist() == list(range(3000)) and set(numbered.n) == {3000}
    chunks = chunk_with_halo(spark.createDataFrame(numbered[["k", "t", "pos"]]), "pos", 500, back=256, ahead=30).toPandas()
    own = chunks[~chunks.halo]
    assert sorted(own.pos) == list(range(3000))
    for c, g in chunks.groupby("chunk"):
        if g.halo.all():
            continue
        first_own = g[~g.halo].pos.min()
        last_own = g[~g.halo].pos.max()
        assert set(range(max(0, first_own - 256), last_own + 1 + (30 if last_own < 2999 else 0))) <= set(g.pos)
