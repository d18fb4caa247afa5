"""KS p-values, drift verdicts and the promotion gate on inputs built here."""

import datetime as dt
import itertools
import math
from fractions import Fraction

import pytest
from candlewick.operators.registry import current_champion, promotion_decisions
from candlewick.schema import FEATURES


def test_promotion_example(spark):
    f1s = [0.0, 0.4, 0.4, None, 0.3, 0.6]
    t0 = dt.datetime(2026, 1, 1)
    rows = [(f"r{i}", "S", t0 + dt.timedelta(hours=i), None if f is None else (0.5, f, 0.5)) for i, f in enumerate(f1s)]
    runs = spark.createDataFrame(rows, "run_id string, model_scope string, created_at timestamp, metrics struct<accuracy double, f1 double, roc_auc double>")
    got = promotion_decisions(runs).orderBy("created_at").toPandas()
    assert got.decision.tolist() == ["rejected", "promoted", "rejected", None, "rejected", "promoted"]
    champ = current_champion(promotion_decisions(runs)).first()
    assert champ.champion_run_id == "r5" and champ.model_version == 2 and champ.n_archived == 4
