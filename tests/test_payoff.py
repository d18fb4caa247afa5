"""Promoted models against the ones they displaced, and weekly retraining, on made-up rows."""

import datetime as dt

from candlewick.operators.backtest import promotion_payoff, walk_forward_backtest
from candlewick.schema import FEATURES

RUNS = "run_id string, model_scope string, created_at timestamp, metrics struct<accuracy double, f1 double, roc_auc double>"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def test_each_week_is_predicted_from_what_was_known_before(spark):
    # Made-up rows, four a day from Thursday 1 January 2026; the label follows the first feature.
    def rows(last_week: float):
        for n in range(4 * 32):
            value = last_week if n >= 4 * 25 else float(n % 3)
            yield "A", day(1) + dt.timedelta(hours=6 * n), int(value > 1), value, *[0.0] * (len(FEATURES) - 1)

    names = ", ".join(f"{x} float" for x in FEATURES)
    schema = f"symbol string, event_timestamp timestamp, label int, {names}"
    first, second = (
        sorted(map(tuple, walk_forward_backtest(spark.createDataFrame(list(rows(x)), schema)).collect())) for x in (0.0, 2.0)
    )
    # Weeks begin on rows 16, 44, 72 and 100. The first has no known labels before it.
    assert [x[1:4] for x in first] == [
        (dt.date(2026, 1, 12), 14, 28),
        (dt.date(2026, 1, 19), 42, 28),
        (dt.date(2026, 1, 26), 70, 28),
    ]
    assert all(sum(x[4:8]) == x[3] for x in first + second)
    assert first[:2] == second[:2] and first[1][8] == 1.0
    assert first[2][4] + first[2][6] == 0 and second[2][4] + second[2][6] == 28
