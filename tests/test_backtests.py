"""The point-in-time backtest never looks ahead."""

from __future__ import annotations

import datetime as dt

from bookcurve.operators.backtests import pickup_backtest

SNAPS = "srcid long, destid long, doj date, doi date, dbd long, cumsum_seatcount double, loaded_at timestamp"
LABELS = "srcid long, destid long, doj date, final_seatcount double"


def _snap(doj: dt.date, lead: int, seats, late: int = 0):
    doi = doj - dt.timedelta(days=lead)
    loaded = dt.datetime.combine(doi, dt.time(23, 59), dt.timezone.utc) + dt.timedelta(days=late)
    return 1, 2, doj, doi, lead, seats, loaded


def test_later_rows_and_later_labels_do_not_count(spark):
    first, second, close, last = [dt.date(2024, 1, d) for d in (1, 2, 20, 31)]
    snaps = [_snap(first, 15, 10.0), _snap(second, 15, 10.0),
             _snap(close, 20, 1.0),
             _snap(last, 20, 7.0), _snap(last, 15, 100.0, late=1), _snap(last, 20, 9.0, late=6)]
    labels = [(1, 2, first, 20.0), (1, 2, second, 40.0), (1, 2, close, 500.0), (1, 2, last, 60.0)]
    got = {r.doj: r for r in pickup_backtest(spark.createDataFrame(snaps, SNAPS),
                                             spark.createDataFrame(labels, LABELS)).collect()}
    assert got[last].forecast_day == dt.date(2024, 1, 16)
    # the journey of 20 January had not departed, the repair of the last curve had not arrived
    assert (got[last].horizon_seats, got[last].past_journeys, got[last].ratio) == (7.0, 2, 3.0)
    assert got[last].prediction == 21.0
    assert got[first].past_journeys == 0 and got[first].prediction is None
