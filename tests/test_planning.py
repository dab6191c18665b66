"""Rules of the planning reports and of the point-in-time table, on small rows."""

from __future__ import annotations

import datetime as dt

from bookcurve.operators import evaluation, planning
from bookcurve.operators.point_in_time import known_features
from bookcurve.sources.tables import (BACKTEST_PREDICTIONS_SCHEMA, SERVICES_SCHEMA, TEST_SCHEMA, TRAIN_SCHEMA,
                                      TRANSACTIONS_SCHEMA)

DAY = dt.date(2024, 9, 1)


def _snap(doj: dt.date, lead: int, seats, late: int = 0, src: int = 1, tier: str = "Tier 1"):
    doi = doj - dt.timedelta(days=lead)
    loaded = dt.datetime.combine(doi, dt.time(23, 59), dt.timezone.utc) + dt.timedelta(days=late)
    return doj, doi, src, 2, "North", "South", tier, "Tier 2", seats, 5.0, lead, loaded


def test_error_factors_are_the_outer_tenths(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(9)]
    label = [(d, src, 2, 10.0 * (i + 1)) for src in (1, 3) for i, d in enumerate(days[:9 if src == 1 else 8])]
    predicted = [(d, src, 2, m, t, "holdout", 10.0) for d, src, _, _ in label
                 for m in evaluation.TREE_MODELS for t in evaluation.TIERS]
    predicted[-1] = (*predicted[-1][:-1], float("nan"))  # this journey has only eleven usable predictions
    got = planning.error_factors(spark.createDataFrame(predicted, BACKTEST_PREDICTIONS_SCHEMA),
                                 spark.createDataFrame(label + label[:2], TRAIN_SCHEMA)).collect()
    assert {r.srcid: (r.holdout_journeys, r.low, r.high) for r in got} == {1: (9, 1.0, 9.0), 3: (7, None, None)}


def test_load_factors_of_journeys_without_seats(spark):
    asked = [("a", DAY, 1, 2), ("b", DAY, 3, 2), ("c", DAY, 5, 2)]
    services = [(7, DAY, 1, 2, 40), (7, DAY, 1, 2, 40), (8, DAY, 1, 2, 40), (9, DAY, 1, 2, None), (10, DAY, 3, 2, 0),
                (11, DAY, 5, 2, None)]
    expected = spark.createDataFrame([("a", 100), ("b", 5), ("c", 5)], "route_key string, expected_seats long")
    got = planning.load_factors(spark.createDataFrame(asked, TEST_SCHEMA), expected,
                                spark.createDataFrame(services, SERVICES_SCHEMA), spark.createDataFrame([], TRAIN_SCHEMA))
    assert {r.route_key: tuple(r)[2:5] for r in got.collect()} == {
        "a": (80, 1.25, 20), "b": (0, None, 5), "c": (None, None, None)}


def test_pace_compares_at_the_same_lead_time(spark):
    past = [DAY - dt.timedelta(days=d) for d in (60, 61, 62, 63)]
    snaps = [_snap(DAY, 20, 9.0), _snap(DAY, 25, 1.0), _snap(past[0], 20, 9.0), _snap(past[0], 19, 50.0),
             _snap(past[1], 22, 5.0), _snap(past[1], 30, 1.0), _snap(past[2], 21, 30.0),
             _snap(past[3], 10, 1.0),  # no snapshot that early
             _snap(DAY - dt.timedelta(days=5), 20, 1.0)]  # departs after the newest snapshot
    asked = spark.createDataFrame([("a", DAY, 1, 2), ("b", DAY, 8, 9)], TEST_SCHEMA)
    got = {r.route_key: tuple(r)[2:] for r in planning.booking_pace(
        spark.createDataFrame(snaps, TRANSACTIONS_SCHEMA), asked).collect()}
    assert got == {"a": (20, 9.0, 3, 9.0, 0.5), "b": (None, None, 0, None, None)}


def test_later_rows_never_change_known_features(spark):
    first, second, last = DAY - dt.timedelta(days=40), DAY - dt.timedelta(days=10), DAY
    snaps = [_snap(first, 20, 4.0), _snap(last, 18, 6.0)]
    later = [_snap(last, 18, 99.0, late=4, tier="Tier 3"), _snap(last, 14, 80.0, tier="Tier 3"),
             _snap(second, 1, 70.0, tier="Tier 3")]
    known = [(first, 1, 2, 20.0), (last, 1, 2, 60.0)]

    def features(rows, labels):
        table = known_features(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA), spark.createDataFrame(labels, TRAIN_SCHEMA),
                               spark.createDataFrame([("a", second, 1, 2)], TEST_SCHEMA))
        return {r.doj: r for r in table.collect()}[last]

    row = features(snaps, known)
    assert row == features(snaps + later, known + [(second, 1, 2, 1000.0)])
    assert (row.seats, row.srcid_tier, row.past_journeys, row.past_last, row.label) == (6.0, "Tier 1", 1, 20.0, 60.0)
