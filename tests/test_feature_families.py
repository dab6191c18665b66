"""Feature families by name, and streams and seasonality on tables that once gave wrong rows."""

import datetime as dt

from bookcurve.plans import calendar_jobs, selection_jobs
from bookcurve.sources import tables
from bookcurve.streaming import daily_source, journey_latest


def test_families_of_made_up_importances(spark, tmp_path):
    gains = {"route_dbd_x_mean_1": 1.0, "bookings_within_15d": 0.0, "a_mean_lag3": 2.0, "a_mean_pct10": 0.0,
             "a_mean_7d_std": 1.0, "src_dest_region_doj_unique_routes": 0.0, "src_dest_region_doj_diff_q25": 3.0,
             "src_dest_region_diff_sum": 1.0, "weekday_sin": 2.0, "route_month_a_mean": 0.0}
    spark.createDataFrame(list(gains.items()), "feature string, importance double").write.parquet(
        str(tmp_path / "importance.parquet"))
    got = {(r.family, r.grain): (r.features, r.used, r.share) for r in
           selection_jobs.feature_family_importance(spark, str(tmp_path)).collect()}
    assert got == {("lead_time_profile", "route_dbd"): (1, 1, 0.1), ("lead_time_count", "trans"): (1, 0, 0.0),
                   ("lag", "trans"): (1, 1, 0.2), ("change", "trans"): (1, 0, 0.0), ("rolling", "trans"): (1, 1, 0.1),
                   ("distinct_routes", "src_dest_region_doj"): (1, 0, 0.0),
                   ("grain_statistic", "src_dest_region_doj"): (1, 1, 0.3),
                   ("grain_statistic", "src_dest_region"): (1, 1, 0.1), ("calendar", "spine"): (1, 1, 0.2),
                   ("grain_statistic", "route_month"): (1, 0, 0.0)}


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    tables.transactions(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "transactions.parquet"))
    for job in (journey_latest.stream_journey_latest_snapshot, daily_source.stream_daily_source_bookings):
        rows = sorted(map(str, job(spark, str(tmp_path)).collect()))
        assert rows and rows == sorted(map(str, job(spark, small_dir).collect()))


def test_seasonality_keeps_its_key_when_only_the_destination_tier_changes(spark, tmp_path):
    day, at = dt.date(2024, 3, 1), dt.datetime(2024, 2, 1)
    row = lambda doi, tier: (day, doi, 1, 2, "North", "North", "Tier 1", tier, 5.0, 9.0, (day - doi).days, at)
    tx = [row(dt.date(2024, 1, 10), "Tier 1"), row(dt.date(2024, 1, 11), "Tier 2"),
          (day, dt.date(2024, 1, 12), 2, 1, "North", "North", "Tier 2", "Tier 1", 5.0, 9.0, 49, at)]
    spark.createDataFrame(tx, tables.TRANSACTIONS_SCHEMA).write.parquet(str(tmp_path / "transactions.parquet"))
    spark.createDataFrame([(day, 1, 2, 7.0)], "doj date, srcid long, destid long, final_seatcount double").write.parquet(
        str(tmp_path / "train.parquet"))
    spark.createDataFrame([], "route_key string, doj date, srcid long, destid long").write.parquet(
        str(tmp_path / "test.parquet"))
    assert calendar_jobs.regional_seasonality(spark, str(tmp_path)).count() == 1
