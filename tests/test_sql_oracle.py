"""Every query whose result SQL can state, against that SQL run by DuckDB on the same tables."""

import pytest

from stintlab.operators import analytics as ana
from stintlab.operators import audit as aud
from stintlab.operators import extend as ext
from stintlab.operators import laps as lap_ops
from stintlab.operators import new_tracks
from stintlab.operators import pits as pit_ops
from stintlab.operators import repair
from stintlab.operators import reports as rep
from stintlab.plans import analytics, maintenance, reports, stints

from .conftest import data_dir
from .frames import assert_same_rows, duck

CASES = {
    "lap_ranges": (reports.lap_ranges, rep.LAP_RANGES_SQL),
    "lap_time_delta": (reports.lap_time_delta, rep.LAP_TIME_DELTA_SQL),
    "race_totals": (reports.race_totals, rep.RACE_TOTALS_SQL),
    "max_tyre_wear": (reports.max_tyre_wear, rep.MAX_TYRE_WEAR_SQL),
    "avg_fuel_per_lap": (reports.avg_fuel_per_lap, rep.AVG_FUEL_PER_LAP_SQL),
    "avg_lap_time": (reports.avg_lap_time, rep.AVG_LAP_TIME_SQL),
    "avg_tyre_wear_per_lap": (reports.avg_tyre_wear_per_lap, rep.AVG_TYRE_WEAR_PER_LAP_SQL),
    "fuel_pit_laps": (reports.fuel_pit_laps, rep.FUEL_PIT_LAPS_SQL),
    "clean_lap_times": (reports.clean_lap_times, rep.CLEAN_LAP_TIMES_SQL),
    "tyre_wear_by_lap": (reports.tyre_wear_by_lap, rep.TYRE_WEAR_BY_LAP_SQL),
    "comparison_metadata": (reports.comparison_metadata, rep.COMPARISON_METADATA_SQL),
    "races_by_duration": (reports.races_by_duration, rep.RACES_BY_DURATION_SQL),
    "duration_fit_matrix": (reports.duration_fit_matrix, rep.DURATION_FIT_MATRIX_SQL),
    "stint_profile": (stints.stint_profile, ext.STINT_PROFILE_SQL),
    "extend_race": (stints.extend_race, ext.EXTEND_RACE_SQL),
    "fuel_per_lap_3h": (stints.fuel_per_lap_3h, ext.FUEL_PER_LAP_3H_SQL),
    "pit_stop_forecast": (stints.pit_stop_forecast, ext.PIT_STOP_FORECAST_SQL),
    "segment_lap_runs": (stints.segment_lap_runs, lap_ops.SEGMENT_LAP_RUNS_SQL),
    "reduce_laps": (stints.reduce_laps, lap_ops.REDUCE_LAPS_SQL),
    "lap_times": (stints.lap_times, lap_ops.LAP_TIMES_SQL),
    "fuel_pit_edges": (stints.fuel_pit_edges, pit_ops.FUEL_PIT_EDGES_SQL),
    "refuel_edges": (stints.refuel_edges, pit_ops.REFUEL_EDGES_SQL),
    "tyre_pit_edges": (stints.tyre_pit_edges, pit_ops.TYRE_PIT_EDGES_SQL),
    "setup_comparison": (analytics.setup_comparison, ana.SETUP_COMPARISON_SQL),
    "track_lap_leaderboard": (analytics.track_lap_leaderboard, ana.TRACK_LAP_LEADERBOARD_SQL),
    "lap_time_consistency": (analytics.lap_time_consistency, ana.LAP_TIME_CONSISTENCY_SQL),
    "lap_time_trend": (analytics.lap_time_trend, ana.LAP_TIME_TREND_SQL),
    "fuel_stints": (analytics.fuel_stints, ana.FUEL_STINTS_SQL),
    "tyre_stint_wear": (analytics.tyre_stint_wear, ana.TYRE_STINT_WEAR_SQL),
    "refuel_time_loss": (analytics.refuel_time_loss, ana.REFUEL_TIME_LOSS_SQL),
    "pit_stop_summary": (analytics.pit_stop_summary, ana.PIT_STOP_SUMMARY_SQL),
    "race_vs_baseline": (analytics.race_vs_baseline, ana.RACE_VS_BASELINE_SQL),
    "new_track_forecast": (analytics.new_track_forecast, new_tracks.NEW_TRACK_FORECAST_SQL),
    "repair_sensor_glitches": (maintenance.repair_sensor_glitches, repair.GLITCH_REPAIRS_SQL),
    "orphan_races": (analytics.orphan_races, aud.ORPHAN_RACES_SQL),
    "late_sample_audit": (analytics.late_sample_audit, aud.LATE_SAMPLE_AUDIT_SQL),
    "reupload_groups": (analytics.reupload_groups, aud.REUPLOAD_GROUPS_SQL),
    "duplicate_log_files": (analytics.duplicate_log_files, aud.DUPLICATE_LOG_FILES_SQL),
    "last_upload_samples": (analytics.last_upload_samples, aud.LAST_UPLOAD_SAMPLES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, small_chunks, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("name", ["extend_race", "fuel_stints", "tyre_stint_wear", "tyre_pit_edges", "race_vs_baseline"])
def test_large_chunks_give_the_same_rows(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.001")
    assert_same_rows(job(spark, folder), duck(folder, sql))
