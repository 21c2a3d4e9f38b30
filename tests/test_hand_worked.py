"""Reports on drivers, series and reducers against values worked out by hand."""

import datetime

from stintlab.operators import analytics, audit, reports
from stintlab.operators.laps import reduce_laps
from stintlab.schema import SAMPLE_COLUMNS

CLEAN = "race_id string, lap int, lap_span_s double"
META = "race_id string, driver string, track string, race_date date"


def drivers(spark):
    """Invented metadata: one driver in three spellings, a repeated row, and a race without samples."""
    first, last = datetime.date(2026, 3, 1), datetime.date(2026, 3, 9)
    rows = [("a", "Ada Moss", "t", first), ("b", " ADA MOSS ", "t", last), ("b", " ADA MOSS ", "t", last)]
    rows += [("c", "ada moss", "u", None), ("d", "Bo", "t", last), ("none", "Bo", "t", None)]
    return spark.createDataFrame(rows, META)


def test_driver_best_laps(spark):
    laps = [("a", 3, 91.0), ("a", 2, 90.0), ("b", 1, 90.0), ("b", 5, 95.0), ("c", 1, 70.0), ("d", 4, 88.5), ("x", 1, 1.0)]
    got = analytics.driver_best_laps(spark.createDataFrame(laps, CLEAN), drivers(spark)).collect()
    assert sorted(map(tuple, got)) == [
        ("ada moss", "t", 90.0, "a", 2, 4),
        ("ada moss", "u", 70.0, "c", 1, 1),
        ("bo", "t", 88.5, "d", 4, 1),
    ]


def test_sessions_by_driver(spark):
    lengths = spark.createDataFrame([("a", 100.0), ("b", 50.0), ("c", 7.0), ("d", 1.5), ("x", 9.0)], "race_id string, total_time_s double")
    got = {(r.driver_key, r.track): r for r in analytics.sessions_by_driver(drivers(spark), lengths).collect()}
    moss, bo = got["ada moss", "t"], got["bo", "t"]
    assert (moss.races, moss.first_date.day, moss.last_date.day, moss.total_time_s) == (2, 1, 9, 150.0)
    assert (bo.races, bo.first_date.day, bo.last_date.day, bo.total_time_s) == (2, 9, 9, 1.5)
    assert got["ada moss", "u"].first_date is None and len(got) == 3


def test_lap_time_series(spark):
    laps = spark.createDataFrame([("a", 10, 91.0), ("a", 9, 90.0), ("b", 1, 80.0), ("a", 11, 89.5)], CLEAN).repartition(3)
    got = {r.race_id: [tuple(p) for p in r.points] for r in reports.lap_time_series(laps).collect()}
    assert got == {"a": [(9, 90.0), (10, 91.0), (11, 89.5)], "b": [(1, 80.0)]}


def test_first_and_last_follow_sample_order(spark):
    columns = "race_id string, seq long, " + ", ".join(f"{c} {'int' if c == 'lap' else 'double'}" for c in SAMPLE_COLUMNS)
    rows = [("r", seq, seq / 2, lap, 9.0, 1.0, speed, 0.0, 0.0, 0.0, 0.0, fuel) for seq, lap, speed, fuel in
            [(1, 1, 50.0, 8.0), (2, 1, 10.0, 3.0), (3, 1, 30.0, 5.0), (4, 2, 7.0, 4.0)]]
    samples = spark.createDataFrame(rows[::-1], columns)
    got = reduce_laps(samples, 2, {"fuel": "last", "ground_speed": "first"}).orderBy("run").collect()
    assert [(r.lap, r.time_s, r.ground_speed, r.fuel) for r in got] == [(1, 1.5, 50.0, 5.0), (2, 2.0, 7.0, 4.0)]


def test_table_columns(spark):
    assert audit.table_columns(drivers(spark)) == [
        (0, "race_id", "string"), (1, "driver", "string"), (2, "track", "string"), (3, "race_date", "date"),
    ]
