"""Operators on a ten-sample stint with hand-worked results.

Lap 3 is slow and lap 4 holds the pit stop; the values are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from stintlab.operators import extend as X
from stintlab.operators import laps as L
from stintlab.operators import pits as P
from stintlab.operators import ranges as R
from stintlab.operators import reports as rep
from stintlab.schema import STINT_SAMPLES

STINT = [
    (0, 0, 1, 200, 60, 100, 0, 1, 2, 3, 80),
    (1, 90, 1, 210, 55, 120, 2, 3, 4, 5, 78),
    (2, 100, 2, 220, 62, 140, 2, 3, 4, 5, 77),
    (3, 190, 2, 225, 58, 160, 4, 5, 6, 7, 74),
    (4, 200, 3, 215, 61, 130, 5, 6, 7, 8, 73),
    (5, 298, 3, 205, 50, 110, 12, 13, 14, 15, 69),
    (6, 300, 4, 180, 40, 60, 13, 14, 15, 16, 20),
    (7, 410, 4, 190, 30, 80, 0, 1, 2, 3, 80),
    (8, 420, 5, 222, 63, 150, 1, 2, 3, 4, 76),
    (9, 500, 5, 230, 59, 150, 2, 3, 4, 5, 73),
]
H = 1200 / 3600
CHUNK = 3


def rows(race="A", data=STINT, repeat=()):
    out = [(race, r[0], float(r[1]), r[2], *[float(v) for v in r[3:]]) for r in data]
    return out + [out[i] for i in repeat]


@pytest.fixture()
def stint(spark):
    # rows 3 and 4 stored twice: repeats must not change any result
    return spark.createDataFrame(rows(repeat=(3, 4)), STINT_SAMPLES)


def col(df, name, order):
    return [r[name] for r in df.orderBy(order).collect()]


def test_reduce_laps_and_lap_times(stint):
    laps = L.reduce_laps(stint, CHUNK)
    assert col(laps, "time_s", "run") == [90, 190, 298, 410, 500]
    assert col(laps, "ground_speed", "run") == [110, 150, 120, 70, 150]
    assert col(laps, "fuel", "run") == [80, 77, 73, 80, 76]
    assert col(L.lap_times(laps, CHUNK), "lap_time_s", "run") == [90, 100, 108, 112, 90]


def test_lap_ranges_and_delta(stint):
    ranges = R.lap_ranges(stint)
    assert col(ranges, "lap_span_s", "lap") == [90, 90, 98, 110, 80]
    assert col(ranges, "fuel_range", "lap") == [2, 3, 4, 60, 3]
    for t in ("tyre_fl", "tyre_fr", "tyre_rl", "tyre_rr"):
        assert col(ranges, f"{t}_range", "lap") == [2, 2, 7, 13, 1]
    assert col(R.lap_time_delta(ranges, CHUNK), "delta", "lap") == [0, 0, 8, 12, -30]


def test_pit_edges(stint):
    assert [(r.seq, r.lap) for r in P.fuel_pit_edges(stint, CHUNK).orderBy("seq").collect()] == [(1, 1), (8, 5)]
    assert [(r.seq, r.lap) for r in P.refuel_edges(stint, CHUNK).collect()] == [(7, 4)]
    assert [(r.seq, r.lap) for r in P.tyre_pit_edges(stint, CHUNK).collect()] == [(7, 4)]


def test_stint_profile(stint):
    p = X.stint_profile(stint, H, 70).first()
    assert (p.max_time, p.lap_span, p.avg_lap, p.copies, p.horizon) == (500, 4, 125, 3, 1325)
    assert (p.ref_fuel, p.fix_lap, p.first_lap, p.passthrough) == (77, 4, 1, False)


def test_extend_race(stint):
    e = X.extend_race(stint, H, 70)
    assert e.count() == 22
    agg = e.agg(F.min("lap"), F.max("lap"), F.max("time_s")).first()
    assert tuple(agg) == (1, 11, 1298)
    times = sorted(r.time_s for r in e.collect())
    assert 500 in times and 600 in times and not any(500 < t < 600 for t in times)
    fuel = {r.time_s: r.fuel for r in e.filter(F.col("time_s").isin(410.0, 910.0)).collect()}
    assert fuel == {410: 80, 910: 77}


def test_extend_laps(stint):
    el = X.extend_laps(L.reduce_laps(stint, CHUNK), H, CHUNK)
    assert el.count() == 13
    assert col(el, "time_s", ["copy_no", "run"])[-2:] == [1190, 1298]


def test_extend_race_gapless(stint):
    g = X.extend_race_gapless(stint, H)
    assert g.count() == 22
    assert tuple(g.agg(F.min("lap"), F.max("lap"), F.min("time_s"), F.max("time_s")).first()) == (2, 12, 100, 1230)
    fuel = {r.time_s: r.fuel for r in g.filter(F.col("time_s").isin(420.0, 500.0)).collect()}
    assert fuel == {420: 77, 500: 77}


def test_race_finder_band(spark, stint):
    e = X.extend_race(stint, H, 70).withColumn("loaded_at", F.current_timestamp())
    meta = spark.createDataFrame([("A", "T", "C", "V", "D")], "race_id string, track string, vehicle_class string, vehicle_name string, driver string")
    meta = meta.select("*", F.lit(None).cast("date").alias("race_date"), F.lit("10:00").alias("race_time"))
    lengths = rep.race_lengths(e)
    assert lengths.first().total_time_s == 1298
    found = lengths.filter(rep.in_band(F.col("total_time_s"), H)).join(meta, "race_id")
    assert found.count() == 1


def test_reports(stint):
    ranges = R.lap_ranges(stint)
    t = rep.race_totals(stint).first()
    assert (t.laps, round(t.distance_km, 3), t.speed, t.total_time_s) == (4, 16.352, 120, 500)
    assert rep.max_tyre_wear(stint).first().max_tyre_wear == 16
    assert rep.avg_fuel_per_lap(ranges).first().avg_fuel_per_lap == 3.0
    assert rep.avg_lap_time(ranges).first().avg_lap_time == pytest.approx(93.6)
    assert rep.avg_tyre_wear_per_lap(ranges).first().avg_tyre_wear_per_lap == 3.0
    assert [r.lap for r in rep.fuel_pit_laps(ranges).collect()] == [4]
    assert col(rep.clean_lap_times(ranges, CHUNK), "lap", "lap") == [1, 2, 5]
    wear = rep.tyre_wear_by_lap(ranges)
    assert col(wear, "lap", "lap") == [1, 2, 3, 5]
    assert col(wear, "tyre_fl_max", "lap") == [2, 4, 12, 2]


def test_series_use_each_wheels_own_column(stint):
    series = rep.tyre_wear_series(rep.tyre_wear_by_lap(R.lap_ranges(stint)))
    got = {r.wheel: [p.wear for p in r.points] for r in series.collect()}
    assert got["RearRight"] == [5, 7, 15, 5] and got["FrontLeft"] == [2, 4, 12, 2]
    assert series.filter("wheel = 'RearLeft'").first().label == "A Wear RearLeft"


def test_boundaries(spark):
    # fuel range exactly 5 and 50, tyre range exactly 10, delta exactly 6 (made-up laps)
    data = [
        (0, 0, 1, 1, 1, 1, 0, 0, 0, 0, 100), (1, 100, 1, 1, 1, 1, 10, 1, 1, 1, 95),
        (2, 101, 2, 1, 1, 1, 10, 1, 1, 1, 95), (3, 207, 2, 1, 1, 1, 11, 2, 2, 2, 45),
        (4, 208, 3, 1, 1, 1, 11, 2, 2, 2, 45), (5, 308, 3, 1, 1, 1, 12, 3, 3, 3, 44),
    ]
    ranges = R.lap_ranges(spark.createDataFrame(rows(data=data), STINT_SAMPLES))
    assert rep.fuel_pit_laps(ranges).count() == 0
    assert rep.avg_fuel_per_lap(ranges).first().avg_fuel_per_lap == pytest.approx(3.0)
    assert col(rep.clean_lap_times(ranges, CHUNK), "lap", "lap") == [3]
    assert rep.avg_tyre_wear_per_lap(ranges).first().avg_tyre_wear_per_lap == pytest.approx(1.0)


def test_laps_that_come_back_are_new_runs(spark):
    data = [(0, 0, 1, 1, 1, 1, 0, 0, 0, 0, 9), (1, 1, 2, 1, 1, 1, 0, 0, 0, 0, 9), (2, 2, 1, 1, 1, 1, 0, 0, 0, 0, 9)]
    df = spark.createDataFrame(rows(data=data), STINT_SAMPLES)
    assert col(L.segment_lap_runs(df, CHUNK), "run", "seq") == [1, 2, 3]
    assert R.lap_ranges(df).count() == 2


def test_one_lap_and_constant_fuel_stints_pass_through(spark):
    one_lap = [(i, 10 * i, 1, 1, 1, 1, 0, 0, 0, 0, 50) for i in range(4)]
    df = spark.createDataFrame(rows(data=one_lap), STINT_SAMPLES)
    p = X.stint_profile(df, 3, 70).first()
    assert p.passthrough and p.avg_lap is None and p.fix_lap is None
    assert X.extend_race(df, 3, 70).count() == 4
    single = spark.createDataFrame(rows(data=[(0, 0, 1, 1, 1, 1, 0, 0, 0, 0, 50)]), STINT_SAMPLES)
    assert X.extend_race(single, 3, 70).count() == 1


def test_interleaved_races_do_not_affect_each_other(spark):
    a = rows("A")
    b = rows("B", data=[(r[0], r[1] * 2, r[2], *r[3:]) for r in STINT])
    alone = X.extend_race(spark.createDataFrame(a, STINT_SAMPLES), H, 70).collect()
    mixed = X.extend_race(spark.createDataFrame(b + a, STINT_SAMPLES), H, 70).filter("race_id = 'A'").collect()
    assert sorted(alone) == sorted(mixed)
