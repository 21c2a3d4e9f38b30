"""Projected standings against laps repeated one by one."""

import random

from stintlab.operators.extend import extend_laps
from stintlab.operators.laps import reduce_laps
from stintlab.operators.standings import projected_finish, projected_standings, whole_laps
from stintlab.plans import stints
from stintlab.schema import OFFERED_HOURS, SAMPLE_COLUMNS
from stintlab.sources.tables import Tables

from .conftest import data_dir


def repeated(ends, hours):
    """Laps and finish of a race driven lap by lap."""
    race, stint, n = 3600.0 * hours, ends[-1], 0
    for copy in range(-(-int(race * 32) // int(stint * 32))):
        for end in ends:
            n += 1
            if end + copy * stint > race:
                return n, end + copy * stint
    return n, (copy + 1) * stint


def test_finish_equals_laps_driven_one_by_one(spark):
    rng = random.Random(2)
    stint_laps = {"exact": [900.0, 1800.0], "long": [90_000.0, 90_100.0], "one": [95.5], "zero": [0.0], "early": [-3.0]}
    for i in range(60):
        times = [rng.randrange(1, 9000) / 32 for _ in range(rng.randint(1, 40))]
        stint_laps[f"r{i}"] = [sum(times[: k + 1]) for k in range(len(times))]
    rows = [(race, run, end) for race, ends in stint_laps.items() for run, end in enumerate(ends, 1)]
    got = projected_finish(spark.createDataFrame(rows, "race_id string, run int, time_s double")).collect()
    want = {(r, h): repeated(ends, h) for r, ends in stint_laps.items() if ends[-1] > 0 for h in OFFERED_HOURS}
    assert {(r.race_id, r.hours): (r.laps, r.finish_time_s) for r in got} == want


def test_ties_and_classes(spark):
    finishes = [("b", 3, 10, 5.0), ("a", 3, 10, 5.0), ("c", 3, 11, 9.0), ("d", 3, 10, 4.0), ("x", 3, 1, 1.0)]
    finishes = spark.createDataFrame(finishes, "race_id string, hours int, laps long, finish_time_s double")
    races = [("a", None, "gt", "s"), ("b", None, "gt", "s"), ("c", None, "lmp", "s"), ("d", None, "lmp", "s")]
    races = spark.createDataFrame(races, "race_id string, track string, vehicle_class string, config_name string")
    got = projected_standings(finishes, races).orderBy("position").collect()
    assert [(r.race_id, r.position, r.class_position) for r in got] == [("c", 1, 1), ("d", 2, 2), ("a", 3, 1), ("b", 4, 2)]


def test_standings_equal_repeated_lap_tables(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    laps = whole_laps(reduce_laps(t.stint_samples, 1000))
    copies = extend_laps(laps.select("race_id", "run", *SAMPLE_COLUMNS), 6).groupBy("race_id").agg({"run": "count", "time_s": "max"})
    want = {r.race_id: (r["count(run)"], r["max(time_s)"]) for r in copies.collect()}
    got = stints.projected_standings(spark, folder).collect()
    assert len(got) == len({(r.race_id, r.hours) for r in got}) > 0
    for r in got:
        if r.hours == 6:
            assert (r.laps, r.finish_time_s) == want[r.race_id]
    for place in ("position", "class_position"):
        by = {}
        for r in got:
            key = (r.track, r.hours) + ((r.vehicle_class,) if place == "class_position" else ())
            by.setdefault(key, []).append((getattr(r, place), -r.laps, r.finish_time_s, r.race_id))
        for rows in by.values():
            assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1))
            assert [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)
