"""Lap section times against distances integrated sample by sample."""

import random

import pytest

from stintlab.operators.sections import border_times, lap_section_times
from stintlab.plans import reports

from .conftest import data_dir

ROW = "race_id string, lap int, seq long, time_s double, ground_speed double"


def plain_borders(samples, sections):
    """Seconds from the lap's start to each border, walking the samples in time order."""
    samples = sorted(set(samples))
    parts = [(t, max(v, 0.0), after - t) for (t, _, v), (after, _, _) in zip(samples, samples[1:])]
    length = sum(v * lasts for _, v, lasts in parts)
    if not length:
        return []
    found, driven = [], 0.0
    for t, v, lasts in parts:
        while len(found) < sections - 1 and v and driven + v * lasts >= (len(found) + 1) * length / sections - 1e-9:
            found.append(t + ((len(found) + 1) * length / sections - driven) / v - samples[0][0])
        driven += v * lasts
    return [*found, samples[-1][0] - samples[0][0]]


def test_a_lap_worked_out_by_hand(spark):
    # 10 s at 30, 10 s standing, 10 s at 60: the borders of three equal parts lie at 10, 25 and 30 s
    rows = [("r", 2, 1, 100.0, 30.0), ("r", 2, 2, 110.0, -5.0), ("r", 2, 3, 120.0, 60.0), ("r", 2, 4, 130.0, 9.0)]
    rows += [rows[1], ("r", 3, 5, 131.0, 0.0), ("r", 3, 6, 140.0, 0.0)]
    got = border_times(spark.createDataFrame(rows, ROW), 3).orderBy("section").collect()
    assert [(r.lap, r.section, r.since_start_s) for r in got] == [(2, 1, 10.0), (2, 2, 25.0), (2, 3, 30.0)]


def test_borders_equal_a_plain_walk(spark):
    rng = random.Random(9)
    laps, rows = {}, []
    for lap in range(60):
        t, samples = 0.0, []
        for seq in range(rng.randint(1, 40)):
            samples.append((t, seq, rng.choice([-1.0, 0.0, 16.0, 80.5, 200.0])))
            t += rng.choice([0.0, 0.5, 1.0, 20.0])
        laps[lap] = samples
        rows += [("r", lap, seq, t, v) for t, seq, v in samples + samples[:3]]
    got = {}
    for r in border_times(spark.createDataFrame(rows, ROW).repartition(5), 7).orderBy("lap", "section").collect():
        got.setdefault(r.lap, []).append(r.since_start_s)
    for lap, samples in laps.items():
        assert got.get(lap, []) == pytest.approx(plain_borders(samples, 7), abs=1e-6)


def test_means_and_best(spark):
    borders = [("a", 2, 1, 4.0), ("a", 2, 2, 10.0), ("a", 3, 1, 6.0), ("a", 3, 2, 10.0), ("b", 2, 1, 3.0), ("b", 2, 2, 12.0)]
    borders = spark.createDataFrame(borders, "race_id string, lap int, section int, since_start_s double")
    races = spark.createDataFrame([("a", "t"), ("b", "t")], "race_id string, track string")
    got = lap_section_times(borders, races).orderBy("race_id", "section").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 2, 5.0, 3.0), (2, 2, 5.0, 5.0), (1, 1, 3.0, 3.0), (2, 1, 9.0, 5.0)]


def test_sections_add_up_to_the_laps(spark):
    folder = data_dir("sf0.01")
    got = reports.lap_section_times(spark, folder).toPandas()
    spans = reports.clean_lap_times(spark, folder).toPandas()
    assert len(got) and (got.groupby("race_id").size() == 10).all() and (got.best_s <= got.mean_s).all()
    for race, rows in got.groupby("race_id"):
        own = spans[spans.race_id == race].sort_values("lap").lap_span_s
        assert own.min() - 1e-6 <= rows.mean_s.sum() <= own.max() + 1e-6
