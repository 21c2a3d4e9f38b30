"""Lap ranges of extended stints against the same ranges taken from every copied sample."""

import random

from pyspark.sql import functions as F

from stintlab.operators import extend as X
from stintlab.schema import OFFERED_HOURS, SAMPLE_COLUMNS

from .frames import spark_rows

STINTS = "race_id string, seq long, time_s double, lap int, fuel double"


def from_samples(samples, hours):
    laps = X.extend_race(samples, hours).groupBy("race_id", "lap").agg(
        (F.max("fuel") - F.min("fuel")).alias("fuel_range"), (F.max("time_s") - F.min("time_s")).alias("lap_span_s")
    )
    return laps.select("race_id", F.lit(hours).alias("hours"), "lap", "fuel_range", "lap_span_s")


def made_up_stints():
    """Stints with refuelling, falling lap numbers, pauses and every length from one sample to two days."""
    rng = random.Random(5)
    rows = [("one sample", 0, 0.0, 1, 50.0), ("one lap", 0, 1.0, 4, 50.0), ("one lap", 1, 90.0, 4, 48.0)]
    # 900 s divides every race length, so copies end exactly at the race's end
    rows += [("exact", i, 100.0 * (i + 1), 1 + i // 3, 90.0 - i) for i in range(9)]
    for r in range(60):
        t, lap, fuel = 0.0, rng.randint(0, 3), 90.0
        step = rng.choice([4, 40, 400, 3000])
        for seq in range(rng.randint(2, 80)):
            t += rng.randrange(1, 64 * step) / 32
            lap = rng.choice([lap] * 6 + [lap + 1] * 3 + [lap + 2, max(lap - 1, 0), 1])
            fuel = 95.0 if rng.random() < 0.05 else max(fuel - rng.randrange(16) / 4, 0.0)
            rows += [(f"r{r}", seq, t, lap, fuel)] * rng.choice([1, 1, 1, 2])
    return rows


def test_lap_ranges_equal_those_of_copied_samples(spark):
    samples = spark.createDataFrame(made_up_stints(), STINTS)
    rest = {c: F.lit(0.0) for c in SAMPLE_COLUMNS if c not in samples.columns}
    samples = samples.withColumns(rest).repartition(4).cache()
    got = X.extended_lap_ranges(samples, OFFERED_HOURS).drop("passthrough")
    got = [row for row in spark_rows(got) if row[1] in (3, 6, 24)]
    want = spark_rows(from_samples(samples, 3).union(from_samples(samples, 6)).union(from_samples(samples, 24)))
    assert got == want and len(want) > 1000


def test_no_stints(spark):
    empty = spark.createDataFrame([], STINTS)
    assert X.extended_lap_ranges(empty).count() == 0

