"""Approximate reports stay within their error bounds; the learning jobs separate laps and predict held-out laps."""

import bisect

from pyspark.sql import functions as F

from stintlab.operators import approx as Q
from stintlab.operators import ranges as R
from stintlab.plans import analytics, learn
from stintlab.sources.tables import Tables

from .conftest import data_dir


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
    return got in values and (lo - 0.01 * n <= q * n <= hi + 0.01 * n)


def test_speed_percentiles_rank_error(spark):
    folder = data_dir("odd")
    samples = Tables(spark, folder).race_samples.dropDuplicates(["race_id", "seq"])
    values = {}
    for r in samples.select("race_id", "ground_speed").collect():
        values.setdefault(r.race_id, []).append(r.ground_speed)
    for r in Q.speed_percentiles(Tables(spark, folder).race_samples).collect():
        v = values[r.race_id]
        assert r.samples == len(v)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(v, q, got), (r.race_id, q)


def test_lap_time_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    clean = R.clean_laps(R.lap_ranges(t.race_samples), 1 << 20)
    tracks = t.race_meta.select("race_id", "track").distinct()
    values = {}
    for r in clean.join(tracks, "race_id").select("track", "lap_span_s").collect():
        values.setdefault(r.track, []).append(r.lap_span_s)
    got = analytics.approx_lap_time_quantiles(spark, folder).collect()
    assert {r.track for r in got} == set(values)
    for r in got:
        assert r.clean_laps == len(values[r.track])
        for q, v in ((0.1, r.p10_s), (0.5, r.p50_s), (0.9, r.p90_s)):
            assert _rank_ok(values[r.track], q, v)


def test_distinct_laps_estimate(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    exact = (
        t.race_samples.select("race_id", "lap").distinct()
        .join(t.race_meta.select("race_id", "config_name").distinct(), "race_id")
        .groupBy("config_name").agg(F.count("*").alias("n"), F.countDistinct("race_id").alias("races"))
    )
    want = {r.config_name: (r.n, r.races) for r in exact.collect()}
    got = {r.config_name: (r.laps_estimate, r.races) for r in analytics.approx_distinct_laps_by_setup(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (est, races) in got.items():
        assert abs(est - want[k][0]) <= 0.05 * want[k][0] and races == want[k][1]


def test_lap_clusters_find_the_refuelling_laps(spark):
    folder = data_dir("sf0.01")
    clusters = learn.lap_clusters(spark, folder)
    pits = clusters.filter("fuel_range > 50")
    assert pits.count() > 0
    assert pits.filter("kind = 'pit'").count() / pits.count() > 0.9
    assert clusters.filter("kind = 'clean'").count() > clusters.filter("kind != 'clean'").count()


def test_lap_time_model_beats_the_mean_on_held_out_laps(spark):
    folder = data_dir("sf0.1")
    t = Tables(spark, folder)
    frame = learn.model_frame(t.race_samples, t.race_meta)
    train, test = frame.randomSplit([0.8, 0.2], seed=11)
    model = learn.fit_lap_time_model(train)
    scored = model.transform(test.withColumn("lap_d", F.col("lap").cast("double")))
    mean = train.agg(F.avg("lap_span_s")).first()[0]
    err = scored.agg(
        F.avg((F.col("predicted_s") - F.col("lap_span_s")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("lap_span_s")) ** 2).alias("mean"),
    ).first()
    assert err.model < 0.5 * err.mean
