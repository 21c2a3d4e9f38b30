"""Cross-race analytics: setups, drivers, tracks, consistency, trends, stints and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.functions.text import driver_key
from stintlab.operators import scan
from stintlab.operators.topk import top_k_per_group
from stintlab.schema import TYRES

PIT_FUEL_RANGE = 50.0


def race_figures(ranges: DataFrame, fuel_limit: float = 50.0, tyre_limit: float = 10.0) -> DataFrame:
    """Per race, from its lap ranges: avg_lap_time, avg_fuel_per_lap and avg_tyre_wear_per_lap in one aggregation.

    Same definitions as the comparison panels; a figure is null when no lap qualifies.
    """
    tyre_ok = F.greatest(*[F.col(f"{t}_range") for t in TYRES]) < tyre_limit
    per_race = ranges.groupBy("race_id").agg(
        F.avg("lap_span_s").alias("avg_lap_time"),
        F.avg(F.when(F.col("fuel_range") < fuel_limit, F.col("fuel_range"))).alias("avg_fuel_per_lap"),
        *[F.avg(F.when(tyre_ok, F.col(f"{t}_range"))).alias(f"_{t}") for t in TYRES],
    )
    wear = sum((F.col(f"_{t}") for t in TYRES), F.lit(0.0)) / len(TYRES)
    return per_race.select("race_id", "avg_lap_time", "avg_fuel_per_lap", wear.alias("avg_tyre_wear_per_lap"))


def setup_comparison(ranges: DataFrame, meta: DataFrame) -> DataFrame:
    """Per (track, vehicle_class, config_name): races and the mean over races of each race figure."""
    figures = race_figures(ranges)
    setups = meta.select("race_id", "track", "vehicle_class", "config_name").distinct()
    joined = figures.join(setups, "race_id", "inner")
    return joined.groupBy("track", "vehicle_class", "config_name").agg(
        F.countDistinct("race_id").alias("races"),
        F.avg("avg_lap_time").alias("avg_lap_time"),
        F.avg("avg_fuel_per_lap").alias("avg_fuel_per_lap"),
        F.avg("avg_tyre_wear_per_lap").alias("avg_tyre_wear_per_lap"),
    )


def setup_fuel_forecast(laps: DataFrame, meta: DataFrame, limit: float = 50.0) -> DataFrame:
    """Mean refuelling stops and total fuel per setup and race length, from the laps of stints extended to `hours`.

    A lap whose fuel range passes `limit` is a stop.  A stint's total is its mean use on the other
    laps times all its laps.  A race that its metadata names under several setups counts in each.
    """
    figures = laps.groupBy("race_id", "hours").agg(
        F.count(F.when(F.col("fuel_range") > limit, 1)).alias("stops"),
        (F.avg(F.when(F.col("fuel_range") < limit, F.col("fuel_range"))) * F.count("lap")).alias("fuel"),
    )
    setup = ["track", "vehicle_class", "config_name"]
    return figures.join(meta.select("race_id", *setup).distinct(), "race_id").groupBy(*setup, "hours").agg(
        F.count("*").alias("stints"), F.avg("stops").alias("fuel_stops"), F.avg("fuel").alias("total_fuel")
    )


def driver_tracks(meta: DataFrame) -> DataFrame:
    """Distinct (race_id, driver_key, track) of the metadata, the driver name folded by functions.text.driver_key."""
    names = meta.select("driver").distinct().withColumn("driver_key", driver_key(F.col("driver")))
    return meta.select("race_id", "driver", "track").join(names, "driver").select("race_id", "driver_key", "track").distinct()


def driver_best_laps(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Each driver's best clean lap at each track: time, race and lap (ties: smallest race, then lap)."""
    joined = clean.join(driver_tracks(meta), "race_id", "inner")
    best = F.min(F.struct(F.col("lap_span_s"), F.col("race_id"), F.col("lap")))
    out = joined.groupBy("driver_key", "track").agg(best.alias("_b"), F.count("*").alias("clean_laps"))
    return out.select(
        "driver_key", "track",
        F.col("_b.lap_span_s").alias("best_lap_s"), F.col("_b.race_id").alias("race_id"), F.col("_b.lap").alias("lap"),
        "clean_laps",
    )


def clean_lap_stats(clean: DataFrame) -> DataFrame:
    """Per race: count, mean, sample standard deviation, min and max of clean lap spans."""
    return clean.groupBy("race_id").agg(
        F.count("*").alias("clean_laps"),
        F.avg("lap_span_s").alias("mean_s"),
        F.stddev_samp("lap_span_s").alias("stddev_s"),
        F.min("lap_span_s").alias("min_s"),
        F.max("lap_span_s").alias("max_s"),
    )


def lap_time_consistency(clean: DataFrame) -> DataFrame:
    """Spread of clean lap times for races with at least two clean laps."""
    return clean_lap_stats(clean).filter(F.col("clean_laps") >= 2)


def lap_time_trend(clean: DataFrame) -> DataFrame:
    """Least-squares line lap_span_s = intercept + slope * lap over each race's clean laps."""
    x = F.col("lap").cast("double")
    fit = clean.groupBy("race_id").agg(
        F.count("*").alias("clean_laps"),
        F.countDistinct("lap").alias("_laps"),
        F.regr_slope(F.col("lap_span_s"), x).alias("slope_s_per_lap"),
        F.regr_intercept(F.col("lap_span_s"), x).alias("intercept_s"),
    )
    return fit.filter(F.col("_laps") >= 2).drop("_laps")


def track_lap_leaderboard(clean: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """Top k races per track by mean clean lap time (ties by race_id)."""
    per_race = clean.groupBy("race_id").agg(
        F.avg("lap_span_s").alias("mean_clean_lap_s"), F.count("*").alias("clean_laps")
    )
    tracks = meta.select("race_id", "track").distinct()
    joined = per_race.join(tracks, "race_id", "inner")
    ranked = top_k_per_group(
        joined, ["track"], [F.col("mean_clean_lap_s"), F.col("race_id")], k, salt_of=F.col("race_id")
    )
    return ranked.select("track", "rank", "race_id", "mean_clean_lap_s", "clean_laps")


def fuel_stints(ranges: DataFrame, chunk_rows: int, pit_limit: float = PIT_FUEL_RANGE) -> DataFrame:
    """Split each race, in lap order, into stints that end at refuelling laps (fuel range > pit_limit)."""
    pit = F.col("fuel_range") > pit_limit
    x = scan.with_chunk(ranges.select("race_id", "lap", "fuel_range").withColumn("_pit", pit), "race_id", "lap", chunk_rows)
    x = scan.running_sum(x, "race_id", "lap", F.col("_pit").cast("int"), "_pits_through")
    x = x.withColumn("stint", (F.col("_pits_through") - F.col("_pit").cast("int") + 1).cast("int"))
    out = x.groupBy("race_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.coalesce(F.sum(F.when(~F.col("_pit"), F.col("fuel_range"))), F.lit(0.0)).alias("fuel_used"),
        F.max_by("_pit", "lap").alias("ends_in_pit"),
    )
    return out


def tyre_stint_wear(ranges: DataFrame, chunk_rows: int, change_limit: float = 10.0) -> DataFrame:
    """Split each race, in lap order, into tyre stints that end at tyre-change laps, with wear per lap.

    A lap whose largest tyre range reaches `change_limit` is a tyre-change lap (wear falls
    back to about zero within it) and ends its stint.  Per stint: first and last lap, laps,
    whether it ends in a change, and each wheel's mean wear per lap over the stint's other
    laps (null when it has none).
    """
    change = F.greatest(*[F.col(f"{t}_range") for t in TYRES]) >= change_limit
    x = ranges.select("race_id", "lap", *[f"{t}_range" for t in TYRES]).withColumn("_change", change)
    x = scan.with_chunk(x, "race_id", "lap", chunk_rows)
    x = scan.running_sum(x, "race_id", "lap", F.col("_change").cast("int"), "_changes_through")
    x = x.withColumn("stint", (F.col("_changes_through") - F.col("_change").cast("int") + 1).cast("int"))
    return x.groupBy("race_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.max_by("_change", "lap").alias("ends_in_change"),
        *[F.avg(F.when(~F.col("_change"), F.col(f"{t}_range"))).alias(f"{t}_wear_per_lap") for t in TYRES],
    )


def refuel_time_loss(ranges: DataFrame, clean: DataFrame, pit_limit: float = PIT_FUEL_RANGE) -> DataFrame:
    """Per refuelling lap (fuel range > pit_limit): its time span, the race's mean clean lap and the time lost.

    Both sides are per-lap or per-race tables, so the join is on small inputs however
    many samples a race holds.  Races without a clean lap give a null mean and loss.
    """
    means = clean.groupBy("race_id").agg(F.avg("lap_span_s").alias("clean_lap_mean_s"))
    pits = ranges.filter(F.col("fuel_range") > pit_limit).select("race_id", "lap", "lap_span_s", "fuel_range")
    out = pits.join(means, "race_id", "left")
    return out.withColumn("time_lost_s", F.col("lap_span_s") - F.col("clean_lap_mean_s"))


def pit_stop_summary(ranges: DataFrame, tyre_edges: DataFrame, pit_limit: float = PIT_FUEL_RANGE) -> DataFrame:
    """Per race: refuelling laps, tyre changes, lap numbers and laps per refuel stint."""
    laps = ranges.groupBy("race_id").agg(
        F.count(F.when(F.col("fuel_range") > pit_limit, 1)).alias("fuel_stops"), F.count("*").alias("laps")
    )
    changes = tyre_edges.groupBy("race_id").agg(F.count("*").alias("tyre_changes"))
    out = laps.join(changes, "race_id", "left").withColumn("tyre_changes", F.coalesce("tyre_changes", F.lit(0)))
    return out.select(
        "race_id", "fuel_stops", F.col("tyre_changes").cast("long"), "laps",
        (F.col("laps") / (F.col("fuel_stops") + 1)).alias("laps_per_fuel_stop"),
    )


def race_vs_baseline(ranges: DataFrame, compared: DataFrame, baseline_id: str, chunk_rows: int) -> DataFrame:
    """Lap-by-lap time difference of each compared race against the baseline race, with a running total."""
    base = ranges.filter(F.col("race_id") == baseline_id).select("lap", F.col("lap_span_s").alias("baseline_s"))
    ids = compared.select("race_id").distinct().filter(F.col("race_id") != baseline_id)
    laps = ranges.select("race_id", "lap", "lap_span_s").join(ids, "race_id", "left_semi")
    common = laps.join(base, "lap", "inner").withColumn("diff_s", F.col("lap_span_s") - F.col("baseline_s"))
    x = scan.running_sum(scan.with_chunk(common, "race_id", "lap", chunk_rows), "race_id", "lap", "diff_s", "cumulative_s")
    return x.select("race_id", "lap", "lap_span_s", "baseline_s", "diff_s", "cumulative_s")


def stint_vs_stored_races(stint_figures: DataFrame, stored_figures: DataFrame, meta: DataFrame) -> DataFrame:
    """Place each stint among stored races of the same track and vehicle class."""
    classes = meta.select("race_id", "track", "vehicle_class").distinct()
    stored = stored_figures.join(classes, "race_id", "inner").groupBy("track", "vehicle_class").agg(
        F.countDistinct("race_id").alias("stored_races"),
        F.avg("avg_lap_time").alias("stored_avg_lap_time"),
        F.avg("avg_fuel_per_lap").alias("stored_avg_fuel_per_lap"),
    )
    stints = stint_figures.join(classes, "race_id", "inner")
    out = stints.join(stored, ["track", "vehicle_class"], "inner")
    return out.select(
        "race_id", "track", "vehicle_class", "stored_races", "stored_avg_lap_time", "stored_avg_fuel_per_lap",
        (F.col("avg_lap_time") - F.col("stored_avg_lap_time")).alias("lap_time_diff"),
    )


def sessions_by_driver(meta: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per folded driver name and track: sessions stored, date range and total time logged."""
    names = meta.select("driver").distinct().withColumn("driver_key", driver_key(F.col("driver")))
    rows = meta.select("race_id", "driver", "track", "race_date").join(names, "driver")
    per_race = rows.groupBy("driver_key", "track", "race_id").agg(
        F.min("race_date").alias("_d0"), F.max("race_date").alias("_d1")
    )
    per_race = per_race.join(lengths, "race_id", "left")
    return per_race.groupBy("driver_key", "track").agg(
        F.count("*").alias("races"),
        F.min("_d0").alias("first_date"),
        F.max("_d1").alias("last_date"),
        F.coalesce(F.sum("total_time_s"), F.lit(0.0)).alias("total_time_s"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, with plain windows over whole races.

_ALL_LAP_RANGES = """
WITH lr AS (
  SELECT race_id, lap,
         max(time_s) - min(time_s) AS lap_span_s, max(fuel) - min(fuel) AS fuel_range,
         max(tyre_fl) - min(tyre_fl) AS fl, max(tyre_fr) - min(tyre_fr) AS fr,
         max(tyre_rl) - min(tyre_rl) AS rl, max(tyre_rr) - min(tyre_rr) AS rr
  FROM race_samples GROUP BY race_id, lap
), clean AS (
  SELECT * FROM (
    SELECT *, coalesce(lap_span_s - lag(lap_span_s) OVER (PARTITION BY race_id ORDER BY lap), 0.0) AS delta FROM lr
  ) WHERE fuel_range < 5 AND delta < 6
)
"""

SETUP_COMPARISON_SQL = _ALL_LAP_RANGES + """,
fig AS (
  SELECT race_id, avg(lap_span_s) AS avg_lap_time,
         avg(fuel_range) FILTER (WHERE fuel_range < 50) AS avg_fuel_per_lap,
         (avg(fl) FILTER (WHERE greatest(fl, fr, rl, rr) < 10) + avg(fr) FILTER (WHERE greatest(fl, fr, rl, rr) < 10)
          + avg(rl) FILTER (WHERE greatest(fl, fr, rl, rr) < 10) + avg(rr) FILTER (WHERE greatest(fl, fr, rl, rr) < 10)) / 4
          AS avg_tyre_wear_per_lap
  FROM lr GROUP BY race_id
), setups AS (SELECT DISTINCT race_id, track, vehicle_class, config_name FROM race_meta)
SELECT track, vehicle_class, config_name, count(DISTINCT race_id) AS races, avg(avg_lap_time) AS avg_lap_time,
       avg(avg_fuel_per_lap) AS avg_fuel_per_lap, avg(avg_tyre_wear_per_lap) AS avg_tyre_wear_per_lap
FROM fig JOIN setups USING (race_id) GROUP BY track, vehicle_class, config_name
"""

TRACK_LAP_LEADERBOARD_SQL = _ALL_LAP_RANGES + """,
per_race AS (SELECT race_id, avg(lap_span_s) AS mean_clean_lap_s, count(*) AS clean_laps FROM clean GROUP BY race_id),
ranked AS (
  SELECT t.track, p.race_id, p.mean_clean_lap_s, p.clean_laps,
         row_number() OVER (PARTITION BY t.track ORDER BY p.mean_clean_lap_s, p.race_id) AS rank
  FROM per_race p JOIN (SELECT DISTINCT race_id, track FROM race_meta) t USING (race_id)
)
SELECT track, CAST(rank AS INTEGER) AS rank, race_id, mean_clean_lap_s, clean_laps FROM ranked WHERE rank <= 10
"""

LAP_TIME_CONSISTENCY_SQL = _ALL_LAP_RANGES + """
SELECT race_id, count(*) AS clean_laps, avg(lap_span_s) AS mean_s, stddev_samp(lap_span_s) AS stddev_s,
       min(lap_span_s) AS min_s, max(lap_span_s) AS max_s
FROM clean GROUP BY race_id HAVING count(*) >= 2
"""

LAP_TIME_TREND_SQL = _ALL_LAP_RANGES + """
SELECT race_id, count(*) AS clean_laps, regr_slope(lap_span_s, lap) AS slope_s_per_lap,
       regr_intercept(lap_span_s, lap) AS intercept_s
FROM clean GROUP BY race_id HAVING count(DISTINCT lap) >= 2
"""

FUEL_STINTS_SQL = _ALL_LAP_RANGES + """,
marked AS (
  SELECT race_id, lap, fuel_range, fuel_range > 50 AS pit,
         CAST(1 + coalesce(sum(CASE WHEN fuel_range > 50 THEN 1 ELSE 0 END)
              OVER (PARTITION BY race_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS stint
  FROM lr
)
SELECT race_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       coalesce(sum(fuel_range) FILTER (WHERE NOT pit), 0.0) AS fuel_used, arg_max(pit, lap) AS ends_in_pit
FROM marked GROUP BY race_id, stint
"""

TYRE_STINT_WEAR_SQL = _ALL_LAP_RANGES + """,
marked AS (
  SELECT race_id, lap, fl, fr, rl, rr, greatest(fl, fr, rl, rr) >= 10 AS change,
         CAST(1 + coalesce(sum(CASE WHEN greatest(fl, fr, rl, rr) >= 10 THEN 1 ELSE 0 END)
              OVER (PARTITION BY race_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS stint
  FROM lr
)
SELECT race_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, arg_max(change, lap) AS ends_in_change,
       avg(fl) FILTER (WHERE NOT change) AS tyre_fl_wear_per_lap, avg(fr) FILTER (WHERE NOT change) AS tyre_fr_wear_per_lap,
       avg(rl) FILTER (WHERE NOT change) AS tyre_rl_wear_per_lap, avg(rr) FILTER (WHERE NOT change) AS tyre_rr_wear_per_lap
FROM marked GROUP BY race_id, stint
"""

REFUEL_TIME_LOSS_SQL = _ALL_LAP_RANGES + """
SELECT p.race_id, p.lap, p.lap_span_s, p.fuel_range, m.clean_lap_mean_s, p.lap_span_s - m.clean_lap_mean_s AS time_lost_s
FROM lr p LEFT JOIN (SELECT race_id, avg(lap_span_s) AS clean_lap_mean_s FROM clean GROUP BY race_id) m USING (race_id)
WHERE p.fuel_range > 50
"""

PIT_STOP_SUMMARY_SQL = _ALL_LAP_RANGES + """,
d AS (SELECT DISTINCT race_id, seq, tyre_fl AS v FROM race_samples),
s AS (SELECT *, sign(v - lag(v) OVER (PARTITION BY race_id ORDER BY seq)) AS s FROM d),
st AS (SELECT *, last_value(CASE WHEN s <> 0 THEN s END IGNORE NULLS)
                 OVER (PARTITION BY race_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state FROM s),
changes AS (SELECT race_id, count(*) AS n FROM st WHERE s = -1 AND coalesce(state, 1) = 1 GROUP BY race_id),
laps AS (SELECT race_id, count(*) FILTER (WHERE fuel_range > 50) AS fuel_stops, count(*) AS laps FROM lr GROUP BY race_id)
SELECT race_id, fuel_stops, coalesce(n, 0) AS tyre_changes, laps, laps / (fuel_stops + 1) AS laps_per_fuel_stop
FROM laps LEFT JOIN changes USING (race_id)
"""

RACE_VS_BASELINE_SQL = _ALL_LAP_RANGES + """,
base AS (
  SELECT min(race_id) AS id FROM comparison WHERE race_id IN (SELECT race_id FROM race_samples)
),
common AS (
  SELECT r.race_id, r.lap, r.lap_span_s, b.lap_span_s AS baseline_s, r.lap_span_s - b.lap_span_s AS diff_s
  FROM lr r JOIN lr b ON b.lap = r.lap AND b.race_id = (SELECT id FROM base)
  WHERE r.race_id IN (SELECT race_id FROM comparison) AND r.race_id <> (SELECT id FROM base)
)
SELECT race_id, lap, lap_span_s, baseline_s, diff_s,
       sum(diff_s) OVER (PARTITION BY race_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_s
FROM common
"""
