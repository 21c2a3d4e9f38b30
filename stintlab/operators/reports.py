"""Comparison-dashboard reports and the race finder.

Every report takes samples already limited to the chosen races (``scope``).  The lap
reports share one per-lap table (``ranges.lap_ranges``) so a dashboard refresh groups the
samples by lap once and derives every panel from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan
from stintlab.operators.ranges import clean_laps
from stintlab.schema import OFFERED_HOURS, RACE_META, TYRES, WHEELS

META_TEN = [
    "race_id", "track", "vehicle_class", "vehicle_name", "driver",
    "race_date", "race_time", "samples_per_sec", "duration_s", "config_name",
]
FINDER_COLUMNS = ["race_id", "track", "vehicle_class", "vehicle_name", "driver", "race_date", "race_time"]

# Length of one lap in km, used for the distance figure.
DEFAULT_LAP_KM = 4.088
# Low-band and high-band margins (seconds) of the race finder around the chosen length.
FINDER_BELOW_S = 500.0
FINDER_ABOVE_S = 200.0


def scope(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Rows of `df` whose race_id is in `selection`; repeated ids count once, unknown ids add nothing.

    A semi join: Spark broadcasts the selection when its measured size is under the
    broadcast threshold and shuffles both sides otherwise.
    """
    return df.join(selection.select("race_id"), "race_id", "left_semi")


def race_totals(samples: DataFrame, lap_km: float = DEFAULT_LAP_KM) -> DataFrame:
    """Per race: laps = max lap - min lap (one less than laps driven), distance, mean ground speed, total time.

    Rows repeating (race_id, seq) count once.
    """
    distinct = scan.one_per_key(samples.select("race_id", "seq", "lap", "ground_speed", "time_s"), "race_id", "seq")
    laps = (F.max("lap") - F.min("lap")).cast("int")
    out = distinct.groupBy("race_id").agg(
        laps.alias("laps"), F.avg("ground_speed").alias("speed"), F.max("time_s").alias("total_time_s")
    )
    return out.select(
        "race_id", "laps", (F.col("laps") * F.lit(float(lap_km))).alias("distance_km"), "speed", "total_time_s"
    )


def max_tyre_wear(samples: DataFrame) -> DataFrame:
    """Per race, the largest of the four tyres' maximum wear."""
    return samples.groupBy("race_id").agg(F.greatest(*[F.max(t) for t in TYRES]).alias("max_tyre_wear"))


def avg_fuel_per_lap(ranges: DataFrame, limit: float = 50.0) -> DataFrame:
    """Mean fuel range over laps below `limit` (refuelling laps left out); races with no such lap drop out."""
    kept = ranges.filter(F.col("fuel_range") < limit)
    return kept.groupBy("race_id").agg(F.avg("fuel_range").alias("avg_fuel_per_lap"))


def avg_lap_time(ranges: DataFrame) -> DataFrame:
    """Mean lap time span over all lap numbers, partial and pit laps included."""
    return ranges.groupBy("race_id").agg(F.avg("lap_span_s").alias("avg_lap_time"))


def avg_tyre_wear_per_lap(ranges: DataFrame, limit: float = 10.0) -> DataFrame:
    """Over laps where all four tyre ranges are below `limit`: each wheel's mean range, then the mean of the four."""
    kept = ranges.filter(F.greatest(*[F.col(f"{t}_range") for t in TYRES]) < limit)
    means = kept.groupBy("race_id").agg(*[F.avg(f"{t}_range").alias(t) for t in TYRES])
    four = F.array(*[F.col(t) for t in TYRES])
    mean_of_four = F.aggregate(four, F.lit(0.0), lambda acc, v: acc + v) / F.size(four)
    return means.select("race_id", mean_of_four.alias("avg_tyre_wear_per_lap"))


def fuel_pit_laps(ranges: DataFrame, limit: float = 50.0) -> DataFrame:
    """Laps whose fuel range exceeds `limit`: the refuelling laps."""
    return ranges.filter(F.col("fuel_range") > limit).select("race_id", "lap")


def clean_lap_times(ranges: DataFrame, chunk_rows: int, fuel_limit: float = 5.0, delta_limit: float = 6.0) -> DataFrame:
    """Laps without refuelling and without a sudden slowdown, with their time span, fuel range and delta."""
    kept = clean_laps(ranges, chunk_rows, fuel_limit, delta_limit)
    return kept.select("race_id", "lap", "lap_span_s", "fuel_range", "delta")


def tyre_wear_by_lap(ranges: DataFrame, fuel_limit: float = 5.0) -> DataFrame:
    """Each tyre's maximum wear on every lap whose fuel range is below `fuel_limit`."""
    kept = ranges.filter(F.col("fuel_range") < fuel_limit)
    return kept.select("race_id", "lap", *[f"{t}_max" for t in TYRES], "fuel_range")


def lap_time_series(clean: DataFrame) -> DataFrame:
    """One series of (lap, lap_span_s) points per race, sorted by lap, for charting.

    A series holds one point per clean lap, so its size is bounded by the laps of one race.
    """
    point = F.struct(F.col("lap"), F.col("lap_span_s"))
    return clean.groupBy("race_id").agg(F.sort_array(F.collect_list(point)).alias("points"))


def tyre_wear_series(wear: DataFrame) -> DataFrame:
    """One labelled (lap, wear) series per race and wheel, each wheel from its own column."""
    long = wear.unpivot(
        ["race_id", "lap"], [f"tyre_{w}_max" for w in WHEELS], "_column", "wear"
    )
    names = F.create_map(*[x for w, name in WHEELS.items() for x in (F.lit(f"tyre_{w}_max"), F.lit(name))])
    long = long.withColumn("wheel", names[F.col("_column")])
    series = long.groupBy("race_id", "wheel").agg(
        F.sort_array(F.collect_list(F.struct(F.col("lap"), F.col("wear")))).alias("points")
    )
    label = F.concat_ws(" ", F.col("race_id"), F.lit("Wear"), F.col("wheel"))
    return series.select("race_id", "wheel", label.alias("label"), "points")


def comparison_metadata(meta: DataFrame) -> DataFrame:
    """Distinct metadata rows over the ten stored columns, returned as eight (rate and duration left out)."""
    return meta.select(*META_TEN).distinct().select(
        "config_name", "race_id", "track", "vehicle_class", "vehicle_name", "driver", "race_date", "race_time"
    )


def current_races(meta: DataFrame) -> DataFrame:
    """One row per race_id of `meta`: the latest loaded_at, ties broken by the greatest remaining columns."""
    cols = RACE_META.names
    rank = F.struct(F.col("loaded_at"), *[F.col(c) for c in cols if c != "loaded_at"])
    best = meta.groupBy("race_id").agg(F.max(F.struct(rank.alias("_k"), F.struct(*cols).alias("_row"))).alias("_b"))
    return best.select(*[F.col("_b._row").getField(c).alias(c) for c in cols])


def race_lengths(samples: DataFrame) -> DataFrame:
    """Per race, T = max time_s (combined map-side)."""
    return samples.groupBy("race_id").agg(F.max("time_s").alias("total_time_s"))


def in_band(total_time, hours) -> F.Column:
    H = F.lit(3600.0) * (hours if isinstance(hours, F.Column) else F.lit(hours))
    return (total_time > H - FINDER_BELOW_S) & (total_time < H + FINDER_ABOVE_S)


def races_by_duration(samples: DataFrame, meta: DataFrame, hours: int = 3) -> DataFrame:
    """Race finder: races whose length T satisfies H - 500 < T < H + 200, with their distinct metadata."""
    fit = race_lengths(samples).filter(in_band(F.col("total_time_s"), hours)).select("race_id")
    return meta.join(fit, "race_id", "inner").select(*FINDER_COLUMNS).distinct()


def duration_fit_matrix(samples: DataFrame) -> DataFrame:
    """Every offered race length each stored race is listed under by the race finder."""
    lengths = race_lengths(samples).withColumn("hours", F.explode(F.array(*[F.lit(h) for h in OFFERED_HOURS])))
    fit = lengths.filter(in_band(F.col("total_time_s"), F.col("hours")))
    return fit.select("race_id", F.col("hours").cast("int"), "total_time_s")


# Reference SQL (DuckDB dialect) for the reports above, over tables registered under their
# own names.  Each states what its report returns.

_SCOPED_LAP_RANGES = """
WITH scoped AS (
  SELECT * FROM race_samples WHERE race_id IN (SELECT race_id FROM comparison)
), lr AS (
  SELECT race_id, lap,
         max(time_s) - min(time_s) AS lap_span_s, max(fuel) - min(fuel) AS fuel_range,
         max(tyre_fl) - min(tyre_fl) AS tyre_fl_range, max(tyre_fr) - min(tyre_fr) AS tyre_fr_range,
         max(tyre_rl) - min(tyre_rl) AS tyre_rl_range, max(tyre_rr) - min(tyre_rr) AS tyre_rr_range,
         max(tyre_fl) AS tyre_fl_max, max(tyre_fr) AS tyre_fr_max,
         max(tyre_rl) AS tyre_rl_max, max(tyre_rr) AS tyre_rr_max
  FROM scoped GROUP BY race_id, lap
), delta AS (
  SELECT *, coalesce(lap_span_s - lag(lap_span_s) OVER (PARTITION BY race_id ORDER BY lap), 0.0) AS delta
  FROM lr
)
"""

RACE_TOTALS_SQL = """
WITH d AS (
  SELECT DISTINCT race_id, seq, lap, ground_speed, time_s FROM race_samples
  WHERE race_id IN (SELECT race_id FROM comparison)
)
SELECT race_id, CAST(max(lap) - min(lap) AS INTEGER) AS laps,
       CAST(max(lap) - min(lap) AS DOUBLE) * 4.088 AS distance_km,
       avg(ground_speed) AS speed, max(time_s) AS total_time_s
FROM d GROUP BY race_id
"""

MAX_TYRE_WEAR_SQL = """
SELECT race_id, greatest(max(tyre_fl), max(tyre_fr), max(tyre_rl), max(tyre_rr)) AS max_tyre_wear
FROM race_samples WHERE race_id IN (SELECT race_id FROM comparison) GROUP BY race_id
"""

AVG_FUEL_PER_LAP_SQL = _SCOPED_LAP_RANGES + """
SELECT race_id, avg(fuel_range) AS avg_fuel_per_lap FROM lr WHERE fuel_range < 50 GROUP BY race_id
"""

AVG_LAP_TIME_SQL = _SCOPED_LAP_RANGES + """
SELECT race_id, avg(lap_span_s) AS avg_lap_time FROM lr GROUP BY race_id
"""

AVG_TYRE_WEAR_PER_LAP_SQL = _SCOPED_LAP_RANGES + """
SELECT race_id,
       (avg(tyre_fl_range) + avg(tyre_fr_range) + avg(tyre_rl_range) + avg(tyre_rr_range)) / 4 AS avg_tyre_wear_per_lap
FROM lr WHERE greatest(tyre_fl_range, tyre_fr_range, tyre_rl_range, tyre_rr_range) < 10
GROUP BY race_id
"""

FUEL_PIT_LAPS_SQL = _SCOPED_LAP_RANGES + """
SELECT race_id, lap FROM lr WHERE fuel_range > 50
"""

CLEAN_LAP_TIMES_SQL = _SCOPED_LAP_RANGES + """
SELECT race_id, lap, lap_span_s, fuel_range, delta FROM delta WHERE fuel_range < 5 AND delta < 6
"""

TYRE_WEAR_BY_LAP_SQL = _SCOPED_LAP_RANGES + """
SELECT race_id, lap, tyre_fl_max, tyre_fr_max, tyre_rl_max, tyre_rr_max, fuel_range FROM lr WHERE fuel_range < 5
"""

COMPARISON_METADATA_SQL = """
SELECT config_name, race_id, track, vehicle_class, vehicle_name, driver, race_date, race_time FROM (
  SELECT DISTINCT race_id, track, vehicle_class, vehicle_name, driver, race_date, race_time,
                  samples_per_sec, duration_s, config_name
  FROM race_meta WHERE race_id IN (SELECT race_id FROM comparison)
) m
"""

RACES_BY_DURATION_SQL = """
WITH t AS (SELECT race_id, max(time_s) AS total FROM race_samples GROUP BY race_id)
SELECT DISTINCT m.race_id, m.track, m.vehicle_class, m.vehicle_name, m.driver, m.race_date, m.race_time
FROM t JOIN race_meta m ON m.race_id = t.race_id
WHERE t.total > 3 * 3600 - 500 AND t.total < 3 * 3600 + 200
"""

DURATION_FIT_MATRIX_SQL = """
WITH t AS (SELECT race_id, max(time_s) AS total FROM race_samples GROUP BY race_id),
h AS (SELECT unnest([3, 4, 6, 8, 10, 12, 24]) AS hours)
SELECT t.race_id, CAST(h.hours AS INTEGER) AS hours, t.total AS total_time_s
FROM t CROSS JOIN h
WHERE t.total > 3600 * h.hours - 500 AND t.total < 3600 * h.hours + 200
"""

LAP_RANGES_SQL = """
SELECT race_id, lap,
       max(time_s) - min(time_s) AS lap_span_s, max(fuel) - min(fuel) AS fuel_range,
       max(tyre_fl) - min(tyre_fl) AS tyre_fl_range, max(tyre_fr) - min(tyre_fr) AS tyre_fr_range,
       max(tyre_rl) - min(tyre_rl) AS tyre_rl_range, max(tyre_rr) - min(tyre_rr) AS tyre_rr_range,
       max(tyre_fl) AS tyre_fl_max, max(tyre_fr) AS tyre_fr_max,
       max(tyre_rl) AS tyre_rl_max, max(tyre_rr) AS tyre_rr_max
FROM race_samples GROUP BY race_id, lap
"""

LAP_TIME_DELTA_SQL = """
WITH lr AS (SELECT race_id, lap, max(time_s) - min(time_s) AS lap_span_s FROM race_samples GROUP BY race_id, lap)
SELECT race_id, lap, lap_span_s,
       coalesce(lap_span_s - lag(lap_span_s) OVER (PARTITION BY race_id ORDER BY lap), 0.0) AS delta
FROM lr
"""
