"""Fuel and tyre wear expected on tracks where a setup has not raced, from its use per kilometre elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.schema import TYRES

CAR = ["vehicle_class", "config_name"]


def race_use(laps: DataFrame, fuel_limit: float = 50.0, tyre_limit: float = 10.0) -> DataFrame:
    """Per race: fuel used and mean tyre wear, each with the number of laps it was summed over, and the highest fuel.

    `laps` are lap_ranges with `most_fuel`.  Refuelling laps don't count for fuel, nor tyre changes for wear.
    """
    burns = F.col("fuel_range") < fuel_limit
    wears = F.greatest(*[F.col(f"{t}_range") for t in TYRES]) < tyre_limit
    wear = sum(F.col(f"{t}_range") for t in TYRES) / len(TYRES)
    return laps.groupBy("race_id").agg(
        F.sum(F.when(burns, F.col("fuel_range"))).alias("fuel"),
        F.count(F.when(burns, 1)).alias("fuel_laps"),
        F.sum(F.when(wears, wear)).alias("wear"),
        F.count(F.when(wears, 1)).alias("wear_laps"),
        F.max("most_fuel").alias("most_fuel"),
    )


def new_track_forecast(use: DataFrame, races: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per setup and track it has not raced on: expected fuel and tyre wear per lap, and laps per tank.

    `use` is race_use, `races` has one row per race, `tracks` a lap's length on each track.  Tracks without a length above 0 and races there
    are left out.  Figures without laps to rest on are null.
    """
    tracks = tracks.filter("lap_km > 0")
    driven = use.join(races.select("race_id", "track", *CAR), "race_id").join(tracks, "track")
    cars = driven.groupBy(*CAR).agg(
        F.try_divide(F.sum("fuel"), F.sum(F.col("fuel_laps") * F.col("lap_km"))).alias("_fuel_km"),
        F.try_divide(F.sum("wear"), F.sum(F.col("wear_laps") * F.col("lap_km"))).alias("_wear_km"),
        F.max("most_fuel").alias("_tank"),
        F.collect_set("track").alias("_driven"),
    )
    # Only as many tracks exist as there are circuits, so all of them fit into one value.
    every = tracks.agg(F.collect_set(F.struct("track", "lap_km"))).scalar()
    new = cars.withColumn("_track", F.explode(every)).filter(~F.array_contains("_driven", F.col("_track.track")))
    fuel = F.col("_fuel_km") * F.col("_track.lap_km")
    return new.select(
        *CAR, "_track.*", fuel.alias("fuel_per_lap"),
        (F.col("_wear_km") * F.col("_track.lap_km")).alias("tyre_wear_per_lap"),
        F.try_divide(F.col("_tank"), fuel).alias("laps_per_tank"),
    )


# Reference SQL (DuckDB dialect) over the stored tables.
NEW_TRACK_FORECAST_SQL = """
WITH m AS (
  SELECT * FROM race_meta QUALIFY row_number() OVER (
    PARTITION BY race_id ORDER BY loaded_at DESC, track DESC, vehicle_class DESC, vehicle_name DESC, driver DESC,
    race_date DESC NULLS LAST, race_time DESC, samples_per_sec DESC NULLS LAST, duration_s DESC, config_name DESC) = 1
),
lr AS (
  SELECT race_id, lap, max(fuel) AS top, max(fuel) - min(fuel) AS fuel, max(tyre_fl) - min(tyre_fl) AS fl,
         max(tyre_fr) - min(tyre_fr) AS fr, max(tyre_rl) - min(tyre_rl) AS rl, max(tyre_rr) - min(tyre_rr) AS rr
  FROM race_samples GROUP BY race_id, lap
),
x AS (SELECT *, greatest(fl, fr, rl, rr) < 10 AS wears
      FROM lr JOIN m USING (race_id) JOIN (SELECT * FROM track_lengths WHERE lap_km > 0) USING (track)),
s AS (
  SELECT vehicle_class, config_name, max(top) AS tank,
         sum(fuel) FILTER (WHERE fuel < 50) / sum(lap_km) FILTER (WHERE fuel < 50) AS fuel_km,
         (sum(fl) FILTER (WHERE wears) + sum(fr) FILTER (WHERE wears) + sum(rl) FILTER (WHERE wears)
          + sum(rr) FILTER (WHERE wears)) / 4 / sum(lap_km) FILTER (WHERE wears) AS wear_km
  FROM x GROUP BY vehicle_class, config_name
)
SELECT vehicle_class, config_name, track, lap_km, fuel_km * lap_km AS fuel_per_lap, wear_km * lap_km AS tyre_wear_per_lap,
       tank / nullif(fuel_km * lap_km, 0) AS laps_per_tank
FROM s, track_lengths t
WHERE lap_km > 0 AND NOT EXISTS (
  SELECT 1 FROM x WHERE x.track = t.track AND x.vehicle_class = s.vehicle_class AND x.config_name = s.config_name)
"""
