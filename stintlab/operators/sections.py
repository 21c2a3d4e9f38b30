"""Where on the lap time is won: the time each race takes for equal parts of a lap's distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintlab.operators.ranges import clean_laps


def whole_clean_laps(ranges: DataFrame, chunk_rows: int) -> DataFrame:
    """race_id and lap of each race's clean laps but for its lowest and highest lap number, which may be partial."""
    ends = ranges.groupBy("race_id").agg(F.min("lap").alias("_low"), F.max("lap").alias("_high"))
    inner = (F.col("lap") > F.col("_low")) & (F.col("lap") < F.col("_high"))
    return clean_laps(ranges, chunk_rows).join(ends, "race_id").where(inner).select("race_id", "lap")


def border_times(samples: DataFrame, sections: int) -> DataFrame:
    """When each lap of `samples` reaches the end of each of its `sections` equal parts.

    A sample's ground speed, or 0 if it is negative, holds until the next sample by time and seq, so the
    distance is a running sum and a border is passed at a moment between two samples.  Returns race_id,
    lap, section and since_start_s, seconds since the lap's first sample; the last section ends with the
    last sample.  Laps without distance give no rows.  A repeated row lasts no time and changes nothing.
    """
    lap = Window.partitionBy("race_id", "lap")
    in_time = lap.orderBy("time_s", "seq")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    speed = F.greatest(F.col("ground_speed"), F.lit(0.0))
    lasts = F.coalesce(F.lead("time_s").over(in_time) - F.col("time_s"), F.lit(0.0))
    x = samples.select("race_id", "lap", "seq", "time_s", speed.alias("speed"), lasts.alias("lasts"))
    x = x.select(
        "*",
        F.sum(F.col("speed") * F.col("lasts")).over(so_far).alias("driven"),
        F.sum(F.col("speed") * F.col("lasts")).over(lap).alias("length"),
        (F.col("time_s") - F.min("time_s").over(lap)).alias("since"),
        F.lead("seq").over(in_time).isNull().alias("is_last"),
    ).where("length > 0")
    inner = F.least(F.floor(F.col("driven") * sections / F.col("length")), F.lit(sections - 1))
    x = x.withColumn("reached", inner).withColumn("before", F.coalesce(F.lag("reached").over(in_time), F.lit(0)))
    passed = F.when(F.col("is_last"), F.array(F.lit(sections).cast("long"))).when(
        F.col("reached") > F.col("before"), F.sequence(F.col("before") + 1, F.col("reached"))
    )
    x = x.withColumn("section", F.explode(passed))
    # seconds from the border to the next sample, at this sample's speed
    beyond = (F.col("driven") - F.col("section") * F.col("length") / sections) / F.col("speed")
    at = F.when(F.col("is_last"), F.col("since")).otherwise(F.col("since") + F.col("lasts") - beyond)
    return x.select("race_id", "lap", F.col("section").cast("int").alias("section"), at.alias("since_start_s"))


def lap_section_times(borders: DataFrame, races: DataFrame) -> DataFrame:
    """Per race and section: laps, mean_s, and best_s, the lowest mean of that section on the race's track.

    `borders` comes from border_times; `races` has one metadata row for each race, and races without one
    are left out.  A section's mean is that of the moments at its end less that at its start.
    """
    ends = borders.groupBy("race_id", "section").agg(F.count("*").alias("laps"), F.avg("since_start_s").alias("_end"))
    start = F.lag("_end").over(Window.partitionBy("race_id").orderBy("section"))
    means = ends.withColumn("mean_s", F.col("_end") - F.coalesce(start, F.lit(0.0)))
    means = means.join(races.select("race_id", "track"), "race_id")
    best = means.groupBy(F.col("track").alias("_track"), F.col("section").alias("_section")).agg(F.min("mean_s").alias("best_s"))
    same = F.col("track").eqNullSafe(F.col("_track")) & (F.col("section") == F.col("_section"))
    return means.join(best, same).select("race_id", "track", "section", "laps", "mean_s", "best_s")
