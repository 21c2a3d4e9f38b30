"""Standings of practice stints, as if each were repeated for a whole race.

How many laps a repeated stint completes, and when, follows from its lap table by arithmetic; no
copy of a lap or sample is made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.operators.ranking import add_position
from stintlab.schema import OFFERED_HOURS


def whole_laps(laps: DataFrame) -> DataFrame:
    """Each stint's lap runs but for the last, which may be partial.  `laps` is the output of reduce_laps."""
    last = laps.groupBy("race_id").agg(F.max("run").alias("_last"))
    return laps.join(last, "race_id").where(F.col("run") < F.col("_last")).drop("_last")


def _race_end(hours: int) -> Column:
    """The first lap to end after the race length, as a struct of copies before it, its run and its end.

    A run that ends at t is over at t + i * stint_s in copy i, counted from 0, so its first end after
    H lies in copy floor((H - t) / stint_s) + 1, or in copy 0 if t is later than H.
    """
    race_s = F.lit(3600.0 * hours)
    copy = F.greatest(F.floor((race_s - F.col("time_s")) / F.col("stint_s")) + 1, F.lit(0))
    return F.min(F.struct(copy.alias("copy"), F.col("run"), (F.col("time_s") + copy * F.col("stint_s")).alias("end_s")))


def projected_finish(laps: DataFrame, hours: Sequence[int] = tuple(OFFERED_HOURS)) -> DataFrame:
    """Per stint and race length, the laps driven and the end time of the last, if `laps` repeat for the whole race.

    The stint is repeated ceil(H / its length) times at most, and the first lap to end after H is the last.
    If a repetition ends exactly at H, the race ends with it.  Stints that end at time 0 or earlier are left
    out.  `laps` has race_id, run (from 1, without gaps) and time_s, the time at which a run ends.
    """
    stints = laps.groupBy("race_id").agg(F.max("run").alias("stint_laps"), F.max_by("time_s", "run").alias("stint_s"))
    ends = laps.join(stints.where("stint_s > 0"), "race_id").groupBy("race_id", "stint_laps", "stint_s").agg(
        F.array(*[F.struct(F.lit(h).alias("hours"), _race_end(h).alias("end")) for h in hours]).alias("races")
    )
    ends = ends.select("race_id", "stint_laps", "stint_s", F.inline("races"))
    copies = F.ceil(F.lit(3600.0) * F.col("hours") / F.col("stint_s"))
    full = F.col("end.copy") >= copies
    return ends.select(
        "race_id",
        "hours",
        F.when(full, copies * F.col("stint_laps"))
        .otherwise(F.col("end.copy") * F.col("stint_laps") + F.col("end.run"))
        .cast("long")
        .alias("laps"),
        F.when(full, copies * F.col("stint_s")).otherwise(F.col("end.end_s")).alias("finish_time_s"),
    )


def projected_standings(finishes: DataFrame, races: DataFrame) -> DataFrame:
    """Rank the projected finishes per track and race length, overall and in class.

    More laps win, then the earlier finish, then the smaller race_id.  `races` has one metadata row for
    each race; stints without one are left out.
    """
    setups = races.select("race_id", "track", "vehicle_class", "config_name")
    order = [F.desc("laps"), F.asc("finish_time_s"), F.asc("race_id")]
    placed = add_position(finishes.join(setups, "race_id"), ["track", "hours"], order, "position")
    placed = add_position(placed, ["track", "hours", "vehicle_class"], order, "class_position")
    return placed.select(
        "track",
        "hours",
        F.col("position").cast("int").alias("position"),
        "race_id",
        "vehicle_class",
        F.col("class_position").cast("int").alias("class_position"),
        "config_name",
        "laps",
        "finish_time_s",
    )
