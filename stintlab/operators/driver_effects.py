"""Lap times of setups with the drivers' own speed taken out.

A race's mean clean lap is explained as base + driver + setup: a base for each track and vehicle class, a
value for each driver on all tracks, and one for each setup.  The values minimise the squared errors plus
the squares of all driver and setup values, which makes them unique and holds back what few races show.

For given driver values, the best bases and setup values follow from plain means.  What remains is one linear
system with an unknown for each driver.  It is solved by conjugate gradients, whose every step is a few
joins and sums over the races' table, so neither drivers nor races have to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.functions.text import driver_key
from stintlab.operators.forecast import SETUP
from stintlab.operators.reports import current_races
from stintlab.session import materialize

GROUP = SETUP[:2]


def driven_setups(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Per setup and driver (told apart by driver_key): the races with clean laps, and the sum of their mean clean laps."""
    races = current_races(meta).select("race_id", *SETUP, driver_key(F.col("driver")).alias("driver"))
    means = clean.groupBy("race_id").agg(F.avg("lap_span_s").alias("lap_s"))
    return means.join(races, "race_id").groupBy(*SETUP, "driver").agg(F.count("*").alias("races"), F.sum("lap_s").alias("lap_s"))


def fitted_setups(pairs: DataFrame, value: str) -> DataFrame:
    """Per setup, base + setup as fitted to `value`, the sum of the races' values for each row of `pairs`."""
    setups = pairs.groupBy(*SETUP).agg(F.sum("races").alias("_races"), (F.sum(value) / F.sum("races")).alias("_mean"))
    setups = setups.withColumn("_held", F.col("_races") / (F.col("_races") + 1))
    bases = setups.groupBy(*GROUP).agg((F.sum(F.col("_held") * F.col("_mean")) / F.sum("_held")).alias("_base"))
    fitted = F.col("_base") + F.col("_held") * (F.col("_mean") - F.col("_base"))
    return setups.join(bases, GROUP).select(*SETUP, fitted.alias("fitted"))


def unexplained(pairs: DataFrame, value: str) -> DataFrame:
    """Per driver, what bases and setups leave of `value`, summed over the driver's races."""
    left = pairs.join(fitted_setups(pairs, value), SETUP)
    return left.groupBy("driver").agg(F.sum(F.col(value) - F.col("races") * F.col("fitted")).alias("left"))


def driver_values(pairs: DataFrame, precision: float = 1e-10, most_steps: int = 1000) -> DataFrame:
    """Per driver of driven_setups, the seconds that the driver adds to a lap.

    Stops once the remaining error is `precision` of the first; raises if `most_steps` don't get there.
    """
    spark = pairs.sparkSession
    # Each driver's races scale the steps, so that busy and rare drivers settle equally fast.
    weights = pairs.groupBy("driver").agg((F.sum("races") + 1).cast("double").alias("weight"))
    start = weights.join(unexplained(pairs, "lap_s"), "driver")
    nothing = F.lit(0.0)
    state = start.select(
        "driver", "weight", nothing.alias("value"), F.col("left").alias("error"), (F.col("left") / F.col("weight")).alias("way")
    )
    first = None
    for _ in range(most_steps):
        state = materialize(spark, state, "driver-step")
        moved = pairs.join(state.select("driver", "way"), "driver").withColumn("moved", F.col("races") * F.col("way"))
        turned = state.join(unexplained(moved, "moved"), "driver").withColumn("turn", F.col("way") + F.col("left")).drop("left")
        turned = materialize(spark, turned, "driver-turn")
        error, along, mixed, turn = turned.agg(
            F.sum(F.col("error") ** 2 / F.col("weight")), F.sum(F.col("way") * F.col("turn")),
            F.sum(F.col("error") * F.col("turn") / F.col("weight")), F.sum(F.col("turn") ** 2 / F.col("weight")),
        ).first()
        first = error if first is None else first
        if not error or error <= precision**2 * first:
            return state.select("driver", "value")
        step = error / along
        onward = max(error - 2 * step * mixed + step**2 * turn, 0.0) / error
        left = F.col("error") - step * F.col("turn")
        state = turned.select(
            "driver", "weight", (F.col("value") + step * F.col("way")).alias("value"), left.alias("error"),
            (left / F.col("weight") + onward * F.col("way")).alias("way"),
        )
    raise RuntimeError(f"driver values did not settle in {most_steps} steps")


def driver_adjusted_setups(pairs: DataFrame) -> DataFrame:
    """Per setup of driven_setups: races, drivers, mean lap time, and the lap time it would give an average driver."""
    pairs = materialize(pairs.sparkSession, pairs, "driven-setups")
    adjusted = pairs.join(driver_values(pairs), "driver").withColumn("own_s", F.col("lap_s") - F.col("races") * F.col("value"))
    totals = pairs.groupBy(*SETUP).agg(
        F.sum("races").alias("races"), F.count("*").alias("drivers"), (F.sum("lap_s") / F.sum("races")).alias("mean_lap_s")
    )
    fitted = fitted_setups(adjusted, "own_s").withColumnRenamed("fitted", "adjusted_lap_s")
    return totals.join(fitted, SETUP)
