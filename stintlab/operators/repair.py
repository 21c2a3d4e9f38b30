"""Repairs of stored data: one-sample sensor glitches, and drivers whose names are spelled in several ways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.functions.text import folded_text, tidy_name
from stintlab.operators import scan
from stintlab.schema import TYRES

GLITCH_CHANNELS = ["fuel", *TYRES]


def glitch_repairs(samples: DataFrame, chunk_rows: int, channels: Sequence[str] = tuple(GLITCH_CHANNELS)) -> DataFrame:
    """Readings that differ from the middle value of themselves and their neighbours in seq order.

    A single odd reading is replaced, while steady change and lasting jumps stay.  All three values are taken
    as stored.  A race's first and last readings have one neighbour only and stay, as does a reading
    beside a missing one.  Rows repeating (race_id, seq) count once.
    """
    # Each row carries the two rows before it, so it decides on the one in the middle.
    kept = ["seq", "lap", *channels]
    x = scan.with_chunk(samples.select("race_id", *kept), "race_id", "seq", chunk_rows)
    x = scan.drop_repeats(x, "race_id", "seq")
    x = scan.previous_values(x, "race_id", "seq", kept)
    x = scan.previous_values(x, "race_id", "seq", [f"prev_{c}" for c in channels])
    readings = []
    for c in channels:
        before, here, after = F.col(f"prev_prev_{c}"), F.col(f"prev_{c}"), F.col(c)
        middle = F.greatest(F.least(before, here), F.least(F.greatest(before, here), after))
        known = before.isNotNull() & here.isNotNull() & after.isNotNull()
        readings.append(F.struct(F.lit(c).alias("channel"), here.alias("stored_value"), F.when(known, middle).alias("repaired_value")))
    changed = F.filter(F.array(*readings), lambda r: r["repaired_value"] != r["stored_value"])
    found = x.select("race_id", F.col("prev_seq").alias("seq"), F.col("prev_lap").alias("lap"), F.explode(changed).alias("r"))
    return found.select("race_id", "seq", "lap", "r.*")


def with_repairs(samples: DataFrame, repairs: DataFrame) -> DataFrame:
    """`samples` with the readings of `repairs` (see glitch_repairs) in place; every row and other column as it was."""
    new = repairs.groupBy("race_id", "seq").agg(
        *[F.max(F.when(F.col("channel") == c, F.col("repaired_value"))).alias(f"_new_{c}") for c in GLITCH_CHANNELS]
    )
    repaired = {c: F.coalesce(f"_new_{c}", c) for c in GLITCH_CHANNELS}
    return samples.join(new, ["race_id", "seq"], "left").withColumns(repaired).select(*samples.columns)


def driver_renames(meta: DataFrame) -> DataFrame:
    """Driver texts that differ from the one name of their driver: driver, driver_name and the rows that hold them.

    Texts whose tidy forms are equal but for case are one driver, who gets the tidy form that most races
    name, or the last of several in code-point order.
    """
    texts = meta.select("driver").distinct().withColumn("_tidy", tidy_name("driver")).withColumn("_who", folded_text("_tidy"))
    races = meta.select("driver", "race_id").distinct().join(texts, "driver")
    forms = races.groupBy("_who", "_tidy").agg(F.countDistinct("race_id").alias("_races"))
    names = forms.groupBy("_who").agg(F.max(F.struct("_races", "_tidy")).getField("_tidy").alias("driver_name"))
    renamed = texts.join(names, "_who").where("driver <> driver_name").select("driver", "driver_name")
    rows = meta.groupBy("driver").agg(F.count("*").alias("rows"))
    return renamed.join(rows, "driver").select("driver", "driver_name", "rows")


def with_driver_names(meta: DataFrame, renames: DataFrame) -> DataFrame:
    """`meta` with the driver texts of `renames` replaced; every row and other column as it was."""
    named = meta.join(renames.select("driver", "driver_name"), "driver", "left")
    return named.withColumn("driver", F.coalesce("driver_name", "driver")).select(*meta.columns)


# Reference SQL (DuckDB dialect) over race_samples, with plain windows over whole races.
GLITCH_REPAIRS_SQL = """
WITH d AS (SELECT DISTINCT race_id, seq, lap, fuel, tyre_fl, tyre_fr, tyre_rl, tyre_rr FROM race_samples),
r AS (UNPIVOT d ON fuel, tyre_fl, tyre_fr, tyre_rl, tyre_rr INTO NAME channel VALUE stored_value),
n AS (SELECT *, lag(stored_value) OVER w AS before, lead(stored_value) OVER w AS after
      FROM r WINDOW w AS (PARTITION BY race_id, channel ORDER BY seq)),
m AS (SELECT race_id, seq, lap, channel, stored_value, list_sort([before, stored_value, after])[2] AS repaired_value
      FROM n WHERE before IS NOT NULL AND after IS NOT NULL)
SELECT * FROM m WHERE repaired_value <> stored_value
"""
