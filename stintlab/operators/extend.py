"""Extending a practice stint to race length by repeating it with time and lap offsets.

All per-race figures are aggregates over a per-lap table (one row per race and lap), so
nothing is collected to the driver and a long race is combined map-side rather than sent
to one task.  The repeated copies come from ``explode(sequence(...))`` next to the data,
and the trim at the end is worked out on the per-lap table, so the multiplied rows are
produced once, filtered, and never shuffled.  Because the copies multiply rows after the
last shuffle, the stint rows are first spread over as many partitions as the extended
output needs (see output_partitions); adaptive execution would otherwise size that
shuffle by its small input and leave each task a many-fold larger output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan
from stintlab.schema import SAMPLE_COLUMNS
from stintlab.session import checkpoint, materialize

OUTPUT_COLUMNS = ["copy_no", "seq", *SAMPLE_COLUMNS]

# Extended rows one task should produce; a session may override it with this setting.
ROWS_PER_TASK_CONF = "spark.stintlab.extend.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000


def output_partitions(rows: DataFrame, by: Sequence[str], horizon_s: Column) -> int:
    """How many partitions the extended rows of `rows` need.

    One small aggregate (a count and the longest time per stint, combined map-side)
    gives an upper bound of the extended rows, sum(rows * ceil(H / max_time)); the
    partition count is that bound over the rows one task should produce, and at least
    the cluster's default parallelism.  Only the bound reaches the driver.
    """
    spark = rows.sparkSession
    per_stint = rows.groupBy(*by).agg(
        F.count("*").alias("_n"), F.max("time_s").alias("_t"), F.max(horizon_s).alias("_h")
    )
    copies = F.when(F.col("_t") > 0, F.greatest(F.ceil(F.try_divide(F.col("_h"), F.col("_t"))), F.lit(1))).otherwise(1)
    bound = per_stint.agg(F.sum(F.col("_n") * copies)).first()[0]
    per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    return max(spark.sparkContext.defaultParallelism, -(-int(bound or 0) // per_task), 1)


def _with_figures(rows: DataFrame, figures: DataFrame, by: Sequence[str], parts: int) -> DataFrame:
    """Join per-stint figures to the stint rows and spread the result for the copies to come.

    How the join runs is left to Spark; the partitioning that counts is the one set after
    it.  Hashing on seq as well spreads even a single very long stint over every partition.
    """
    return rows.join(figures, list(by)).repartition(parts, *by, "seq")


def _lit_or_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def stint_laps(samples: DataFrame, hours=3, cut=70, by: Sequence[str] = ("race_id",)) -> DataFrame:
    """One row per stint and lap number over rows with lap < cut: all that extension needs to know of a lap."""
    x = samples.withColumns({"_H": _lit_or_col(hours).cast("double") * 3600.0, "_cut": _lit_or_col(cut)})
    return x.filter(F.col("lap") < F.col("_cut")).groupBy(*by, "lap").agg(
        F.min("seq").alias("_seq0"),
        F.min_by("fuel", "seq").alias("_fuel0"),
        F.min("fuel").alias("_fuel_min"),
        F.max("fuel").alias("_fuel_max"),
        F.min("time_s").alias("_t0"),
        F.max("time_s").alias("_t_max"),
        F.max("_H").alias("_H"),
    )


def stint_profile(samples: DataFrame, hours=3, cut=70, by: Sequence[str] = ("race_id",)) -> DataFrame:
    """Per stint, the figures that drive extension, over rows with lap < cut.

    max_time, lap_span = max lap - min lap, first_lap (lap of the lowest seq), ref_fuel
    (fuel of the lowest-seq row with lap > first_lap), fix_lap (highest lap with fuel >
    ref_fuel), avg_lap = max_time / lap_span, copies = ceil(H / max_time), horizon = H +
    avg_lap and passthrough for stints that cannot be repeated.  `hours` and `cut` are
    literals or columns of `samples` (constant within a stint).  Repeated rows change
    nothing here.
    """
    return _profile(stint_laps(samples, hours, cut, by), by)


def _profile(per_lap: DataFrame, by: Sequence[str]) -> DataFrame:
    """stint_profile from the rows of stint_laps."""
    by = list(by)
    p1 = per_lap.groupBy(*by).agg(
        F.max("_t_max").alias("max_time"),
        (F.max("lap") - F.min("lap")).cast("int").alias("lap_span"),
        F.min_by("lap", "_seq0").alias("first_lap"),
        F.max("_H").alias("_H"),
    )
    with_first = per_lap.join(p1.select(*by, "first_lap"), by)
    p2 = with_first.groupBy(*by).agg(
        F.min_by("_fuel0", F.when(F.col("lap") > F.col("first_lap"), F.col("_seq0"))).alias("ref_fuel")
    )
    with_ref = per_lap.join(p2, by)
    p3 = with_ref.groupBy(*by).agg(
        F.max(F.when(F.col("_fuel_max") > F.col("ref_fuel"), F.col("lap"))).alias("fix_lap")
    )
    prof = p1.join(p2, by).join(p3, by)
    avg_lap = F.when(F.col("lap_span") != 0, F.try_divide(F.col("max_time"), F.col("lap_span")))
    copies = F.when(F.col("max_time") > 0, F.ceil(F.try_divide(F.col("_H"), F.col("max_time"))).cast("int"))
    return prof.select(
        *by,
        "max_time",
        "lap_span",
        "first_lap",
        "ref_fuel",
        "fix_lap",
        avg_lap.alias("avg_lap"),
        copies.alias("copies"),
        (F.col("_H") + avg_lap).alias("horizon"),
        ((F.col("lap_span") == 0) | (F.col("max_time") <= 0)).alias("passthrough"),
    )


def _last_copy_before(t: Column, start: Column, period: Column, limit: Column, last: Column) -> Column:
    """Largest i in [start, last] with t + i * period < limit, or null; exact at the boundary."""
    guess = F.ceil(F.try_divide(limit - t, period)).cast("int") - 1

    def fits(i: Column) -> Column:
        return t + i.cast("double") * period < limit

    best = F.when(fits(guess + 1), guess + 1).when(fits(guess), guess).otherwise(guess - 1)
    best = F.least(best, last)
    return F.when((best >= start) & fits(best), best)


def _top_lap(per_lap: DataFrame, prof: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per stint, the highest lap left after the horizon trim, from one row per lap (_t0, its first time).

    It lies in the latest copy in which a lap's first sample is still before the horizon.
    """
    p = per_lap.join(prof, list(by))
    last_copy = F.col("copies") - 1
    copy0 = F.when(F.col("_t0") < F.col("horizon"), F.col("lap"))
    later_i = _last_copy_before(F.col("_t0"), F.lit(1), F.col("max_time"), F.col("horizon"), last_copy)
    later = F.when(F.col("lap") > F.col("first_lap"), F.col("lap") + later_i * F.col("lap_span"))
    return p.groupBy(*by).agg(F.max(F.greatest(copy0, later)).alias("_top_lap"))


def extend_race(samples: DataFrame, hours=3, cut=70, by: Sequence[str] = ("race_id",)) -> DataFrame:
    """Repeat each stint until it covers the target race length.

    Over rows with lap < cut (rows repeating a stint's seq count once): copy 0 is the
    stint unchanged; copy i (1 <= i < copies) takes the rows after the first lap, caps
    fuel at ref_fuel on fix_lap, and adds i * max_time to time_s and i * lap_span to lap.
    Rows at or past the horizon go, then every row on the highest remaining lap.  A
    passthrough stint is returned as copy 0.  Later copies start one lap in but are shifted
    by the whole stint, so a time gap is left at each seam; extend_race_gapless avoids it.

    Returns the `by` columns, copy_no, seq and the sample columns.
    """
    by = list(by)
    base = samples.withColumns({"_H": _lit_or_col(hours).cast("double") * 3600.0, "_cut": _lit_or_col(cut)})
    base = base.filter(F.col("lap") < F.col("_cut"))
    parts = output_partitions(base, by, F.col("_H"))
    # the profile's aggregates and the copies all read these rows
    base = checkpoint(base.dropDuplicates([*by, "seq"]))
    prof = stint_profile(base, F.col("_H") / 3600.0, F.col("_cut"), by)

    per_lap = base.groupBy(*by, "lap").agg(F.min("time_s").alias("_t0"))
    prof = prof.join(_top_lap(per_lap, prof, by), by, "left")

    x = _with_figures(base, prof, by, parts)
    n_copies = F.when(F.col("passthrough"), F.lit(1)).otherwise(F.col("copies"))
    x = x.withColumn("copy_no", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    x = x.filter((F.col("copy_no") == 0) | (F.col("lap") > F.col("first_lap")))
    clamp = (F.col("copy_no") > 0) & F.col("lap").eqNullSafe(F.col("fix_lap"))
    i = F.col("copy_no")
    x = x.withColumns(
        {
            "fuel": F.when(clamp, F.least(F.col("fuel"), F.col("ref_fuel"))).otherwise(F.col("fuel")),
            "time_s": F.col("time_s") + i.cast("double") * F.col("max_time"),
            "lap": (F.col("lap") + i * F.col("lap_span")).cast("int"),
        }
    )
    kept = F.col("passthrough") | ((F.col("time_s") < F.col("horizon")) & (F.col("lap") < F.col("_top_lap")))
    return x.filter(kept).select(*by, F.col("copy_no").cast("int"), *[c for c in OUTPUT_COLUMNS if c != "copy_no"])


def extend_laps(laps: DataFrame, hours=3, chunk_rows: int = 1 << 20) -> DataFrame:
    """Repeat each stint's lap table (from reduce_laps) until the laps pass the race length.

    E = end time of the last run and n = the number of runs.  Copy i (0 <= i < ceil(H / E))
    repeats every run with time_s + i * E and lap + i * n.  In (copy_no, run) order a run
    is kept while its predecessor ends at or before H (the first run's predecessor counts
    as 0), so the last kept run is the first that ends after H.  Stints with E <= 0 are
    returned once as copy 0.
    """
    x = scan.with_chunk(laps, "race_id", "run", chunk_rows)
    x = scan.previous_values(x, "race_id", "run", ["time_s"]).drop(scan.CHUNK)
    per_race = laps.groupBy("race_id").agg(
        F.max_by("time_s", "run").alias("_E"), F.count("run").cast("int").alias("_n")
    )
    H = _lit_or_col(hours).cast("double") * 3600.0
    x = x.join(per_race, "race_id").withColumn("_H", H)
    copies = F.when(F.col("_E") > 0, F.ceil(F.try_divide(F.col("_H"), F.col("_E"))).cast("int")).otherwise(1)
    x = x.withColumn("copy_no", F.explode(F.sequence(F.lit(0), copies - 1)))
    i = F.col("copy_no")
    pred = F.coalesce(F.col("prev_time_s"), F.lit(0.0)) + i.cast("double") * F.col("_E")
    x = x.filter((F.col("_E") <= 0) | (pred <= F.col("_H")))
    shifted = x.withColumns(
        {
            "time_s": F.when(F.col("_E") > 0, F.col("time_s") + i.cast("double") * F.col("_E")).otherwise(F.col("time_s")),
            "lap": (F.col("lap") + i * F.col("_n")).cast("int"),
        }
    )
    return shifted.select("race_id", F.col("copy_no").cast("int"), F.col("run").cast("int"), *SAMPLE_COLUMNS)


def extend_race_gapless(samples: DataFrame, hours=3, anchor: str = "second_lap") -> DataFrame:
    """Extend each stint without time gaps at the seams.

    Rows repeating (race_id, seq) count once.  The anchor A is the fuel of the first row
    after the first lap ("second_lap") or of the first row ("first_sample"); rows after the
    last row with fuel >= A get fuel A.  The first lap is dropped from every copy, and
    copy i adds i * period to time_s, period being the stint's length less its first lap,
    and i * lap_span to lap, with ceil(H / max_time) copies.  The result ends with the lap
    of the latest row before H, kept whole.  One-lap or zero-length stints are returned
    unchanged as copy 0.
    """
    if anchor not in ("second_lap", "first_sample"):
        raise ValueError("anchor must be 'second_lap' or 'first_sample'")
    H = _lit_or_col(hours).cast("double") * 3600.0
    parts = output_partitions(samples, ["race_id"], H)
    base = checkpoint(samples.dropDuplicates(["race_id", "seq"]))
    per_lap = base.groupBy("race_id", "lap").agg(
        F.min("seq").alias("_seq0"), F.min_by("fuel", "seq").alias("_fuel0"), F.max("time_s").alias("_t_max")
    )
    p1 = per_lap.groupBy("race_id").agg(
        F.max("_t_max").alias("max_time"),
        (F.max("lap") - F.min("lap")).cast("int").alias("lap_span"),
        F.min_by("lap", "_seq0").alias("first_lap"),
        F.min_by("_fuel0", "_seq0").alias("_first_fuel"),
        F.min_by("_t_max", "_seq0").alias("_first_lap_end"),
    )
    second = per_lap.join(p1.select("race_id", "first_lap"), "race_id").groupBy("race_id").agg(
        F.min_by("_fuel0", F.when(F.col("lap") > F.col("first_lap"), F.col("_seq0"))).alias("_second_fuel")
    )
    prof = p1.join(second, "race_id", "left")
    a = F.col("_first_fuel") if anchor == "first_sample" else F.coalesce(F.col("_second_fuel"), F.col("_first_fuel"))
    prof = prof.withColumns(
        {
            "_A": a,
            "_period": F.col("max_time") - F.col("_first_lap_end"),
            "_copies": F.when(F.col("max_time") > 0, F.ceil(F.try_divide(H, F.col("max_time"))).cast("int")),
            "_pass": (F.col("lap_span") == 0) | (F.col("max_time") <= 0),
            "_H": H,
        }
    )
    ok = base.join(prof.select("race_id", "_A"), "race_id").groupBy("race_id").agg(
        F.max(F.when(F.col("fuel") >= F.col("_A"), F.col("seq"))).alias("_ok_seq")
    )
    prof = prof.join(ok, "race_id", "left")

    # The last lap to finish is that of the latest row before H, which lies in the latest copy
    # that has a row before H; each row's own latest such copy is worked out without the copies.
    laps = base.join(prof.filter(~F.col("_pass")), "race_id").filter(F.col("lap") != F.col("first_lap"))
    latest = _last_copy_before(F.col("time_s"), F.lit(0), F.col("_period"), F.col("_H"), F.col("_copies") - 1)
    finish = laps.withColumn("_i", latest).filter(F.col("_i").isNotNull()).groupBy("race_id").agg(
        F.max_by(F.col("lap") + F.col("_i") * F.col("lap_span"), F.struct("_i", "seq")).alias("_F")
    )
    x = _with_figures(base, prof.join(finish, "race_id", "left"), ["race_id"], parts)
    floor_fuel = ~F.col("_pass") & (F.col("_ok_seq").isNull() | (F.col("seq") > F.col("_ok_seq")))
    x = x.withColumn("fuel", F.when(floor_fuel, F.col("_A")).otherwise(F.col("fuel")))
    x = x.filter(F.col("_pass") | (F.col("lap") != F.col("first_lap")))
    x = x.withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.when(F.col("_pass"), 1).otherwise(F.col("_copies")) - 1)))
    i = F.col("copy_no")
    x = x.withColumns(
        {
            "time_s": F.col("time_s") + i.cast("double") * F.when(F.col("_pass"), 0.0).otherwise(F.col("_period")),
            "lap": (F.col("lap") + i * F.col("lap_span")).cast("int"),
        }
    )
    x = x.filter(F.col("_pass") | (F.col("lap") <= F.col("_F")))
    return x.select("race_id", F.col("copy_no").cast("int"), "seq", *SAMPLE_COLUMNS)


def extended_lap_ranges(samples: DataFrame, hours: Sequence[int] = (3,), cut: int = 70) -> DataFrame:
    """Fuel range and time span of every lap of extend_race's result, for several race lengths at once.

    Copies repeat a lap with its times moved and its fuel capped, neither of which changes which of its
    samples is highest or lowest.  So laps are copied, not samples, and the stints are reduced to laps
    once for all race lengths.  Only where the horizon cuts through a lap that stays are the
    samples of that lap read again.  Copies never share a lap number: later ones start after
    the first lap.

    Returns race_id, hours, lap, fuel_range, lap_span_s and passthrough (the stint is not repeated).
    """
    spark = samples.sparkSession
    by = ["race_id", "hours"]
    stints = materialize(spark, stint_laps(samples, 0, cut), "stint-laps")
    per_lap = stints.withColumn("hours", F.explode(F.array(*[F.lit(h) for h in hours])))
    per_lap = per_lap.withColumn("_H", F.col("hours") * 3600.0)
    prof = _profile(per_lap, by)
    prof = materialize(spark, prof.join(_top_lap(per_lap, prof, by), by, "left"), "stint-profiles")

    x = per_lap.drop("_H").join(prof, by)
    n_copies = F.when(F.col("passthrough"), F.lit(1)).otherwise(F.col("copies"))
    x = x.withColumn("_i", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    x = x.filter((F.col("_i") == 0) | (F.col("lap") > F.col("first_lap")))
    shift = F.col("_i").cast("double") * F.col("max_time")
    new_lap = (F.col("lap") + F.col("_i") * F.col("lap_span")).cast("int")
    x = x.withColumns({"_shift": shift, "_new_lap": new_lap})
    x = x.filter(F.col("passthrough") | ((F.col("_t0") + F.col("_shift") < F.col("horizon")) & (new_lap < F.col("_top_lap"))))
    whole = F.col("passthrough") | (F.col("_t_max") + F.col("_shift") < F.col("horizon"))

    parts = x.filter(~whole).drop("_fuel_min", "_fuel_max", "_t_max", "_t0")
    parts = materialize(spark, parts, "cut-laps").join(samples.select("race_id", "lap", "time_s", "fuel"), ["race_id", "lap"])
    parts = parts.filter(F.col("time_s") + F.col("_shift") < F.col("horizon"))
    keys = [*by, "_new_lap", "_i", "lap", "fix_lap", "ref_fuel", "_shift", "passthrough"]
    parts = parts.groupBy(*keys).agg(
        F.min("fuel").alias("_fuel_min"),
        F.max("fuel").alias("_fuel_max"),
        F.min("time_s").alias("_t0"),
        F.max("time_s").alias("_t_max"),
    )
    laps = x.filter(whole).select(*parts.columns).unionByName(parts)

    def capped(fuel: str) -> Column:
        clamp = (F.col("_i") > 0) & F.col("lap").eqNullSafe(F.col("fix_lap"))
        return F.when(clamp, F.least(fuel, "ref_fuel")).otherwise(F.col(fuel))

    return laps.select(
        *by,
        F.col("_new_lap").alias("lap"),
        (capped("_fuel_max") - capped("_fuel_min")).alias("fuel_range"),
        ((F.col("_t_max") + F.col("_shift")) - (F.col("_t0") + F.col("_shift"))).alias("lap_span_s"),
        "passthrough",
    )


def fuel_and_lap_time(laps: DataFrame, by: Sequence[str] = ("race_id",), fuel_limit: float = 50.0) -> DataFrame:
    """Per stint, from its laps' ranges: mean fuel range over laps below `fuel_limit` and mean lap time span."""
    return laps.groupBy(*by).agg(
        F.avg(F.when(F.col("fuel_range") < fuel_limit, F.col("fuel_range"))).alias("avg_fuel_per_lap"),
        F.avg("lap_span_s").alias("avg_lap_time"),
    )


# Reference SQL (DuckDB dialect) over the stint_samples table: the extension written
# out by brute force, exploding every copy and trimming with a window over the result.

_STINT_PROFILE_CTES = """
WITH s AS (SELECT DISTINCT * FROM stint_samples WHERE lap < 70),
p1 AS (SELECT race_id, max(time_s) AS max_time, CAST(max(lap) - min(lap) AS INTEGER) AS lap_span,
              arg_min(lap, seq) AS first_lap FROM s GROUP BY race_id),
p2 AS (SELECT s.race_id, arg_min(s.fuel, s.seq) AS ref_fuel FROM s JOIN p1 USING (race_id)
       WHERE s.lap > p1.first_lap GROUP BY s.race_id),
p3 AS (SELECT s.race_id, max(s.lap) AS fix_lap FROM s JOIN p2 USING (race_id)
       WHERE s.fuel > p2.ref_fuel GROUP BY s.race_id),
prof AS (
  SELECT p1.race_id, p1.max_time, p1.lap_span, p1.first_lap, p2.ref_fuel, p3.fix_lap,
         CASE WHEN p1.lap_span <> 0 THEN p1.max_time / p1.lap_span END AS avg_lap,
         CASE WHEN p1.max_time > 0 THEN CAST(ceil(3 * 3600.0 / p1.max_time) AS INTEGER) END AS copies,
         3 * 3600.0 + CASE WHEN p1.lap_span <> 0 THEN p1.max_time / p1.lap_span END AS horizon,
         (p1.lap_span = 0 OR p1.max_time <= 0) AS passthrough
  FROM p1 LEFT JOIN p2 USING (race_id) LEFT JOIN p3 USING (race_id)
)
"""

STINT_PROFILE_SQL = _STINT_PROFILE_CTES + """
SELECT race_id, max_time, lap_span, first_lap, ref_fuel, fix_lap, avg_lap, copies, horizon, passthrough FROM prof
"""

_EXTEND_RACE_CTES = _STINT_PROFILE_CTES + """,
ex AS (
  SELECT * FROM (
    SELECT s.*, prof.max_time, prof.lap_span, prof.first_lap, prof.ref_fuel, prof.fix_lap, prof.horizon,
           prof.passthrough,
           unnest(generate_series(0, CASE WHEN prof.passthrough THEN 0 ELSE prof.copies - 1 END)) AS copy_no
    FROM s JOIN prof USING (race_id)
  ) WHERE copy_no = 0 OR lap > first_lap
),
shifted AS (
  SELECT race_id, CAST(copy_no AS INTEGER) AS copy_no, seq,
         time_s + copy_no * max_time AS time_s, CAST(lap + copy_no * lap_span AS INTEGER) AS lap,
         max_straight_speed, min_corner_speed, ground_speed, tyre_fl, tyre_fr, tyre_rl, tyre_rr,
         CASE WHEN copy_no > 0 AND lap = fix_lap THEN least(fuel, ref_fuel) ELSE fuel END AS fuel,
         passthrough, horizon
  FROM ex
),
trimmed AS (SELECT * FROM shifted WHERE passthrough OR time_s < horizon),
topped AS (SELECT *, max(lap) OVER (PARTITION BY race_id) AS top_lap FROM trimmed),
extended AS (
  SELECT race_id, copy_no, seq, time_s, lap, max_straight_speed, min_corner_speed, ground_speed,
         tyre_fl, tyre_fr, tyre_rl, tyre_rr, fuel
  FROM topped WHERE passthrough OR lap < top_lap
)
"""

EXTEND_RACE_SQL = _EXTEND_RACE_CTES + """
SELECT * FROM extended
"""

FUEL_PER_LAP_3H_SQL = _EXTEND_RACE_CTES + """,
per_lap AS (SELECT race_id, lap, max(fuel) - min(fuel) AS fuel_range FROM extended GROUP BY race_id, lap)
SELECT race_id, avg(fuel_range) AS avg_fuel_per_lap FROM per_lap WHERE fuel_range < 50 GROUP BY race_id
"""

PIT_STOP_FORECAST_SQL = _EXTEND_RACE_CTES + """,
per_lap AS (SELECT race_id, lap, max(fuel) - min(fuel) AS fuel_range FROM extended GROUP BY race_id, lap)
SELECT race_id, CAST(3 AS INTEGER) AS hours, count(*) FILTER (WHERE fuel_range > 50) AS fuel_stops,
       count(*) AS laps
FROM per_lap GROUP BY race_id
"""
