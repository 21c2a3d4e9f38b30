"""Store audits: referential gaps, re-uploaded races, duplicate log files and late appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan
from stintlab.schema import SAMPLE_COLUMNS


def row_hashes(cols: Sequence[Column]) -> list[Column]:
    """Two independent 64-bit hashes of a row, which stand for it in a content_fingerprint."""
    return [F.xxhash64(F.lit(0x51), *cols).alias("_r1"), F.xxhash64(F.lit(0x7E3), *cols).alias("_r2")]


def content_fingerprint() -> list[Column]:
    """Order-independent aggregates identifying a set of distinct rows by their row_hashes.

    The hashes are summed (as decimals, so nothing overflows) together with the row count;
    equal sets give equal fingerprints, and different sets collide with negligible
    probability.  The aggregates combine map-side, so a group never has to be gathered in one place.
    """
    sums = [F.sum(F.col(r).cast("decimal(38,0)")).alias(h) for r, h in (("_r1", "_h1"), ("_r2", "_h2"))]
    return [F.count("*").alias("_n"), *sums]


def identical_groups(fingerprints: DataFrame, member: str, size_name: str) -> DataFrame:
    """Members sharing a fingerprint with another member: group_id = smallest member, members = group size."""
    keys = ["_n", "_h1", "_h2"]
    groups = fingerprints.groupBy(*keys).agg(F.min(member).alias("group_id"), F.count("*").alias("members"))
    groups = groups.filter(F.col("members") >= 2)
    return fingerprints.join(groups, keys, "inner").select(
        member, "group_id", "members", F.col("_n").alias(size_name)
    )


def reupload_groups(samples: DataFrame) -> DataFrame:
    """Races whose sets of distinct samples are identical: the same log stored under several ids.

    Samples are hashed where they are read, so their channels are not shuffled.
    """
    hashed = samples.select("race_id", "seq", *row_hashes([F.col(c) for c in ["seq", *SAMPLE_COLUMNS]]))
    distinct = scan.one_per_key(hashed, "race_id", "seq")
    return identical_groups(distinct.groupBy("race_id").agg(*content_fingerprint()), "race_id", "samples")


def surplus_races(groups: DataFrame, meta: DataFrame) -> DataFrame:
    """Races of reupload_groups that another race of their group replaces: race_id and kept_id.

    Each group keeps its smallest race_id that has metadata, or its smallest if none has.
    """
    known = meta.select("race_id", F.lit(0).alias("_unknown")).distinct()
    rows = groups.join(known, "race_id", "left").withColumn("_unknown", F.coalesce("_unknown", F.lit(1)))
    kept = rows.groupBy("group_id").agg(F.min(F.struct("_unknown", "race_id")).getField("race_id").alias("kept_id"))
    return groups.join(kept, "group_id").where("race_id <> kept_id").select("race_id", "kept_id")


def redirected(selection: DataFrame, surplus: DataFrame) -> DataFrame:
    """`selection` (race_id) with surplus races replaced by the races kept for them, each named once.

    Ids that have nothing to do with a replaced one stay as they are, repeated ones included.
    """
    named = selection.join(surplus, "race_id").select(F.col("kept_id").alias("race_id")).distinct()
    gone = surplus.select("race_id").unionByName(named)
    return selection.join(gone, "race_id", "left_anti").select("race_id").unionByName(named)


def duplicate_log_files(lines: DataFrame) -> DataFrame:
    """Raw log files whose lines, in line order, are identical to another file's (a trailing CR counts)."""
    hashed = lines.select("file_path", *row_hashes([F.col("line_no"), F.col("line")]))
    prints = hashed.groupBy("file_path").agg(*content_fingerprint())
    return identical_groups(prints, "file_path", "lines")


def orphan_races(samples: DataFrame, meta: DataFrame, comparison: DataFrame, last_upload: DataFrame) -> DataFrame:
    """Referential gaps between the sample store, the metadata and the selections."""
    sample_ids = samples.groupBy("race_id").agg(F.count("*").alias("rows"))
    meta_ids = meta.groupBy("race_id").agg(F.count("*").alias("rows"))
    no_meta = sample_ids.join(meta_ids.select("race_id"), "race_id", "left_anti").withColumn("problem", F.lit("no_meta"))
    no_samples = meta_ids.join(sample_ids.select("race_id"), "race_id", "left_anti").withColumn(
        "problem", F.lit("no_samples")
    )
    picked = comparison.select("race_id", F.lit(1).alias("_c")).unionByName(
        last_upload.select("race_id", F.lit(0).alias("_c"))
    )
    picked = picked.groupBy("race_id").agg(F.sum("_c").cast("long").alias("rows"))
    known = sample_ids.select("race_id").unionByName(meta_ids.select("race_id"))
    unknown = picked.join(known, "race_id", "left_anti").withColumn("problem", F.lit("unknown_selected"))
    cols = ["race_id", "problem", "rows"]
    return no_meta.select(cols).unionByName(no_samples.select(cols)).unionByName(unknown.select(cols))


def late_sample_audit(samples: DataFrame) -> DataFrame:
    """Per race: how many appends brought its rows, how many rows came late and how many are repeats."""
    per_append = samples.groupBy("race_id", "loaded_at").agg(F.count("*").alias("_n"))
    appends = per_append.groupBy("race_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("appends"),
        F.sum("_n").alias("rows"),
        F.min_by("_n", "loaded_at").alias("_first_rows"),
    )
    distinct = scan.one_per_key(samples.select("race_id", "seq"), "race_id", "seq")
    distinct = distinct.groupBy("race_id").agg(F.count("*").alias("_distinct"))
    out = appends.join(distinct, "race_id").select(
        "race_id", "first_loaded_at", "last_loaded_at", "appends", "rows",
        (F.col("rows") - F.col("_first_rows")).alias("late_rows"),
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
    )
    return out.filter((F.col("appends") > 1) | (F.col("repeated_rows") > 0))


def table_columns(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column name, Spark simple type name) of a table's schema, in table order."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


# Reference SQL (DuckDB dialect) over the stored tables; content is compared as whole text.

ORPHAN_RACES_SQL = """
WITH s AS (SELECT race_id, count(*) AS n FROM race_samples GROUP BY race_id),
m AS (SELECT race_id, count(*) AS n FROM race_meta GROUP BY race_id),
picked AS (
  SELECT race_id, sum(c) AS n FROM (
    SELECT race_id, 1 AS c FROM comparison UNION ALL SELECT race_id, 0 AS c FROM last_upload
  ) GROUP BY race_id
)
SELECT race_id, 'no_meta' AS problem, n AS rows FROM s WHERE race_id NOT IN (SELECT race_id FROM m)
UNION ALL
SELECT race_id, 'no_samples', n FROM m WHERE race_id NOT IN (SELECT race_id FROM s)
UNION ALL
SELECT race_id, 'unknown_selected', CAST(n AS BIGINT) FROM picked
WHERE race_id NOT IN (SELECT race_id FROM s) AND race_id NOT IN (SELECT race_id FROM m)
"""

LATE_SAMPLE_AUDIT_SQL = """
WITH f AS (SELECT race_id, min(loaded_at) AS first_loaded_at FROM race_samples GROUP BY race_id),
a AS (
  SELECT r.race_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         count(DISTINCT loaded_at) AS appends, count(*) AS rows,
         count(*) FILTER (WHERE loaded_at > f.first_loaded_at) AS late_rows,
         count(*) - count(DISTINCT seq) AS repeated_rows
  FROM race_samples r JOIN f USING (race_id) GROUP BY r.race_id
)
SELECT * FROM a WHERE appends > 1 OR repeated_rows > 0
"""

REUPLOAD_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT race_id, seq, time_s, lap, max_straight_speed, min_corner_speed, ground_speed,
                  tyre_fl, tyre_fr, tyre_rl, tyre_rr, fuel FROM race_samples),
c AS (
  SELECT race_id, count(*) AS samples,
         string_agg(concat_ws('|', seq, time_s, lap, max_straight_speed, min_corner_speed, ground_speed,
                              tyre_fl, tyre_fr, tyre_rl, tyre_rr, fuel), ';' ORDER BY seq) AS content
  FROM d GROUP BY race_id
),
g AS (SELECT content, min(race_id) AS group_id, count(*) AS members FROM c GROUP BY content HAVING count(*) > 1)
SELECT c.race_id, g.group_id, g.members, c.samples FROM c JOIN g USING (content)
"""

DUPLICATE_LOG_FILES_SQL = """
WITH c AS (
  SELECT file_path, count(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS content
  FROM logger_lines GROUP BY file_path
),
g AS (SELECT content, min(file_path) AS group_id, count(*) AS members FROM c GROUP BY content HAVING count(*) > 1)
SELECT c.file_path, g.group_id, g.members, c.lines FROM c JOIN g USING (content)
"""

LAST_UPLOAD_SAMPLES_SQL = """
SELECT * FROM race_samples WHERE race_id IN (SELECT race_id FROM last_upload)
"""
