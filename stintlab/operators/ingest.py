"""Raw logger exports to typed, cleaned, race-tagged samples.

A log is a set of (file_path, line_no, line) rows: a key/value preamble, the channel-name
row, the unit row, then one row per logger tick.  Everything a file needs to be read
(where its channel and unit rows are, where each channel sits) is one aggregation over
its lines into a per-file table, joined back to the lines.  Numbering the data rows is a
running count in line order, done with the chunked scan so a very long file is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.functions.text import (
    config_name, first_cell, parse_log_date, race_uuid, split_cells, strip_cr, to_double, to_lap,
)
from stintlab.operators import scan
from stintlab.schema import CHANNEL_COLUMNS, CHANNELS, OFFERED_HOURS, PREAMBLE_KEYS, SAMPLE_COLUMNS


def _arr(values) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def tokenize(lines: DataFrame) -> DataFrame:
    """Add the first cell (unquoted) and a blank flag to each line; the full split waits until a line is needed."""
    return lines.withColumns({"first": first_cell(F.col("line")), "blank": F.trim(strip_cr(F.col("line"))) == ""})


def _chosen(struct_col: str) -> F.Column:
    """A (line_no, line) struct picked by an aggregate, as (line_no, cells); null stays null."""
    c = F.col(struct_col)
    return F.when(c.isNotNull(), F.struct(c.getField("line_no").alias("line_no"), split_cells(c.getField("line")).alias("cells")))


def file_layout(tokens: DataFrame) -> DataFrame:
    """Per file: the channel row, the unit row (next non-blank line) and the preamble rows of the seven keys.

    One row per file; the channel row is the lowest line whose first cell is a known
    channel, and for each key the lowest line whose first cell is that key.  Only the
    handful of chosen lines per file are split into cells.
    """
    is_channel = F.col("first").isin(*CHANNELS)
    picked = F.struct(F.col("line_no"), F.col("line"))
    key_rows = [
        F.min_by(picked, F.when(F.col("first") == k, F.col("line_no"))).alias(f"_k{i}") for i, k in enumerate(PREAMBLE_KEYS)
    ]
    per_file = tokens.groupBy("file_path").agg(
        F.min_by(picked, F.when(is_channel, F.col("line_no"))).alias("_chan"),
        F.collect_set(F.when(F.col("first").isin(*PREAMBLE_KEYS), F.col("first"))).alias("keys_found"),
        *key_rows,
    )
    per_file = per_file.withColumns(
        {f"_k{i}": _chosen(f"_k{i}") for i in range(len(PREAMBLE_KEYS))}
        | {"chan_line": F.col("_chan.line_no"), "chan_cells": split_cells(F.col("_chan.line"))}
    )
    after = tokens.join(per_file.select("file_path", "chan_line"), "file_path").filter(
        (F.col("line_no") > F.col("chan_line")) & ~F.col("blank")
    )
    units = after.groupBy("file_path").agg(F.min_by(picked, F.col("line_no")).alias("_unit"))
    per_file = per_file.join(units, "file_path", "left")
    return per_file.withColumns({"unit_line": F.col("_unit.line_no"), "unit_cells": split_cells(F.col("_unit.line"))}).drop(
        "_chan", "_unit"
    )


def _header_cell(layout_key: str, i: int) -> F.Column:
    k = F.col(layout_key)
    before_channels = F.col("chan_line").isNull() | (k.getField("line_no") < F.col("chan_line"))
    return F.when(before_channels, F.get(k.getField("cells"), i))


def session_header(layout: DataFrame) -> DataFrame:
    """One metadata row per file with at least one preamble key before its channel row."""
    k = {key: f"_k{i}" for i, key in enumerate(PREAMBLE_KEYS)}
    any_key = F.lit(False)
    for key in PREAMBLE_KEYS:
        col = F.col(k[key])
        any_key = any_key | (
            col.isNotNull() & (F.col("chan_line").isNull() | (col.getField("line_no") < F.col("chan_line")))
        )
    return layout.filter(any_key).select(
        "file_path",
        _header_cell(k["Venue"], 1).alias("track"),
        _header_cell(k["Vehicle"], 1).alias("vehicle_class"),
        _header_cell(k["Vehicle"], 5).alias("vehicle_name"),
        _header_cell(k["Driver"], 1).alias("driver"),
        parse_log_date(_header_cell(k["Log Date"], 1)).alias("race_date"),
        _header_cell(k["Log Time"], 1).alias("race_time"),
        to_double(_header_cell(k["Sample Rate"], 1)).alias("samples_per_sec"),
        to_double(_header_cell(k["Duration"], 1)).alias("duration_s"),
        config_name(F.col("file_path")).alias("config_name"),
    )


def channel_catalog(layout: DataFrame) -> DataFrame:
    """One row per cell of each file's channel row: position, channel name and the unit below it."""
    x = layout.filter(F.col("chan_cells").isNotNull()).select(
        "file_path", F.posexplode("chan_cells").alias("position", "channel"), "unit_cells"
    )
    return x.select(
        "file_path", F.col("position").cast("int"), "channel", F.get(F.col("unit_cells"), F.col("position")).alias("unit")
    )


def log_problems(layout: DataFrame) -> DataFrame:
    """Per file: missing preamble keys, missing channels and repeated channel names (all sorted, distinct)."""
    cells = F.coalesce(F.col("chan_cells"), F.array().cast("array<string>"))
    repeated = F.filter(cells, lambda c: F.size(F.filter(cells, lambda d: d == c)) > 1)
    return layout.select(
        "file_path",
        F.array_sort(F.array_except(_arr(PREAMBLE_KEYS), F.col("keys_found"))).alias("missing_keys"),
        F.array_sort(F.array_except(_arr(CHANNELS), cells)).alias("missing_channels"),
        F.array_sort(F.array_distinct(repeated)).alias("repeated_channels"),
    )


def validate_logs(layout: DataFrame) -> DataFrame:
    """Files that cannot be ingested, with the reasons; files without problems give no row."""
    problems = log_problems(layout)
    bad = (F.size("missing_keys") > 0) | (F.size("missing_channels") > 0) | (F.size("repeated_channels") > 0)
    return problems.filter(bad)


def parse_samples(tokens: DataFrame, layout: DataFrame, chunk_rows: int) -> DataFrame:
    """Every data row of every valid file typed into the ten channels by name, before any cleaning.

    Data rows are the non-blank lines after the unit row, numbered from 0 as seq.  Extra
    channels are ignored and columns may come in any order; empty or non-numeric cells
    are null and laps are truncated to integers.
    """
    valid = layout.join(validate_logs(layout).select("file_path"), "file_path", "left_anti")
    positions = valid.select(
        "file_path",
        "unit_line",
        *[(F.array_position(F.col("chan_cells"), name) - 1).cast("int").alias(f"_pos_{col}") for name, col in CHANNEL_COLUMNS.items()],
    )
    data = tokens.filter(~F.col("blank")).join(positions, "file_path").filter(F.col("line_no") > F.col("unit_line"))
    data = scan.with_chunk(data, "file_path", "line_no", chunk_rows)
    data = scan.running_sum(data, "file_path", "line_no", F.lit(1), "_n")
    # split after the numbering shuffle, once per data line, spread over its tasks
    data = data.withColumn("cells", split_cells(F.col("line")))
    typed = {
        col: (to_lap if col == "lap" else to_double)(F.get(F.col("cells"), F.col(f"_pos_{col}")))
        for col in SAMPLE_COLUMNS
    }
    return data.select("file_path", (F.col("_n") - 1).cast("long").alias("seq"), *[typed[c].alias(c) for c in SAMPLE_COLUMNS])


def request_problems(requests: DataFrame, layout: DataFrame) -> DataFrame:
    """Requests that cannot be loaded, with the first matching reason.

    The layout holds one row per file that has any line, so it doubles as the file list.
    """
    files = layout.select("file_path", F.lit(True).alias("_has_file"))
    bad = validate_logs(layout).select("file_path", F.lit(True).alias("_bad_log"))
    x = requests.join(files, "file_path", "left").join(bad, "file_path", "left")
    reason = (
        F.when(F.col("_has_file").isNull(), "no_file")
        .when(F.col("cut").isNull(), "no_cut")
        .when(F.col("hours").isNull(), "no_hours")
        .when(~F.col("hours").isin(*OFFERED_HOURS), "hours_not_offered")
        .when(F.col("_bad_log").isNotNull(), "bad_log")
    )
    return x.select("request_id", "file_path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def valid_requests(requests: DataFrame, problems: DataFrame, parsed: DataFrame) -> DataFrame:
    """Requests that pass validation, with a new race id each, their file's base lap and the cut row.

    ``base_lap`` is the lap of data row 1 and ``stop`` the seq of the first row past row 1
    whose lap equals the request's cut (null when the cut lap never occurs).  The race id is
    hashed from the request id, so two requests for one file give two races and a rerun
    gives the same ids.
    """
    valid = requests.join(problems.select("request_id"), "request_id", "left_anti").select(
        "request_id", "file_path", "cut", "hours"
    )
    valid = valid.withColumn("race_id", race_uuid(F.lit("race"), F.col("request_id")))
    base = parsed.filter(F.col("seq") == 1).select("file_path", F.col("lap").alias("base_lap"))
    firsts = (
        parsed.filter((F.col("seq") >= 2) & F.col("lap").isNotNull())
        .groupBy("file_path", "lap")
        .agg(F.min("seq").alias("stop"))
        .withColumnRenamed("file_path", "_fp")
    )
    stops = valid.join(firsts, (F.col("file_path") == F.col("_fp")) & (F.col("cut") == F.col("lap")), "left").select(
        "request_id", "stop"
    )
    return valid.join(stops, "request_id", "left").join(base, "file_path", "left")


def tag_requests(parsed: DataFrame, valid: DataFrame) -> DataFrame:
    """Parsed rows of every valid request, with ``drop`` naming the first ingest rule that removes the row.

    Rules in order: data rows 0 and 1 (leading), a missing lap (no_lap), the cut row and
    every later row (after_cut), any missing channel (incomplete); null keeps the row.
    """
    x = parsed.join(valid, "file_path", "inner")
    missing = F.lit(False)
    for c in SAMPLE_COLUMNS:
        missing = missing | F.col(c).isNull()
    rule = (
        F.when(F.col("seq") < 2, "leading")
        .when(F.col("lap").isNull(), "no_lap")
        .when(F.col("stop").isNotNull() & (F.col("seq") >= F.col("stop")), "after_cut")
        .when(missing, "incomplete")
    )
    return x.withColumn("drop", rule)


def clean_samples(tagged: DataFrame) -> DataFrame:
    """Kept rows with laps rebased to start at 1 from the base lap."""
    kept = tagged.filter(F.col("drop").isNull())
    lap = (F.col("lap") - F.col("base_lap") + 1).cast("int")
    return kept.select(
        "request_id", "race_id", "seq", "time_s", lap.alias("lap"), *[c for c in SAMPLE_COLUMNS if c not in ("time_s", "lap")]
    )


def drop_report(tagged: DataFrame, valid: DataFrame) -> DataFrame:
    """Per valid request: data rows, rows dropped by each rule in order, rows kept, and whether the cut lap was found."""
    rules = ("leading", "no_lap", "after_cut", "incomplete")
    counts = tagged.groupBy("request_id").agg(
        F.count("*").alias("data_rows"),
        *[F.count(F.when(F.col("drop") == r, 1)).alias(r) for r in rules],
        F.count(F.when(F.col("drop").isNull(), 1)).alias("kept"),
    )
    out = valid.select("request_id", F.col("stop").isNotNull().alias("cut_found")).join(counts, "request_id", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("data_rows", *rules, "kept")}
    return out.withColumns(zero).select("request_id", "data_rows", *rules, "kept", "cut_found")
