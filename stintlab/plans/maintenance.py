"""Store upkeep and exports: compaction, metadata merge, selection swap, incremental totals, derived tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintlab.operators import audit as aud
from stintlab.operators import laps as L
from stintlab.operators import pits as P
from stintlab.operators import repair
from stintlab.operators import reports as rep
from stintlab.operators import scan
from stintlab.operators.reports import current_races
from stintlab.plans.load import seeded_store
from stintlab.schema import RACE_IDS, RACE_META, RACE_SAMPLES
from stintlab.session import chunk_rows, materialize, new_work_dir
from stintlab.sources import exports
from stintlab.sources.store import TableStore
from stintlab.sources.tables import Tables, table_path

# -- compaction ----------------------------------------------------------------


def compacted_samples(samples: DataFrame) -> DataFrame:
    """One row per (race_id, seq), keeping the earliest loaded_at, range-clustered by race and seq.

    Range partitioning samples the keys to cut even slices, so a very long race is split
    over many files in seq order instead of landing in one.  Copies of a sample meet in one slice
    and stand side by side once it is sorted, so the samples are shuffled and sorted only once.
    """
    copies = Window.partitionBy("race_id", "seq").orderBy(F.col("loaded_at").asc_nulls_last())
    sliced = samples.select(*RACE_SAMPLES.names).repartitionByRange("race_id", "seq")
    first = sliced.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    return first.sortWithinPartitions("race_id", "seq")


def compact_race_samples(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the store's sample table without repeats and switch to it in one commit."""
    store = store or seeded_store(spark, folder, "compact")
    store.overwrite("race_samples", compacted_samples(store.read("race_samples")))
    return store.read("race_samples")


# -- metadata merge ------------------------------------------------------------


def merge_race_meta(current: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per race_id: the row with the latest loaded_at, ties broken by the greatest remaining columns."""
    return current_races(current.select(*RACE_META.names).unionByName(changes.select(*RACE_META.names)))


def upsert_race_meta(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Merge the folder's metadata rows into a keyed race table in the store; merging again changes nothing."""
    store = store or TableStore(spark, new_work_dir(spark, "races"))
    store.create_if_absent("races", RACE_META)
    changes = Tables(spark, folder).race_meta
    store.overwrite("races", merge_race_meta(store.read("races"), changes))
    return store.read("races")


# -- selection -----------------------------------------------------------------


def set_comparison(spark: SparkSession, folder: str, hours: int = 3, store: TableStore | None = None) -> DataFrame:
    """Replace the comparison selection, whole and atomically, with the races the finder lists for `hours`."""
    store = store or seeded_store(spark, folder, "selection")
    found = rep.races_by_duration(store.read("race_samples"), store.read("race_meta"), hours)
    store.overwrite("comparison", found.select("race_id").distinct())
    return store.read("comparison")


# -- repeated uploads ----------------------------------------------------------


def remove_reuploads(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Keep one race of each group with equal samples, and point the selections to it.

    Samples, metadata and both selections change in one commit, so a stopped run leaves the store as it
    was, and a second run finds nothing left to remove.  Returns one row for each removed race.
    """
    if store is None:
        store = seeded_store(spark, folder, "reuploads")
        for name in ("comparison", "last_upload"):
            store.adopt(name, table_path(folder, name), RACE_IDS)
    tx = store.begin()
    samples, meta = store.read("race_samples", tx.base), store.read("race_meta", tx.base)
    selections = {name: store.read(name, tx.base) for name in ("comparison", "last_upload")}
    groups = materialize(spark, aud.reupload_groups(samples), "reupload-groups")
    surplus = materialize(spark, aud.surplus_races(groups, meta), "surplus-races")

    def rows_of(table: DataFrame, name: str) -> DataFrame:
        return table.join(surplus, "race_id", "left_semi").groupBy("race_id").agg(F.count("*").alias(name))

    picked = selections["comparison"].unionByName(selections["last_upload"]).distinct()
    removed = surplus.join(rows_of(samples, "sample_rows"), "race_id", "left").join(rows_of(meta, "meta_rows"), "race_id", "left")
    removed = removed.join(picked.withColumn("was_selected", F.lit(True)), "race_id", "left")
    removed = removed.select("race_id", "kept_id", "sample_rows", "meta_rows", "was_selected")
    removed = removed.na.fill(0, ["sample_rows", "meta_rows"]).na.fill(False, ["was_selected"])
    removed = materialize(spark, removed, "removed-races")
    if not removed.isEmpty():
        tx.delete("race_samples", surplus, "race_id")
        tx.delete("race_meta", surplus, "race_id")
        for name, selection in selections.items():
            tx.overwrite(name, aud.redirected(selection, surplus))
        tx.commit()
    return removed


# -- repairs -------------------------------------------------------------------


def repair_sensor_glitches(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Write a copy of all samples without one-sample glitches in fuel and wear, and list the readings changed.

    The copy (`repaired_samples`) and the list (`sensor_repairs`) are tables of the store and switch together.
    The stored samples stay as they are.
    """
    store = store or seeded_store(spark, folder, "repairs")
    tx = store.begin()
    samples = store.read("race_samples", tx.base)
    repairs = spark.read.parquet(tx.overwrite("sensor_repairs", repair.glitch_repairs(samples, chunk_rows(spark))))
    tx.overwrite("repaired_samples", repair.with_repairs(samples, repairs))
    tx.commit()
    return store.read("sensor_repairs")


def unify_driver_names(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Give each driver one name in the stored metadata; returns the texts replaced, none on a second run."""
    store = store or seeded_store(spark, folder, "drivers")
    tx = store.begin()
    meta = store.read("race_meta", tx.base)
    renames = materialize(spark, repair.driver_renames(meta), "driver-renames")
    if not renames.isEmpty():
        tx.overwrite("race_meta", repair.with_driver_names(meta, renames))
        tx.commit()
    return renames


# -- incremental totals --------------------------------------------------------

TOTALS_STATE = T.StructType(
    [
        T.StructField("race_id", T.StringType()),
        T.StructField("min_lap", T.IntegerType()),
        T.StructField("max_lap", T.IntegerType()),
        T.StructField("samples", T.LongType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("total_time_s", T.DoubleType()),
    ]
)
HIGH_WATER = "high_water_mark"


def totals_delta(new_rows: DataFrame) -> DataFrame:
    """Per-race partial totals of newly appended rows (repeats of (race_id, seq) within them counted once)."""
    distinct = scan.one_per_key(new_rows.select("race_id", "seq", "lap", "ground_speed", "time_s"), "race_id", "seq")
    return distinct.groupBy("race_id").agg(
        F.min("lap").alias("min_lap"),
        F.max("lap").alias("max_lap"),
        F.count("*").alias("samples"),
        F.sum("ground_speed").alias("speed_sum"),
        F.max("time_s").alias("total_time_s"),
    )


def merge_totals(state: DataFrame, delta: DataFrame) -> DataFrame:
    both = state.unionByName(delta)
    return both.groupBy("race_id").agg(
        F.min("min_lap").alias("min_lap"),
        F.max("max_lap").alias("max_lap"),
        F.sum("samples").cast("long").alias("samples"),
        F.sum("speed_sum").alias("speed_sum"),
        F.max("total_time_s").alias("total_time_s"),
    )


def update_race_totals(store: TableStore, samples: DataFrame) -> bool:
    """Merge rows appended after the stored high-water mark into the totals; False when nothing was new.

    Appends carry one loaded_at per append, so a repeat of (race_id, seq) always falls in
    the same run as its copy and per-run distinct counts add up.  The new totals and the
    new mark commit together, so a rerun after a stop neither skips nor double-counts.
    """
    store.create_if_absent("race_totals_state", TOTALS_STATE)
    mark = store.property("race_totals_state", HIGH_WATER)
    # The mark is kept in microseconds since 1970, which no time zone changes.
    new_rows = samples if mark is None else samples.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    top = new_rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if top is None:
        return False
    merged = merge_totals(store.read("race_totals_state"), totals_delta(new_rows))
    with store.transaction() as tx:
        tx.overwrite("race_totals_state", merged)
        tx.set_property("race_totals_state", HIGH_WATER, top)
    return True


def race_totals_view(store: TableStore) -> DataFrame:
    state = store.read("race_totals_state")
    return state.select(
        "race_id",
        (F.col("max_lap") - F.col("min_lap")).cast("int").alias("laps"),
        "samples",
        (F.col("speed_sum") / F.col("samples")).alias("speed"),
        "total_time_s",
    )


def incremental_race_totals(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Bring the stored per-race totals up to date from the appends since the last run."""
    store = store or TableStore(spark, new_work_dir(spark, "totals"))
    update_race_totals(store, Tables(spark, folder).race_samples)
    return race_totals_view(store)


# -- derived tables ------------------------------------------------------------


def store_derived_tables(spark: SparkSession, folder: str, store: TableStore | None = None, csv_dir: str | None = None) -> DataFrame:
    """Append each stint's laps, lap times and pit events as store tables, and the lap tables as headerless CSV.

    Stints whose laps are stored already are left out, so a rerun appends nothing twice.  Each run
    writes its CSV files to a folder of its own below `csv_dir`.
    """
    store = store or TableStore(spark, new_work_dir(spark, "derived"))
    csv_dir = f"{csv_dir or f'{store.root}/csv'}/run-{uuid.uuid4().hex[:12]}"
    n = chunk_rows(spark)
    stints = Tables(spark, folder).stint_samples
    tx = store.begin()
    if "laps" in tx.tables:
        stints = stints.join(store.read("laps", tx.base).select("race_id").distinct(), "race_id", "left_anti")
    laps = L.reduce_laps(stints, n)
    laps_folder = tx.append("laps", laps)
    stored_laps = spark.read.parquet(laps_folder)
    times_folder = tx.append("lap_times", L.lap_times(stored_laps, n))
    tx.append("fuel_pits", P.fuel_pit_edges(stints, n))
    tx.append("tyre_pits", P.tyre_pit_edges(stints, n, "fl"))
    # A rerun leaves stored stints out, so their files must be there before the tables are.
    stored_laps.write.option("header", False).csv(f"{csv_dir}/laps")
    spark.read.parquet(times_folder).write.option("header", False).csv(f"{csv_dir}/lap_times")
    tx.commit()
    counts = None
    for name in ("laps", "lap_times", "fuel_pits", "tyre_pits"):
        c = store.read(name).groupBy("race_id").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "race_id", "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# -- exports -------------------------------------------------------------------


def export_store_schema(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored sample in the narrow export form as one headerless CSV sorted by race and seq."""
    out_dir = out_dir or new_work_dir(spark, "export")
    samples = Tables(spark, folder).race_samples
    ordered = samples.orderBy("race_id", "seq")
    target = exports.write_single_csv(spark, exports.to_export_schema(ordered), f"{out_dir}/parts", f"{out_dir}/samples.csv")
    return spark.read.schema(exports.NARROW_SCHEMA).csv(target)


def metadata_json_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one indented JSON document per distinct metadata row and return (race_id, document text)."""
    out_dir = out_dir or new_work_dir(spark, "metadata-json")
    docs = exports.metadata_documents(Tables(spark, folder).race_meta)
    exports.write_metadata_documents(docs, out_dir)
    written = spark.read.text(out_dir, wholetext=True).select(F.regexp_replace("value", r"\n\z", "").alias("json"))
    parsed = F.from_json(F.col("json"), exports.META_JSON_SCHEMA, {"multiLine": "true"})
    return written.select(parsed.getField("UUID").alias("race_id"), "json")
