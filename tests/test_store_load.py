"""The table store's commits, the upload job, restarts, and the store upkeep jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stintlab.operators import extend as X
from stintlab.plans import ingest as ingest_jobs
from stintlab.plans import load as L
from stintlab.plans import maintenance as M
from stintlab.operators import reports as rep
from stintlab.schema import RACE_IDS, SAMPLE_COLUMNS
from stintlab.sources.store import CommitConflict, TableStore
from stintlab.sources.tables import Tables

from .conftest import data_dir


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stintlab-store-"))


def test_commits_are_atomic_and_conflicts_detected(spark):
    store = new_store(spark)
    store.create_if_absent("ids", RACE_IDS)
    store.append("ids", spark.createDataFrame([("a",)], RACE_IDS))
    v = store.version()
    first, second = store.begin(), store.begin()
    first.append("ids", spark.createDataFrame([("b",)], RACE_IDS))
    second.append("ids", spark.createDataFrame([("c",)], RACE_IDS))
    first.commit()
    with pytest.raises(CommitConflict):
        second.commit()
    assert sorted(r.race_id for r in store.read("ids").collect()) == ["a", "b"]
    old = store.read("ids", version=v)
    store.overwrite("ids", spark.createDataFrame([("z",)], RACE_IDS))
    assert [r.race_id for r in old.collect()] == ["a"]
    assert [r.race_id for r in store.read("ids").collect()] == ["z"]


def _expected_load(spark, folder):
    """Per valid request, its ingested rows extended with that request's own hours and cut, one request at a time."""
    t = Tables(spark, folder)
    collected = ingest_jobs.ingest_logs(spark, folder)
    ingested = spark.createDataFrame(collected.collect(), collected.schema)
    out = []
    for r in t.upload_requests.join(ingested.select("request_id").distinct(), "request_id").collect():
        rows = ingested.filter(F.col("request_id") == r.request_id)
        ext = X.extend_race(rows, r.hours, r.cut, by=("request_id", "race_id"))
        out += [tuple(x) for x in ext.select("request_id", "copy_no", "seq", *SAMPLE_COLUMNS).collect()]
    return sorted(out)


def test_load_races_then_rerun(spark):
    folder = data_dir("sf0.001")
    store = L.seeded_store(spark, folder, "test-load")
    before_meta = store.read("race_meta").count()
    t = Tables(spark, folder)
    appended = L.load_races(spark, t.logger_lines, t.upload_requests, store)
    got = sorted(tuple(x) for x in appended.select("request_id", "copy_no", "seq", *SAMPLE_COLUMNS).collect())
    assert got == _expected_load(spark, folder)
    accepted = {r.race_id for r in appended.select("race_id").distinct().collect()}
    assert store.read("race_meta").count() == before_meta + len(accepted)
    assert {r.race_id for r in store.read("last_upload").collect()} == accepted
    version = store.version()
    again = L.load_races(spark, t.logger_lines, t.upload_requests, store)
    assert again.count() == 0 and store.version() == version


def test_resume_after_a_stopped_run(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    clean = L.seeded_store(spark, folder, "test-clean")
    want = sorted(tuple(r) for r in L.resume_interrupted_load(spark, folder, clean).collect())

    store = L.seeded_store(spark, folder, "test-stopped")
    samples_before = store.read("race_samples").count()
    stopped = store.begin()
    # a run that wrote its sample files and stopped before committing
    stopped.append("race_samples", t.race_samples.limit(100))
    assert store.read("race_samples").count() == samples_before
    got = sorted(tuple(r) for r in L.resume_interrupted_load(spark, folder, store).collect())
    assert got == want
    assert sorted(tuple(r) for r in L.resume_interrupted_load(spark, folder, store).collect()) == want
    ids = store.read("loaded_requests").groupBy("request_id").count()
    assert ids.filter("count > 1").count() == 0


def test_compaction(spark):
    folder = data_dir("odd")
    store = L.seeded_store(spark, folder, "test-compact")
    raw = store.read("race_samples")
    compact = M.compact_race_samples(spark, folder, store)
    assert compact.count() == raw.select("race_id", "seq").distinct().count()
    earliest = raw.groupBy("race_id", "seq").agg(F.min("loaded_at").alias("t"))
    assert compact.join(earliest, ["race_id", "seq"]).filter(F.col("t") != F.col("loaded_at")).count() == 0
    again = M.compact_race_samples(spark, folder, store)
    assert sorted(again.collect()) == sorted(compact.collect())


def test_upsert_race_meta_is_rerun_safe(spark):
    folder = data_dir("odd")
    store = new_store(spark)
    first = sorted(M.upsert_race_meta(spark, folder, store).collect())
    second = sorted(M.upsert_race_meta(spark, folder, store).collect())
    meta = Tables(spark, folder).race_meta
    assert first == second
    assert len(first) == meta.select("race_id").distinct().count()
    latest = meta.groupBy("race_id").agg(F.max("loaded_at").alias("t"))
    assert {(r.race_id, r.loaded_at) for r in first} == {(r.race_id, r.t) for r in latest.collect()}


def test_set_comparison_replaces_whole(spark):
    folder = data_dir("sf0.01")
    store = L.seeded_store(spark, folder, "test-selection")
    store.overwrite("comparison", spark.createDataFrame([("old",), ("old",)], RACE_IDS))
    got = {r.race_id for r in M.set_comparison(spark, folder, 3, store).collect()}
    t = Tables(spark, folder)
    want = {r.race_id for r in rep.races_by_duration(t.race_samples, t.race_meta, 3).collect()}
    assert got == want and "old" not in got


def test_incremental_totals_equal_full_totals(spark):
    folder = data_dir("odd")
    samples = Tables(spark, folder).race_samples
    times = sorted({r.loaded_at for r in samples.select("loaded_at").distinct().collect()})
    middle = times[len(times) // 2]
    store = new_store(spark)
    assert M.update_race_totals(store, samples.filter(F.col("loaded_at") <= middle))
    assert M.update_race_totals(store, samples)
    assert not M.update_race_totals(store, samples)
    got = {r.race_id: (r.laps, r.samples, round(r.speed, 9), r.total_time_s) for r in M.race_totals_view(store).collect()}
    d = samples.dropDuplicates(["race_id", "seq"]).groupBy("race_id").agg(
        (F.max("lap") - F.min("lap")).alias("laps"), F.count("*").alias("n"), F.avg("ground_speed").alias("s"), F.max("time_s").alias("t")
    )
    want = {r.race_id: (r.laps, r.n, round(r.s, 9), r.t) for r in d.collect()}
    assert got == want


def test_exports(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="stintlab-export-")
    exported = M.export_store_schema(spark, folder, out + "/export")
    samples = Tables(spark, folder).race_samples
    assert exported.count() == samples.count()
    import csv
    with open(f"{out}/export/samples.csv") as fh:
        rows = list(csv.reader(fh))
    keys = [(r[0], float(r[1])) for r in rows]
    assert len(rows) == samples.count() and rows[0][0] != "raceid"
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)
    docs = M.metadata_json_export(spark, folder, tempfile.mkdtemp(prefix="stintlab-json-") + "/docs")
    assert docs.count() == Tables(spark, folder).race_meta.distinct().count()
    sample = docs.first().json
    assert sample.startswith("{\n") and '"UUID"' in sample


def test_store_derived_tables(spark):
    folder = data_dir("sf0.01")
    store = new_store(spark)
    counts = {(r.table_name, r.race_id): r.rows for r in M.store_derived_tables(spark, folder, store).collect()}
    from stintlab.plans import stints
    assert sum(v for (t, _), v in counts.items() if t == "laps") == stints.reduce_laps(spark, folder).count()
    assert {t for t, _ in counts} == {"laps", "lap_times", "fuel_pits", "tyre_pits"}


def test_load_leaves_no_work_folders(spark):
    import os

    from stintlab.session import shared_dir

    def work_folders():
        root = os.path.join(shared_dir(spark), "stintlab")
        kinds = ("log-layout-", "parsed-samples-", "valid-requests-", "staged-")
        return {n for n in (os.listdir(root) if os.path.isdir(root) else []) if n.startswith(kinds)}

    before = work_folders()
    folder = data_dir("sf0.001")
    store = L.seeded_store(spark, folder, "test-work-folders")
    t = Tables(spark, folder)
    assert L.load_races(spark, t.logger_lines, t.upload_requests, store).count() > 0
    # the intermediate tables of the load are gone once it has committed
    assert work_folders() == before
