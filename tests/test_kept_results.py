"""Jobs that keep results between runs, exports and caller-made reducers."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintlab.operators import extend as X
from stintlab.operators import laps as L
from stintlab.plans import dashboard, ingest, maintenance, stints
from stintlab.schema import RACE_META
from stintlab.sources import exports
from stintlab.sources.store import TableStore, Transaction
from stintlab.sources.tables import Tables

from .conftest import data_dir
from .frames import spark_rows


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stintlab-kept-"))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_race_totals_do_not_depend_on_the_time_zone(spark, zone):
    samples = Tables(spark, data_dir("sf0.001")).race_samples
    middle = samples.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    store, whole = new_store(spark), new_store(spark)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        maintenance.update_race_totals(store, samples.filter(F.col("loaded_at") <= middle))
        maintenance.update_race_totals(store, samples)
        assert not maintenance.update_race_totals(store, samples)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    maintenance.update_race_totals(whole, samples)
    assert spark_rows(maintenance.race_totals_view(store)) == spark_rows(maintenance.race_totals_view(whole))


def test_metadata_rows_that_differ_only_in_load_time(spark, tmp_path):
    meta = Tables(spark, data_dir("sf0.001")).race_meta
    meta = spark.createDataFrame(meta.limit(1).collect(), meta.schema)
    meta = meta.unionByName(meta.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 hour"))).unionByName(meta)
    documents = exports.metadata_documents(meta)
    exports.write_metadata_documents(documents, str(tmp_path / "json"))
    read = exports.read_metadata_documents(spark, str(tmp_path / "json"))
    assert meta.columns == RACE_META.names and read.count() == 2 and read.distinct().count() == 1


def test_derived_tables_are_stored_once(spark):
    folder, store = data_dir("sf0.001"), new_store(spark)
    first = spark_rows(maintenance.store_derived_tables(spark, folder, store))
    assert first and spark_rows(maintenance.store_derived_tables(spark, folder, store)) == first


def test_named_pandas_reducer(spark):
    @F.pandas_udf("double")
    def spread(values: pd.Series) -> float:
        return float(values.max() - values.min())

    rows = [("r", i, float(i), 1 + i // 3, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 10.0 - i) for i in range(6)]
    samples = spark.createDataFrame(rows, Tables(spark, data_dir("sf0.001")).stint_samples.schema)
    got = L.reduce_laps(samples, 100, {"fuel": spread, "time_s": lambda c: F.max(c) - F.min(c)})
    assert sorted((r.lap, r.fuel, r.time_s) for r in got.collect()) == [(1, 2.0, 2.0), (2, 2.0, 2.0)]


def test_metadata_panel_holds_the_facts(spark):
    folder = data_dir("sf0.001")
    panel = dashboard.last_upload_report(spark, folder).where("panel = 'comparison_metadata'")
    meta = Tables(spark, folder).race_meta.join(Tables(spark, folder).last_upload, "race_id")
    assert {r.text for r in panel.where("metric = 'driver'").collect()} == {r.driver for r in meta.collect()}
    assert {r.metric for r in panel.collect()} >= {"config_name", "track", "vehicle_name", "race_date", "race_time"}


def test_extension_and_pit_stops_are_stored(spark):
    folder, store = data_dir("sf0.001"), new_store(spark)
    stints.extend_race(spark, folder, store=store)
    assert store.read("extended_samples").count() == X.extend_race(Tables(spark, folder).stint_samples).count()
    assert store.read("fuel_pits").count() if stints.fuel_pit_edges(spark, folder, store) else False
    assert stints.tyre_pit_edges(spark, folder, store=store).count() == store.read("tyre_pits").count() > 0


def test_one_long_stint_is_spread(spark):
    """All output of a single stint over several tasks, whatever way its figures are joined."""
    samples = Tables(spark, data_dir("sf0.001")).stint_samples
    longest = samples.groupBy("race_id").count().orderBy(F.desc("count")).first().race_id
    one = samples.where(F.col("race_id") == longest)
    spark.conf.set(X.ROWS_PER_TASK_CONF, "500")
    try:
        sizes = X.extend_race(one, 24).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(X.ROWS_PER_TASK_CONF)
    assert len(sizes) >= 4 and max(s["count"] for s in sizes) < 0.6 * sum(s["count"] for s in sizes)


def test_times_without_a_zone_are_utc(spark):
    """Totals updated from the stored tables in one zone and then in another count every sample once."""
    folder, store = data_dir("sf0.001"), new_store(spark)
    want = spark_rows(maintenance.incremental_race_totals(spark, folder))
    maintenance.incremental_race_totals(spark, folder, store)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark_rows(maintenance.incremental_race_totals(spark, folder, store)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_metadata_rows_a_microsecond_apart(spark, tmp_path):
    meta = Tables(spark, data_dir("sf0.001")).race_meta.limit(1)
    meta = spark.createDataFrame(meta.collect(), meta.schema)
    meta = meta.unionByName(meta.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 microsecond")))
    exports.write_metadata_documents(exports.metadata_documents(meta), str(tmp_path / "json"))
    assert exports.read_metadata_documents(spark, str(tmp_path / "json")).count() == 2


def test_repeated_ingest_adds_nothing(spark):
    folder, store = data_dir("sf0.001"), new_store(spark)
    first = spark_rows(ingest.ingest_logs(spark, folder, store))
    counts = {name: store.read(name).count() for name in store.tables()}
    assert first and spark_rows(ingest.ingest_logs(spark, folder, store)) == first
    assert {name: store.read(name).count() for name in store.tables()} == counts


def test_lap_files_are_whole_after_a_stop(spark, monkeypatch, tmp_path):
    folder, store = data_dir("sf0.001"), new_store(spark)

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.store_derived_tables(spark, folder, store, str(tmp_path / "stopped"))
    maintenance.store_derived_tables(spark, folder, store, str(tmp_path / "csv"))
    for name in ("laps", "lap_times"):
        stored = store.read(name)
        assert spark_rows(spark.read.schema(stored.schema).csv(f"{tmp_path}/csv/*/{name}")) == spark_rows(stored)
