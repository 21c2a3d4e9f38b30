"""Repairs of stored samples and driver names: the rows changed, the tables written, and second runs."""

import datetime

import pytest

from stintlab.functions.text import tidy_name
from stintlab.plans import maintenance
from stintlab.plans.load import create_store_tables
from stintlab.schema import RACE_META, RACE_SAMPLES
from stintlab.sources.store import TableStore, Transaction

AT = datetime.datetime(2026, 3, 1)


def readings(race, fuel, tyre=None, step=1):
    tyre = tyre or [0.0] * len(fuel)
    return [(race, i * step, i + 0.5, 1 + i // 4, 9.0, 9.0, 9.0, t, 0.0, 0.0, 0.0, f, AT) for i, (f, t) in enumerate(zip(fuel, tyre))]


@pytest.fixture()
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    create_store_tables(store)
    return store


def contents(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_single_odd_readings_go_and_jumps_stay(spark, store, small_chunks):
    # A glitch at 2, a refuel from 4 on, two equal odd readings at 7 and 8 that pass for a jump, and odd ends.
    fuel = [10.0, 50.0, 0.0, 48.0, 90.0, 90.0, 88.0, 9.0, 9.0, 86.0, 86.0, 200.0]
    rows = readings("a", fuel, [0.0, 1.0, 2.0, 30.0, *[4.0] * 8], step=5) + readings("b", [5.0, 1.0]) + readings("c", [3.0])
    store.append("race_samples", spark.createDataFrame([*rows, rows[2], rows[2]], RACE_SAMPLES))
    before = contents(store.read("race_samples"))
    want = [("a", 10, 1, "fuel", 0.0, 48.0), ("a", 15, 1, "tyre_fl", 30.0, 4.0), ("a", 5, 1, "fuel", 50.0, 10.0)]
    for _ in range(2):
        assert contents(maintenance.repair_sensor_glitches(spark, "", store)) == want
        assert contents(store.read("race_samples")) == before
    fixed = {(r.race_id, r.seq): (r.fuel, r.tyre_fl) for r in store.read("repaired_samples").collect()}
    assert fixed["a", 5] == (10.0, 1.0) and fixed["a", 10] == (48.0, 2.0) and fixed["a", 15] == (48.0, 4.0)
    assert fixed["a", 20] == (90.0, 4.0) and fixed["a", 35] == (9.0, 4.0) and fixed["a", 55] == (200.0, 4.0)
    assert store.read("repaired_samples").where("race_id = 'a' AND seq = 10").count() == 3
    assert store.read("repaired_samples").columns == RACE_SAMPLES.names


def test_tidy_names(spark):
    forms = {
        " Ana  Li　": "Ana Li", "Li , Ana": "Ana Li", "José Paz": "José Paz", "Li,": "Li,", ", Ana": ", Ana",
        "a, b, c": "a, b, c", "": "", "\x1fAna": "\x1fAna", None: None,
    }
    got = spark.createDataFrame([(k,) for k in forms], "name string").select("name", tidy_name("name").alias("tidy")).collect()
    assert {r.name: r.tidy for r in got} == forms


def meta(race, driver):
    return (race, "t", "c", "v", driver, None, "1:00", 1.0, 3.0, "s", AT)


def test_drivers_get_one_name(spark, store, monkeypatch):
    # Invented names; two races name "Ana Groß", one "ANA GROSS"; "Bo Li" and "bo li" tie.
    rows = [meta("1", "Ana Groß"), meta("2", "Groß, Ana"), meta("3", "ANA GROSS"), meta("3", "ANA GROSS"), meta("4", "Bo Li"), meta("5", "bo li"),
            meta("6", "Jose"), meta("7", "José")]
    store.append("race_meta", spark.createDataFrame(rows, RACE_META))
    before = contents(store.read("race_meta"))

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.unify_driver_names(spark, "", store)
    assert contents(store.read("race_meta")) == before
    got = contents(maintenance.unify_driver_names(spark, "", store))
    assert got == [("ANA GROSS", "Ana Groß", 2), ("Bo Li", "bo li", 1), ("Groß, Ana", "Ana Groß", 1)]
    new = {old: name for old, name, _ in got}
    assert contents(store.read("race_meta")) == sorted(((*r[:4], new.get(r[4], r[4]), *r[5:]) for r in before), key=repr)
    version = store.version()
    assert maintenance.unify_driver_names(spark, "", store).count() == 0 and store.version() == version
