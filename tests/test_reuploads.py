"""Removing races that were uploaded again: all tables switch together, and a rerun changes nothing."""

import datetime

import pytest

from stintlab.plans import maintenance
from stintlab.plans.analytics import reupload_groups
from stintlab.plans.load import create_store_tables
from stintlab.schema import RACE_IDS, RACE_META, RACE_SAMPLES
from stintlab.sources.store import TableStore, Transaction

from .conftest import data_dir

AT = datetime.datetime(2026, 3, 1)


def samples(race, speed=1.0, n=3):
    return [(race, i, i + 0.5, 1, *[speed] * 7, 2.0, AT) for i in range(n)]


def meta(race):
    return (race, "t", "c", "v", "d", None, "1:00", 1.0, 3.0, "s", AT)


@pytest.fixture()
def store(spark, tmp_path):
    """Races a, b and c are one log; only b and c have metadata.  e and f are another; neither has."""
    store = TableStore(spark, str(tmp_path / "my store+1"))
    create_store_tables(store)
    store.append("race_samples", spark.createDataFrame(samples("d", 3.0) + samples("d", 3.0), RACE_SAMPLES))
    same = samples("a") + samples("b") + samples("c") + samples("c")[:1] + samples("e", 5.0) + samples("f", 5.0)
    store.append("race_samples", spark.createDataFrame(same, RACE_SAMPLES))
    store.append("race_meta", spark.createDataFrame([meta(r) for r in "bccd"], RACE_META))
    picked = [(r,) for r in ["a", "c", "b", "b", "d", "d", "ghost"]]
    store.overwrite("comparison", spark.createDataFrame(picked, RACE_IDS))
    store.overwrite("last_upload", spark.createDataFrame([("f",)], RACE_IDS))
    return store


def ids(store, name):
    return sorted(r.race_id for r in store.read(name).select("race_id").collect())


def check_clean(store, untouched):
    assert ids(store, "race_samples") == ["b"] * 3 + ["d"] * 6 + ["e"] * 3
    assert ids(store, "race_meta") == ["b", "d"]
    assert ids(store, "comparison") == ["b", "d", "d", "ghost"]
    assert ids(store, "last_upload") == ["e"]
    assert untouched in store.manifest()["tables"]["race_samples"]["folders"]


def test_one_race_of_each_group_stays(spark, store):
    untouched = store.manifest()["tables"]["race_samples"]["folders"][0]
    got = maintenance.remove_reuploads(spark, "", store)
    assert sorted(map(tuple, got.collect())) == [("a", "b", 3, 0, True), ("c", "b", 4, 2, True), ("f", "e", 3, 0, True)]
    check_clean(store, untouched)
    version = store.version()
    assert maintenance.remove_reuploads(spark, "", store).count() == 0
    assert store.version() == version


def test_a_stopped_run_changes_nothing(spark, store, monkeypatch):
    before = {name: ids(store, name) for name in store.tables() if name in ("race_samples", "race_meta", "comparison")}
    untouched = store.manifest()["tables"]["race_samples"]["folders"][0]

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Transaction, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.remove_reuploads(spark, "", store)
    assert before == {name: ids(store, name) for name in before}
    assert maintenance.remove_reuploads(spark, "", store).count() == 3
    check_clean(store, untouched)


def test_given_tables_stay_as_they_are(spark):
    folder = data_dir("sf0.001")
    removed = {r.race_id: r.kept_id for r in maintenance.remove_reuploads(spark, folder).collect()}
    found = {r.race_id: r.group_id for r in reupload_groups(spark, folder).collect()}
    assert len(removed) == len(found) - len(set(found.values())) > 0
    assert all(found[race] == found[kept] for race, kept in removed.items())
