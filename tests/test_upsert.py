"""Keyed upserts into the table store: last change wins per key, and a table keeps its bucket count."""

import tempfile

from stintlab.sources.store import TableStore
from stintlab.streaming import sources as S


def test_upserts_keep_last_change_and_bucket_count(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="stintlab-upsert-"))
    schema = "race_id string, lap int, v double"
    spark.conf.set(S.BUCKETS_CONF, "4")
    try:
        S.upsert_by_key(store, "t", spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)], schema), ["race_id", "lap"])
        spark.conf.set(S.BUCKETS_CONF, "32")
        S.upsert_by_key(store, "t", spark.createDataFrame([("a", 2, 20.0), ("c", 5, 5.0)], schema), ["race_id", "lap"])
        # the same change again changes nothing
        S.upsert_by_key(store, "t", spark.createDataFrame([("a", 2, 20.0)], schema), ["race_id", "lap"])
    finally:
        spark.conf.unset(S.BUCKETS_CONF)
    rows = sorted(tuple(r) for r in store.read("t").select("race_id", "lap", "v").collect())
    assert rows == [("a", 1, 1.0), ("a", 2, 20.0), ("b", 1, 3.0), ("c", 5, 5.0)]
    assert store.property("t", S.BUCKET_COUNT) == 4
    assert all(int(b) < 4 for b in store.property("t", S.BUCKET_FOLDERS))
