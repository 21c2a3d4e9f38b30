"""The chunked ordered scans give what a plain pass over each whole series gives, for any chunk size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintlab.operators import scan

series = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.sampled_from([None, 1, 2, 3, 4])),
    min_size=0,
    max_size=40,
)


def _reference(rows):
    """Plain Python: per key in order, previous value, running sum and last non-null before."""
    out = {}
    for key in sorted({r[0] for r in rows}):
        seen = sorted({(o, v) for k, o, v in rows if k == key}, key=lambda x: x[0])
        prev, total, last = None, 0, None
        first = True
        for o, v in seen:
            total += v or 0
            out[(key, o)] = (None if first else prev, total, last)
            prev, first = v, False
            if v is not None:
                last = v
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=series, size=st.sampled_from([1, 2, 3, 5, 64]))
def test_scans_match_plain_pass(spark, rows, size):
    # one value per (key, order): later duplicates of an order value repeat the first one
    first_value = {}
    for k, o, v in rows:
        first_value.setdefault((k, o), v)
    rows = [(k, o, first_value[(k, o)]) for k, o, _ in rows]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    x = scan.drop_repeats(scan.with_chunk(df, "k", "o", size), "k", "o")
    x = scan.previous_values(x, "k", "o", ["v"])
    x = scan.running_sum(x, "k", "o", F.coalesce(F.col("v"), F.lit(0)), "total")
    x = scan.last_non_null_before(x, "k", "o", "v", "last")
    got = {(r.k, r.o): (r.prev_v, r.total, r.last) for r in x.collect()}
    assert got == _reference(rows)
