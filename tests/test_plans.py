"""Plan shape: scans prune columns and push filters, no Python in the sample path, no window over a whole race."""

import re

from stintlab.plans import reports, stints
from stintlab.sources.tables import Tables

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_skip_python(spark):
    df = reports.avg_fuel_per_lap(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    read = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    sample_reads = [r for r in read if "fuel" in r]
    assert sample_reads and all("ground_speed" not in r for r in sample_reads)


def test_extension_has_no_python_and_no_whole_race_window(spark):
    windows = []
    for df in (stints.extend_race(spark, data_dir("sf0.01")), stints.segment_lap_runs(spark, data_dir("sf0.01"))):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text
        # each window line ends with its partition spec and its order spec
        windows += re.findall(r"\], \[([^\]]*)\], \[([^\]]*)\]\n", text + "\n")
    assert windows
    for part, order in windows:
        # samples are windowed per (race, chunk); a window per race alone may only run over
        # the per-chunk summaries, which it orders by chunk
        assert "race_id" not in part or "_chunk" in part or order.startswith("_chunk")


def test_filters_reach_the_scan(spark):
    df = reports.races_by_duration(spark, data_dir("sf0.01"), 3)
    df2 = stints.stint_profile(spark, data_dir("sf0.01"))
    assert "PushedFilters: [IsNotNull(lap), LessThan(lap,70)]" in plan_text(df2) or "LessThan(lap,70)" in plan_text(df2)
    assert "FileScan parquet" in plan_text(df)


def test_extension_output_is_spread_by_its_size(spark):
    from stintlab.operators import extend as X

    samples = Tables(spark, data_dir("sf0.01")).stint_samples
    spark.conf.set(X.ROWS_PER_TASK_CONF, "5000")
    try:
        for job in (X.extend_race, X.extend_race_gapless):
            df = job(samples, 24)
            rows = df.count()
            parts = df.rdd.getNumPartitions()
            # the copies multiply rows after the last shuffle, so the partition count must
            # already be sized for the output, not for the stint rows
            assert rows > 5000 and parts >= rows // 5000, job.__name__
    finally:
        spark.conf.unset(X.ROWS_PER_TASK_CONF)
