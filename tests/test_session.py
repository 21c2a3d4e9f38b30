import os
import tempfile

from stintlab.plans import dashboard
from stintlab.session import passing_work_tables, shared_dir

from .conftest import data_dir


def test_a_saved_dashboard_leaves_no_work_tables(spark):
    work = f"{shared_dir(spark)}/stintlab".removeprefix("file:")
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    out = f"{tempfile.mkdtemp(prefix='stintlab-saved-')}/panels"
    with passing_work_tables(spark):
        dashboard.last_upload_report(spark, data_dir("sf0.001")).write.parquet(out)
    assert set(os.listdir(work)) == before
    assert spark.read.parquet(out).count() > 0
