"""Reading raw logger exports from disk numbers every line exactly, however the files are split."""

import os
import tempfile

from stintlab.sources.logs import read_log_files

from .test_ingest import LOG


def _files(folder: str) -> dict[str, bytes]:
    long_log = LOG + "".join(f'"{i * 0.2:.1f}","{i // 50 + 1}","200","90","150","5","5","5","5","60"\n' for i in range(2000))
    contents = {
        "soft.v2.csv": LOG.encode(),
        "long stint+fast 100%.csv": long_log.encode(),
        "crlf.csv": LOG.replace("\n", "\r\n").encode(),
        "blank lines.csv": ("\n\n" + LOG + "\n\n").encode(),
        "Mödling.hard.csv": LOG.encode("utf-8"),
        "no final newline.csv": LOG.rstrip("\n").encode(),
    }
    os.makedirs(os.path.join(folder, "sub"), exist_ok=True)
    for name, data in contents.items():
        with open(os.path.join(folder, "sub" if name.startswith("long") else "", name), "wb") as f:
            f.write(data)
    return contents


def _expected(contents: dict[str, bytes]) -> dict[str, list[str]]:
    out = {}
    for name, data in contents.items():
        lines = data.decode("utf-8").split("\n")
        if lines and lines[-1] == "":
            lines.pop()
        out[name] = lines
    return out


def test_lines_are_numbered_exactly_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="stintlab-logs-")
    expected = _expected(_files(folder))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    # tiny splits, so the long file is read by many tasks and short files share tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_log_files(spark, folder).collect()
        blocks = (
            spark.read.text(os.path.join(folder, "sub"))
            .select("_metadata.file_block_start").distinct().count()
        )
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert blocks > 5
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_path.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    assert set(by_file) == set(expected)
    for name, lines in expected.items():
        rows = sorted(by_file[name])
        assert [n for n, _ in rows] == list(range(1, len(lines) + 1)), name
        assert [line for _, line in rows] == lines, name
    # the carriage return of a CRLF export stays in the line
    assert all(line.endswith("\r") for _, line in by_file["crlf.csv"])


def test_ingest_from_files_equals_ingest_from_lines(spark):
    from pyspark.sql import functions as F

    from stintlab.plans import ingest as jobs
    from stintlab.sources.tables import Tables

    from .conftest import data_dir

    t = Tables(spark, data_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="stintlab-logs-")
    files = {}
    for r in t.logger_lines.orderBy("file_path", "line_no").collect():
        files.setdefault(r.file_path, []).append(r.line)
    for path, lines in files.items():
        target = os.path.join(folder, path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    read = read_log_files(spark, folder).select("file_path").distinct().collect()
    uri_of = {}
    for r in read:
        for path in files:
            if r.file_path.endswith("/" + path.lstrip("/")):
                uri_of[path] = r.file_path
    assert len(uri_of) == len(files)
    mapping = spark.createDataFrame(list(uri_of.items()), "file_path string, uri string")
    requests = t.upload_requests.join(mapping, "file_path", "left").select(
        "request_id", F.coalesce("uri", "file_path").alias("file_path"), "cut", "hours", "requested_at"
    )
    from_files = jobs.ingest_log_files(spark, folder, requests).drop("race_id")
    from_lines = jobs.ingest_logs(spark, data_dir("sf0.001")).drop("race_id")
    assert from_files.count() > 0
    assert sorted(from_files.collect()) == sorted(from_lines.collect())


def test_sample_csv_keeps_file_order(spark):
    from stintlab.sources.logs import read_samples_csv

    folder = tempfile.mkdtemp(prefix="stintlab-csv-")
    rows = [(f"r{k}", i * 0.5, i // 40 + 1, 250.0, 90.0, 150.0 + i % 7, 5.0, 5.5, 6.0, 6.5, 80.0 - i * 0.1) for k in range(2) for i in range(600)]
    header = "ID,Time,LapNumber,MaxStraightSpeed,MinCornerSpeed,GroundSpeed,TyreWearFL,TyreWearFR,TyreWearRL,TyreWearRR,FuelLevel\n"
    for k in range(2):
        with open(os.path.join(folder, f"staged {k}.csv"), "w") as f:
            f.write(header)
            for r in rows[k * 600:(k + 1) * 600]:
                f.write(",".join(str(v) for v in r) + "\n")
            # odd rows: an empty cell and a non-numeric one
            f.write(f"r{k},300.0,,1,2,3,4,5,6,7,8\n")
            f.write(f"r{k},300.5,9,N/A,2,3,4,5,6,7,8\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_samples_csv(spark, folder, header=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_race = {}
    for r in got:
        by_race.setdefault(r.race_id, []).append(r)
    for k in range(2):
        mine = sorted(by_race[f"r{k}"], key=lambda r: r.seq)
        assert [r.seq for r in mine] == list(range(602))
        assert [r.time_s for r in mine[:600]] == [i * 0.5 for i in range(600)]
        assert mine[600].lap is None and mine[601].max_straight_speed is None and mine[601].lap == 9


def test_sample_csv_round_trip_keeps_order(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from stintlab.schema import SAMPLE_COLUMNS
    from stintlab.sources.logs import read_samples_csv, write_samples_csv
    from stintlab.sources.tables import Tables

    from .conftest import data_dir

    samples = Tables(spark, data_dir("sf0.01")).stint_samples.dropDuplicates(["race_id", "seq"])
    out = os.path.join(tempfile.mkdtemp(prefix="stintlab-csv-"), "staged")
    write_samples_csv(samples.repartition(5), out, header=True)
    back = read_samples_csv(spark, out, header=True)
    w_in = Window.partitionBy("race_id").orderBy("seq")
    w_back = Window.partitionBy("race_id").orderBy("file_path", "seq")
    want = samples.select("race_id", F.row_number().over(w_in).alias("pos"), *SAMPLE_COLUMNS)
    got = back.select("race_id", F.row_number().over(w_back).alias("pos"), *SAMPLE_COLUMNS)
    assert samples.count() > 0
    assert sorted(got.collect()) == sorted(want.collect())
