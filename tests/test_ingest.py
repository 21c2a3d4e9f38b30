"""Raw-log ingest: the hand-built LOG export and its variants, and a plain-Python reader over whole tables."""

import datetime
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stintlab.operators import ingest as I
from stintlab.plans import ingest as jobs
from stintlab.plans.ingest import LogBatch
from stintlab.schema import LOGGER_LINES, SAMPLE_COLUMNS, UPLOAD_REQUESTS

from . import logref
from .conftest import data_dir

# A made-up logger export: preamble, channel and unit rows, then nine samples.
LOG = """"Format","CSV File"
"Venue","North Ring"
"Vehicle","GT3",,,"Vehicle Desc","Falcon R"
"Driver","Driver One"
"Driver","Ignored Duplicate"
"Log Date","5.12.2021"
"Log Time","18:30:00"
"Sample Rate","10.000"
"Duration","0.900"

"Time","Lap Number","Max Straight Speed","Min Corner Speed","Ground Speed","Tyre Wear FL","Tyre Wear FR","Tyre Wear RL","Tyre Wear RR","Fuel Level"
"s","","km/h","km/h","km/h","%","%","%","%","l"

"0.0","7","200","60","100","0","0","0","0","80"
"0.1","7","200","60","101","0","0","0","0","80"
"0.2","7","200","60","102","1","1","1","1","79"
"0.3","","200","60","103","1","1","1","1","79"
"0.4","8","210","55","104","2","2","2","2","78"
"0.5","8","210","55","","2","2","2","2","78"
"0.6","9","220","50","106","3","3","3","3","77"
"0.7","10","220","50","","3","3","3","3","77"
"0.8","9","220","50","108","4","4","4","4","76"
"""


def lines_df(spark, files: dict[str, str]):
    rows = [(path, i + 1, line) for path, text in files.items() for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, LOGGER_LINES)


def requests_df(spark, reqs):
    now = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, p, c, h, now) for i, p, c, h in reqs], UPLOAD_REQUESTS)


def test_log_fixture(spark, small_chunks):
    batch = LogBatch(spark, lines_df(spark, {"up/soft.v2.csv": LOG}), requests_df(spark, [(1, "up/soft.v2.csv", 10, 3)]))
    h = I.session_header(batch.layout).first()
    assert (h.track, h.vehicle_class, h.vehicle_name, h.driver) == ("North Ring", "GT3", "Falcon R", "Driver One")
    assert (h.race_date, h.race_time, h.samples_per_sec, h.duration_s, h.config_name) == (
        datetime.date(2021, 12, 5), "18:30:00", 10.0, 0.9, "soft",
    )
    kept = batch.samples().orderBy("seq").collect()
    assert [(r.time_s, r.lap) for r in kept] == [(0.2, 1), (0.4, 2), (0.6, 3)]
    report = I.drop_report(I.tag_requests(batch.parsed(), batch.valid_requests()), batch.valid_requests()).first()
    assert (report.leading, report.no_lap, report.after_cut, report.incomplete, report.kept) == (2, 1, 2, 1, 3)
    assert report.cut_found


def _variant(old, new):
    return LOG.replace(old, new)


def test_log_variants(spark):
    channel_row = LOG.split("\n")[10]
    files = {
        "v/no_venue.csv": _variant('"Venue","North Ring"\n', ""),
        "v/no_fuel.csv": _variant(',"Fuel Level"\n', "\n"),
        "v/repeat.csv": _variant('"Tyre Wear RR"', '"Tyre Wear RL"'),
        "v/reordered.csv": LOG.replace(channel_row, channel_row.replace('"Time","Lap Number"', '"Lap Number","Time"')),
        "v/extra.csv": LOG.replace(channel_row, channel_row + ',"Brake Temp"'),
        # a made-up driver name holding a quoted comma
        "v/comma.csv": _variant('"Driver","Driver One"', '"Driver","One, Driver"'),
        "v/crlf.csv": LOG.replace("\n", "\r\n"),
    }
    batch = LogBatch(spark, lines_df(spark, files), requests_df(spark, []))
    bad = {r.file_path: r for r in I.validate_logs(batch.layout).collect()}
    assert set(bad) == {"v/no_venue.csv", "v/no_fuel.csv", "v/repeat.csv"}
    assert bad["v/no_venue.csv"].missing_keys == ["Venue"]
    assert bad["v/no_fuel.csv"].missing_channels == ["Fuel Level"]
    assert bad["v/repeat.csv"].repeated_channels == ["Tyre Wear RL"]
    assert bad["v/repeat.csv"].missing_channels == ["Tyre Wear RR"]
    headers = {r.file_path: r for r in I.session_header(batch.layout).collect()}
    assert headers["v/comma.csv"].driver == "One, Driver"
    assert headers["v/crlf.csv"].duration_s == 0.9
    parsed = batch.parsed()
    assert {r.file_path for r in parsed.select("file_path").distinct().collect()} == {
        "v/reordered.csv", "v/extra.csv", "v/comma.csv", "v/crlf.csv",
    }
    reordered = parsed.filter("file_path = 'v/reordered.csv'").orderBy("seq").collect()
    # only the names were swapped, so by name the first data column is now the lap
    assert reordered[2].time_s == 7.0 and reordered[2].lap == 0


def _read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_plain_reader(spark, small_chunks, scale):
    folder = data_dir(scale)
    by_file = defaultdict(list)
    for r in _read(folder, "logger_lines"):
        by_file[r["file_path"]].append((r["line_no"], r["line"]))
    files = {f: logref.read_file(lines) for f, lines in by_file.items()}

    want_bad = {f: p for f, info in files.items() if (p := logref.problems(info))}
    got_bad = {r.file_path: (r.missing_keys, r.missing_channels, r.repeated_channels) for r in jobs.validate_logs(spark, folder).collect()}
    assert got_bad == want_bad

    want_parsed = {
        (f, row["seq"]): tuple(row[c] for c in SAMPLE_COLUMNS)
        for f, info in files.items() if f not in want_bad for row in logref.typed_rows(info)
    }
    got_parsed = {(r.file_path, r.seq): tuple(r[c] for c in SAMPLE_COLUMNS) for r in jobs.parse_samples(spark, folder).collect()}
    assert got_parsed == want_parsed

    requests = _read(folder, "upload_requests")
    want_reasons = {r["request_id"]: reason for r in requests if (reason := logref.request_reason(r, files))}
    got_reasons = {r.request_id: r.reason for r in jobs.request_validation(spark, folder).collect()}
    assert got_reasons == want_reasons

    want_rows, want_counts = {}, {}
    for r in requests:
        if r["request_id"] in want_reasons:
            continue
        kept, counts = logref.ingest(logref.typed_rows(files[r["file_path"]]), r["cut"])
        want_counts[r["request_id"]] = counts
        for row in kept:
            want_rows[(r["request_id"], row["seq"])] = tuple(row[c] for c in SAMPLE_COLUMNS)
    got = jobs.ingest_logs(spark, folder).collect()
    assert {(r.request_id, r.seq): tuple(r[c] for c in SAMPLE_COLUMNS) for r in got} == want_rows
    race_ids = {}
    for r in got:
        race_ids.setdefault(r.request_id, set()).add(r.race_id)
    assert all(len(v) == 1 for v in race_ids.values())
    assert len({next(iter(v)) for v in race_ids.values()}) == len(race_ids)
    got_counts = {r.request_id: {k: r[k] for k in want_counts[r.request_id]} for r in jobs.ingest_drop_report(spark, folder).collect()}
    assert got_counts == want_counts


def test_catalog_and_header_match_plain_reader(spark):
    folder = data_dir("sf0.01")
    by_file = defaultdict(list)
    for r in _read(folder, "logger_lines"):
        by_file[r["file_path"]].append((r["line_no"], r["line"]))
    files = {f: logref.read_file(lines) for f, lines in by_file.items()}
    want = set()
    for f, info in files.items():
        if info["chan"]:
            units = info["unit"][1] if info["unit"] else []
            for i, name in enumerate(info["chan"][1]):
                want.add((f, i, name, units[i] if i < len(units) else None))
    got = {(r.file_path, r.position, r.channel, r.unit) for r in jobs.extract_channel_catalog(spark, folder).collect()}
    assert got == want
    headers = {r.file_path: r for r in jobs.extract_session_header(spark, folder).collect()}
    for f, info in files.items():
        h = info["header"]
        if not h:
            assert f not in headers
            continue
        row = headers[f]

        def cell(key, i):
            c = h.get(key)
            return c[i] if c and i < len(c) else None

        assert row.track == cell("Venue", 1) and row.vehicle_name == cell("Vehicle", 5) and row.driver == cell("Driver", 1)
        assert row.race_date == logref.log_date(cell("Log Date", 1))
        assert row.duration_s == logref.number(cell("Duration", 1))
        assert row.config_name == f.rsplit("/", 1)[-1].split(".", 1)[0]
