"""A plain-Python reader of logger exports, written straight from the format's rules, to check the Spark jobs."""

from __future__ import annotations

import datetime

from stintlab.schema import CHANNEL_COLUMNS, CHANNELS, OFFERED_HOURS, PREAMBLE_KEYS


def cells(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    out.append("".join(cur))
    return [c.replace('"', "") for c in out]


def blank(line: str) -> bool:
    return (line[:-1] if line.endswith("\r") else line).strip(" ") == ""


def number(text):
    if text is None or "_" in text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def lap_number(text):
    v = number(text)
    if v is None or v != v or v in (float("inf"), float("-inf")):
        return None
    return int(v)


def log_date(text):
    try:
        d, m, y = text.split(".")
        if len(y) != 4:
            return None
        return datetime.date(int(y), int(m), int(d))
    except (ValueError, AttributeError):
        return None


def read_file(lines: list[tuple[int, str]]) -> dict:
    rows = [(n, line, cells(line)) for n, line in sorted(lines)]
    chan = next(((n, c) for n, _, c in rows if c[0] in CHANNELS), None)
    keys = {c[0] for _, _, c in rows if c[0] in PREAMBLE_KEYS}
    info = {"chan": chan, "keys": keys}
    chan_line = chan[0] if chan else None
    header = {}
    for n, _, c in rows:
        if c[0] in PREAMBLE_KEYS and c[0] not in header:
            header[c[0]] = c if chan_line is None or n < chan_line else None
    info["header"] = {k: v for k, v in header.items() if v is not None}
    unit = next(((n, c) for n, line, c in rows if chan_line is not None and n > chan_line and not blank(line)), None)
    info["unit"] = unit
    data = []
    if chan and unit:
        for n, line, c in rows:
            if n > unit[0] and not blank(line):
                data.append(c)
    info["data"] = data
    return info


def problems(info: dict):
    names = info["chan"][1] if info["chan"] else []
    missing_keys = sorted(set(PREAMBLE_KEYS) - info["keys"])
    missing_channels = sorted(set(CHANNELS) - set(names))
    repeated = sorted({n for n in names if names.count(n) > 1})
    if missing_keys or missing_channels or repeated:
        return missing_keys, missing_channels, repeated
    return None


def typed_rows(info: dict) -> list[dict]:
    names = info["chan"][1]
    pos = {col: names.index(name) for name, col in CHANNEL_COLUMNS.items()}
    out = []
    for seq, c in enumerate(info["data"]):
        row = {"seq": seq}
        for col, p in pos.items():
            text = c[p] if p < len(c) else None
            row[col] = lap_number(text) if col == "lap" else number(text)
        out.append(row)
    return out


def ingest(rows: list[dict], cut: int) -> tuple[list[dict], dict]:
    base = rows[1]["lap"] if len(rows) > 1 else None
    counts = dict(leading=0, no_lap=0, after_cut=0, incomplete=0, kept=0)
    stop = next((r["seq"] for r in rows if r["seq"] >= 2 and r["lap"] is not None and r["lap"] == cut), None)
    kept = []
    for r in rows:
        if r["seq"] < 2:
            counts["leading"] += 1
        elif r["lap"] is None:
            counts["no_lap"] += 1
        elif stop is not None and r["seq"] >= stop:
            counts["after_cut"] += 1
        elif any(r[c] is None for c in CHANNEL_COLUMNS.values()):
            counts["incomplete"] += 1
        else:
            counts["kept"] += 1
            kept.append({**r, "lap": None if base is None else r["lap"] - base + 1})
    counts["data_rows"] = len(rows)
    counts["cut_found"] = stop is not None
    return kept, counts


def request_reason(req: dict, files: dict) -> str | None:
    info = files.get(req["file_path"])
    if info is None:
        return "no_file"
    if req["cut"] is None:
        return "no_cut"
    if req["hours"] is None:
        return "no_hours"
    if req["hours"] not in OFFERED_HOURS:
        return "hours_not_offered"
    if problems(info):
        return "bad_log"
    return None
