"""Tyre stints and their wear per lap, against a plain pass over each race's laps."""

import math

import pytest

from stintlab.operators import analytics as A
from stintlab.operators import ranges as R
from stintlab.plans import analytics as jobs
from stintlab.schema import TYRES
from stintlab.sources.tables import Tables

from .conftest import data_dir


def _reference(laps, limit=10.0):
    out = {}
    by_race = {}
    for r in laps:
        by_race.setdefault(r.race_id, []).append(r)
    for race, rows in by_race.items():
        rows.sort(key=lambda r: r.lap)
        stint, acc = 1, []
        for r in rows:
            ranges = [getattr(r, f"{t}_range") for t in TYRES]
            change = max(ranges) >= limit
            acc.append((r, change))
            if change:
                out[(race, stint)] = acc
                stint, acc = stint + 1, []
        if acc:
            out[(race, stint)] = acc
    result = {}
    for key, acc in out.items():
        plain = [r for r, c in acc if not c]
        wear = tuple(
            (sum(getattr(r, f"{t}_range") for r in plain) / len(plain)) if plain else None for t in TYRES
        )
        result[key] = (acc[0][0].lap, acc[-1][0].lap, len(acc), acc[-1][1], wear)
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tyre_stints_match_plain_pass(spark, scale):
    folder = data_dir(scale)
    laps = R.lap_ranges(Tables(spark, folder).race_samples).collect()
    want = _reference(laps)
    got = {}
    for r in jobs.tyre_stint_wear(spark, folder).collect():
        wear = tuple(getattr(r, f"{t}_wear_per_lap") for t in TYRES)
        got[(r.race_id, r.stint)] = (r.first_lap, r.last_lap, r.laps, r.ends_in_change, wear)
    assert set(got) == set(want)
    assert any(v[3] for v in want.values())
    for key, w in want.items():
        g = got[key]
        assert g[:4] == w[:4], key
        for a, b in zip(g[4], w[4]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), key


def test_tyre_stints_with_small_chunks(spark, small_chunks):
    laps = R.lap_ranges(Tables(spark, data_dir("sf0.001")).race_samples)
    want = _reference(laps.collect())
    got = {(r.race_id, r.stint): r.laps for r in A.tyre_stint_wear(laps, small_chunks).collect()}
    assert got == {k: v[2] for k, v in want.items()}
