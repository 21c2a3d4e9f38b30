"""Pit strategy and driver-adjusted setups against brute force over the same figures."""

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from stintlab.operators import driver_effects
from stintlab.plans import analytics
from stintlab.schema import OFFERED_HOURS

from .conftest import data_dir
from .frames import duck

SETUP = ["track", "vehicle_class", "config_name"]
FIGURES = "track string, vehicle_class string, config_name string, pace double, burn double, age double, slope double, stop double, tank double"


def every_stop(f, hours):
    """The best number of stops, found by trying each one."""
    laps = math.ceil(3600 * hours / f["pace"])
    times = {}
    for stints in range(1, laps + 1):
        sizes = [laps // stints + (i < laps % stints) for i in range(stints)]
        if max(sizes) <= f["tank"] / f["burn"]:
            ages = sum(n * (n - 1) / 2 for n in sizes)
            times[stints - 1] = laps * f["pace"] + f["slope"] * (ages - laps * f["age"]) + (stints - 1) * f["stop"], max(sizes)
    best = min(t for t, _ in times.values())
    stops = min(s for s, (t, _) in times.items() if t <= best + 0.001)
    return laps, stops, times[stops][1], times[stops][0]


def stored_laps(folder):
    """Laps with their setup, driver, cleanness and tyre age, worked out one race after the other."""
    laps = duck(folder, """SELECT race_id, lap, max(time_s) - min(time_s) AS span, max(fuel) - min(fuel) AS burn, max(fuel) AS tank,
        greatest(max(tyre_fl) - min(tyre_fl), max(tyre_fr) - min(tyre_fr), max(tyre_rl) - min(tyre_rl), max(tyre_rr) - min(tyre_rr)) AS wear
        FROM race_samples GROUP BY ALL ORDER BY race_id, lap""")
    meta = duck(folder, "SELECT * FROM race_meta").sort_values("loaded_at", kind="stable").drop_duplicates("race_id", keep="last")
    laps["clean"] = (laps.burn < 5) & (laps.groupby("race_id").span.diff().fillna(0) < 6)
    ages = []
    for _, race in laps.groupby("race_id"):
        since = race.lap.iloc[0]
        for lap, wear in zip(race.lap, race.wear):
            since = lap if wear >= 10 else since
            ages.append(lap - since)
    laps["age"] = ages
    return laps.merge(meta[["race_id", "driver", *SETUP]], on="race_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strategy_of_stored_races(spark, small_chunks, scale):
    got = analytics.pit_strategy(spark, data_dir(scale)).toPandas().set_index([*SETUP, "hours"])
    want = 0
    for key, laps in stored_laps(data_dir(scale)).groupby(SETUP):
        clean, stops = laps[laps.clean], laps[laps.burn > 50]
        if clean.empty or stops.empty or not clean.span.mean() or not clean.burn.mean() or laps.tank.max() < clean.burn.mean():
            continue
        slope = np.polyfit(clean.age, clean.span, 1)[0] if clean.age.nunique() > 1 else 0
        figures = {"pace": clean.span.mean(), "burn": clean.burn.mean(), "age": clean.age.mean(), "slope": max(slope, 0),
                   "stop": max(stops.span.mean() - clean.span.mean(), 0), "tank": laps.tank.max()}
        for hours in OFFERED_HOURS:
            want += 1
            row = got.loc[(*key, hours)]
            laps_, stops_, longest, time = every_stop(figures, hours)
            assert (row.laps, row.stops, row.longest_stint) == (laps_, stops_, longest)
            assert row.race_time_s == pytest.approx(time)
    assert len(got) == want > 0


def least_squares(races):
    """Adjusted lap times from one dense system over all races."""
    drivers, setups = sorted({r[3] for r in races}), sorted({r[:3] for r in races})
    groups = sorted({s[:2] for s in setups})
    names = [*groups, *drivers, *setups]
    rows = np.zeros((len(races), len(names)))
    for i, r in enumerate(races):
        for name in (r[:2], r[3], r[:3]):
            rows[i, names.index(name)] = 1
    held = np.eye(len(names))[len(groups):]
    fit = np.linalg.lstsq(np.vstack([rows, held]), np.array([r[4] for r in races] + [0.0] * len(held)), rcond=None)[0]
    value = dict(zip(names, fit))
    return {s: value[s[:2]] + value[s] for s in setups}


def test_adjusted_setups_equal_one_dense_system(spark):
    rng = np.random.default_rng(8)
    races = [(f"t{a % 4}", f"c{a % 2}", f"s{b}", f"d{int(c)}", 80 + a + 3 * b + 5 * c + e) for a, b, c, e in zip(
        rng.integers(0, 8, 300), rng.integers(0, 3, 300), rng.exponential(6, 300), rng.normal(0, 1, 300))]
    races = [(*r[:4], float(r[4])) for r in races]
    pairs = pd.DataFrame(races, columns=[*SETUP, "driver", "lap_s"]).groupby([*SETUP, "driver"]).lap_s.agg(["count", "sum"]).reset_index()
    pairs.columns = [*SETUP, "driver", "races", "lap_s"]
    got = driver_effects.driver_adjusted_setups(spark.createDataFrame(pairs)).collect()
    want = least_squares(races)
    assert {tuple(r[:3]): pytest.approx(r.adjusted_lap_s, abs=1e-6) for r in got} == want
    assert sum(r.races for r in got) == 300


def test_adjusted_setups_of_stored_races(spark):
    folder = data_dir("sf0.01")
    laps = stored_laps(folder)
    means = laps[laps.clean].groupby(["race_id", *SETUP, "driver"]).span.mean().reset_index()
    keys = means.driver.map(lambda d: unicodedata.normalize("NFC", d.strip()).casefold())
    races = [(*r[1:4], k, r[5]) for r, k in zip(means.itertuples(index=False), keys)]
    got = {tuple(r[:3]): r for r in analytics.driver_adjusted_setups(spark, folder).collect()}
    want = least_squares(races)
    assert got.keys() == want.keys()
    for setup, row in got.items():
        assert row.adjusted_lap_s == pytest.approx(want[setup], abs=1e-6)
        assert row.mean_lap_s == pytest.approx(np.mean([r[4] for r in races if r[:3] == setup]))
        assert row.drivers == len({r[3] for r in races if r[:3] == setup})


def test_no_races(spark):
    none = spark.createDataFrame([], "track string, vehicle_class string, config_name string, driver string, races long, lap_s double")
    assert driver_effects.driver_adjusted_setups(none).count() == 0
