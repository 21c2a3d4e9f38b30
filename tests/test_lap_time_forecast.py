"""Lap times forecast for race lengths that a setup has not driven."""

import pytest
from stintlab.plans import learn
from stintlab.schema import SAMPLE_COLUMNS

from .conftest import data_dir

SAMPLES = "race_id string, seq long, " + ", ".join(f"{c} {'int' if c == 'lap' else 'double'}" for c in SAMPLE_COLUMNS)
META = "race_id string, track string, vehicle_class string, config_name string"


def drive(race, base, hours, tank=100.0, burn=4.0, wear_rate=1.5):
    """Invented samples of a race: a lap takes longer with fuel and wear; full tank and new tyres when either runs out."""
    rows, t, fuel, wear, lap, times = [], 0.0, tank, 0.0, 0, []
    while t < hours * 3600:
        lap += 1
        lasts = base + 0.05 * fuel + 0.2 * wear
        for part in (0.0, 0.999):
            tyres = [wear + part * wear_rate] * 4
            rows.append((race, len(rows), t + part * lasts, lap, 200.0, 50.0, 120.0, *tyres, fuel - part * burn))
        times.append(0.999 * lasts)
        t, fuel, wear = t + lasts, fuel - burn, wear + wear_rate
        if fuel < burn:
            fuel, wear = tank, 0.0
    return rows, sum(times) / len(times)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_stays_below_the_spread_of_lap_times(spark, scale):
    got = learn.lap_time_forecast(spark, data_dir(scale)).toPandas()
    keys = ["track", "vehicle_class", "config_name", "hours"]
    assert not got.duplicated(keys).any() and (got.predicted_lap_s > 0).all()
    driven = got[got.clean_laps > 0]
    n, actual = driven.clean_laps, driven.actual_lap_s
    mean = (n * actual).sum() / n.sum()
    error = (n * (driven.predicted_lap_s - actual) ** 2).sum() / n.sum()
    assert error <= 0.25 * (n * (actual - mean) ** 2).sum() / n.sum() + 1
