"""The fuel forecast against the extension run for one length at a time and summed up in pandas."""

import pytest

from stintlab.operators import extend as X
from stintlab.plans import analytics
from stintlab.sources.tables import Tables

from .conftest import data_dir


def test_setup_fuel_forecast(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    got = analytics.setup_fuel_forecast(spark, folder).where("hours = 6").toPandas()
    laps = X.extend_race(t.stint_samples, 6).toPandas().groupby(["race_id", "lap"])["fuel"].agg(["max", "min"])
    used = (laps["max"] - laps["min"]).reset_index(name="used")
    setups = t.race_meta.select("race_id", "track", "vehicle_class", "config_name").distinct().toPandas()
    passed = set(X.stint_profile(t.stint_samples).where("passthrough").toPandas()["race_id"])
    want = {}
    for race, own in used.groupby("race_id")["used"]:
        for setup in setups[setups["race_id"] == race].iloc[:, 1:].itertuples(index=False, name=None):
            if race not in passed:
                want.setdefault(setup, []).append(((own > 50).sum(), own[own < 50].mean() * len(own)))
    assert len(got) == len(want) > 0
    for row in got.itertuples():
        stints = want[row.track, row.vehicle_class, row.config_name]
        assert row.stints == len(stints)
        assert row.fuel_stops == pytest.approx(sum(s for s, _ in stints) / len(stints))
        assert row.total_fuel == pytest.approx(sum(f for _, f in stints) / len(stints), nan_ok=True)
