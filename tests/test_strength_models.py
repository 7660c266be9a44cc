"""Estimated against measured strengths, on made-up cylinder tests."""

from __future__ import annotations

import math

import pytest

from tidewater.operators.telemetry import calibrate_saturating, compare_strength_models


def test_errors_of_the_three_models(spark):
    ages = [50.0, 200.0, 1000.0, 4000.0]
    logs = [("log", "d", m, 3 + 4 * math.log(m)) for m in ages]
    saturating = [("saturating", "d", m, 40 * (1 - math.exp(-0.002 * m))) for m in ages]
    rows = [*logs, *saturating, ("single", "d", 100.0, 7.0)]
    points = spark.createDataFrame(rows, "mix_id string, device_id string, maturity double, strength double")
    found = {(r.mix_id, r.model): (r.n_points, r.rmse) for r in compare_strength_models(points).collect()}
    assert len(found) == 9
    assert found["log", "log"] == (4, pytest.approx(0, abs=1e-9))
    assert found["saturating", "saturating"] == (4, pytest.approx(0, abs=1e-3))
    assert found["saturating", "log"][1] > 1
    assert found["single", "log"] == found["single", "saturating"] == (1, None)
    assert found["single", "default"] == (1, pytest.approx(7 - max(0, -35.4926 + 7.5004 * math.log(100))))


def test_candidates_of_the_saturating_fit_make_no_rows(spark):
    rows = [("m", "d", m, 40 * (1 - math.exp(-0.002 * m))) for m in (50.0, 200.0, 1000.0)]
    fit = calibrate_saturating(spark.createDataFrame(rows, "mix_id string, device_id string, maturity double, strength double"))
    plan = fit._jdf.queryExecution().toString()
    assert "Generate" not in plan and "Join" not in plan
    assert fit.first().A == pytest.approx(40, rel=1e-4)
