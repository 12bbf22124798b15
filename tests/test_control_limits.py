"""Control limits without outliers against a plain loop."""

import math
import random
import statistics
from collections import defaultdict

from waferline.catalog import read_table
from waferline.plans.control_limits import control_limit_refresh, limits_without_outliers
from waferline.plans.drift import register_readings_long


def plain(values):
    used, rounds = list(values), 0
    while True:
        rounds += 1
        mean = statistics.fmean(used)
        std = statistics.stdev(used) if len(used) > 1 else None
        left = used if std is None or min(used) == max(used) else [v for v in used if abs(v - mean) <= 3 * std]
        if len(left) == len(used):
            return len(values), len(used), rounds, mean, std
        used = left


def check(rows, values):
    assert {(r.design_id, r.register_id) for r in rows} == set(values)
    most = 0
    for r in rows:
        n_values, n_used, rounds, mean, std = plain(values[r.design_id, r.register_id])
        assert (r.n_values, r.n_used, r.rounds) == (n_values, n_used, rounds)
        assert math.isclose(r.mean, mean, rel_tol=1e-9, abs_tol=1e-12)
        if std is None:
            assert r.std is None and r.lcl is None and r.ucl is None
        else:
            assert math.isclose(r.std, std, rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r.ucl, mean + 3 * std, rel_tol=1e-9, abs_tol=1e-12)
        most = max(most, rounds)
    return most


def test_made_up_groups(spark):
    choose = random.Random(3)
    values = {
        ("D1", "00001"): [choose.gauss(0, 1) for _ in range(500)] + [10.0 ** k for k in range(1, 12)],
        ("D1", "00002"): [0.1] * 30, ("D2", "00001"): [5.0], ("D2", "00002"): [1.0, 2.0], ("D3", "00001"): [0.1] * 200 + [0.2],
    }
    rows = [(d, r, v) for (d, r), vs in values.items() for v in vs]
    choose.shuffle(rows)
    frame = spark.createDataFrame(rows, "design_id string, register_id string, value double")
    assert check(limits_without_outliers(frame).collect(), values) > 5
    assert limits_without_outliers(frame.limit(0)).count() == 0


def test_measurements(spark, data, scratch):
    wide = read_table(spark, data[0], "wafer_params")
    values = defaultdict(list)
    for r in register_readings_long(wide).select("design_id", "register_id", "value").collect():
        if math.isfinite(r.value):
            values[r.design_id, r.register_id].append(r.value)
    check(control_limit_refresh(wide, scratch).collect(), values)
