"""Run rules on lot averages and the comparison of chambers against plain loops."""

import datetime as dt
import math
import statistics
from collections import defaultdict

from waferline.catalog import read_table
from waferline.plans.chambers import CHAMBERS, chamber_matching_from_tables
from waferline.plans.drift import finite_readings_in_time, register_targets_resolved
from waferline.plans.run_rules import register_run_rules_from_tables, run_rule_violations

READINGS = "design_id string, fab string, register_id string, lot_id string, value double, end_ts timestamp_ntz"


def beyond(zs, k, needed):
    """The last of ``zs`` and enough of all lie more than ``k`` from 0 on one side."""
    return any(sign * zs[-1] > k and sum(sign * z > k for z in zs) >= needed for sign in (1, -1))


def broken_rules(points):
    """(lot, z, rules) of the points (time, lot, mean) that break a rule."""
    points = sorted(points)
    means = [p[2] for p in points]
    if len(set(means)) < 2:
        return
    m, s = statistics.fmean(means), statistics.stdev(means)
    z = [(v - m) / s for v in means]
    for i, (_, lot, _) in enumerate(points):
        rules = [name for name, hit in (
            ("RULE1", abs(z[i]) > 3), ("RULE2", beyond(z[max(i - 2, 0):i + 1], 2, 2)),
            ("RULE3", beyond(z[max(i - 4, 0):i + 1], 1, 4)), ("RULE4", beyond(z[max(i - 7, 0):i + 1], 0, 8)),
        ) if hit]
        if rules:
            yield lot, z[i], rules


def test_rules_on_a_made_up_chart(spark):
    day = lambda k: dt.datetime(2026, 1, 1) + dt.timedelta(days=k)
    values = [0.1, -0.1] * 20 + [9.0] + [-0.1, 0.1] * 5 + [5.0, 0.0, 5.0] + [-0.5] * 12
    rows = [("D", "A", "00001", f"L{k:03}", v, day(k)) for k, v in enumerate(values)]
    rows += [("D", "A", "00002", f"L{k}", 1.0, day(k)) for k in range(9)] + [("D", None, "00001", "L", 99.0, day(1)), ("D", "A", "00001", "M", 99.0, None)]
    got = {r.lot_id: r.rules for r in run_rule_violations(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {lot: rules for lot, _, rules in broken_rules([(r[5], r[3], r[4]) for r in rows[:len(values)]])}
    assert {"RULE1", "RULE2", "RULE4"} <= {rule for rules in got.values() for rule in rules}


def test_rules_on_measurements(spark, data, scratch):
    lots = defaultdict(list)
    for r in finite_readings_in_time(read_table(spark, data[0], "wafer_params")).where("fab is not null").collect():
        lots[r.design_id, r.fab, r.register_id, r.lot_id].append((r.value, r.end_ts))
    charts = defaultdict(list)
    for (*chart, lot), values in lots.items():
        times = [t for _, t in values if t]
        if times:
            charts[tuple(chart)].append((max(times), lot, statistics.fmean(v for v, _ in values)))
    expected = {(*chart, lot): (z, rules) for chart, points in charts.items() for lot, z, rules in broken_rules(points)}
    got = {(r.design_id, r.fab, r.register_id, r.lot_id): (r.z, r.rules) for r in register_run_rules_from_tables(spark, data[0], scratch).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[k][1] == rules and math.isclose(got[k][0], z, rel_tol=1e-6) for k, (z, rules) in expected.items())


def test_chambers(spark, data, scratch):
    seen = defaultdict(set)
    for e in read_table(spark, data[0], "equip_events").where("substrate_id is not null").collect():
        if e.location_id in CHAMBERS:
            seen[e.lot_id, e.substrate_id].add((e.fab, e.parent_equip_id, e.location_id, e.event_ts))
    own, others = defaultdict(list), defaultdict(list)
    for r in finite_readings_in_time(read_table(spark, data[0], "wafer_params")).where("end_ts is not null").collect():
        tools = defaultdict(set)
        for fab, tool, chamber, ts in seen.get((r.lot_id, r.substrate_id), ()):
            if ts < r.end_ts:
                tools[fab, tool].add(chamber)
        for tool, chambers in tools.items():
            for c in CHAMBERS:
                (own if c in chambers else others)[r.design_id, r.register_id, *tool, c].append(r.value)
    sigma = {(t.design_id, t.register_id): t.sigma for t in register_targets_resolved(read_table(spark, data[0], "param_targets")).where("usable").collect()}
    got = {tuple(r)[:5]: r for r in chamber_matching_from_tables(spark, data[0], scratch).collect()}
    assert got.keys() == own.keys() and own
    same = lambda a, b: a is b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    for key, values in own.items():
        r, rest, s = got[key], others.get(key, []), sigma.get(key[:2])
        mean, mean_rest = statistics.fmean(values), statistics.fmean(rest) if rest else None
        assert (r.n_values, r.n_others) == (len(values), len(rest)) and same(r.mean, mean) and same(r.mean_others, mean_rest)
        assert same(r.gap, (mean - mean_rest) / s if rest and s else None)
