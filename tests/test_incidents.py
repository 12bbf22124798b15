"""Fault incidents against a plain search through all links."""

import datetime as dt
import random

from waferline.catalog import read_table
from waferline.plans.incidents import fault_incidents, faults_with_incident

HOUR = dt.timedelta(hours=1)


def plain(faults):
    """Smallest linked id by fault; each fault is compared with all others."""
    name = {f[0]: f[0] for f in faults}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for i, fab, tool, lot, ts in faults:
        for j, fab2, tool2, lot2, ts2 in faults:
            apart = abs(ts - ts2)
            if (fab, tool) == (fab2, tool2) and apart <= HOUR or lot == lot2 and apart <= 24 * HOUR:
                a, b = root(i), root(j)
                name[max(a, b)] = min(a, b)
    return {i: root(i) for i in name}


def test_made_up_faults(spark):
    choose = random.Random(1)
    start = dt.datetime(2026, 1, 1)
    faults = [
        (i, choose.choice("AB"), f"T{choose.randrange(9)}", f"L{choose.randrange(60)}", start + dt.timedelta(minutes=choose.randrange(30_000)))
        for i in choose.sample(range(10_000), 500)
    ]
    # Exactly at the limits of a tool and of a lot, and a microsecond beyond.
    edge = dt.datetime(2027, 1, 1, 0, 59, 59)
    faults += [(20_000, "A", "T", "L1", edge), (20_001, "A", "T", "L2", edge + HOUR), (20_002, "A", "U", "L2", edge + 25 * HOUR),
               (20_003, "A", "U", "L3", edge + 26 * HOUR + dt.timedelta(microseconds=1))]
    padded = [(i, f, t + "  ", lot, ts) for i, f, t, lot, ts in faults[::7]]
    table = spark.createDataFrame(faults + padded, "instance_id long, fab string, tool_id string, lot_id string, action_ts timestamp_ntz")
    got = {r.instance_id: r.incident_id for r in faults_with_incident(table).collect()}
    assert got == plain(faults)
    assert got[20_002] == 20_000 and got[20_003] == 20_003 and len(set(got.values())) < 400
    assert faults_with_incident(table.limit(0)).count() == 0


def test_fault_table(spark, data, scratch):
    table = read_table(spark, data[0], "fault_events")
    rows = {r.instance_id: (r.instance_id, r.fab, r.tool_id.rstrip(" "), r.lot_id.rstrip(" "), r.action_ts) for r in table.collect()}
    expected = {}
    for i, incident in plain(list(rows.values())).items():
        expected.setdefault(incident, []).append(rows[i])
    got = fault_incidents(table, scratch).collect()
    assert {tuple(r) for r in got} == {
        (k, len(v), len({f[1:3] for f in v}), len({f[3] for f in v}), min(f[4] for f in v), max(f[4] for f in v))
        for k, v in expected.items()
    }
    assert sum(r.faults for r in got) == len(rows) and len(got) == len(expected)
