"""The forecast of watched lots against a plain loop."""

import datetime as dt
import math
import statistics
from collections import defaultdict

from waferline.catalog import read_table
from waferline.plans.arrivals import lead_lot_arrivals_from_tables


def test_arrivals(spark, data, scratch):
    watch, status, hist, steps = (
        {tuple(r): r for r in read_table(spark, data[0], t).collect()}.values()
        for t in ("lead_watch", "lot_status", "lot_hist", "route_steps")
    )
    step = {s.route_step_oid: s for s in steps}
    track_ins = defaultdict(list)
    for h in {h.hist_oid: h for h in hist}.values():
        track_ins[h.lot_id.rstrip(" ")].append((h.tracked_in, h.route_step_oid))
    hours = defaultdict(list)
    for lot in track_ins.values():
        for ts, oid in lot:
            later = [t for t, _ in lot if t > ts]
            if later and oid in step:
                hours[step[oid].step_name.rstrip(" ")].append((min(later) - ts) / dt.timedelta(hours=1))
    position = {s.lot_id.rstrip(" "): step[s.route_step_oid] for s in status if s.route_step_oid in step}
    expected = {}
    for lot, name in {(w.lot_id.rstrip(" "), w.meas_step.rstrip(" ")) for w in watch if w.meas_step is not None}:
        at = position.get(lot)
        route = [s for s in steps if at and s.route_oid == at.route_oid and s.seq_no >= at.seq_no]
        targets = [s.seq_no for s in route if s.step_name.rstrip(" ") == name and s.seq_no > at.seq_no]
        if targets:
            left = [hours.get(s.step_name.rstrip(" ")) for s in route if s.seq_no < min(targets)]
            total = sum(map(statistics.fmean, left)) if all(left) else None
            since = max((t for t, oid in track_ins.get(lot, ()) if oid == at.route_step_oid), default=None)
            expected[lot, name] = at.step_name.rstrip(" "), len(left), total, since
    got = {(r.lot_id, r.meas_step): r for r in lead_lot_arrivals_from_tables(spark, data[0], scratch).collect()}
    assert got.keys() == expected.keys() and expected
    for key, (current, n, total, since) in expected.items():
        r = got[key]
        assert (r.current_step, r.steps_left, r.since_ts) == (current, n, since)
        assert (r.hours_left is None) == (total is None) and (total is None or math.isclose(r.hours_left, total, rel_tol=1e-9))
        if total is None or since is None:
            assert r.expected_ts is None
        else:
            assert abs(r.expected_ts - since - dt.timedelta(hours=total)) <= dt.timedelta(seconds=1)
