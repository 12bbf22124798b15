"""Physical plan checks: no Python evaluation and no unrestricted cross products.

Every report entry point is planned (not run) and its plan inspected: rows must stay in the
JVM (the pickled-cell codec is the one place where Python runs on executors), and no join
may pair every row with every row.
"""

import contextlib
import io

import pytest

from waferline.plans import drift, equipment_changes, faults, health, loadport, lots, spc_ooc

# Entry points that write when called; their read-only parts are covered through the others.
WRITES = {
    "snapshot_spc_extract_from_tables", "dedup_equip_events_from_tables", "validate_equip_events_from_tables",
    "apply_change_batch_from_tables",
}
ENTRY_POINTS = [
    (mod.__name__.rsplit(".", 1)[1], name, getattr(mod, name))
    for mod in (spc_ooc, drift, health, loadport, lots, faults, equipment_changes)
    for name in dir(mod)
    if name.endswith("_from_tables") and name not in WRITES
]


def physical_plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("fn", [e[2] for e in ENTRY_POINTS], ids=[f"{e[0]}.{e[1]}" for e in ENTRY_POINTS])
def test_plan_stays_in_the_jvm_without_cross_products(spark, root_small, fn):
    plan = physical_plan(fn(spark, root_small))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, op


def test_filters_reach_the_parquet_scan(spark, root_small):
    plan = physical_plan(loadport.loadport_transits_from_tables(spark, root_small), "formatted")
    assert "In(parent_equip_id" in plan and "GreaterThanOrEqual(event_ts" in plan
    plan = physical_plan(lots.lot_step_status_from_tables(spark, root_small), "formatted")
    assert "GreaterThanOrEqual(lot_id" in plan and "LessThan(lot_id" in plan
    plan = physical_plan(spc_ooc.weekly_ooc_rate_from_tables(spark, root_small), "formatted")
    assert "GreaterThanOrEqual(ww,ScalarSubquery" in plan
