import pytest

from waferline.plans import lots as m

from .compare import check_against_sql

CASES = {
    "lot_current_position": (m.lot_current_position_from_tables, m.LOT_CURRENT_POSITION_SQL),
    "lot_step_status": (m.lot_step_status_from_tables, m.LOT_STEP_STATUS_SQL),
    "lot_spc_violations": (m.lot_spc_violations_from_tables, m.LOT_SPC_VIOLATIONS_SQL),
    "lot_violation_lists": (m.lot_violation_lists_from_tables, m.LOT_VIOLATION_LISTS_SQL),
    "lead_lot_status": (m.lead_lot_status_from_tables, m.LEAD_LOT_STATUS_SQL),
    "spc_viol_weekly_trend": (m.spc_viol_weekly_trend_from_tables, m.SPC_VIOL_WEEKLY_TREND_SQL),
    "step_cycle_times": (m.step_cycle_times_from_tables, m.STEP_CYCLE_TIMES_SQL),
    "tool_wip_counts": (m.tool_wip_counts_from_tables, m.TOOL_WIP_COUNTS_SQL),
    "lot_fault_and_spc": (m.lot_fault_and_spc_from_tables, m.LOT_FAULT_AND_SPC_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data, name):
    root, duck = data
    build, sql = CASES[name]
    assert check_against_sql(build(spark, root), duck, sql) > 0


def test_lead_lot_status_is_ordered(spark, root):
    rows = m.lead_lot_status_from_tables(spark, root).collect()
    keys = [(r.lot_id, r.meas_step_seq_no) for r in rows]
    assert keys == sorted(keys)


def test_approx_cycle_percentiles_within_one_percent_of_rank(spark, root):
    import math
    from collections import defaultdict

    from waferline.catalog import read_table

    hist, steps = read_table(spark, root, "lot_hist"), read_table(spark, root, "route_steps")
    approx = {r.step_name: r for r in m.approx_step_cycle_percentiles(hist, steps).collect()}
    groups = defaultdict(list)
    for r in m.timed_passages(hist, steps).collect():
        groups[r.step_name].append(r.hours)
    assert set(groups) == set(approx)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[k].passages == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, approx[k].p50_hours), (0.9, approx[k].p90_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= tol


def test_lot_route_cycle(spark, root, duck):
    assert check_against_sql(m.lot_route_cycle_from_tables(spark, root), duck, m.LOT_ROUTE_CYCLE_SQL) > 0


def test_tool_idle_gaps(spark, root, duck):
    assert check_against_sql(m.tool_idle_gaps_from_tables(spark, root), duck, m.TOOL_IDLE_GAPS_SQL) > 0


def test_step_queue_times(spark, root, duck):
    assert check_against_sql(m.step_queue_times_from_tables(spark, root), duck, m.STEP_QUEUE_TIMES_SQL) > 0


def test_tool_utilization(spark, root, duck):
    assert check_against_sql(m.tool_utilization_from_tables(spark, root), duck, m.TOOL_UTILIZATION_SQL) > 0


def test_tool_utilization_counts_overlaps_once(spark):
    # Made-up passages on one tool: two overlapping batch runs and one crossing midnight.
    rows = [(1, "L1", 1, "T", "2025-01-01 08:00:00", "2025-01-01 12:00:00"),
            (2, "L2", 1, "T", "2025-01-01 10:00:00", "2025-01-01 14:00:00"),
            (3, "L3", 1, "T", "2025-01-01 22:00:00", "2025-01-02 02:00:00")]
    df = spark.createDataFrame(rows, "hist_oid long, lot_id string, route_step_oid long, equip_id string, "
                                     "tracked_in string, tracked_out string")
    df = df.selectExpr("hist_oid", "lot_id", "route_step_oid", "equip_id",
                       "cast(tracked_in as timestamp_ntz) as tracked_in", "cast(tracked_out as timestamp_ntz) as tracked_out")
    got = {str(r.day): (r.passages, r.busy_hours) for r in m.tool_utilization(df).collect()}
    assert got == {"2025-01-01": (3, 8.0), "2025-01-02": (1, 2.0)}


def test_blank_padded_designs_find_their_recipes(spark, root):
    from pyspark.sql import functions as F

    from waferline.catalog import read_table

    names = ("lot_status", "lot_hist", "route_steps", "equipment", "recipe_links")
    tables = {name: read_table(spark, root, name) for name in names}
    want = m.lot_step_status(**tables)
    assert want.where("process_id is not null").count() > 0
    for name, width in (("lot_status", 20), ("recipe_links", 30)):
        padded = tables | {name: tables[name].withColumn("design_id", F.rpad("design_id", width, " "))}
        got = m.lot_step_status(**padded)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
