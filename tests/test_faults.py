import glob
import json
import os

import pytest

from waferline.plans import faults as m

from .compare import check_against_sql

CASES = {
    "active_equipment": (m.active_equipment_from_tables, m.ACTIVE_EQUIPMENT_SQL),
    "fault_violations": (m.fault_violations_from_tables, m.FAULT_VIOLATIONS_SQL),
    "fault_violation_report": (m.fault_violation_report_from_tables, m.FAULT_VIOLATION_REPORT_SQL),
    "fault_counts_by_tool_day": (m.fault_counts_by_tool_day_from_tables, m.FAULT_COUNTS_BY_TOOL_DAY_SQL),
    "repeat_fault_lots": (m.repeat_fault_lots_from_tables, m.REPEAT_FAULT_LOTS_SQL),
    "fault_late_audit": (m.fault_late_audit_from_tables, m.FAULT_LATE_AUDIT_SQL),
    "site_routed_fault_events": (m.site_routed_fault_events_from_tables, m.SITE_ROUTED_FAULT_EVENTS_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data, name):
    root, duck = data
    build, sql = CASES[name]
    assert check_against_sql(build(spark, root), duck, sql) > 0


def test_active_equipment_order(spark, root, duck):
    got = [r.tool_id for r in m.active_equipment_from_tables(spark, root).collect()]
    assert got == [r[0] for r in duck.execute(m.ACTIVE_EQUIPMENT_SQL).fetchall()]


def test_report_order(spark, root):
    rows = m.fault_violation_report_from_tables(spark, root).collect()
    keys = [(r.tool_name, -r.action_ts.timestamp()) for r in rows]
    assert keys == sorted(keys)


def test_json_records_round_trip(spark, root):
    violations = m.fault_violations_from_tables(spark, root).collect()
    records = [json.loads(r.record) for r in m.fault_violations_json_from_tables(spark, root).collect()]
    assert len(records) == len(violations)
    want = set()
    for v in violations:
        d = v.asDict()
        ts = d["action_ts"]
        d["action_ts"] = ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        want.add(json.dumps(d, sort_keys=True))
    got = {json.dumps(r, sort_keys=True) for r in records}
    assert got == want
    assert all(set(r) == set(m.VIOLATION_COLUMNS) for r in records)


def test_unknown_site_is_rejected(spark, root):
    with pytest.raises(ValueError):
        m.site_routed_fault_events_from_tables(spark, root, "FAB_Z")
    assert m.route_site("fab_b") == "FAB_B"


def test_report_job_writes_table_and_json(spark, root, scratch, duck):
    out = os.path.join(scratch, "fault_report")
    rows = m.fault_report_job(spark, root, out).collect()
    report = m.fault_violation_report_from_tables(spark, root).collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in report]
    from waferline.sources.versioned import current_path

    json_dir = current_path(spark, os.path.join(out, "json"))
    lines = [ln for f in glob.glob(os.path.join(json_dir, "part-*")) for ln in open(f, encoding="utf-8")]
    assert len(lines) == len(rows)
    assert {json.loads(ln)["link"] for ln in lines} == {r.link for r in rows}


def test_empty_tool_list_gives_empty_report(spark, root):
    from waferline.catalog import read_table

    faults, actions = read_table(spark, root, "fault_events"), read_table(spark, root, "fdc_actions")
    tools = spark.createDataFrame([], "tool_id string")
    assert m.fault_violations(faults, actions, tools).count() == 0


def test_tool_names_with_quotes_match_literally(spark):
    # Made-up fault rows whose tool ids contain quotes and commas.
    faults = spark.createDataFrame(
        [(1, 1, 10, "FAB_A", "L1", "D1", "T'1,2  ", "ITEM", "2026-01-10 00:00:00", "2026-01-10 00:00:00")],
        "instance_id long, sample_id long, hist_oid long, fab string, lot_id string, design_id string, "
        "tool_id string, data_item string, action_ts string, loaded_ts string",
    ).selectExpr("* except (action_ts, loaded_ts)", "cast(action_ts as timestamp_ntz) as action_ts",
                 "cast(loaded_ts as timestamp_ntz) as loaded_ts")
    actions = spark.createDataFrame(
        [(5, 10, 7, "S", "P", "R", "T'1,2", "C", "[x] a&b", "W", "Max")],
        "run_id long, hist_oid long, run_tool_id long, route_step string, process_name string, "
        "recipe_name string, tool_name string, collection_name string, context_group string, "
        "analysis_window string, statistic string",
    )
    tools = spark.createDataFrame([("T'1,2",)], "tool_id string")
    rows = m.fault_violation_report(m.fault_violations(faults, actions, tools, ordered=False)).collect()
    assert len(rows) == 1
    assert "context_group=%5Bx%5D%20a%26b" in rows[0].link
    assert "tool_name=T%271%2C2" in rows[0].link


def test_fault_step_hotspots(spark, data):
    root, duck = data
    assert check_against_sql(m.fault_step_hotspots_from_tables(spark, root), duck, m.FAULT_STEP_HOTSPOTS_SQL) > 0


def test_lot_excursion_timeline(spark, data):
    root, duck = data
    assert check_against_sql(m.lot_excursion_timeline_from_tables(spark, root), duck, m.LOT_EXCURSION_TIMELINE_SQL) > 0
