import glob
import os

import pytest
from pyspark.sql import functions as F

from waferline.catalog import read_table
from waferline.plans import loadport as m
from waferline.sources.versioned import current_path

from .compare import assert_same_rows, check_against_sql


def _events(spark, root):
    return read_table(spark, root, "equip_events")


CASES = {
    "loadport_transits": (lambda e: m.loadport_transits(e), m.LOADPORT_TRANSITS_SQL),
    "port_pair_counts": (m.port_pair_counts, m.PORT_PAIR_COUNTS_SQL),
    "tool_daily_wafers": (m.tool_daily_wafers, m.TOOL_DAILY_WAFERS_SQL),
    "late_event_audit": (m.late_event_audit, m.LATE_EVENT_AUDIT_SQL),
    "validate_events": (m.validate_events, m.VALIDATE_EQUIP_EVENTS_SQL),
    "dedup_events": (m.dedup_events, m.DEDUP_EQUIP_EVENTS_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, data, name):
    root, duck = data
    build, sql = CASES[name]
    assert check_against_sql(build(_events(spark, root)), duck, sql) > 0


def test_transits_are_sorted_by_lot_then_slot(spark, root):
    rows = m.loadport_transits(_events(spark, root)).collect()
    keys = [(r.lot_id, r.slot_no) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is None, k[1] or 0))


def test_approx_wafers_within_tolerance(spark, root):
    events = _events(spark, root)
    exact = {(r.fab, r.parent_equip_id, r.day): r.wafers for r in m.tool_daily_wafers(events).collect()}
    approx = {(r.fab, r.parent_equip_id, r.day): r.wafers_est for r in m.approx_tool_daily_wafers(events).collect()}
    assert exact.keys() == approx.keys()
    for k, w in exact.items():
        assert abs(approx[k] - w) <= max(2, 0.05 * w), (k, w, approx[k])


def test_export_writes_one_headed_crlf_file(spark, root, scratch):
    transits = m.loadport_transits(_events(spark, root))
    out = os.path.join(scratch, "export")
    first = m.loadport_export(transits, out)
    assert current_path(spark, out) == first
    files = glob.glob(os.path.join(first, "part-*"))
    assert len(files) == 1
    data = open(files[0], "rb").read()
    lines = data.split(b"\r\n")
    assert lines[0] == b",".join(h.encode() for h in m.EXPORT_HEADER)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(first)
    back = back.select([F.col(h).alias(c) for c, h in zip(m.TRANSIT_COLUMNS, m.EXPORT_HEADER)])
    back = back.withColumn("slot_no", F.col("slot_no").cast("bigint"))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in transits.collect()])
    # A new export replaces the current file; the earlier one stays readable.
    second = m.loadport_export(transits.limit(0), out)
    assert current_path(spark, out) == second != first
    files = glob.glob(os.path.join(second, "part-*"))
    assert len(files) == 1
    assert open(files[0], "rb").read().strip() == b",".join(h.encode() for h in m.EXPORT_HEADER)


def test_validate_job_splits_clean_and_quarantine(spark, root, scratch):
    out = os.path.join(scratch, "validated")
    rows = m.validate_equip_events(_events(spark, root), out)
    total = rows.count()
    version = current_path(spark, out)
    clean = spark.read.parquet(m.clean_table(version)).count()
    quarantined = spark.read.parquet(m.quarantine_table(version))
    assert clean + quarantined.count() == total == _events(spark, root).count()
    assert quarantined.where(F.size("errors") == 0).count() == 0


def test_wafer_port_dwell(spark, root, duck):
    assert check_against_sql(m.wafer_port_dwell_from_tables(spark, root), duck, m.WAFER_PORT_DWELL_SQL) > 0


def test_export_quotes_only_when_needed_and_keeps_blanks(spark, scratch):
    # Made-up transit rows with separators, quotes, a line break and padding in the values.
    rows = [("T1 ", "P", "LP1", "LP3", "S", 'R,1 "x"', "D", "L1", "W\n1", 2),
            ("T2", "P", "LP2", "LP4", None, "", "D", "L0", "W2", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'slot_no' else 'string'}"
                                               for c in m.TRANSIT_COLUMNS))
    out = os.path.join(scratch, "quoted")
    version = m.loadport_export(df, out)
    files = glob.glob(os.path.join(version, "part-*"))
    assert len(files) == 1
    text = open(files[0], "rb").read().decode()
    lines = text.split("\r\n")
    assert lines[1] == 'T2,P,LP2,LP4,,"",D,L0,W2,'
    assert lines[2] == 'T1 ,P,LP1,LP3,S,"R,1 ""x""",D,L1,"W\n1",2'
    assert lines[3] == ""
    import csv
    import io

    back = list(csv.reader(io.StringIO(text, newline="")))
    assert back[2] == ["T1 ", "P", "LP1", "LP3", "S", 'R,1 "x"', "D", "L1", "W\n1", "2"]
