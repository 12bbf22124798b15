import datetime as dt
import json

import pytest

from tests.compare import check_against_sql
from waferline.functions.text import padded_in
from waferline.plans import lots, tracing
from waferline.sources.files import read_keyed_files, write_keyed_file
from waferline.sources.json import json_records


@pytest.mark.parametrize("run, sql", [
    (tracing.breach_hold_list_from_tables, tracing.BREACH_HOLD_LIST_SQL),
    (tracing.tool_commonality_from_tables, tracing.TOOL_COMMONALITY_SQL),
    (tracing.report_link_audit_from_tables, tracing.REPORT_LINK_AUDIT_SQL),
    (lots.new_lead_lots_from_tables, lots.NEW_LEAD_LOTS_SQL),
])
def test_matches_reference_sql(spark, data, run, sql):
    folder, duck = data
    assert check_against_sql(run(spark, folder), duck, sql) > 0


def test_padded_ids_match_with_blanks_on_either_side(spark):
    df = spark.createDataFrame([("A1  ",), ("A1",), ("A10 ",), ("B2",), ("a1",), (None,)], "lot_id string")
    many = [f"Q{k}" for k in range(100)]
    for ids in (["A1"], ["A1   "], ["A1 ", *many]):
        assert sorted(r.lot_id for r in df.where(padded_in("lot_id", ids)).collect()) == ["A1", "A1  "]


def test_keys_that_look_like_numbers_stay_text(spark, scratch):
    write_keyed_file(spark.createDataFrame([(1.5,)], "x double"), scratch, "design_id", "0123")
    write_keyed_file(spark.createDataFrame([(2.5,)], "y double"), scratch, "design_id", "7")
    rows = read_keyed_files(spark, scratch, "design_id", ["design_id", "x", "y"]).collect()
    assert sorted(map(tuple, rows), key=str) == [("0123", 1.5, None), ("7", None, 2.5)]


def test_json_keeps_times_that_a_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 2, 30, 0, 500)]
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = sorted(json.loads(r.record)["t"] for r in json_records(rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08 02:30:00", "2026-03-08 02:30:00.000500"]
