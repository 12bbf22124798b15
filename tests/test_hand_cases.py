"""Small hand-computed cases for the decisions the reports depend on (made-up rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waferline.functions.weeks import lookback_weeks, week_label_from_end_time, work_week_of
from waferline.plans import drift, loadport, lots, spc_ooc

EXTRACT_SCHEMA = (
    "ww string, fab string, area string, chart_type string, chart_id string, design_id string, "
    "process_tool string, step string, samples bigint, ooc_count int, parameter string, ooc_type string"
)


def extract_rows(spark, rows):
    full = [(ww, fab, "A1", ct, "C1", "D1", "T1", "S1", s, o, "P1", t) for ww, fab, ct, s, o, t in rows]
    return spark.createDataFrame(full, EXTRACT_SCHEMA)


def test_rate_is_a_ratio_of_sums(spark):
    df = extract_rows(spark, [("2025-01", "FAB_A", "CSPL", 10, 1, "R"), ("2025-01", "FAB_A", "CSPL", 90, 0, "R")])
    assert spc_ooc.weekly_ooc_rate(df).first().ooc_pct == 1.0


def test_row_missing_only_ooc_type_is_dropped(spark):
    df = extract_rows(spark, [("2025-01", "FAB_A", "CSPL", 10, 1, "R"), ("2025-01", "FAB_A", "CSPL", 90, 5, None)])
    row = spc_ooc.weekly_ooc_rate(df).first()
    assert (row.samples, row.ooc_count) == (10, 1)


@pytest.mark.parametrize("n,kept", [(10, 10), (20, 15), (31, 15)])
def test_axis_keeps_the_last_weeks_present(spark, n, kept):
    weeks = [f"20{20 + i // 50}-{i % 50 + 1:02d}" for i in range(n)]
    df = extract_rows(spark, [(w, "FAB_A", "CSPL", 10, 0, "R") for w in weeks])
    got = sorted(r.ww for r in spc_ooc.weekly_ooc_rate(df).collect())
    assert got == sorted(weeks)[-kept:]


def test_breach_is_strict_and_zero_samples_with_ooc_breach(spark):
    df = extract_rows(spark, [
        ("2025-01", "FAB_A", "CSPL", 100, 1, "R"),   # 1.0% against 1.0: no breach
        ("2025-01", "FAB_A", "PML", 0, 1, "R"),      # rate null, but a breach
    ])
    rows = {r.chart_type: r for r in spc_ooc.weekly_ooc_series(df).collect()}
    assert rows["CSPL"].above_limit is False and rows["CSPL"].label == "1.0%"
    assert rows["PML"].ooc_pct is None and rows["PML"].above_limit is True and rows["PML"].label is None
    breaches = spc_ooc.latest_week_breaches(df).collect()
    assert [r.chart_type for r in breaches] == ["PML"]


@pytest.mark.parametrize("count,samples,label", [(1, 800, "0.12%"), (3, 800, "0.38%"), (3, 200, "1.5%"),
                                                  (0, 7, "0.0%"), (7, 300, "2.33%"), (1, 3, "33.33%")])
def test_labels_round_half_even_on_the_exact_value(spark, count, samples, label):
    df = extract_rows(spark, [("2025-01", "FAB_A", "Area", samples, count, "R")])
    assert spc_ooc.weekly_ooc_series(df).first().label == label


def test_gap_filling_gives_every_series_every_axis_week(spark):
    df = extract_rows(spark, [
        ("w1", "FAB_A", "CSPL", 10, 0, "R"), ("w3", "FAB_A", "CSPL", 10, 0, "R"),
        ("w2", "FAB_B", "CSPL", 10, 0, "R"), ("w4", "FAB_B", "CSPL", 10, 0, "R"),
    ])
    rows = [r for r in spc_ooc.weekly_ooc_series(df).collect() if r.fab == "FAB_A"]
    assert sorted((r.ww, r.samples) for r in rows) == [("w1", 10), ("w2", None), ("w3", 10), ("w4", None)]


def test_mean_shift_and_sigma_ratio(spark):
    wide = spark.createDataFrame(
        [("D1", "FAB_A", "L", f"W{i}", "1/15/2025 3:18", 3, v) for i, v in enumerate([9.0, 11.0, 13.0, None])],
        "design_id string, fab string, lot_id string, substrate_id string, end_time string, ww_no int, r1_00101 double",
    )
    targets = spark.createDataFrame([("D1", 1, 101, "RES", 10.0, 4.0)],
                                    "design_id string, row_no int, register int, name string, target double, sigma double")
    rows = drift.param_drift(wide, targets, "2025-01-23", 1).collect()
    overall = [r for r in rows if r.scope == "overall"][0]
    assert (overall.mean, overall.std, overall.ms, overall.sr, overall.ms_limit) == (11.0, 2.0, 0.25, 0.5, 0.4)
    one = drift.param_drift(wide.where("substrate_id = 'W0'"), targets, "2025-01-23", 1).first()
    assert one.std is None


END_TIME_CASES = [("11/18/2022 3:18", 47, "2022-47"), ("12/30/2022 3:18", 1, "2023-01"), ("bad", 3, None),
                  (None, 3, None)]


def test_week_labels():
    assert work_week_of(dt.date(2022, 12, 22)) == "2022-51" and work_week_of(dt.date(2022, 12, 25)) == "2022-52"
    assert sorted(lookback_weeks(dt.date(2022, 12, 29), 2)) == ["2022-50", "2022-51"]
    assert sorted(lookback_weeks(dt.date(2022, 12, 30), 2)) == ["2022-51", "2022-52"]


def test_week_label_from_end_time(spark):
    rows = END_TIME_CASES
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "end_time string, ww_no int")
    got = [r[0] for r in df.select(week_label_from_end_time("end_time", "ww_no")).collect()]
    assert got == [c for _, _, c in rows]


EVENT_SCHEMA = (
    "event_id long, fab string, parent_equip_id string, equip_id string, location_id string, step_name string, "
    "recipe string, design_id string, lot_id string, substrate_id string, slot_no long, event_ts string, loaded_ts string"
)


def events(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    return df.withColumn("event_ts", F.col("event_ts").cast("timestamp_ntz")).withColumn(
        "loaded_ts", F.col("loaded_ts").cast("timestamp_ntz"))


def test_end_date_counts_only_at_midnight_and_exit_may_precede_entry(spark):
    base = (1, "FAB_A", "FRN-0131", "FRN-0131", "LP1", "S", "R", "D", "L1", "W1", 1)
    df = events(spark, [
        base + ("2025-12-30 00:00:00", "2025-12-30 01:00:00"),
        (2, *base[1:4], "LP3", *base[5:]) + ("2025-12-29 00:00:00", "2025-12-29 00:00:00"),
        (3, *base[1:4], "LP4", *base[5:]) + ("2025-12-30 00:00:01", "2025-12-30 00:00:01"),
        (4, *base[1:4], "LP4", *base[5:]) + ("2025-11-01 00:00:00", "2025-11-01 00:00:00"),
    ])
    rows = loadport.loadport_transits(df).collect()
    assert sorted(r.location_exit for r in rows) == ["LP3", "LP4"]


def test_unmatched_recipe_adds_a_null_row(spark):
    lot_status = spark.createDataFrame([("ZZ000001.1  ", "P", "D1", 1)],
                                       "lot_id string, part_code string, design_id string, route_step_oid long")
    lot_hist = spark.createDataFrame([(1, "ZZ000001.1      ", 1, "T1", None, None)],
                                     "hist_oid long, lot_id string, route_step_oid long, equip_id string, "
                                     "tracked_in timestamp_ntz, tracked_out timestamp_ntz")
    route_steps = spark.createDataFrame([(1, 1, "RT1 ", "PROD", "ACTIVE", 10, "INSP_X  ", 100)],
                                        "route_step_oid long, route_oid long, route_id string, route_type string, "
                                        "route_state string, step_oid long, step_name string, seq_no int")
    equipment = spark.createDataFrame([("T1    ", "ACTIVE", b"\x01", b"\x02", "TYPE", 7)],
                                      "equip_id string, equip_status string, facility_oid binary, area_oid binary, "
                                      "equip_type string, equip_group_oid long")
    recipe_links = spark.createDataFrame([(5, 10, "D1", 50, 7, "RCP_A", "PRG_A"), (5, 10, "D1", 51, 8, "RCP_B", "PRG_B")],
                                         "process_oid long, step_oid long, design_id string, recipe_oid long, "
                                         "equip_group_oid long, recipe_name string, program_id string")
    rows = lots.lot_step_status(lot_status, lot_hist, route_steps, equipment, recipe_links).collect()
    assert sorted(((r.process_id, r.recipe_id) for r in rows), key=str) == sorted([("RCP_A", "PRG_A"), (None, None)], key=str)
    assert {r.step_status for r in rows} == {"PENDING"} and rows[0].route_id == "RT1"


def test_field_rules_cover_types_ranges_and_unknown_keys(spark):
    from waferline.operators.validation import FieldRules, validate_records

    # Made-up request rows: a number given as text, a JSON payload with an unexpected key.
    df = spark.createDataFrame(
        [("7", "A", '{"a": 1}'), ("x", "Z", '{"a": 1, "evil": 2}'), (None, "A", None)],
        "n string, kind string, payload string",
    )
    rules = FieldRules(required=("n",), one_of={"kind": (("A", "B"), "kind")}, types={"n": ("int", "type:n")},
                       known_keys={"payload": (("a",), "unknown_field")})
    got = [(r.errors, r.valid) for r in validate_records(df, rules).collect()]
    assert got == [([], True), (["kind", "type:n", "unknown_field"], False), (["missing:n"], False)]


def test_join_small_falls_back_to_a_salted_join(spark):
    from waferline.operators.joins import join_small

    big = spark.createDataFrame([(i % 3, i) for i in range(300)], "k long, v long")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
        broadcast = sorted(map(tuple, join_small(big, small, "k", how).collect()), key=str)
        salted = sorted(map(tuple, join_small(big, small, "k", how, max_rows=1, salt_buckets=4).collect()), key=str)
        assert broadcast == want == salted, how
