import os
import pickle

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waferline.catalog import read_table
from waferline.operators.codec import decode_cells, encode_cells
from waferline.plans import cells, drift, lots, named, spc_ooc
from waferline.sources.files import read_keyed_files, write_keyed_file
from waferline.sources.versioned import current_path, read_current

from .compare import assert_same_rows, check_against_sql


def test_snapshot_is_a_frozen_copy(spark, root, duck, scratch):
    out = os.path.join(scratch, "snap")
    copy = spc_ooc.snapshot_spc_extract_from_tables(spark, root, out)
    check_against_sql(copy, duck, spc_ooc.SNAPSHOT_SPC_EXTRACT_SQL)
    assert read_current(spark, out).count() == copy.count()


def test_weekly_job_writes_all_outputs_and_replaces_them(spark, root, duck, scratch):
    out = os.path.join(scratch, "weekly")
    for _ in range(2):
        series = spc_ooc.weekly_spc_ooc_job(spark, root, out)
    check_against_sql(series, duck, spc_ooc.WEEKLY_SPC_OOC_JOB_SQL)
    check_against_sql(read_current(spark, f"{out}/rates"), duck, spc_ooc.WEEKLY_OOC_RATE_SQL)
    details = read_current(spark, f"{out}/breaches")
    failed = spc_ooc.weekly_ooc_failed_charts(read_table(spark, root, "spc_extract"))
    assert details.count() == failed.count()
    latest = duck.execute(f"select max(ww) from ({spc_ooc.WEEKLY_OOC_RATE_SQL})").fetchall()[0][0]
    assert all(r.report_time.startswith(latest + " ") for r in details.select("report_time").distinct().collect())


def test_weekly_job_area_filter(spark, root, scratch):
    out = os.path.join(scratch, "weekly_area")
    series = spc_ooc.weekly_spc_ooc_job(spark, root, out, areas=["LITHO"])
    assert {r.area for r in series.select("area").distinct().collect()} == {"LITHO"}


def test_merge_replaces_restated_weeks(spark, root, scratch):
    extract = read_table(spark, root, "spc_extract")
    base = os.path.join(scratch, "merged")
    d1 = extract.where(F.col("ww") <= "2025-52")
    d2 = extract.where(F.col("ww") >= "2025-45")
    spc_ooc.merge_rate_delivery(d1, base)
    merged = spc_ooc.merge_rate_delivery(d2, base)
    again = spc_ooc.merge_rate_delivery(d2, base)
    want = spc_ooc.rates_of_delivery(d2).unionByName(
        spc_ooc.rates_of_delivery(d1).where(F.col("ww") < "2025-45")
    )
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in want.collect()])
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in want.collect()])


def test_param_drift_job_labels_and_run_record(spark, root, duck, scratch):
    out = os.path.join(scratch, "drift")
    rows = drift.param_drift_job(spark, root, out)
    check_against_sql(rows, duck, drift.PARAM_DRIFT_JOB_SQL)
    run = spark.read.json(current_path(spark, f"{out}/run")).first()
    assert run.as_of == "2026-01-29" and run.weeks[0] == "2026-04" and len(run.weeks) == 10
    none = drift.param_drift_job(spark, root, os.path.join(scratch, "drift_none"), designs=["NO_SUCH"])
    assert none.count() == 0


def test_keyed_files_align_columns(spark, root, scratch):
    wide = read_table(spark, root, "wafer_params")
    base = os.path.join(scratch, "by_design")
    for design in ["DX41", "DQ17"]:
        part = wide.where(F.col("design_id") == design)
        cols = [c for c in part.columns if not c.startswith("r") or part.where(F.col(c).isNotNull()).limit(1).count()]
        write_keyed_file(part.select(*cols), base, "design_id", design)
    back = read_keyed_files(spark, base, "design_id", wide.columns)
    want = wide.where(F.col("design_id").isin("DX41", "DQ17"))
    assert back.columns == wide.columns
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])


def test_codec_round_trip_and_refusal(spark, root):
    out = cells.decode_serialized_cells_from_tables(spark, root)
    eq = read_table(spark, root, "equipment")
    assert out.where(F.size("decode_errors") > 0).count() == 0
    assert_same_rows([tuple(r) for r in out.drop("decode_errors").collect()], [tuple(r) for r in eq.collect()])

    class Evil:
        def __reduce__(self):
            return (os.getcwd, ())

    # Made-up hostile cell: a pickle that would call a function when loaded.
    bad = spark.createDataFrame([(pickle.dumps(Evil()),), (pickle.dumps("ok"),), (b"",), (None,)], "c binary")
    got = decode_cells(bad, {"c": T.StringType()}).collect()
    assert got[0].c is None and got[0].decode_errors and "refused" in got[0].decode_errors[0]
    assert got[1].c == "ok" and got[1].decode_errors == []
    assert got[2].c is None and got[3].c is None
    wrong = decode_cells(encode_cells(spark.createDataFrame([("x",)], "c string"), ["c"]), {"c": T.LongType()})
    assert wrong.first().c is None and wrong.first().decode_errors


def test_html_fragments_escape_values(spark, root):
    frags = spc_ooc.html_report_tables_from_tables(spark, root)
    heads = frags.where("part = 0").collect()
    assert all(r.html.startswith("<table><tr><th>") for r in heads)
    assert frags.where("part = 2").count() == len(heads)
    areas = {r.area for r in spc_ooc.weekly_ooc_failed_charts(read_table(spark, root, "spc_extract")).collect()}
    assert {r.area for r in heads} == areas
    from waferline.operators.html import html_table_rows

    # Made-up row with markup characters in its values.
    df = spark.createDataFrame([("k", "<b>&'\"", None)], "key string, a string, b string")
    body = html_table_rows(df, ["key"], ["a", "b"]).where("part = 1").first()
    assert body.html == "<tr><td>&lt;b&gt;&amp;&#x27;&quot;</td><td></td></tr>"


def test_named_query_binds_parameters(spark, root):
    from waferline.plans import loadport

    rows = named.named_query_example(spark, root)
    assert rows.count() == loadport.loadport_transits_from_tables(spark, root).count()
    with pytest.raises(KeyError):
        named.run_named_query(spark, root, "drop_tables")
    with pytest.raises(ValueError):
        named.run_named_query(spark, root, "lot_step_status", lot_ids=["X"], color="red")
    with pytest.raises(ValueError):
        named.run_named_query(spark, root, "lot_step_status")
    odd = named.run_named_query(spark, root, "lot_spc_violations", lot_ids=["ZZ000001.1' OR '1'='1"])
    assert odd.count() == 0


def test_lead_lot_job_reads_watch_list_copy(spark, root, scratch):
    watch_path = os.path.join(scratch, "watch")
    steps = read_table(spark, root, "route_steps").select(F.rtrim("step_name").alias("meas_step")).distinct()
    lots_df = spark.createDataFrame([(x,) for x in lots.LEAD_LOTS], "lot_id string")
    lots_df.crossJoin(steps).where(lots.step_is_measurement(F.col("meas_step"), None)).write.parquet(watch_path)
    out = os.path.join(scratch, "lead")
    report = lots.lead_lot_report_job(spark, root, watch_path, out)
    want = lots.lead_lot_status_from_tables(spark, root)
    assert [tuple(r) for r in report.collect()] == [tuple(r) for r in want.collect()] or \
        sorted(map(str, report.collect())) == sorted(map(str, want.collect()))
    assert read_current(spark, f"{out}/watchlist").count() == spark.read.parquet(watch_path).count()


def test_keyed_csv_files_align_differing_headers(spark, scratch):
    from waferline.sources.files import read_keyed_csv_files

    # Made-up measurement files of two designs with different register columns.
    a, b = os.path.join(scratch, "D1.csv"), os.path.join(scratch, "D2.csv")
    open(a, "wb").write(b"lot,TEST 2::W::(00101) R:Ohm(MEDIAN)\r\nL1,1.5\r\nL2,NaN\r\n")
    open(b, "wb").write(b"lot,TEST 2::W::(00102) C:F(MEDIAN)\r\nL3,2.5\r\n")
    df = read_keyed_csv_files(spark, {"D1": a, "D2": b}, "design_id")
    r1, r2 = "TEST 2::W::(00101) R:Ohm(MEDIAN)", "TEST 2::W::(00102) C:F(MEDIAN)"
    picked = df.select("design_id", "lot", F.col(f"`{r1}`"), F.col(f"`{r2}`"))
    rows = sorted((tuple(r) for r in picked.collect()), key=str)
    assert rows == sorted([("D1", "L1", "1.5", None), ("D1", "L2", None, None), ("D2", "L3", None, "2.5")], key=str)


def test_sql_templates_bind_values(spark, root):
    from waferline.plans import loadport

    params = dict(site="FAB_A", tools=list(loadport.DEFAULT_REQUEST["tools"]), start="2025-10-01", end="2025-12-30",
                  entrances=["LP1", "LP2"], exits=["LP3", "LP4"])
    got = named.run_sql_template(spark, root, "loadport_transits", **params)
    want = loadport.loadport_transits_from_tables(spark, root)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    # A value with quotes is matched literally, never read as SQL.
    odd = named.run_sql_template(spark, root, "lot_spc_violations", lot_ids=["x' or '1'='1"], meas_steps=["INSP"])
    assert odd.count() == 0
    with pytest.raises(ValueError):
        named.run_sql_template(spark, root, "lot_spc_violations", lot_ids=["A"])
