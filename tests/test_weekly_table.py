"""Tables kept by week: updates write only the weeks that they change."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.test_plans import physical_plan
from waferline.catalog import read_table
from waferline.plans import spc_ooc, tracing
from waferline.plans.rate_changes import KEYS, publish_weekly_rates
from waferline.sources.parts import part_versions, read_parts, replace_parts
from waferline.streaming import ooc


def test_parts_are_replaced_one_by_one(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "week string, n int")
    assert read_parts(spark, scratch, rows.schema).count() == 0
    replace_parts(rows, scratch, "week", ["a", "b"])
    first = part_versions(spark, scratch)
    replace_parts(rows.where("n = 9"), scratch, "week", ["b"])
    replace_parts(rows, scratch, "week", [])
    assert part_versions(spark, scratch)["a"] == first["a"]
    assert [tuple(r) for r in read_parts(spark, scratch, rows.schema).collect()] == [("a", 1)]
    replace_parts(rows.where("n = 3"), scratch, "week", ["b"])
    assert sorted(tuple(r) for r in read_parts(spark, scratch, rows.schema).collect()) == [("a", 1), ("b", 3)]
    assert read_parts(spark, scratch, rows.schema, ["b"]).count() == 1


def test_changes_lead_from_the_old_rates_to_the_new_ones(spark, data, scratch):
    extract = read_table(spark, data[0], "spc_extract")
    new = spc_ooc.weekly_ooc_rate(extract)
    weeks = sorted(r.ww for r in new.select("ww").distinct().collect())
    one_week = extract.withColumn("samples", F.when(F.col("ww") == weeks[3], F.col("samples") + 1).otherwise(F.col("samples")))
    added = publish_weekly_rates(one_week, scratch)
    assert {r.change for r in added.select("change").distinct().collect()} == {"ADDED"}
    before = part_versions(spark, f"{scratch}/rates")
    changes = publish_weekly_rates(extract, scratch)
    assert {(r.change, r.ww) for r in changes.collect()} == {("CHANGED", weeks[3])}
    after = part_versions(spark, f"{scratch}/rates")
    assert {w for w in after if after[w] != before[w]} == {weeks[3]}
    assert_same_rows(rows_of_spark(read_parts(spark, f"{scratch}/rates", new.schema)), rows_of_spark(new))
    assert publish_weekly_rates(extract, scratch).count() == 0
    # A table that ends a week earlier loses its last week and wins one at the start of its axis.
    back = publish_weekly_rates(extract.where(F.col("ww") < weeks[-1]), scratch)
    assert {r.ww for r in back.where("change = 'REMOVED'").collect()} == {weeks[-1]}
    assert back.select(*KEYS).distinct().count() == back.count()


def test_a_stream_writes_only_the_weeks_of_a_batch(spark, root_small, scratch):
    extract = read_table(spark, root_small, "spc_extract").where("ww >= '2026-01'")
    start = lambda: ooc.start_weekly_rate_stream(spark, f"{scratch}/in", extract.schema, f"{scratch}/progress", f"{scratch}/table")
    extract.where("ww <> '2026-02'").write.parquet(f"{scratch}/in")
    start().awaitTermination()
    before = part_versions(spark, f"{scratch}/table")
    extract.where("ww = '2026-02'").write.mode("append").parquet(f"{scratch}/in")
    start().awaitTermination()
    after = part_versions(spark, f"{scratch}/table")
    assert {w for w in after if after[w] != before.get(w)} == {"2026-02"}
    # A batch that is repeated after a failure changes no sum.
    ooc.update_weeks(ooc.weekly_sums(extract).where("ww = '2026-02'"), f"{scratch}/table")
    assert_same_rows(rows_of_spark(ooc.read_weekly_rates(spark, f"{scratch}/table")), rows_of_spark(spc_ooc.weekly_ooc_rate(extract)))


def test_the_latest_week_reaches_the_scans(spark, root_small, scratch):
    tables = [read_table(spark, root_small, n) for n in ("spc_extract", "equip_events", "lot_status", "route_steps")]
    plan = physical_plan(tracing.breach_hold_list(*tables), "formatted")
    assert "GreaterThanOrEqual(event_ts,ScalarSubquery" in plan.replace(", ", ",")
    spc_ooc.weekly_spc_ooc_job(spark, root_small, scratch)
    copy = spc_ooc.read_current(spark, f"{scratch}/extract_snapshot")
    rates = spc_ooc.read_current(spark, f"{scratch}/rates")
    plan = physical_plan(spc_ooc.failed_charts_from_rates(rates, copy), "formatted")
    assert "(ww" in next(line for line in plan.splitlines() if "PartitionFilters" in line and "ww" in line)
