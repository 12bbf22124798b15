"""Tracing excursions across sources: lots to hold, suspect tools, and broken links between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..functions.text import unpadded
from ..functions.weeks import first_day_of_week, work_week
from ..session import shared_path
from ..sources.versioned import publish_and_read
from .lots import lot_current_position, step_is_measurement, trimmed_steps
from .spc_ooc import complete_rows, latest_week, latest_week_breaches


def breach_hold_list(
    extract: DataFrame, equip_events: DataFrame, lot_status: DataFrame, route_steps: DataFrame
) -> DataFrame:
    """Lots that ran on the tools behind the latest week's chart breaches, and where they are now.

    Suspect tools are those of out-of-control samples in breached chart groups. Their events of
    the same week name the lots; repeated rows change nothing.
    """
    rows = complete_rows(extract)
    latest = latest_week(rows)
    group = ["fab", "area", "design_id", "chart_type"]
    breached = latest_week_breaches(extract).select(*group).distinct()
    suspects = (
        rows.where((F.col("ww") == latest) & (F.col("ooc_count") > 0)).join(breached, group, "left_semi")
        .groupBy("fab", F.col("process_tool").alias("equip_id")).agg(F.count_distinct("chart_id").alias("charts"))
    )
    # The start of the latest week reaches the scan, and other tools' events go before any shuffle.
    # (Spark would merge a second maximum with the one above, and then not push it down.)
    newest = rows.select("ww").orderBy(F.desc("ww")).limit(1)
    start = newest.select(first_day_of_week("ww").cast("timestamp_ntz")).scalar()
    events = equip_events.where((F.col("event_ts") >= start) & (work_week("event_ts") == latest)).select(
        "fab", F.col("parent_equip_id").alias("equip_id"), unpadded("lot_id").alias("lot_id"), "substrate_id", "event_ts"
    ).join(suspects.select("fab", "equip_id"), ["fab", "equip_id"], "left_semi")
    # One row per wafer first, so a busy tool's events are summed before they meet.
    wafers = events.groupBy("fab", "equip_id", "lot_id", "substrate_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    held = wafers.groupBy("fab", "equip_id", "lot_id").agg(
        F.count("substrate_id").alias("wafers"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    position = lot_current_position(lot_status, route_steps).select(unpadded("lot_id").alias("lot_id"), "current_step")
    return held.join(suspects, ["fab", "equip_id"]).join(position, "lot_id", "left").select(
        "fab", "equip_id", "lot_id", "wafers", "first_ts", "last_ts", "charts", "current_step"
    )


def tool_commonality(lot_hist: DataFrame, route_steps: DataFrame, spc_viol: DataFrame) -> DataFrame:
    """Per measurement step and tool, how much more often lots with SPC violations had run on the
    tool beforehand than measured lots in general (``lift``)."""
    hist = lot_hist.select(unpadded("lot_id").alias("lot_id"), "route_step_oid", "equip_id", "tracked_in")
    steps = trimmed_steps(route_steps).where(step_is_measurement(F.col("step_name"), None))
    measured = (
        hist.join(steps.select("route_step_oid", F.col("step_name").alias("meas_step")), "route_step_oid")
        .groupBy("lot_id", "meas_step").agg(F.min("tracked_in").alias("measured_ts"))
    )
    bad = spc_viol.select(unpadded("lot_id").alias("lot_id"), unpadded("meas_step").alias("meas_step")).distinct()
    measured = measured.join(bad.withColumn("bad", F.lit(1)), ["lot_id", "meas_step"], "left")
    totals = measured.groupBy("meas_step").agg(F.count("*").alias("step_lots"), F.count("bad").alias("step_bad_lots"))
    # A tool is upstream when the lot's first passage on it came before the measurement.
    first_use = hist.where("equip_id is not null").groupBy("lot_id", "equip_id").agg(F.min("tracked_in").alias("first_ts"))
    per_tool = (
        measured.join(first_use, "lot_id").where("first_ts < measured_ts")
        .groupBy("meas_step", "equip_id").agg(F.count("*").alias("lots"), F.count("bad").alias("bad_lots"))
    )
    share = F.col("bad_lots") / F.col("lots")
    return per_tool.join(totals, "meas_step").select(
        "meas_step", "equip_id", "lots", "bad_lots", "step_lots", "step_bad_lots",
        F.try_divide(share, F.col("step_bad_lots") / F.col("step_lots")).alias("lift"),
    )


# Table and column of each link, then the table and column that it points to.
LINKS = (
    ("lot_status", "route_step_oid", "route_steps", "route_step_oid"),
    ("lot_hist", "route_step_oid", "route_steps", "route_step_oid"),
    ("lot_hist", "lot_id", "lot_status", "lot_id"),
    ("lot_hist", "equip_id", "equipment", "equip_id"),
    ("equip_events", "parent_equip_id", "equipment", "equip_id"),
    ("equip_events", "lot_id", "lot_status", "lot_id"),
    ("spc_viol", "lot_id", "lot_status", "lot_id"),
    ("fault_events", "tool_id", "equipment", "equip_id"),
    ("fault_events", "hist_oid", "lot_hist", "hist_oid"),
    ("fault_events", "hist_oid", "fdc_actions", "hist_oid"),
)


def _keys(table: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """``name`` and ``key`` for each name's column of one table, which is read once.

    ``columns`` gives the names under which a column's values are wanted.
    """
    kinds = dict(table.dtypes)
    text = lambda c: unpadded(c) if kinds[c] == "string" else F.col(c).cast("string")
    entries = [F.struct(F.array(*map(F.lit, names)).alias("names"), text(c).alias("key")) for c, names in columns.items()]
    counted = table.select(F.inline(F.array(*entries))).groupBy("names", "key").agg(F.count("*").alias("n"))
    return counted.select(F.explode("names").alias("name"), "key", "n")


def report_link_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows each join between the source tables would silently lose.

    Each table is read once for all its links and once for all links that point to it.
    """
    sources, targets = {}, {}
    for table, column, target, to in LINKS:
        sources.setdefault(table, {}).setdefault(column, []).append(f"{table}.{column} > {target}")
        targets.setdefault(target, {}).setdefault(to, []).append(f"{table}.{column} > {target}")
    gather = lambda of: reduce(DataFrame.unionByName, [_keys(tables[table], columns) for table, columns in of.items()])
    known = gather(targets).where("key is not null").select("name", "key", F.lit(True).alias("known"))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    total = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    counts = gather(sources).join(known, ["name", "key"], "left").groupBy("name").agg(
        F.sum("n").alias("total_rows"), total(F.col("key").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
    )
    # A table without rows has no counts, but its links are reported all the same.
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(f"{table}.{column} > {target}",) for table, column, target, _ in LINKS], "name string")
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_rows", "null_rows", "orphan_rows", "orphan_keys")]
    return names.join(counts, "name", "left").select(F.col("name").alias("link"), *counted)


def breach_hold_list_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the hold list as the current version under ``out`` and return it."""
    tables = [read_table(spark, root, n) for n in ("spc_extract", "equip_events", "lot_status", "route_steps")]
    return publish_and_read(breach_hold_list(*tables), out or shared_path(spark, "breach_hold_list", root))


def tool_commonality_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return tool_commonality(*[read_table(spark, root, n) for n in ("lot_hist", "route_steps", "spc_viol")])


def report_link_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return report_link_audit({n: read_table(spark, root, n) for link in LINKS for n in (link[0], link[2])})


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB)

TOOL_COMMONALITY_SQL = """with h as (
  select rtrim(lot_id) as lot_id, route_step_oid, equip_id, tracked_in from lot_hist),
m as (
  select h.lot_id, rtrim(r.step_name) as meas_step, min(tracked_in) as t
  from h join route_steps r using (route_step_oid)
  where r.step_name like 'INSP%' or r.step_name like 'REVIEW%' group by all),
b as (
  select m.*, exists (select 1 from spc_viol v where rtrim(v.lot_id) = m.lot_id and rtrim(v.meas_step) = m.meas_step) as bad
  from m),
s as (select meas_step, count(*) as step_lots, count(*) filter (bad) as step_bad_lots from b group by all),
u as (
  select distinct b.meas_step, h.equip_id, b.lot_id, b.bad from b join h on h.lot_id = b.lot_id and h.tracked_in < b.t
  where h.equip_id is not null),
g as (select meas_step, equip_id, count(*) as lots, count(*) filter (bad) as bad_lots from u group by all)
select meas_step, equip_id, lots, bad_lots, step_lots, step_bad_lots,
  case when step_bad_lots > 0 then (bad_lots / lots) / (step_bad_lots / step_lots) end as lift
from g join s using (meas_step)"""

REPORT_LINK_AUDIT_SQL = " union all ".join(
    f"""select '{t}.{c} > {to}' as link, count(*) as total_rows, count(*) filter (k is null) as null_rows,
  count(*) filter (k is not null and k not in (select rtrim(cast({tc} as varchar)) from {to} where {tc} is not null)) as orphan_rows,
  count(distinct k) filter (k not in (select rtrim(cast({tc} as varchar)) from {to} where {tc} is not null)) as orphan_keys
from (select rtrim(cast({c} as varchar)) as k from {t})"""
    for t, c, to, tc in LINKS
)

BREACH_HOLD_LIST_SQL = """with c as (
  select * from spc_extract where ww is not null and fab is not null and area is not null and chart_type is not null
    and chart_id is not null and design_id is not null and process_tool is not null and step is not null
    and samples is not null and ooc_count is not null and parameter is not null and ooc_type is not null),
w as (select * from c where ww = (select max(ww) from c)),
b as (
  select fab, area, design_id, chart_type from w group by all
  having (sum(samples) = 0 and sum(ooc_count) > 0) or (sum(samples) <> 0 and 100.0 * sum(ooc_count) / sum(samples)
    > case chart_type when 'CSPL' then 1.0 when 'PML' then 1.5 when 'Area' then 2.5 end)),
s as (select distinct fab, process_tool, chart_id from w semi join b using (fab, area, design_id, chart_type) where ooc_count > 0),
p as (select rtrim(l.lot_id) as lot_id, rtrim(r.step_name) as current_step from lot_status l join route_steps r using (route_step_oid))
select e.fab, e.parent_equip_id as equip_id, rtrim(e.lot_id) as lot_id, count(distinct substrate_id) as wafers,
  min(event_ts) as first_ts, max(event_ts) as last_ts, count(distinct chart_id) as charts, any_value(current_step) as current_step
from equip_events e join s on s.fab = e.fab and s.process_tool = e.parent_equip_id left join p on p.lot_id = rtrim(e.lot_id)
where strftime(cast(event_ts as date) + 3, '%G-%V') = (select max(ww) from c)
group by e.fab, e.parent_equip_id, rtrim(e.lot_id)"""
