"""Equipment fault detection: the daily fault report and fault-load summaries.

The report takes its tool list from the equipment table and uses it to scope fault events
from another source. The list is applied as a semi join (never pasted into query text), so
ids with quotes or commas match literally and an empty list simply gives no rows. Recent
faults are a small slice of the fault table; they are joined to the run context by
``hist_oid`` and the adaptive planner broadcasts whichever side turns out small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table, table_path
from ..functions.stats import delay_seconds
from ..functions.text import rfc3986_encode, unpadded
from ..functions.weeks import as_date
from ..operators.joins import join_small
from ..session import shared_path
from ..sources.json import json_records, write_json_lines
from ..sources.versioned import publish, publish_and_read

# Scope of the fault report: one facility and area (8-byte object ids, hex) and tool types.
DEFAULT_FACILITY = "7A11C0DE0000F001"
DEFAULT_AREA = "2B0A105E11AA0B77"
DEFAULT_TYPES = ("RAPID_ANNEAL_X", "STEAM_OX_CHM", "PLASMA_NITRIDE_CHM", "VERT_FURNACE_OX", "ATOMIC_LAYER_OX")
DEFAULT_AS_OF = "2026-01-12"
DEFAULT_LOOKBACK_DAYS = 7
REPEAT_LOOKBACK_DAYS = 30
TREND_BASE_URL = "http://trend.invalid/fdc/trend"
TREND_LAST_DAYS = 7
KNOWN_SITES = ("FAB_A", "FAB_B")
LATE_AFTER_SECONDS = 3600

VIOLATION_COLUMNS = (
    "instance_id", "sample_id", "hist_oid", "run_tool_id", "run_id", "lot_id", "design_id", "tool_name",
    "route_step", "process_name", "recipe_name", "collection_name", "context_group", "analysis_window",
    "data_item", "statistic", "action_ts",
)
REPORT_COLUMNS = (
    "lot_id", "design_id", "tool_name", "recipe_name", "analysis_window", "data_item", "statistic", "link",
    "action_ts", "snapshot_name", "caption",
)


def since(as_of: str | dt.date, days: int) -> Column:
    """Midnight of ``as_of - days`` as a ``timestamp_ntz`` literal."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return F.lit(start.isoformat()).cast("date").cast("timestamp_ntz")


# ---------------------------------------------------------------------------------------
# tool list and fault violations


def active_equipment(
    equipment: DataFrame,
    facility_hex: str = DEFAULT_FACILITY,
    area_hex: str = DEFAULT_AREA,
    types: Sequence[str] = DEFAULT_TYPES,
    ordered: bool = True,
) -> DataFrame:
    """Ids of active tools of the given types in one facility and area (no deduplication)."""
    rows = equipment.where(
        (F.col("equip_status") == "ACTIVE")
        & (F.col("facility_oid") == F.unhex(F.lit(facility_hex)))
        & (F.col("area_oid") == F.unhex(F.lit(area_hex)))
        & unpadded("equip_type").isin(list(types))
    )
    if ordered:
        rows = rows.orderBy("equip_type", "equip_id")
    return rows.select(unpadded("equip_id").alias("tool_id"))


def fault_violations(
    fault_events: DataFrame,
    fdc_actions: DataFrame,
    tools: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ordered: bool = True,
    distinct: bool = True,
) -> DataFrame:
    """Recent faults on the listed tools with their run context and logged actions.

    ``tools`` is a frame with a ``tool_id`` column. Faults with ``action_ts`` at or after
    midnight of ``as_of - lookback_days`` are kept (no upper bound); faults without a run
    drop out. Rows are distinct and, if ``ordered``, newest first.
    """
    tool_keys = tools.select(F.col("tool_id").alias("tool_key")).distinct()
    recent = fault_events.where(F.col("action_ts") >= since(as_of, lookback_days)).withColumn(
        "tool_key", unpadded("tool_id")
    )
    # The tool list is checked for size and broadcast (also as the static side of a stream).
    recent = join_small(recent, tool_keys, "tool_key", "left_semi").drop("tool_key")
    joined = recent.select(
        "instance_id", "sample_id", "hist_oid", "lot_id", "design_id", "data_item", "action_ts"
    ).join(
        fdc_actions.select(
            "hist_oid", "run_tool_id", "run_id", "tool_name", "route_step", "process_name", "recipe_name",
            "collection_name", "context_group", "analysis_window", "statistic",
        ),
        "hist_oid",
    )
    rows = joined.select(*VIOLATION_COLUMNS)
    if distinct:
        rows = rows.distinct()
    return rows.orderBy(F.desc("action_ts")) if ordered else rows


def trend_link(base_url: str = TREND_BASE_URL, last_days: int = TREND_LAST_DAYS) -> Column:
    """Trend-chart URL of a fault row; every parameter is strictly percent-encoded."""
    params = (
        ("tool_name", "tool_name"), ("collection_name", "collection_name"), ("context_group", "context_group"),
        ("window", "analysis_window"), ("dataitem", "data_item"), ("statistics", "statistic"),
    )
    parts: list[Column] = [F.lit(base_url)]
    for i, (name, col) in enumerate(params):
        parts += [F.lit(("?" if i == 0 else "&") + name + "="), rfc3986_encode(col)]
    parts.append(F.lit(f"&last_days={last_days}"))
    return F.concat(*parts)


def _joined_parts(sep: str) -> Column:
    names = ("lot_id", "tool_name", "analysis_window", "data_item", "statistic")
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in names])


def fault_violation_report(violations: DataFrame, base_url: str = TREND_BASE_URL) -> DataFrame:
    """Report rows with trend link, snapshot file name and caption, sorted by tool."""
    return _report_rows(violations, base_url).orderBy(*report_order()).select(*REPORT_COLUMNS)


def report_order() -> list[Column]:
    """Report order: by tool, newest first, then by fault instance."""
    return [F.col("tool_name"), F.desc("action_ts"), F.col("instance_id")]


def _report_rows(violations: DataFrame, base_url: str) -> DataFrame:
    return violations.select(
        "lot_id", "design_id", "tool_name", "recipe_name", "analysis_window", "data_item", "statistic",
        trend_link(base_url).alias("link"),
        "action_ts",
        F.concat(_joined_parts("_"), F.lit(".png")).alias("snapshot_name"),
        _joined_parts(" ").alias("caption"),
        "instance_id",
    )


def as_json_records(rows: DataFrame) -> DataFrame:
    """Fault rows as JSON object texts (see ``sources.json``)."""
    return json_records(rows)


def fault_counts_by_tool_day(fault_events: DataFrame) -> DataFrame:
    """Distinct faults, lots and data items per site, tool and day.

    A fault instance has one lot and data item, so faults are first counted per (lot, item)
    and summed; the two remaining distinct counts then run on that reduced table.
    """
    per_pair = fault_events.groupBy(
        "fab", unpadded("tool_id").alias("tool_id"), F.to_date("action_ts").alias("day"), "lot_id", "data_item"
    ).agg(F.count_distinct("instance_id").alias("faults"))
    return per_pair.groupBy("fab", "tool_id", "day").agg(
        F.sum("faults").cast("bigint").alias("faults"),
        F.count_distinct("lot_id").alias("lots"),
        F.count_distinct("data_item").alias("data_items"),
    )


def repeat_fault_lots(
    fault_events: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, lookback_days: int = REPEAT_LOOKBACK_DAYS
) -> DataFrame:
    """Lots with recent faults on two or more tools, with the sorted tool list.

    A fault instance belongs to one lot and tool, so faults per lot are summed from distinct
    instances per (lot, tool); the per-lot tool list is bounded by the number of tools.
    """
    recent = fault_events.where(F.col("action_ts") >= since(as_of, lookback_days))
    per_tool = recent.groupBy("lot_id", "tool_id").agg(F.count_distinct("instance_id").alias("faults"))
    per_lot = per_tool.groupBy("lot_id").agg(
        F.count("tool_id").alias("tools"),
        F.sum("faults").cast("bigint").alias("faults"),
        F.array_join(F.array_sort(F.collect_list("tool_id")), ",").alias("tool_list"),
    )
    return per_lot.where(F.col("tools") >= 2)


def fault_step_hotspots(fault_events: DataFrame, lot_hist: DataFrame, route_steps: DataFrame) -> DataFrame:
    """Fault load per process step and data item: faults, passages hit and faults per passage.

    Faults reach their step through the lot-history passage they point to (faults pointing
    nowhere are left out); the denominator is every passage of the step. Both sides are
    reduced to per-step counts before they meet.
    """
    steps = route_steps.select("route_step_oid", unpadded("step_name").alias("step_name"))
    passage_steps = lot_hist.select("hist_oid", "route_step_oid").dropDuplicates(["hist_oid"]).join(
        steps, "route_step_oid"
    )
    per_step = passage_steps.groupBy("step_name").agg(F.count("*").alias("passages"))
    faults = fault_events.select("instance_id", "hist_oid", "data_item").dropDuplicates(["instance_id"])
    hits = faults.join(passage_steps.select("hist_oid", "step_name"), "hist_oid").groupBy("step_name", "data_item").agg(
        F.count("*").alias("faults"), F.count_distinct("hist_oid").alias("passages_hit")
    )
    return hits.join(per_step, "step_name").select(
        "step_name", "data_item", "faults", "passages_hit", "passages",
        (F.col("faults") / F.col("passages")).alias("faults_per_passage"),
    )


def lot_excursion_timeline(
    fault_events: DataFrame, spc_viol: DataFrame, lot_hist: DataFrame, route_steps: DataFrame
) -> DataFrame:
    """Per lot, equipment faults and SPC violations in time order, each with its step.

    Faults (one row per fault instance) take their step from the lot-history passage they
    point to (null when it points nowhere) and name their tool and data item; violations
    (one row per sample, type, parameter and date) name their measurement step and
    parameter. Both sources are projected to one shape and unioned; ordered by lot and time.
    """
    steps = route_steps.select("route_step_oid", unpadded("step_name").alias("step_name"))
    passage_steps = lot_hist.select("hist_oid", "route_step_oid").dropDuplicates(["hist_oid"]).join(
        steps, "route_step_oid"
    ).select("hist_oid", "step_name")
    faults = fault_events.dropDuplicates(["instance_id"]).join(passage_steps, "hist_oid", "left").select(
        unpadded("lot_id").alias("lot_id"), F.col("action_ts").alias("event_ts"), F.lit("FAULT").alias("kind"),
        "step_name", unpadded("tool_id").alias("tool_id"), F.col("data_item").alias("detail"),
    )
    viol = spc_viol.where(F.col("sample_date").isNotNull()).select(
        unpadded("lot_id").alias("lot_id"), F.col("sample_date").alias("event_ts"), F.lit("SPC").alias("kind"),
        unpadded("meas_step").alias("step_name"), F.lit(None).cast("string").alias("tool_id"),
        F.concat(F.col("parameter_name"), F.lit(":"),
                 F.coalesce(F.col("viol_type"), F.col("viol_type_id").cast("string"))).alias("detail"),
        "sample_id", "viol_type_id",
    ).dropDuplicates(["lot_id", "event_ts", "step_name", "detail", "sample_id", "viol_type_id"]).drop(
        "sample_id", "viol_type_id"
    )
    return faults.unionByName(viol).orderBy("lot_id", "event_ts", "kind", "detail")


def fault_late_audit(fault_events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Faults per site and day, how many reached the report late, and the worst delay."""
    per_fault = fault_events.groupBy("fab", F.to_date("action_ts").alias("day"), "instance_id").agg(
        F.max(delay_seconds("action_ts", "loaded_ts")).alias("delay")
    )
    return per_fault.groupBy("fab", "day").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") > late_after).alias("late_events"),
        F.max("delay").alias("max_delay_s"),
    )


# ---------------------------------------------------------------------------------------
# site routing


def route_site(site: str, known: Sequence[str] = KNOWN_SITES) -> str:
    """The canonical site code of a requester's site; unknown sites raise ``ValueError``."""
    code = (site or "").upper()
    if code not in known:
        raise ValueError(f"unknown site {site!r}; known sites are {', '.join(known)}")
    return code


def site_fault_events(spark: SparkSession, sources: Mapping[str, str], site: str) -> DataFrame:
    """Read the fault source of one site (``sources`` maps site code to table path)."""
    code = route_site(site, tuple(sources))
    return spark.read.parquet(sources[code]).where(F.col("fab") == code)


# ---------------------------------------------------------------------------------------
# entry points over a folder of tables


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "equipment"),
        read_table(spark, root, "fault_events"),
        read_table(spark, root, "fdc_actions"),
    )


def active_equipment_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return active_equipment(read_table(spark, root, "equipment"))


def fault_violations_from_tables(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    equipment, faults, actions = _tables(spark, root)
    return fault_violations(faults, actions, active_equipment(equipment, ordered=False), as_of, lookback_days)


def fault_violation_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    equipment, faults, actions = _tables(spark, root)
    tools = active_equipment(equipment, ordered=False)
    return fault_violation_report(fault_violations(faults, actions, tools, ordered=False))


def fault_violations_json_from_tables(spark: SparkSession, root: str) -> DataFrame:
    equipment, faults, actions = _tables(spark, root)
    tools = active_equipment(equipment, ordered=False)
    return as_json_records(fault_violations(faults, actions, tools, ordered=False))


def fault_counts_by_tool_day_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return fault_counts_by_tool_day(read_table(spark, root, "fault_events"))


def repeat_fault_lots_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return repeat_fault_lots(read_table(spark, root, "fault_events"))


def fault_step_hotspots_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return fault_step_hotspots(
        read_table(spark, root, "fault_events"), read_table(spark, root, "lot_hist"), read_table(spark, root, "route_steps")
    )


def lot_excursion_timeline_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_excursion_timeline(*[read_table(spark, root, t) for t in
                                    ("fault_events", "spc_viol", "lot_hist", "route_steps")])


def fault_late_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return fault_late_audit(read_table(spark, root, "fault_events"))


def site_routed_fault_events_from_tables(spark: SparkSession, root: str, site: str = "FAB_A") -> DataFrame:
    """Both sites' sources are the one fault table here; each read keeps its own site."""
    path = table_path(root, "fault_events")
    return site_fault_events(spark, {code: path for code in KNOWN_SITES}, site)


def fault_report_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    base_url: str = TREND_BASE_URL,
) -> DataFrame:
    """The daily fault report: tool list from equipment, scoped faults, report rows.

    Publishes new versions of ``out/report`` (Parquet) and ``out/json`` (one JSON object per
    line), which replace earlier runs as the current outputs, and returns the report rows in
    report order.
    """
    out = out or shared_path(spark, "fault_report", root)
    equipment, faults, actions = _tables(spark, root)
    tools = active_equipment(equipment, ordered=False)
    violations = fault_violations(faults, actions, tools, as_of, lookback_days, ordered=False)
    # The instance id is kept in the written table as the row key and final sort key.
    written = publish_and_read(_report_rows(violations, base_url), f"{out}/report")
    publish(written.select(*REPORT_COLUMNS), f"{out}/json", write_json_lines)
    return written.orderBy(*report_order()).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB) with the default parameters

ACTIVE_EQUIPMENT_SQL = """select rtrim(equip_id) as tool_id from equipment
where equip_status = 'ACTIVE' and facility_oid = unhex('7A11C0DE0000F001') and area_oid = unhex('2B0A105E11AA0B77')
  and rtrim(equip_type) in ('RAPID_ANNEAL_X', 'STEAM_OX_CHM', 'PLASMA_NITRIDE_CHM', 'VERT_FURNACE_OX', 'ATOMIC_LAYER_OX')
order by equip_type, equip_id"""

FAULT_VIOLATIONS_SQL = f"""with tools as ({ACTIVE_EQUIPMENT_SQL}),
f as (select * from fault_events where action_ts >= timestamp '2026-01-05 00:00:00'
  and rtrim(tool_id) in (select tool_id from tools))
select distinct f.instance_id, f.sample_id, f.hist_oid, a.run_tool_id, a.run_id, f.lot_id, f.design_id, a.tool_name,
  a.route_step, a.process_name, a.recipe_name, a.collection_name, a.context_group, a.analysis_window, f.data_item,
  a.statistic, f.action_ts
from f join fdc_actions a on a.hist_oid = f.hist_oid"""

FAULT_VIOLATION_REPORT_SQL = f"""with v as ({FAULT_VIOLATIONS_SQL})
select lot_id, design_id, tool_name, recipe_name, analysis_window, data_item, statistic,
  'http://trend.invalid/fdc/trend?tool_name=' || url_encode(coalesce(tool_name, ''))
    || '&collection_name=' || url_encode(coalesce(collection_name, ''))
    || '&context_group=' || url_encode(coalesce(context_group, ''))
    || '&window=' || url_encode(coalesce(analysis_window, ''))
    || '&dataitem=' || url_encode(coalesce(data_item, ''))
    || '&statistics=' || url_encode(coalesce(statistic, '')) || '&last_days=7' as link,
  action_ts,
  concat_ws('_', coalesce(lot_id, ''), coalesce(tool_name, ''), coalesce(analysis_window, ''),
    coalesce(data_item, ''), coalesce(statistic, '')) || '.png' as snapshot_name,
  concat_ws(' ', coalesce(lot_id, ''), coalesce(tool_name, ''), coalesce(analysis_window, ''),
    coalesce(data_item, ''), coalesce(statistic, '')) as caption
from v"""

FAULT_COUNTS_BY_TOOL_DAY_SQL = """select fab, rtrim(tool_id) as tool_id, cast(action_ts as date) as day,
  count(distinct instance_id) as faults, count(distinct lot_id) as lots, count(distinct data_item) as data_items
from fault_events group by fab, rtrim(tool_id), cast(action_ts as date)"""

REPEAT_FAULT_LOTS_SQL = """select lot_id, count(distinct tool_id) as tools, count(distinct instance_id) as faults,
  string_agg(distinct tool_id, ',' order by tool_id) as tool_list
from fault_events where action_ts >= timestamp '2025-12-13 00:00:00'
group by lot_id having count(distinct tool_id) >= 2"""

FAULT_STEP_HOTSPOTS_SQL = """with ps as (
  select distinct h.hist_oid, rtrim(r.step_name) as step_name
  from lot_hist h join route_steps r on r.route_step_oid = h.route_step_oid),
n as (select step_name, count(*) as passages from ps group by step_name),
f as (select distinct instance_id, hist_oid, data_item from fault_events),
hits as (
  select ps.step_name, f.data_item, count(distinct f.instance_id) as faults, count(distinct f.hist_oid) as passages_hit
  from f join ps on ps.hist_oid = f.hist_oid group by ps.step_name, f.data_item)
select hits.step_name, hits.data_item, hits.faults, hits.passages_hit, n.passages,
  hits.faults / n.passages as faults_per_passage
from hits join n on n.step_name = hits.step_name"""

LOT_EXCURSION_TIMELINE_SQL = """with ps as (
  select distinct h.hist_oid, rtrim(r.step_name) as step_name
  from lot_hist h join route_steps r on r.route_step_oid = h.route_step_oid),
f as (select distinct instance_id, hist_oid, lot_id, tool_id, data_item, action_ts from fault_events),
v as (
  select distinct rtrim(lot_id) as lot_id, sample_date as event_ts, 'SPC' as kind, rtrim(meas_step) as step_name,
    null::varchar as tool_id, parameter_name || ':' || coalesce(viol_type, cast(viol_type_id as varchar)) as detail,
    sample_id, viol_type_id
  from spc_viol where sample_date is not null)
select rtrim(f.lot_id) as lot_id, f.action_ts as event_ts, 'FAULT' as kind, ps.step_name, rtrim(f.tool_id) as tool_id,
  f.data_item as detail
from f left join ps on ps.hist_oid = f.hist_oid
union all
select lot_id, event_ts, kind, step_name, tool_id, detail from v"""

FAULT_LATE_AUDIT_SQL = """with e as (select distinct instance_id, fab, action_ts, loaded_ts from fault_events),
d as (select *, epoch_us(loaded_ts) - epoch_us(action_ts) as us from e),
d2 as (select *, case when us >= 0 then us // 1000000 else -((-us) // 1000000) end as delay from d)
select fab, cast(action_ts as date) as day, count(*) as events, count(*) filter (where delay > 3600) as late_events,
  max(delay) as max_delay_s
from d2 group by fab, cast(action_ts as date)"""

SITE_ROUTED_FAULT_EVENTS_SQL = "select * from fault_events where fab = 'FAB_A'"
