"""Equipment events: load-port transits, tool throughput, late arrivals and feed hygiene.

``equip_events`` is the largest table; one furnace holds about a tenth of its rows. Every
aggregation here is keyed so that a hot tool is never one group that must be gathered in one
place before it shrinks: wafer-level keys (lot, substrate) come first, and per-tool totals
are sums of per-wafer partials, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..functions.stats import delay_seconds
from ..operators.joins import materialize
from ..operators.validation import FieldRules, validate_records
from ..session import shared_path
from ..sources.csv import write_ordered_csv
from ..sources.versioned import publish, publish_and_read

EVENT_COLUMNS = (
    "event_id", "fab", "parent_equip_id", "equip_id", "location_id", "step_name", "recipe",
    "design_id", "lot_id", "substrate_id", "slot_no", "event_ts", "loaded_ts",
)
TRANSIT_COLUMNS = (
    "equip_id", "parent_equip_id", "location_enter", "location_exit", "step_name", "recipe",
    "design_id", "lot_id", "substrate_id", "slot_no",
)
# Header of the exported transit file, in column order.
EXPORT_HEADER = (
    "EQUIP_ID", "PARENT_EQUIP_ID", "LOCATION_ENTER", "LOCATION_EXIT", "STEP_NAME", "RECIPE",
    "DESIGN_ID", "LotId", "WAFER_SCRIBE", "SLOT_NO",
)
LOAD_PORTS = ("LP1", "LP2", "LP3", "LP4")
CHAMBERS = ("PM1", "PM2", "PM3", "PM4")
SITES = ("FAB_A", "FAB_B")
LATE_AFTER_SECONDS = 3600

DEFAULT_REQUEST = {
    "site": "FAB_A",
    "tools": ("FRN-0131", "FRN-0103", "RTX-0110", "NIT-0124"),
    "start": "2025-10-01",
    "end": "2025-12-30",
    "entrances": ("LP1", "LP2"),
    "exits": ("LP3", "LP4"),
}


def midnight(day: str | dt.date) -> Column:
    """Midnight of a date as a ``timestamp_ntz`` literal (folds to a constant in the plan)."""
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def in_window(ts: str, start: str | dt.date, end: str | dt.date) -> Column:
    """``start 00:00 <= ts <= end 00:00``: the end day counts only at midnight."""
    return (F.col(ts) >= midnight(start)) & (F.col(ts) <= midnight(end))


# ---------------------------------------------------------------------------------------
# transits


def loadport_transits(
    events: DataFrame,
    site: str = DEFAULT_REQUEST["site"],
    tools: Sequence[str] = DEFAULT_REQUEST["tools"],
    start: str | dt.date = DEFAULT_REQUEST["start"],
    end: str | dt.date = DEFAULT_REQUEST["end"],
    entrances: Sequence[str] = DEFAULT_REQUEST["entrances"],
    exits: Sequence[str] = DEFAULT_REQUEST["exits"],
    ordered: bool = True,
) -> DataFrame:
    """Each entry port event paired with every distinct exit port of the same wafer.

    Both sides keep the site, tools and date window (all pushed into the scan). The pair is
    matched on lot and substrate only: it is not required to be in time order or on the same
    tool. Rows are distinct and, unless ``ordered`` is false, sorted by lot and slot.
    """
    base = events.where(
        (F.col("fab") == site) & F.col("parent_equip_id").isin(list(tools)) & in_window("event_ts", start, end)
    )
    entry = base.where(F.col("location_id").isin(list(entrances))).select(
        "equip_id", "parent_equip_id", F.col("location_id").alias("location_enter"), "step_name",
        "recipe", "design_id", "lot_id", "substrate_id", "slot_no",
    )
    exit_ = (
        base.where(F.col("location_id").isin(list(exits)))
        .select("lot_id", "substrate_id", F.col("location_id").alias("location_exit"))
        .distinct()
    )
    pairs = entry.join(exit_, ["lot_id", "substrate_id"]).select(*TRANSIT_COLUMNS).distinct()
    return pairs.orderBy(*transit_order()) if ordered else pairs


def transit_order() -> list[Column]:
    """Lot, then slot; a missing slot sorts last."""
    return [F.col("lot_id").asc_nulls_last(), F.col("slot_no").asc_nulls_last()]


def port_pair_counts(events: DataFrame) -> DataFrame:
    """Wafers per tool by entry port (earliest load-port event) and exit port (latest)."""
    lp = events.where(
        F.col("location_id").isin(list(LOAD_PORTS)) & F.col("lot_id").isNotNull() & F.col("substrate_id").isNotNull()
    )
    per_wafer = lp.groupBy("fab", "parent_equip_id", "lot_id", "substrate_id").agg(
        # Struct order is (time, port): ties on time go to the smallest / largest port.
        F.min(F.struct("event_ts", "location_id"))["location_id"].alias("location_enter"),
        F.max(F.struct("event_ts", "location_id"))["location_id"].alias("location_exit"),
    )
    return per_wafer.groupBy("fab", "parent_equip_id", "location_enter", "location_exit").agg(
        F.count("*").alias("wafers")
    )


def wafer_port_dwell(events: DataFrame) -> DataFrame:
    """Time wafers spend on a tool between their first and last load-port event, per tool and
    day of arrival: wafers, mean and longest dwell in hours.

    Per wafer and tool the span is a min/max aggregate (combined map-side), so repeated or
    late events change nothing and a busy tool is summed from partials.
    """
    lp = events.where(
        F.col("location_id").isin(list(LOAD_PORTS)) & F.col("lot_id").isNotNull() & F.col("substrate_id").isNotNull()
    )
    per_wafer = lp.groupBy("fab", "parent_equip_id", "lot_id", "substrate_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / F.lit(3.6e9)
    return per_wafer.groupBy("fab", "parent_equip_id", F.to_date("first_ts").alias("day")).agg(
        F.count("*").alias("wafers"), F.avg(hours).alias("mean_dwell_hours"), F.max(hours).alias("max_dwell_hours")
    )


# ---------------------------------------------------------------------------------------
# throughput


def tool_daily_wafers(events: DataFrame) -> DataFrame:
    """Exact distinct wafers, lots and events per tool and calendar day.

    Counted in three narrowing steps (wafer, lot, tool-day) instead of three distinct
    aggregates over the raw rows, so no step re-expands the input and a busy tool-day is
    only ever summed from partials.
    """
    per_wafer = events.groupBy(
        "fab", "parent_equip_id", F.to_date("event_ts").alias("day"), "lot_id", "substrate_id"
    ).agg(F.count_distinct("event_id").alias("events"))
    per_lot = per_wafer.groupBy("fab", "parent_equip_id", "day", "lot_id").agg(
        F.count("substrate_id").alias("wafers"), F.sum("events").alias("events")
    )
    return per_lot.groupBy("fab", "parent_equip_id", "day").agg(
        F.sum("wafers").cast("bigint").alias("wafers"),
        F.count("lot_id").alias("lots"),
        F.sum("events").cast("bigint").alias("events"),
    )


def daily_wafer_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the wafers per tool and day (binary, mergeable).

    Sketches can be stored and combined with ``hll_union_agg``, so a refresh only sketches
    new days. Small groups stay in the sketch's exact list mode; ``lg_config_k`` 14 gives
    about 0.8% relative error once a group is large. A wafer is hashed to one 64-bit value.
    """
    wafer = F.when(F.col("substrate_id").isNotNull(), F.xxhash64("lot_id", "substrate_id"))
    return events.groupBy("fab", "parent_equip_id", F.to_date("event_ts").alias("day")).agg(
        F.hll_sketch_agg(wafer, lg_config_k).alias("wafer_sketch")
    )


def refresh_wafer_sketches(stored: DataFrame | None, new_events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Fold newly arrived events into stored daily sketches.

    Only the new events are sketched; their sketches are merged with the stored ones of the
    same tool and day (``hll_union_agg``), so a late event of an old day still counts and a
    wafer seen in both parts counts once.
    """
    fresh = daily_wafer_sketches(new_events, lg_config_k)
    both = fresh if stored is None else stored.unionByName(fresh)
    return both.groupBy("fab", "parent_equip_id", "day").agg(
        F.hll_union_agg("wafer_sketch", True).alias("wafer_sketch")
    )


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "fab", "parent_equip_id", "day", F.hll_sketch_estimate("wafer_sketch").alias("wafers_est")
    )


def approx_tool_daily_wafers(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct wafers per tool and day from the sketches: one pass, no distinct."""
    return sketch_estimates(daily_wafer_sketches(events, lg_config_k))


# ---------------------------------------------------------------------------------------
# feed hygiene


def late_event_audit(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Late events (arrival more than ``late_after`` seconds after the event) per tool and day."""
    per_event = events.groupBy(
        "fab", "parent_equip_id", F.to_date("event_ts").alias("day"), "event_id"
    ).agg(F.max(delay_seconds("event_ts", "loaded_ts")).alias("delay"))
    late = F.col("delay") > late_after
    return (
        per_event.groupBy("fab", "parent_equip_id", "day")
        .agg(
            F.count("*").alias("events"),
            F.count_if(late).alias("late_events"),
            F.max(F.when(late, F.col("delay"))).alias("max_delay_s"),
        )
        .where(F.col("late_events") > 0)
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies of an event are identical, so any one is kept."""
    return events.dropDuplicates(["event_id"])


def dedup_equip_events(events: DataFrame, out: str) -> DataFrame:
    """Publish the de-duplicated feed as the new version of the table at ``out`` and return it."""
    return publish_and_read(dedup_events(events).select(*EVENT_COLUMNS), out)


def event_rules(
    sites: Sequence[str] = SITES, locations: Sequence[str] = (*LOAD_PORTS, *CHAMBERS), max_slot: int = 25
) -> FieldRules:
    """Field rules of the event feed."""
    return FieldRules(
        required=("event_id", "fab", "parent_equip_id", "location_id", "lot_id", "substrate_id", "slot_no", "event_ts"),
        one_of={"location_id": (tuple(locations), "location"), "fab": (tuple(sites), "fab")},
        ranges={"slot_no": (1, max_slot, "slot")},
        ordered=(("event_ts", "loaded_ts", "order"),),
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Every event with its error codes and a ``valid`` flag (no row is dropped)."""
    return validate_records(events.select(*EVENT_COLUMNS), event_rules())


def validate_equip_events(events: DataFrame, out: str) -> DataFrame:
    """Split the feed in one pass into a new published version under ``out``: its
    ``valid=true`` folder is the clean table and ``valid=false`` the quarantine with each
    row's errors. Returns all checked rows as written."""
    return publish_and_read(validate_events(events), out, partition_by="valid")


def clean_table(version: str) -> str:
    """The clean table of one published validation version."""
    return f"{version}/valid=true"


def quarantine_table(version: str) -> str:
    """The quarantine of one published validation version."""
    return f"{version}/valid=false"


def loadport_export(transits: DataFrame, out: str) -> str:
    """Publish transits as one headed CSV (CRLF, quoted only when needed) under ``out``.

    Each export is a new version folder holding one file; publishing it makes it the current
    export in place of the previous one. Returns the new folder.
    """
    header = transits.select([F.col(c).alias(h) for c, h in zip(TRANSIT_COLUMNS, EXPORT_HEADER)])
    return publish(header, out, lambda df, path: write_ordered_csv(df, path, order=["LotId", "SLOT_NO"]))


# ---------------------------------------------------------------------------------------
# entry points over a folder of tables


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "equip_events")


def loadport_transits_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return loadport_transits(_events(spark, root))


def wafer_port_dwell_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return wafer_port_dwell(_events(spark, root))


def port_pair_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return port_pair_counts(_events(spark, root))


def tool_daily_wafers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return tool_daily_wafers(_events(spark, root))


def approx_tool_daily_wafers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_tool_daily_wafers(_events(spark, root))


def late_event_audit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return late_event_audit(_events(spark, root))


def dedup_equip_events_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return dedup_equip_events(_events(spark, root), out or shared_path(spark, "dedup_equip_events", root))


def validate_equip_events_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return validate_equip_events(_events(spark, root), out or shared_path(spark, "validate_equip_events", root))


def loadport_export_job(spark: SparkSession, root: str, out: str | None = None, **request) -> DataFrame:
    """Compute the transits of a request once, export them as one CSV file and return the same rows."""
    transits = materialize(loadport_transits(_events(spark, root), **request))
    loadport_export(transits, out or shared_path(spark, "loadport_export", root))
    return transits


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB) with the default request

_BASE = """base as (
  select * from equip_events
  where fab = 'FAB_A' and parent_equip_id in ('FRN-0131', 'FRN-0103', 'RTX-0110', 'NIT-0124')
    and event_ts >= timestamp '2025-10-01 00:00:00' and event_ts <= timestamp '2025-12-30 00:00:00')"""

LOADPORT_TRANSITS_SQL = f"""with {_BASE},
e as (select * from base where location_id in ('LP1', 'LP2')),
x as (select distinct lot_id, substrate_id, location_id as location_exit from base where location_id in ('LP3', 'LP4'))
select distinct e.equip_id, e.parent_equip_id, e.location_id as location_enter, x.location_exit, e.step_name,
  e.recipe, e.design_id, e.lot_id, e.substrate_id, e.slot_no
from e join x on e.lot_id = x.lot_id and e.substrate_id = x.substrate_id"""

PORT_PAIR_COUNTS_SQL = """with lp as (
  select * from equip_events
  where location_id in ('LP1', 'LP2', 'LP3', 'LP4') and lot_id is not null and substrate_id is not null),
w as (select fab, parent_equip_id, lot_id, substrate_id, min(event_ts) as t0, max(event_ts) as t1 from lp
  group by fab, parent_equip_id, lot_id, substrate_id),
e as (select w.fab, w.parent_equip_id, w.lot_id, w.substrate_id, min(lp.location_id) as loc from w join lp
  on lp.fab = w.fab and lp.parent_equip_id = w.parent_equip_id and lp.lot_id = w.lot_id
  and lp.substrate_id = w.substrate_id and lp.event_ts = w.t0 group by all),
x as (select w.fab, w.parent_equip_id, w.lot_id, w.substrate_id, max(lp.location_id) as loc from w join lp
  on lp.fab = w.fab and lp.parent_equip_id = w.parent_equip_id and lp.lot_id = w.lot_id
  and lp.substrate_id = w.substrate_id and lp.event_ts = w.t1 group by all)
select e.fab, e.parent_equip_id, e.loc as location_enter, x.loc as location_exit, count(*) as wafers
from e join x on e.fab = x.fab and e.parent_equip_id = x.parent_equip_id and e.lot_id = x.lot_id
  and e.substrate_id = x.substrate_id
group by e.fab, e.parent_equip_id, e.loc, x.loc"""

WAFER_PORT_DWELL_SQL = """with w as (
  select fab, parent_equip_id, lot_id, substrate_id, min(event_ts) as first_ts, max(event_ts) as last_ts
  from equip_events
  where location_id in ('LP1', 'LP2', 'LP3', 'LP4') and lot_id is not null and substrate_id is not null
  group by fab, parent_equip_id, lot_id, substrate_id)
select fab, parent_equip_id, cast(first_ts as date) as day, count(*) as wafers,
  avg((epoch_us(last_ts) - epoch_us(first_ts)) / 3600000000.0) as mean_dwell_hours,
  max((epoch_us(last_ts) - epoch_us(first_ts)) / 3600000000.0) as max_dwell_hours
from w group by fab, parent_equip_id, cast(first_ts as date)"""

TOOL_DAILY_WAFERS_SQL = """select fab, parent_equip_id, cast(event_ts as date) as day,
  count(distinct case when substrate_id is not null then lot_id || chr(1) || substrate_id end) as wafers,
  count(distinct lot_id) as lots, count(distinct event_id) as events
from equip_events group by fab, parent_equip_id, cast(event_ts as date)"""

LATE_EVENT_AUDIT_SQL = """with e as (select distinct event_id, fab, parent_equip_id, event_ts, loaded_ts from equip_events),
d as (select *, epoch_us(loaded_ts) - epoch_us(event_ts) as us from e),
d2 as (select *, case when us >= 0 then us // 1000000 else -((-us) // 1000000) end as delay from d)
select fab, parent_equip_id, cast(event_ts as date) as day, count(*) as events,
  count(*) filter (where delay > 3600) as late_events, max(delay) filter (where delay > 3600) as max_delay_s
from d2 group by fab, parent_equip_id, cast(event_ts as date)
having count(*) filter (where delay > 3600) > 0"""

DEDUP_EQUIP_EVENTS_SQL = """select distinct event_id, fab, parent_equip_id, equip_id, location_id, step_name, recipe,
  design_id, lot_id, substrate_id, slot_no, event_ts, loaded_ts from equip_events"""

VALIDATE_EQUIP_EVENTS_SQL = """with v as (
  select *, list_sort(list_distinct(list_filter([
    case when event_id is null then 'missing:event_id' end,
    case when fab is null then 'missing:fab' end,
    case when parent_equip_id is null then 'missing:parent_equip_id' end,
    case when location_id is null then 'missing:location_id' end,
    case when lot_id is null then 'missing:lot_id' end,
    case when substrate_id is null then 'missing:substrate_id' end,
    case when slot_no is null then 'missing:slot_no' end,
    case when event_ts is null then 'missing:event_ts' end,
    case when location_id not in ('LP1', 'LP2', 'LP3', 'LP4', 'PM1', 'PM2', 'PM3', 'PM4') then 'location' end,
    case when slot_no < 1 or slot_no > 25 then 'slot' end,
    case when fab not in ('FAB_A', 'FAB_B') then 'fab' end,
    case when loaded_ts < event_ts then 'order' end], lambda x: x is not null))) as errors
  from equip_events)
select event_id, fab, parent_equip_id, equip_id, location_id, step_name, recipe, design_id, lot_id,
  substrate_id, slot_no, event_ts, loaded_ts, errors, len(errors) = 0 as valid from v"""
