"""Named report queries: run one by name with bound keyword parameters.

Parameters are bound as values (list parameters as literal lists), never formatted into SQL
text, so quotes and commas in values are matched literally. An unknown query name, an unknown
parameter or a missing required parameter is an error before any data is read.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..catalog import read_table
from . import faults, loadport, lots


def _loadport_transits(spark: SparkSession, root: str, *, tools: Sequence[str], start: str, end: str,
                       entrances: Sequence[str], exits: Sequence[str], site: str = "FAB_A") -> DataFrame:
    return loadport.loadport_transits(read_table(spark, root, "equip_events"), site, tools, start, end,
                                      entrances, exits)


def _lot_step_status(spark: SparkSession, root: str, *, lot_ids: Sequence[str],
                     meas_steps: Sequence[str] | None = None) -> DataFrame:
    return lots.lot_step_status(*[read_table(spark, root, t) for t in lots.STATUS_TABLES], lot_ids, meas_steps)


def _lot_spc_violations(spark: SparkSession, root: str, *, lot_ids: Sequence[str],
                        meas_steps: Sequence[str] | None = None) -> DataFrame:
    return lots.lot_spc_violations(read_table(spark, root, "spc_viol"), lot_ids, meas_steps)


def _active_equipment(spark: SparkSession, root: str, *, facility_hex: str, area_hex: str,
                      types: Sequence[str]) -> DataFrame:
    return faults.active_equipment(read_table(spark, root, "equipment"), facility_hex, area_hex, types)


def _fault_violations(spark: SparkSession, root: str, *, as_of: str, lookback_days: int = 7,
                      tool_ids: Sequence[str] | None = None) -> DataFrame:
    equipment = read_table(spark, root, "equipment")
    if tool_ids is None:
        tools = faults.active_equipment(equipment, ordered=False)
    else:
        tools = spark.createDataFrame([(t,) for t in tool_ids], "tool_id string")
    return faults.fault_violations(read_table(spark, root, "fault_events"), read_table(spark, root, "fdc_actions"),
                                   tools, as_of, lookback_days)


NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    "loadport_transits": _loadport_transits,
    "lot_step_status": _lot_step_status,
    "lot_spc_violations": _lot_spc_violations,
    "active_equipment": _active_equipment,
    "fault_violations": _fault_violations,
}


def run_named_query(spark: SparkSession, root: str, name: str, **params) -> DataFrame:
    """Run the named query over the tables in ``root`` with keyword parameters."""
    if name not in NAMED_QUERIES:
        raise KeyError(f"unknown query {name!r}; known: {', '.join(sorted(NAMED_QUERIES))}")
    fn = NAMED_QUERIES[name]
    sig = inspect.signature(fn)
    accepted = {p.name: p for p in sig.parameters.values() if p.kind is inspect.Parameter.KEYWORD_ONLY}
    unknown = sorted(set(params) - set(accepted))
    if unknown:
        raise ValueError(f"{name}: unknown parameter(s) {unknown}")
    missing = sorted(n for n, p in accepted.items() if p.default is inspect.Parameter.empty and n not in params)
    if missing:
        raise ValueError(f"{name}: missing parameter(s) {missing}")
    return fn(spark, root, **params)


# SQL text of the named queries, with parameter markers bound by value (never formatted
# in) and ``{table}`` placeholders for the DataFrames they read.
SQL_TEMPLATES: dict[str, tuple[str, tuple[str, ...], tuple[str, ...]]] = {
    "loadport_transits": (
        """with base as (
             select * from {equip_events}
             where fab = :site and array_contains(:tools, parent_equip_id)
               and event_ts >= cast(cast(:start as date) as timestamp_ntz)
               and event_ts <= cast(cast(:end as date) as timestamp_ntz)),
           x as (select distinct lot_id, substrate_id, location_id as location_exit from base
                 where array_contains(:exits, location_id))
           select distinct e.equip_id, e.parent_equip_id, e.location_id as location_enter, x.location_exit,
             e.step_name, e.recipe, e.design_id, e.lot_id, e.substrate_id, e.slot_no
           from base e join x on e.lot_id = x.lot_id and e.substrate_id = x.substrate_id
           where array_contains(:entrances, e.location_id)""",
        ("site", "tools", "start", "end", "entrances", "exits"),
        ("equip_events",),
    ),
    "lot_spc_violations": (
        """select distinct rtrim(lot_id) as lot_id, rtrim(meas_step) as meas_step, parameter_name, sample_date,
             viol_comment, viol_type, viol_desc
           from {spc_viol}
           where viol_type is not null and array_contains(:lot_ids, rtrim(lot_id))
             and array_contains(:meas_steps, rtrim(meas_step))""",
        ("lot_ids", "meas_steps"),
        ("spc_viol",),
    ),
}


def run_sql_template(spark: SparkSession, root: str, name: str, **params) -> DataFrame:
    """Run a named SQL text with its parameters bound as typed values (lists as arrays)."""
    if name not in SQL_TEMPLATES:
        raise KeyError(f"unknown query {name!r}; known: {', '.join(sorted(SQL_TEMPLATES))}")
    text, wanted, tables = SQL_TEMPLATES[name]
    unknown = sorted(set(params) - set(wanted))
    missing = sorted(set(wanted) - set(params))
    if unknown or missing:
        raise ValueError(f"{name}: unknown parameter(s) {unknown}, missing parameter(s) {missing}")
    args = {k: (list(v) if isinstance(v, (list, tuple)) else v) for k, v in params.items()}
    frames = {t: read_table(spark, root, t) for t in tables}
    return spark.sql(text, args=args, **frames)


def named_query_example(spark: SparkSession, root: str) -> DataFrame:
    """The load-port request of the report service, run through the named-query entry."""
    return run_named_query(
        spark, root, "loadport_transits",
        tools=list(loadport.DEFAULT_REQUEST["tools"]), start="2025-10-01", end="2025-12-30",
        entrances=["LP1", "LP2"], exits=["LP3", "LP4"],
    )
