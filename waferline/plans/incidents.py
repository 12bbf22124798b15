"""Fault events grouped into incidents, so that one excursion is handled once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import read_table
from ..functions.text import unpadded
from ..operators.components import connected_components
from ..operators.joins import materialize
from ..session import shared_path
from ..sources.versioned import publish_and_read

HOUR = 3600


def _microseconds(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def _with_chain(faults: DataFrame, keys: Sequence[str], seconds: int, name: str) -> DataFrame:
    """``faults`` with the smallest ``instance_id`` of each one's chain as ``name``.

    In a chain, faults with the same ``keys`` follow each other within ``seconds``. Faults in one
    slot of that length always belong together, and only neighbouring slots can join. So the
    ordering runs over one row per slot, however many faults a tool has.
    """
    span = seconds * 1_000_000
    # At least a microsecond, so that a span of zero still joins faults at the same moment.
    slotted = faults.withColumn("slot", F.floor(_microseconds("action_ts") / F.lit(max(span, 1))))
    slots = slotted.groupBy(*keys, "slot").agg(
        F.min("instance_id").alias("first_id"),
        F.min(_microseconds("action_ts")).alias("from_us"), F.max(_microseconds("action_ts")).alias("to_us"),
    )
    in_time = Window.partitionBy(*keys).orderBy("slot")
    apart = F.coalesce(F.col("from_us") - F.lag("to_us").over(in_time) > span, F.lit(True))
    chains = slots.withColumn("apart", apart.cast("int")).withColumn("chain", F.sum("apart").over(in_time))
    named = chains.select(*keys, "slot", F.min("first_id").over(Window.partitionBy(*keys, "chain")).alias(name))
    return slotted.join(named, [*keys, "slot"]).drop("slot")


def faults_with_incident(fault_events: DataFrame, tool_seconds: int = HOUR, lot_seconds: int = 24 * HOUR) -> DataFrame:
    """Every distinct fault with its ``incident_id``, the smallest ``instance_id`` linked to it.

    Faults are linked on one tool within ``tool_seconds`` and in one lot within ``lot_seconds``,
    and so are all faults that a row of such links connects.
    """
    faults = fault_events.select(
        "instance_id", "fab", unpadded("tool_id").alias("tool_id"), unpadded("lot_id").alias("lot_id"), "action_ts"
    ).dropDuplicates(["instance_id"])
    faults = _with_chain(faults, ["fab", "tool_id"], tool_seconds, "tool_chain")
    faults = materialize(_with_chain(faults, ["lot_id"], lot_seconds, "lot_chain"))
    # A chain bears the name of one of its own faults, so equal names always mean linked chains.
    members = connected_components(faults.select("tool_chain", "lot_chain").distinct())
    incident = F.coalesce("component", "tool_chain").alias("incident_id")
    return faults.join(members, faults["tool_chain"] == members["node"], "left").select(
        "instance_id", "fab", "tool_id", "lot_id", "action_ts", incident
    )


def fault_incidents(fault_events: DataFrame, out: str, tool_seconds: int = HOUR, lot_seconds: int = 24 * HOUR) -> DataFrame:
    """Publish each fault with its incident under ``out/faults`` and one row per incident under
    ``out/incidents``; returns the incidents."""
    faults = publish_and_read(faults_with_incident(fault_events, tool_seconds, lot_seconds), f"{out}/faults")
    incidents = faults.groupBy("incident_id").agg(
        F.count("*").alias("faults"), F.count_distinct(F.struct("fab", "tool_id")).alias("tools"),
        F.count_distinct("lot_id").alias("lots"), F.min("action_ts").alias("first_ts"), F.max("action_ts").alias("last_ts"),
    )
    return publish_and_read(incidents, f"{out}/incidents")


def fault_incidents_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return fault_incidents(read_table(spark, root, "fault_events"), out or shared_path(spark, "fault_incidents", root))
