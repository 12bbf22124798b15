"""When watched lots reach the step that they are watched for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import read_table
from ..functions.text import unpadded
from ..session import shared_path
from ..sources.versioned import publish_and_read
from .lots import passages, trimmed_steps


def step_paces(lot_hist: DataFrame, steps: DataFrame) -> DataFrame:
    """Per step name, the mean hours from a lot's track-in there to its next one anywhere."""
    tracked = passages(lot_hist).select(unpadded("lot_id").alias("lot_id"), "route_step_oid", "tracked_in")
    # Latest first, so the lots' later track-ins are a frame that only grows.
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("tracked_in"))
    later = Window.partitionBy("lot_id").orderBy(F.col("us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    gaps = tracked.withColumn("us", us).withColumn("hours", (F.min("us").over(later) - F.col("us")) / F.lit(3.6e9))
    named = gaps.where(F.col("hours").isNotNull()).join(steps.select("route_step_oid", "step_name"), "route_step_oid")
    return named.groupBy("step_name").agg(F.avg("hours").alias("pace"))


def lead_lot_arrivals(watch: DataFrame, lot_status: DataFrame, lot_hist: DataFrame, route_steps: DataFrame) -> DataFrame:
    """The steps and hours between each watched lot's position and the next step it is watched for.

    Only pairs whose step still lies ahead on the lot's route are returned. The hours are the paces
    of the steps left added up, and null when one of them has none.
    """
    steps = trimmed_steps(route_steps)
    pairs = watch.select(unpadded("lot_id").alias("lot_id"), unpadded("meas_step").alias("meas_step")).distinct()
    position = lot_status.select(unpadded("lot_id").alias("lot_id"), "route_step_oid").distinct().join(
        steps.select("route_step_oid", "route_oid", F.col("step_name").alias("current_step"), F.col("seq_no").alias("at")),
        "route_step_oid",
    )
    watched = pairs.join(position, "lot_id")
    since = (
        lot_hist.select(unpadded("lot_id").alias("lot_id"), "route_step_oid", "tracked_in")
        .join(watched.select("lot_id", "route_step_oid").distinct(), ["lot_id", "route_step_oid"], "left_semi")
        .groupBy("lot_id", "route_step_oid").agg(F.max("tracked_in").alias("since_ts"))
    )
    ahead = steps.select("route_oid", F.col("step_name").alias("meas_step"), "seq_no")
    target = watched.join(ahead, ["route_oid", "meas_step"]).where("seq_no > at").groupBy(*watched.columns).agg(
        F.min("seq_no").alias("target")
    )
    paced = steps.select("route_oid", "step_name", "seq_no").join(step_paces(lot_hist, steps), "step_name", "left")
    left = target.join(paced, "route_oid").where("seq_no >= at and seq_no < target").groupBy(*target.columns).agg(
        F.count("*").alias("steps_left"),
        F.when(F.count("pace") == F.count("*"), F.sum("pace")).alias("hours_left"),
    )
    seconds = F.round(F.col("hours_left") * 3600).cast("int")
    return left.join(since, ["lot_id", "route_step_oid"], "left").select(
        "lot_id", "meas_step", "current_step", "steps_left", "hours_left", "since_ts",
        F.timestamp_add("SECOND", seconds, F.col("since_ts")).alias("expected_ts"),
    )


def lead_lot_arrivals_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the forecast for the whole watch list; returns it."""
    tables = (read_table(spark, root, t) for t in ("lead_watch", "lot_status", "lot_hist", "route_steps"))
    return publish_and_read(lead_lot_arrivals(*tables), out or shared_path(spark, "lead_lot_arrivals", root))
