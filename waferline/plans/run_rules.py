"""Control-chart run rules on the lot averages of test registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import read_table
from ..session import shared_path
from ..sources.versioned import publish_and_read
from .drift import finite_readings_in_time

CHART = ("design_id", "fab", "register_id")
# Name: (deviations, points looked at, points that must lie beyond them on one side, this one included).
RUN_RULES = {"RULE1": (3, 1, 1), "RULE2": (2, 3, 2), "RULE3": (1, 5, 4), "RULE4": (0, 8, 8)}


def run_rule_violations(readings: DataFrame) -> DataFrame:
    """Lots whose average breaks a run rule on the chart of their design, site and register.

    ``readings`` has one row per value, with its ``end_ts``. A chart is ordered by each lot's latest
    time; ``z`` is a lot's distance from the chart's mean in deviations of the lot averages. A chart
    has one point per lot, and a design has a chart for every register, so no task orders readings.
    """
    points = readings.where(F.col("fab").isNotNull()).groupBy(*CHART, "lot_id").agg(
        F.avg("value").alias("lot_mean"), F.max("end_ts").alias("lot_ts")
    ).where(F.col("lot_ts").isNotNull())
    chart = Window.partitionBy(*CHART)
    scored = points.select(
        "*", ((F.col("lot_mean") - F.avg("lot_mean").over(chart)) / F.stddev_samp("lot_mean").over(chart)).alias("z"),
        (F.min("lot_mean").over(chart) < F.max("lot_mean").over(chart)).alias("varies"),
    ).where("varies")
    in_time = chart.orderBy("lot_ts", "lot_id")
    broken = []
    for name, (deviations, looked_at, needed) in RUN_RULES.items():
        last = in_time.rowsBetween(1 - looked_at, 0)
        sides = [F.col("z") > deviations, F.col("z") < -deviations]
        hit = [side & (F.sum(side.cast("int")).over(last) >= needed) for side in sides]
        broken.append(F.when(hit[0] | hit[1], F.lit(name)))
    return scored.withColumn("rules", F.array_compact(F.array(*broken))).where(F.size("rules") > 0).select(
        *CHART, "lot_id", "lot_ts", "lot_mean", "z", "rules"
    )


def register_run_rules_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the violations of all registers; returns them."""
    readings = finite_readings_in_time(read_table(spark, root, "wafer_params"))
    return publish_and_read(run_rule_violations(readings), out or shared_path(spark, "run_rules", root))
