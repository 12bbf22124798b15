"""Chambers of a tool compared by the test results of the wafers that they processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..session import shared_path
from ..sources.versioned import publish_and_read
from .drift import finite_readings_in_time, register_targets_resolved

CHAMBERS = ("PM1", "PM2", "PM3", "PM4")
WAFER = ["lot_id", "substrate_id"]
TOOL = ["fab", "parent_equip_id"]


def chamber_matching(readings: DataFrame, equip_events: DataFrame, targets: DataFrame) -> DataFrame:
    """Per register and chamber, the mean of its wafers against the tool's other chambers.

    A reading belongs to the chambers that its wafer saw before the test. Values are first added up
    per tool and set of chambers seen, of which a tool has at most fifteen. Every chamber and its
    counterpart are sums over those sets, so readings are never paired with each other.
    """
    first_seen = (
        equip_events.where(F.col("location_id").isin(*CHAMBERS))
        .groupBy(*WAFER, *TOOL, "location_id").agg(F.min("event_ts").alias("seen_ts"))
    )
    tested = readings.where(F.col("end_ts").isNotNull())
    tests = tested.select(*WAFER, "end_ts").distinct()
    seen = tests.join(first_seen, WAFER).where("seen_ts < end_ts").groupBy(*WAFER, "end_ts", *TOOL).agg(
        F.sort_array(F.collect_set("location_id")).alias("chambers")
    )
    register = ["design_id", "register_id"]
    sums = tested.drop("fab").join(seen, [*WAFER, "end_ts"]).groupBy(*register, *TOOL, "chambers").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    sides = sums.select("*", F.explode(F.array(*map(F.lit, CHAMBERS))).alias("chamber"))
    own = F.array_contains("chambers", F.col("chamber"))
    per = sides.groupBy(*register, *TOOL, "chamber").agg(
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("n_values"), F.sum(F.when(own, F.col("total"))).alias("total"),
        F.coalesce(F.sum(F.when(~own, F.col("n"))), F.lit(0)).alias("n_others"), F.sum(F.when(~own, F.col("total"))).alias("total_others"),
    ).where("n_values > 0")
    sigma = register_targets_resolved(targets).where("usable").select(*register, "sigma")
    mean, others = F.col("total") / F.col("n_values"), F.try_divide("total_others", "n_others")
    return per.join(sigma, register, "left").select(
        *register, *TOOL, "chamber", "n_values", mean.alias("mean"), "n_others", others.alias("mean_others"),
        ((mean - others) / F.col("sigma")).alias("gap"),
    )


def chamber_matching_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the comparison of all chambers; returns it."""
    wide, events, targets = (read_table(spark, root, t) for t in ("wafer_params", "equip_events", "param_targets"))
    matched = chamber_matching(finite_readings_in_time(wide), events, targets)
    return publish_and_read(matched, out or shared_path(spark, "chamber_matching", root))
