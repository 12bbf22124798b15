"""Control limits of test registers, recalculated from their history without outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..operators.joins import join_small, materialize
from ..session import shared_path
from ..sources.versioned import publish_and_read
from .drift import register_readings_long

KEYS = ("design_id", "register_id")


def _moments(values: DataFrame) -> DataFrame:
    return values.groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )


def limits_without_outliers(values: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Mean and control limits per design and register, leaving out outliers until none remain.

    ``values`` has ``design_id``, ``register_id`` and a finite ``value``. Each round removes the
    values more than ``deviations`` sample deviations from the mean of those still in. A group is
    finished when a round removes nothing, and then takes no part in later rounds.

    What is still in is always a range, so a round only remembers the smallest and the largest value
    of the one before; the values themselves are stored once.
    """
    values = materialize(values.select(*KEYS, F.col("value").cast("double").alias("value")))
    active = materialize(_moments(values).withColumn("n_values", F.col("n")))
    finished, rounds = None, 0
    while not active.isEmpty():
        rounds += 1
        # A single value, or equal ones, have no outliers, whatever their mean is rounded to.
        spread = active.where("low < high")
        near = F.abs(F.col("value") - F.col("mean")) <= deviations * F.col("std")
        still_in = join_small(values, spread.select(*KEYS, "mean", "std", "low", "high"), KEYS).where(
            F.col("value").between(F.col("low"), F.col("high")) & near
        )
        after = _moments(still_in.select(*KEYS, "value"))
        state = F.struct("n", "mean", "std", "low", "high")
        step = materialize(
            active.select(*KEYS, "n_values", state.alias("before")).join(after.select(*KEYS, state.alias("after")), list(KEYS), "left")
        )
        removed = F.coalesce(F.col("after.n") < F.col("before.n"), F.lit(False))
        done = step.where(~removed).select(*KEYS, "n_values", F.lit(rounds).alias("rounds"), "before.*")
        finished = done if finished is None else finished.unionByName(done)
        active = step.where(removed).select(*KEYS, "n_values", "after.*")
    if finished is None:
        finished = active.withColumn("rounds", F.lit(0))
    reach = deviations * F.col("std")
    return finished.select(
        *KEYS, "n_values", F.col("n").alias("n_used"), F.col("rounds").cast("int").alias("rounds"), "mean", "std",
        (F.col("mean") - reach).alias("lcl"), (F.col("mean") + reach).alias("ucl"),
    )


def control_limit_refresh(wide: DataFrame, out: str) -> DataFrame:
    """Recalculate the limits of all registers and publish them under ``out``.

    All readings count, of every week and also without one, except infinite values.
    """
    readings = register_readings_long(wide).where(F.abs("value") < float("inf"))
    return publish_and_read(limits_without_outliers(readings), out)


def control_limit_refresh_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return control_limit_refresh(read_table(spark, root, "wafer_params"), out or shared_path(spark, "control_limits", root))
