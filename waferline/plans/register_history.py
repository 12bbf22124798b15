"""Weekly register statistics that grow with each measurement delivery.

Only counts, means, squared deviations and extremes are stored, per test column, week and site.
They can be merged, so a new delivery is added without reading earlier ones. Statistics are kept
for both columns of a register, because a later delivery may bring the first value of the column
that takes precedence; which one counts is decided when the statistics are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.weeks import week_label_from_end_time
from ..sources.versioned import current_version, publish
from .drift import PREFIXES, real_value, register_columns

_KEYS = ("design_id", "register_id", "prefix", "ww", "fab")
_STATE = (
    "design_id string, register_id string, prefix int, ww string, fab string, n bigint, mean double, "
    "squares double, low double, high double"
)


def _column_stats(wide: DataFrame) -> DataFrame:
    """Statistics of every test column by week and site, of one delivery."""
    tests = [
        F.struct(F.lit(register).alias("register_id"), F.lit(PREFIXES.index(p)).alias("prefix"), F.col(c).cast("double").alias("value"))
        for register, columns in register_columns(wide).items() for p, c in columns.items()
    ]
    values = wide.select("design_id", "fab", week_label_from_end_time("end_time", "ww_no").alias("ww"), F.inline(F.array(*tests)))
    return values.where(real_value(F.col("value"))).groupBy(*_KEYS).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )


def _merged(stats: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Statistics of the union of groups, from the statistics of each.

    Squared deviations are moved to the common mean first, which loses no digits when a mean is
    large against its deviation.
    """
    group = Window.partitionBy(*keys)
    common: Column = F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    moved = stats.withColumn("common", F.when(F.count("*").over(group) == 1, F.col("mean")).otherwise(common))
    return moved.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("common").alias("mean"),
        F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("common")) ** 2).alias("squares"),
        F.min("low").alias("low"), F.max("high").alias("high"),
    )


def merge_delivery(wide: DataFrame, name: str, base: str) -> DataFrame:
    """Add a named delivery to the statistics stored under ``base``; returns all weekly statistics.

    A name that was merged before changes nothing. Statistics and the list of names are written
    together as a new version, which counts only when both are complete.
    """
    spark = wide.sparkSession
    current = current_version(spark, base)
    if current:
        names = spark.read.schema("name string").parquet(f"{current[1]}/deliveries")
        if not names.where(F.col("name") == name).isEmpty():
            return stored_week_stats(spark, base)
        stats = _merged(spark.read.schema(_STATE).parquet(f"{current[1]}/stats").unionByName(_column_stats(wide)), _KEYS)
        names = names.unionByName(spark.createDataFrame([(name,)], "name string"))
    else:
        stats, names = _column_stats(wide), spark.createDataFrame([(name,)], "name string")

    def write_both(frame: DataFrame, path: str) -> None:
        frame.write.parquet(f"{path}/stats")
        names.coalesce(1).write.parquet(f"{path}/deliveries")

    publish(stats, base, write_both)
    return stored_week_stats(spark, base)


def stored_week_stats(spark: SparkSession, base: str) -> DataFrame:
    """All deliveries' statistics per design, register and week, overall and per site.

    The rows are those of ``register_week_stats`` over all measurements delivered so far.
    """
    current = current_version(spark, base)
    if current is None:
        raise FileNotFoundError(f"no statistics under {base}")
    stats = spark.read.schema(_STATE).parquet(f"{current[1]}/stats")
    first = F.min("prefix").over(Window.partitionBy("design_id", "register_id"))
    stats = stats.withColumn("first", first).where("prefix = first and ww is not null")
    keys = ("design_id", "register_id", "ww")
    overall = _merged(stats, keys).withColumn("scope", F.lit("overall")).withColumn("fab", F.lit(None).cast("string"))
    sites = stats.where("fab is not null").withColumn("scope", F.lit("site"))
    columns = (*keys, "scope", "fab", "n", "mean", "squares", "low", "high")
    return overall.select(*columns).unionByName(sites.select(*columns)).select(
        *keys, "scope", "fab", F.col("n").alias("n_values"), "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std"),
        F.col("low").alias("min_value"), F.col("high").alias("max_value"),
    )
