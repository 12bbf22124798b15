"""What a new extract changes in the published weekly out-of-control rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..sources.parts import read_parts, replace_parts
from ..sources.versioned import publish_and_read
from .spc_ooc import RATE_COLUMNS, SERIES_KEYS, above_limit, weekly_ooc_rate

KEYS = (*SERIES_KEYS, "ww")


def rate_changes(published: DataFrame, rates: DataFrame) -> DataFrame:
    """Rates that only one side has (``ADDED``, ``REMOVED``) or that differ in their counts (``CHANGED``)."""
    def side(df: DataFrame, name: str) -> DataFrame:
        above: Column = above_limit(F.col("samples"), F.col("ooc_count"), F.col("ooc_pct"), F.col("chart_type"))
        values = {"samples": F.col("samples"), "ooc_count": F.col("ooc_count"), "ooc_pct": F.col("ooc_pct"), "above": above}
        return df.select(*KEYS, F.lit(True).alias(f"in_{name}"), *[v.alias(f"{name}_{c}") for c, v in values.items()])

    both = side(published, "old").join(side(rates, "new"), list(KEYS), "full")
    change = (
        F.when(F.col("in_old").isNull(), "ADDED").when(F.col("in_new").isNull(), "REMOVED")
        .when((F.col("old_samples") != F.col("new_samples")) | (F.col("old_ooc_count") != F.col("new_ooc_count")), "CHANGED")
    )
    columns = [f"{s}_{c}" for c in ("samples", "ooc_count", "ooc_pct", "above") for s in ("old", "new")]
    return both.withColumn("change", change).where("change is not null").select(*KEYS, "change", *columns)


def publish_weekly_rates(extract: DataFrame, base: str) -> DataFrame:
    """Bring the rates published under ``base`` up to the new extract and report the changes.

    The rates are kept by week in ``base/rates``, and only weeks with a change are written. The
    report is published under ``base/changes``; the first run reports every rate as added.
    """
    spark = extract.sparkSession
    rates = materialize(weekly_ooc_rate(extract))
    published = read_parts(spark, f"{base}/rates", rates.schema)
    report = publish_and_read(rate_changes(published, rates), f"{base}/changes")
    weeks = [r.ww for r in report.select("ww").distinct().collect()]
    replace_parts(rates.select(*RATE_COLUMNS), f"{base}/rates", "ww", weeks)
    return report
