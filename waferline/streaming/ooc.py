"""Weekly OOC rates kept current while extract rows arrive.

A streaming aggregation keeps the running sums per chart group and week in Spark's state
store (checkpointed, so a restart resumes without losing or re-counting rows). Each
micro-batch hands on only the sums that it changed, and only their weeks are written anew;
readers apply the fifteen-week cut over all weeks seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.spc_ooc import AXIS_WEEKS, RATE_COLUMNS, SERIES_KEYS, axis_start, complete_rows, ooc_pct
from ..session import adaptive_execution
from ..sources.parts import read_parts, replace_parts
from .source import read_arrivals

_KEYS = (*SERIES_KEYS, "ww")
_SUMS = T.StructType(
    [T.StructField(c, T.StringType()) for c in _KEYS] + [T.StructField(c, T.LongType()) for c in ("samples", "ooc_count")]
)


def weekly_sums(rows: DataFrame) -> DataFrame:
    """Running sums of samples and OOC counts per chart group and week (stream or batch)."""
    return complete_rows(rows).groupBy(*_KEYS).agg(
        F.sum("samples").cast("bigint").alias("samples"), F.sum("ooc_count").cast("bigint").alias("ooc_count")
    )


def update_weeks(changed: DataFrame, table: str) -> None:
    """Put changed sums in place of the stored ones; weeks without a change are not touched.

    Doing it twice with the same sums changes nothing, so a batch may be repeated after a failure.
    """
    spark = changed.sparkSession
    changed = changed.persist()
    # A stream's session has adaptive execution off, and then each task would write a file per week.
    with adaptive_execution(spark):
        weeks = [r.ww for r in changed.select("ww").distinct().collect()]
        stored = read_parts(spark, table, _SUMS, weeks)
        kept = stored.join(changed, list(_KEYS), "left_anti")
        replace_parts(kept.unionByName(changed.select(*_SUMS.names)), table, "ww", weeks)
    changed.unpersist()


def start_weekly_rate_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    table: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from Parquet files arriving in ``source`` into the table at ``table``."""
    sums = weekly_sums(read_arrivals(spark, source, schema, max_files_per_trigger, max_bytes_per_trigger))
    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: update_weeks(batch, table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weekly_rates(spark: SparkSession, table: str, weeks: int = AXIS_WEEKS) -> DataFrame:
    """The current rates: the last ``weeks`` weeks seen, with the OOC percentage."""
    sums = read_parts(spark, table, _SUMS)
    rates = sums.withColumn("ooc_pct", ooc_pct(F.col("ooc_count"), F.col("samples")))
    return rates.where(F.col("ww") >= axis_start(rates, weeks)).select(*RATE_COLUMNS)
