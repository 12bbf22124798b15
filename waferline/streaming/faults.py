"""Fault violations produced continuously as fault events arrive.

Fault events stream in; the tool list and the run context are fixed lookups, so each event
is joined statelessly (stream-static joins) and the pairs are appended to a Parquet sink.
No event is ever too late: the only time test is the report's lookback start. Readers take
distinct rows, which absorbs repeated deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.faults import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS, VIOLATION_COLUMNS, fault_violations
from .source import read_arrivals


def start_fault_violation_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fdc_actions: DataFrame,
    tools: DataFrame,
    checkpoint: str,
    out: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    arrived = read_arrivals(spark, source, schema, max_files_per_trigger, max_bytes_per_trigger)
    # Without ``ordered`` and ``distinct`` the plan stays append-only and stateless.
    rows = fault_violations(arrived, fdc_actions, tools, as_of, lookback_days,
                            ordered=False, distinct=False)
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fault_violations(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*VIOLATION_COLUMNS).distinct()
