"""Load-port transits maintained from the event feed as it arrives.

Entry and exit events are two filtered views of one event stream, joined on the wafer
(lot, substrate) with a stream-stream inner join. Events may arrive days late and an exit may
arrive before its entry, so the join keeps both sides in its state without a time bound;
the request's site, tool and date filters run before the join, so the state only holds the
events of the request. Pairs are appended to a Parquet sink whose commit log, together with
the checkpoint, makes a restart neither lose nor repeat output. Readers take distinct rows,
which also absorbs repeated deliveries of an event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans.loadport import DEFAULT_REQUEST, TRANSIT_COLUMNS, in_window, transit_order
from .source import read_arrivals


def transit_pairs(
    events: DataFrame,
    site: str = DEFAULT_REQUEST["site"],
    tools: Sequence[str] = DEFAULT_REQUEST["tools"],
    start: str = DEFAULT_REQUEST["start"],
    end: str = DEFAULT_REQUEST["end"],
    entrances: Sequence[str] = DEFAULT_REQUEST["entrances"],
    exits: Sequence[str] = DEFAULT_REQUEST["exits"],
) -> DataFrame:
    """Entry events paired with exit locations of the same wafer (stream or batch)."""
    base = events.where(
        (F.col("fab") == site) & F.col("parent_equip_id").isin(list(tools)) & in_window("event_ts", start, end)
    )
    entry = base.where(F.col("location_id").isin(list(entrances))).select(
        "equip_id", "parent_equip_id", F.col("location_id").alias("location_enter"), "step_name", "recipe",
        "design_id", "lot_id", "substrate_id", "slot_no",
    )
    exit_ = base.where(F.col("location_id").isin(list(exits))).select(
        "lot_id", "substrate_id", F.col("location_id").alias("location_exit")
    )
    return entry.join(exit_, ["lot_id", "substrate_id"]).select(*TRANSIT_COLUMNS)


def start_transit_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    out: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
    **request,
) -> StreamingQuery:
    arrived = read_arrivals(spark, source, schema, max_files_per_trigger, max_bytes_per_trigger)
    pairs = transit_pairs(arrived, **request)
    writer = pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_transits(spark: SparkSession, out: str, schema: StructType | None = None) -> DataFrame:
    """Distinct transits written so far, ordered by lot and slot."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(out).select(*TRANSIT_COLUMNS).distinct().orderBy(*transit_order())
