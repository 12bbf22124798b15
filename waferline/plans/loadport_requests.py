"""A queue of load-port requests: checked against the request schema and answered together.

Users queue requests as nested JSON. Bad ones go to a quarantine table with the paths of their
faults. The good ones are joined with the events by site and tool, so however many requests there
are, the events are read once. Both load-port events of a wafer meet in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small, materialize
from ..operators.nested import ListOf, Object, Text, document_faults
from ..sources.versioned import publish, publish_and_read
from .loadport import SITES, TRANSIT_COLUMNS

REQUEST_RULE = Object({
    "userinfo": Object({"username": Text(), "fab": Text(SITES)}),
    "payload": Object({
        "equip_ids": ListOf(Text()), "start_date": Text(), "end_date": Text(),
        "loadport_entrance": ListOf(Text()), "loadport_exit": ListOf(Text()),
    }),
})
_REQUEST_TYPE = (
    "userinfo struct<username:string,fab:string>, payload struct<equip_ids:array<string>,start_date:string,"
    "end_date:string,loadport_entrance:array<string>,loadport_exit:array<string>>"
)


def batch_transits(events: DataFrame, requests: DataFrame, request_col: str = "request") -> DataFrame:
    """The transits of many valid requests at once, each row tagged with its request.

    ``requests`` has the JSON text in ``request_col``; its other columns identify a request and come
    back as the struct ``request``. For each of them the rows are those of ``loadport_transits``.
    """
    key = F.struct(*[F.col(f"`{c}`") for c in requests.columns if c != request_col])
    asked = requests.select(key.alias("request"), F.from_json(F.col(request_col), _REQUEST_TYPE).alias("r"))
    midnight = lambda c: F.col(c).try_cast("date").cast("timestamp_ntz")
    asked = asked.select(
        "request", F.col("r.userinfo.fab").alias("fab"), F.explode(F.array_distinct("r.payload.equip_ids")).alias("parent_equip_id"),
        midnight("r.payload.start_date").alias("from_ts"), midnight("r.payload.end_date").alias("to_ts"),
        F.col("r.payload.loadport_entrance").alias("entrances"), F.col("r.payload.loadport_exit").alias("exits"),
    )
    wafers = events.where("lot_id is not null and substrate_id is not null").select(
        "fab", "equip_id", "parent_equip_id", "location_id", "step_name", "recipe", "design_id", "lot_id", "substrate_id",
        "slot_no", "event_ts",
    )
    seen = join_small(wafers, asked, ["fab", "parent_equip_id"]).where("event_ts between from_ts and to_ts")
    seen = seen.withColumn("enters", F.array_contains("entrances", F.col("location_id")))
    seen = seen.withColumn("leaves", F.array_contains("exits", F.col("location_id"))).where("enters or leaves")
    # A wafer leaves through a few ports at most, so this set stays small.
    of_wafer = Window.partitionBy("request", "lot_id", "substrate_id")
    ports = F.collect_set(F.when(F.col("leaves"), F.col("location_id"))).over(of_wafer)
    pairs = seen.withColumn("ports", ports).where("enters").withColumn("location_exit", F.explode("ports"))
    return pairs.withColumnRenamed("location_id", "location_enter").select("request", *TRANSIT_COLUMNS).distinct()


def loadport_request_batch(requests: DataFrame, events: DataFrame, out: str, request_col: str = "request") -> DataFrame:
    """Check all requests, run the valid ones together and report on each.

    The columns of ``requests`` besides the JSON text identify a request. Returns them with
    ``errors`` (paths of faults, ascending) and ``transits`` (number of transits, null for an invalid
    request). Transits are published under ``out/transits`` with those columns in ``request``, and
    invalid requests with their errors under ``out/quarantine``.
    """
    keys = [c for c in requests.columns if c != request_col]
    checked = materialize(requests.withColumn("errors", document_faults(F.col(request_col), REQUEST_RULE)))
    publish(checked.where("size(errors) > 0"), f"{out}/quarantine")
    valid = checked.where("size(errors) = 0")
    transits = publish_and_read(batch_transits(events, valid.drop("errors"), request_col), f"{out}/transits")
    counts = transits.groupBy(*[F.col(f"request.`{c}`").alias(c) for c in keys]).agg(F.count("*").alias("transits"))
    found = valid.join(counts, keys, "left").select(*keys, "errors", F.coalesce("transits", F.lit(0)).alias("transits"))
    return found.unionByName(checked.where("size(errors) > 0").select(*keys, "errors", F.lit(None).cast("long").alias("transits")))
