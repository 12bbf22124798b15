"""Streams fed in two phases with a stop in between must equal the batch results."""

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from waferline.catalog import read_table
from waferline.plans import faults, loadport, spc_ooc
from waferline.streaming import faults as fault_stream
from waferline.streaming import loadport as transit_stream
from waferline.streaming import ooc as ooc_stream

from .compare import assert_same_rows


def _feed(df, source, parts, start):
    """Write ``parts`` slices of ``df`` (by arrival time) in order; restart the stream between
    the first and second half, as if the job had been stopped."""
    # A single ordered window over a small test table, only to cut it into arrival slices.
    order = F.ntile(parts).over(Window.orderBy("loaded_ts", "k"))
    sliced = df.withColumn("k", F.monotonically_increasing_id()).withColumn("part", order)
    for i in range(1, parts + 1):
        sliced.where(F.col("part") == i).drop("part", "k").write.mode("append").parquet(source)
        if i in (parts // 2, parts):
            start().awaitTermination()


def test_transit_stream_survives_a_restart(spark, root, scratch):
    events = read_table(spark, root, "equip_events")
    src, ck, out = (os.path.join(scratch, x) for x in ("src", "ck", "out"))
    _feed(events, src, 4, lambda: transit_stream.start_transit_stream(spark, src, events.schema, ck, out))
    got = transit_stream.read_transits(spark, out).collect()
    want = loadport.loadport_transits(events).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_fault_stream_survives_a_restart(spark, root, scratch):
    fe = read_table(spark, root, "fault_events")
    actions = read_table(spark, root, "fdc_actions")
    tools = faults.active_equipment(read_table(spark, root, "equipment"), ordered=False)
    src, ck, out = (os.path.join(scratch, x) for x in ("src", "ck", "out"))
    _feed(fe, src, 4, lambda: fault_stream.start_fault_violation_stream(spark, src, fe.schema, actions, tools, ck, out))
    got = fault_stream.read_fault_violations(spark, out).collect()
    want = faults.fault_violations(fe, actions, tools).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_rate_stream_counts_every_row_once(spark, root, scratch):
    extract = read_table(spark, root, "spc_extract").withColumn("loaded_ts", F.lit(0))
    src, ck, table = (os.path.join(scratch, x) for x in ("src", "ck", "table"))
    schema = extract.drop("loaded_ts").schema
    _feed(extract, src, 4, lambda: ooc_stream.start_weekly_rate_stream(spark, src, schema, ck, table))
    got = ooc_stream.read_weekly_rates(spark, table).collect()
    want = spc_ooc.weekly_ooc_rate(extract.drop("loaded_ts")).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])


def test_rate_stream_gathers_each_week_and_bounds_batches_by_size(spark, root, scratch):
    extract = read_table(spark, root, "spc_extract")
    src, ck, table = (os.path.join(scratch, x) for x in ("src", "ck", "table"))
    extract.repartition(12).write.parquet(src)
    query = ooc_stream.start_weekly_rate_stream(spark, src, extract.schema, ck, table, max_bytes_per_trigger=2**30)
    query.awaitTermination()
    # Twelve files are one batch, and that batch leaves one file for each week.
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [extract.count()]
    weeks = glob.glob(f"{table}/*/_part=*")
    assert weeks and len(glob.glob(f"{table}/*/_part=*/*.parquet")) == len(weeks)
    got, want = ooc_stream.read_weekly_rates(spark, table), spc_ooc.weekly_ooc_rate(extract)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_other_streams_bound_batches_by_size(spark, root, scratch):
    events, fe = read_table(spark, root, "equip_events"), read_table(spark, root, "fault_events")
    actions = read_table(spark, root, "fdc_actions")
    tools = faults.active_equipment(read_table(spark, root, "equipment"), ordered=False)
    path = lambda *names: os.path.join(scratch, *names)
    limit = {"max_bytes_per_trigger": 2**30}
    events.repartition(12).write.parquet(path("events"))
    fe.repartition(12).write.parquet(path("faults"))
    transits = transit_stream.start_transit_stream(
        spark, path("events"), events.schema, path("ck", "events"), path("transits"), **limit)
    violations = fault_stream.start_fault_violation_stream(
        spark, path("faults"), fe.schema, actions, tools, path("ck", "faults"), path("violations"), **limit)
    for query in (transits, violations):
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    got, want = transit_stream.read_transits(spark, path("transits")), loadport.loadport_transits(events)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    got, want = fault_stream.read_fault_violations(spark, path("violations")), faults.fault_violations(fe, actions, tools)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
