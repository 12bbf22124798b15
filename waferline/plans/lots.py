"""Lots: route position, step passages, SPC violations and cycle times.

Lot ids and step names come from fixed-width database columns, so they are compared and
returned without trailing blanks (case-sensitive). Lot history is the growing table here;
filters on a short lot list also carry prefix tests that the Parquet scan can use, and the
route, recipe and equipment tables are small fixed dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..session import shared_path
from ..sources.snapshot import snapshot
from ..sources.versioned import publish_and_read
from ..functions.text import padded_in, unpadded
from ..functions.weeks import work_week

# The watched lead lots of the status report.
LEAD_LOTS = ("ZZ000001.1", "ZZ000002.1", "ZZ000003.1", "ZZ000004.1", "ZZ000005.1")
# Measurement steps are inspection and review steps, recognised by their name prefix.
MEAS_STEP_PREFIXES = ("INSP", "REVIEW")

STATUS_COLUMNS = (
    "lot_id", "design_id", "route_id", "current_step", "current_step_seq_no", "meas_step",
    "meas_step_seq_no", "step_status", "tracked_in", "tracked_out", "equip_id", "process_id", "recipe_id",
)
VIOLATION_COLUMNS = ("lot_id", "meas_step", "parameter_name", "sample_date", "viol_comment", "viol_type", "viol_desc")
# One shared order for the joined violation lists, so their entries line up.
LIST_ORDER = (
    "parameter_name asc nulls last, viol_type asc nulls last, viol_desc asc nulls last, "
    "sample_date asc nulls last, viol_comment asc nulls last"
)


def step_is_measurement(step: Column, meas_steps: Sequence[str] | None) -> Column:
    """Membership in ``meas_steps`` (trimmed names), or the INSP/REVIEW prefix rule if None."""
    if meas_steps is None:
        rule = F.lit(False)
        for p in MEAS_STEP_PREFIXES:
            rule = rule | step.startswith(p)
        return rule
    return step.isin([s.rstrip(" ") for s in meas_steps])


def trimmed_steps(route_steps: DataFrame) -> DataFrame:
    return route_steps.select(
        "route_step_oid", "route_oid", unpadded("route_id").alias("route_id"), "route_type", "route_state",
        "step_oid", unpadded("step_name").alias("step_name"), "seq_no",
    )


# ---------------------------------------------------------------------------------------
# positions and passages


def lot_current_position(lot_status: DataFrame, route_steps: DataFrame) -> DataFrame:
    """Current route, step and sequence number of every lot with a known position."""
    steps = trimmed_steps(route_steps)
    return lot_status.join(steps, "route_step_oid").select(
        unpadded("lot_id").alias("lot_id"), unpadded("part_code").alias("part_code"),
        unpadded("design_id").alias("design_id"), "route_id", unpadded("route_state").alias("route_state"),
        F.col("step_name").alias("current_step"), F.col("seq_no").alias("current_step_seq_no"),
    )


def lot_step_status(
    lot_status: DataFrame,
    lot_hist: DataFrame,
    route_steps: DataFrame,
    equipment: DataFrame,
    recipe_links: DataFrame,
    lot_ids: Sequence[str] | None = LEAD_LOTS,
    meas_steps: Sequence[str] | None = None,
    watch: DataFrame | None = None,
) -> DataFrame:
    """Current position of the chosen lots, and status, tool and recipe of each passage
    through the chosen measurement steps.

    Lots come from ``lot_ids`` (a literal list, pushed into the scans) and/or ``watch``, a
    frame of ``(lot_id, meas_step)`` pairs. A passage needs an active route step, and a tool
    that belongs to an equipment group. Each distinct process and recipe of the step and
    design gives the recipe row of the tool's group, or nulls; a step without any process
    gives one null pair.
    """
    lots = lot_status
    hist = lot_hist
    if lot_ids is not None:
        lots = lots.where(padded_in("lot_id", lot_ids))
        hist = hist.where(padded_in("lot_id", lot_ids))
    lots = lots.select(unpadded("lot_id").alias("lot_id"), unpadded("design_id").alias("design_id"), "route_step_oid")
    hist = hist.select(
        unpadded("lot_id").alias("lot_id"), "route_step_oid", unpadded("equip_id").alias("equip_id"),
        "tracked_in", "tracked_out",
    )
    steps = trimmed_steps(route_steps)
    current = lots.join(
        steps.select("route_step_oid", F.col("step_name").alias("current_step"),
                     F.col("seq_no").alias("current_step_seq_no")),
        "route_step_oid",
    ).drop("route_step_oid")
    meas = steps.where((F.col("route_state") == "ACTIVE") & step_is_measurement(F.col("step_name"), meas_steps)).select(
        "route_step_oid", "route_id", "step_oid", F.col("step_name").alias("meas_step"),
        F.col("seq_no").alias("meas_step_seq_no"),
    )
    tools = equipment.where(F.col("equip_group_oid").isNotNull()).select(
        unpadded("equip_id").alias("equip_id"), "equip_group_oid"
    )
    passages = hist.join(meas, "route_step_oid").join(tools, "equip_id")
    if watch is not None:
        pairs = watch.select(unpadded("lot_id").alias("lot_id"), unpadded("meas_step").alias("meas_step"))
        passages = passages.join(pairs.distinct(), ["lot_id", "meas_step"], "left_semi")
    base = current.join(passages, "lot_id")
    recipe_links = recipe_links.withColumn("design_id", unpadded("design_id"))
    processes = recipe_links.select("step_oid", "design_id", "process_oid", "recipe_oid").distinct()
    recipes = recipe_links.select(
        "step_oid", "design_id", "process_oid", "recipe_oid", "equip_group_oid", "recipe_name", "program_id"
    ).dropDuplicates(["step_oid", "design_id", "process_oid", "recipe_oid", "equip_group_oid"])
    full = base.join(processes, ["step_oid", "design_id"], "left").join(
        recipes, ["step_oid", "design_id", "process_oid", "recipe_oid", "equip_group_oid"], "left"
    )
    return full.select(
        "lot_id", "design_id", "route_id", "current_step", "current_step_seq_no",
        "meas_step", "meas_step_seq_no",
        F.when(F.col("tracked_out").isNotNull(), "PASSED").otherwise("PENDING").alias("step_status"),
        "tracked_in", "tracked_out", "equip_id",
        unpadded("recipe_name").alias("process_id"), unpadded("program_id").alias("recipe_id"),
    ).distinct()


# ---------------------------------------------------------------------------------------
# SPC violations of lots


def documented_violations(spc_viol: DataFrame) -> DataFrame:
    """Distinct documented violations with trimmed lot and step."""
    return spc_viol.where(F.col("viol_type").isNotNull()).select(
        unpadded("lot_id").alias("lot_id"), unpadded("meas_step").alias("meas_step"),
        "parameter_name", "sample_date", "viol_comment", "viol_type", "viol_desc",
    ).distinct()


def lot_spc_violations(
    spc_viol: DataFrame, lot_ids: Sequence[str] | None = LEAD_LOTS, meas_steps: Sequence[str] | None = None
) -> DataFrame:
    """Described SPC violations of the chosen lots at the chosen measurement steps."""
    rows = spc_viol
    if lot_ids is not None:
        rows = rows.where(padded_in("lot_id", lot_ids))
    rows = documented_violations(rows)
    return rows.where(step_is_measurement(F.col("meas_step"), meas_steps)).select(*VIOLATION_COLUMNS)


def violation_lists(violations: DataFrame) -> DataFrame:
    """Per lot and step: the number of violations and three aligned comma-joined lists."""
    def joined(c: str) -> Column:
        return F.expr(f"listagg({c}, ',') within group (order by {LIST_ORDER})")

    return violations.groupBy("lot_id", "meas_step").agg(
        F.count("*").alias("n_violations"),
        joined("parameter_name").alias("parameter_names"),
        joined("viol_type").alias("viol_types"),
        joined("viol_desc").alias("viol_descs"),
    )


def lot_violation_lists(spc_viol: DataFrame) -> DataFrame:
    return violation_lists(documented_violations(spc_viol))


def lead_lot_status(
    lot_status: DataFrame,
    lot_hist: DataFrame,
    route_steps: DataFrame,
    equipment: DataFrame,
    recipe_links: DataFrame,
    spc_viol: DataFrame,
    lot_ids: Sequence[str] | None = LEAD_LOTS,
    meas_steps: Sequence[str] | None = None,
    watch: DataFrame | None = None,
) -> DataFrame:
    """Each watched step's status, its violations when passed, and a verdict; ordered by lot
    and step number."""
    status = lot_step_status(lot_status, lot_hist, route_steps, equipment, recipe_links, lot_ids, meas_steps, watch)
    viol = lot_spc_violations(spc_viol, lot_ids, meas_steps)
    if watch is not None:
        pairs = watch.select(unpadded("lot_id").alias("lot_id"), unpadded("meas_step").alias("meas_step"))
        viol = viol.join(pairs.distinct(), ["lot_id", "meas_step"], "left_semi")
    lists = violation_lists(viol).drop("n_violations")
    joined = status.join(lists, ["lot_id", "meas_step"], "left")
    passed = F.col("step_status") == "PASSED"
    names = F.when(passed, F.col("parameter_names"))
    verdict = (
        F.when(~passed, F.lit("PENDING"))
        .when(names.isNotNull(), F.lit("OUT OF CONTROL"))
        .when(F.col("meas_step").startswith("INSP"), F.lit("INSP parameters within control limit"))
        .when(F.col("meas_step").startswith("REVIEW"), F.lit("REVIEW parameters within control limit"))
        .otherwise(F.lit("within control limit"))
    )
    return joined.select(
        *STATUS_COLUMNS,
        names.alias("parameter_names"),
        F.when(passed, F.col("viol_types")).alias("viol_types"),
        F.when(passed, F.col("viol_descs")).alias("viol_descs"),
        verdict.alias("verdict"),
    ).orderBy("lot_id", "meas_step_seq_no")


def new_watch_pairs(watch: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Watched (lot, step) pairs absent from the previous report, with the time each was first added."""
    pair = [unpadded("lot_id").alias("lot_id"), unpadded("meas_step").alias("meas_step")]
    watched = watch.where(F.col("meas_step").isNotNull()).groupBy(*pair).agg(F.min("added_ts").alias("first_added_ts"))
    return watched.join(previous_report.select(*pair), ["lot_id", "meas_step"], "left_anti")


def spc_viol_weekly_trend(spc_viol: DataFrame) -> DataFrame:
    """Weekly SPC violations per site and type, with the samples and lots affected."""
    rows = spc_viol.where(F.col("sample_date").isNotNull())
    # Distinct rows first (the only columns the counts need), then the distinct counts run
    # on that reduced table.
    rows = rows.select(
        "fab", "viol_type_id", work_week("sample_date").alias("ww"), "viol_type", "sample_id", "lot_id",
        "viol_comment", "parameter_name", "meas_step",
    ).distinct()
    return rows.groupBy("fab", "viol_type_id", "ww").agg(
        F.max("viol_type").alias("viol_type"),
        # A struct is counted even when a field (such as the comment) is null.
        F.count_distinct(
            F.struct("sample_id", "viol_type_id", "viol_comment", "parameter_name", "meas_step")
        ).alias("violations"),
        F.count_distinct("sample_id").alias("samples"),
        F.count_distinct("lot_id").alias("lots"),
    )


# ---------------------------------------------------------------------------------------
# lot history: cycle times and work in progress


def passages(lot_hist: DataFrame) -> DataFrame:
    """One row per ``hist_oid``; repeated rows of a passage are identical."""
    return lot_hist.dropDuplicates(["hist_oid"])


def timed_passages(lot_hist: DataFrame, route_steps: DataFrame) -> DataFrame:
    """Completed passages on a tool with their hours and trimmed step name."""
    done = passages(
        lot_hist.where(
            F.col("equip_id").isNotNull() & F.col("tracked_out").isNotNull()
            & (F.col("tracked_out") >= F.col("tracked_in"))
        )
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("tracked_in"), F.col("tracked_out")) / F.lit(3.6e9)
    steps = route_steps.select("route_step_oid", unpadded("step_name").alias("step_name"))
    return done.join(steps, "route_step_oid").select("step_name", "equip_id", hours.alias("hours"))


def step_cycle_times(lot_hist: DataFrame, route_steps: DataFrame) -> DataFrame:
    return timed_passages(lot_hist, route_steps).groupBy("step_name", "equip_id").agg(
        F.count("*").alias("passages"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours")
    )


def approx_step_cycle_percentiles(lot_hist: DataFrame, route_steps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of cycle hours per step from a bounded quantile sketch."""
    q = timed_passages(lot_hist, route_steps).groupBy("step_name").agg(
        F.count("*").alias("passages"), F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("step_name", "passages", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def lot_route_cycle(lot_hist: DataFrame, route_steps: DataFrame) -> DataFrame:
    """Per lot and route: passages, first track-in, last track-out and hours on the route.

    Passages are distinct ``hist_oid`` values; ``last_tracked_out`` and ``hours`` are null while
    any passage of the lot on that route is still pending. Route steps are a fixed dimension;
    the per-lot grouping combines partial minima and maxima before the shuffle.
    """
    steps = route_steps.select("route_step_oid", unpadded("route_id").alias("route_id"))
    rows = passages(lot_hist).join(steps, "route_step_oid")
    per = rows.groupBy(unpadded("lot_id").alias("lot_id"), "route_id").agg(
        F.count("*").alias("passages"),
        F.min("tracked_in").alias("first_tracked_in"),
        F.max("tracked_out").alias("max_out"),
        F.count_if(F.col("tracked_out").isNull()).alias("pending"),
    )
    last_out = F.when(F.col("pending") == 0, F.col("max_out"))
    hours = F.timestamp_diff("MICROSECOND", F.col("first_tracked_in"), last_out) / F.lit(3.6e9)
    return per.select(
        "lot_id", "route_id", "passages", "first_tracked_in", last_out.alias("last_tracked_out"),
        hours.alias("hours"),
    )


def tool_idle_gaps(lot_hist: DataFrame) -> DataFrame:
    """Idle time of each tool between completed passages, per tool and day of track-in.

    Passages (distinct ``hist_oid`` with a tool and a track-out) are ordered by track-in. The
    idle gap before a passage is its track-in minus the latest track-out of all earlier
    passages of the tool, when positive (passages of batch tools may overlap). The ordering
    runs per tool and day, never over a tool's whole history in one task: each day starts
    from the latest track-out of the tool's earlier days, a running maximum over one row per
    tool and day.
    """
    from pyspark.sql import Window

    done = passages(
        lot_hist.where(F.col("equip_id").isNotNull() & F.col("tracked_out").isNotNull())
    ).select("hist_oid", "equip_id", "tracked_in", "tracked_out", F.to_date("tracked_in").alias("day"))
    per_day = done.groupBy("equip_id", "day").agg(F.max("tracked_out").alias("day_last_out"))
    before_day = Window.partitionBy("equip_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("equip_id", "day", F.max("day_last_out").over(before_day).alias("carry_out"))
    in_day = Window.partitionBy("equip_id", "day").orderBy("tracked_in", "hist_oid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    timed = done.join(carry, ["equip_id", "day"]).withColumn(
        "prev_out", F.greatest(F.max("tracked_out").over(in_day), F.col("carry_out"))
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_out"), F.col("tracked_in")) / F.lit(3.6e9)
    idle = F.when(gap > 0, gap)
    return timed.groupBy("equip_id", "day").agg(
        F.count("*").alias("passages"),
        F.count(idle).alias("idle_gaps"),
        F.coalesce(F.sum(idle), F.lit(0.0)).alias("idle_hours"),
        F.max(idle).alias("max_gap_hours"),
    )


def tool_utilization(lot_hist: DataFrame) -> DataFrame:
    """Per tool and day: completed passages in progress that day, busy hours (the length of
    the union of their intervals, so overlapping batch passages count once) and the busy
    share of the day.

    Each passage is cut at midnights into one interval per day it touches; the union is then
    measured per tool and day with a running maximum of earlier interval ends, so no tool's
    whole history is ordered in one task.
    """
    from pyspark.sql import Window

    done = passages(
        lot_hist.where(
            F.col("equip_id").isNotNull() & F.col("tracked_out").isNotNull()
            & (F.col("tracked_out") >= F.col("tracked_in"))
        )
    )
    days = done.select(
        "hist_oid", "equip_id", "tracked_in", "tracked_out",
        F.explode(F.sequence(F.to_date("tracked_in"), F.to_date("tracked_out"))).alias("day"),
    )
    start = F.greatest(F.col("tracked_in"), F.col("day").cast("timestamp_ntz"))
    end = F.least(F.col("tracked_out"), F.date_add(F.col("day"), 1).cast("timestamp_ntz"))
    pieces = days.select("equip_id", "day", "hist_oid", start.alias("s"), end.alias("e")).where(F.col("e") > F.col("s"))
    earlier = Window.partitionBy("equip_id", "day").orderBy("s", "hist_oid").rowsBetween(Window.unboundedPreceding, -1)
    covered_from = F.greatest(F.col("s"), F.coalesce(F.max("e").over(earlier), F.col("s")))
    new_micros = F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", covered_from, F.col("e")))
    busy = pieces.withColumn("new_micros", new_micros).groupBy("equip_id", "day").agg(
        F.count("*").alias("passages"), F.sum("new_micros").alias("busy_micros")
    )
    return busy.select(
        "equip_id", "day", "passages",
        (F.col("busy_micros") / F.lit(3.6e9)).alias("busy_hours"),
        (F.col("busy_micros") / F.lit(8.64e10)).alias("utilization"),
    )


def step_queue_times(lot_hist: DataFrame, route_steps: DataFrame) -> DataFrame:
    """Queue time before each step: hours from the lot's previous track-out to this track-in.

    The previous passage of a lot is the one with the latest earlier (track-in, hist_oid).
    As for tool idle gaps, ordering runs per lot and day, and each day starts from the lot's
    last passage of earlier days (a running maximum over one row per lot and day), so no lot
    history has to be sorted in one task. Passages whose previous passage has no track-out,
    or whose step is not in the route table, are left out. One row per trimmed step name.
    """
    from pyspark.sql import Window

    rows = passages(lot_hist).select(
        "hist_oid", unpadded("lot_id").alias("lot_id"), "route_step_oid", "tracked_in", "tracked_out",
        F.to_date("tracked_in").alias("day"),
    )
    mark = F.struct("tracked_in", "hist_oid", "tracked_out")
    per_day = rows.groupBy("lot_id", "day").agg(F.max(mark).alias("last"))
    before_day = Window.partitionBy("lot_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("lot_id", "day", F.max("last").over(before_day).alias("carry"))
    in_day = Window.partitionBy("lot_id", "day").orderBy("tracked_in", "hist_oid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.coalesce(F.max(mark).over(in_day), F.col("carry"))
    timed = rows.join(carry, ["lot_id", "day"]).withColumn("prev_out", prev["tracked_out"])
    hours = F.timestamp_diff("MICROSECOND", F.col("prev_out"), F.col("tracked_in")) / F.lit(3.6e9)
    steps = route_steps.select("route_step_oid", unpadded("step_name").alias("step_name"))
    queued = timed.where(F.col("prev_out").isNotNull()).join(steps, "route_step_oid").select("step_name", hours.alias("h"))
    return queued.groupBy("step_name").agg(
        F.count("*").alias("passages"), F.avg("h").alias("mean_queue_hours"), F.max("h").alias("max_queue_hours")
    )


def tool_wip_counts(lot_hist: DataFrame) -> DataFrame:
    """Open passages (tracked in, not out) per tool, with lots and the oldest track-in."""
    open_ = passages(lot_hist.where(F.col("tracked_out").isNull() & F.col("equip_id").isNotNull()))
    return open_.groupBy("equip_id").agg(
        F.count("*").alias("open_passages"),
        F.count_distinct(unpadded("lot_id")).alias("lots"),
        F.min("tracked_in").alias("oldest_tracked_in"),
    )


def lot_fault_and_spc(spc_viol: DataFrame, fault_events: DataFrame) -> DataFrame:
    """Lots with both SPC violations and equipment faults, with counts from each side.

    Each side is reduced to one row per lot (distinct counts built from narrowing group-bys)
    before the two meet in one join.
    """
    pairs = spc_viol.select(unpadded("lot_id").alias("lot_id"), "sample_id", "viol_type_id").distinct()
    per_sample = pairs.groupBy("lot_id", "sample_id").agg(F.count("*").alias("n"))
    spc = per_sample.groupBy("lot_id").agg(
        F.count("*").alias("spc_samples"), F.sum("n").cast("bigint").alias("spc_violations")
    )
    faults = (
        fault_events.dropDuplicates(["instance_id"])
        .groupBy(unpadded("lot_id").alias("lot_id"))
        .agg(
            F.count("*").alias("faults"),
            F.count_distinct("tool_id").alias("fault_tools"),
            F.min("action_ts").alias("first_fault_ts"),
        )
    )
    return spc.join(faults, "lot_id").select(
        "lot_id", "spc_samples", "spc_violations", "faults", "fault_tools", "first_fault_ts"
    )


def lead_lot_report_job(
    spark: SparkSession, root: str, watchlist: str, out: str, lot_ids: Sequence[str] | None = None
) -> DataFrame:
    """The lead-lot report from a shared watch list of ``(lot_id, meas_step)`` pairs.

    The shared list is first copied to ``out/watchlist`` and read from there, so edits to
    the shared list during the run cannot change it. The report is published as the current
    version of ``out/report`` and returned in report order. ``lot_ids``, where the lots are
    known beforehand, lets the scan of the lot history skip the others.
    """
    watch = snapshot(spark.read.parquet(watchlist), f"{out}/watchlist")
    report = lead_lot_status(*_t(spark, root, *STATUS_TABLES, "spc_viol"), lot_ids=lot_ids, watch=watch)
    return publish_and_read(report, f"{out}/report").orderBy("lot_id", "meas_step_seq_no")


# ---------------------------------------------------------------------------------------
# entry points over a folder of tables


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


STATUS_TABLES = ("lot_status", "lot_hist", "route_steps", "equipment", "recipe_links")


def lot_current_position_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_current_position(*_t(spark, root, "lot_status", "route_steps"))


def lot_step_status_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_step_status(*_t(spark, root, *STATUS_TABLES))


def lot_spc_violations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_spc_violations(read_table(spark, root, "spc_viol"))


def lot_violation_lists_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_violation_lists(read_table(spark, root, "spc_viol"))


def lead_lot_status_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lead_lot_status(*_t(spark, root, *STATUS_TABLES, "spc_viol"))


def new_lead_lots_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New pairs of the shared watch list, read from a private copy of it."""
    watch = snapshot(read_table(spark, root, "lead_watch"), out or shared_path(spark, "lead_watch", root))
    return new_watch_pairs(watch, read_table(spark, root, "lead_report"))


def spc_viol_weekly_trend_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return spc_viol_weekly_trend(read_table(spark, root, "spc_viol"))


def step_cycle_times_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return step_cycle_times(*_t(spark, root, "lot_hist", "route_steps"))


def approx_step_cycle_percentiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_step_cycle_percentiles(*_t(spark, root, "lot_hist", "route_steps"))


def lot_route_cycle_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_route_cycle(*_t(spark, root, "lot_hist", "route_steps"))


def tool_idle_gaps_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return tool_idle_gaps(read_table(spark, root, "lot_hist"))


def step_queue_times_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return step_queue_times(*_t(spark, root, "lot_hist", "route_steps"))


def tool_utilization_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return tool_utilization(read_table(spark, root, "lot_hist"))


def tool_wip_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return tool_wip_counts(read_table(spark, root, "lot_hist"))


def lot_fault_and_spc_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lot_fault_and_spc(*_t(spark, root, "spc_viol", "fault_events"))


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB) with the default lots and steps

_LOTS = "('ZZ000001.1', 'ZZ000002.1', 'ZZ000003.1', 'ZZ000004.1', 'ZZ000005.1')"
_MEAS = "(starts_with({c}, 'INSP') or starts_with({c}, 'REVIEW'))"

LOT_CURRENT_POSITION_SQL = """select rtrim(l.lot_id) as lot_id, rtrim(l.part_code) as part_code,
  rtrim(l.design_id) as design_id, rtrim(r.route_id) as route_id, rtrim(r.route_state) as route_state, rtrim(r.step_name) as current_step, r.seq_no as current_step_seq_no
from lot_status l join route_steps r on r.route_step_oid = l.route_step_oid"""

LOT_STEP_STATUS_SQL = f"""with lots as (
  select rtrim(lot_id) as lot_id, design_id, route_step_oid from lot_status where rtrim(lot_id) in {_LOTS}),
cur as (
  select l.lot_id, l.design_id, rtrim(r.step_name) as current_step, r.seq_no as current_step_seq_no
  from lots l join route_steps r on r.route_step_oid = l.route_step_oid),
meas as (
  select route_step_oid, rtrim(route_id) as route_id, step_oid, rtrim(step_name) as meas_step, seq_no as meas_step_seq_no
  from route_steps where route_state = 'ACTIVE' and {_MEAS.format(c="rtrim(step_name)")}),
h as (
  select rtrim(lot_id) as lot_id, route_step_oid, rtrim(equip_id) as equip_id, tracked_in, tracked_out
  from lot_hist where rtrim(lot_id) in {_LOTS}),
tools as (select rtrim(equip_id) as equip_id, equip_group_oid from equipment where equip_group_oid is not null),
p as (
  select c.*, m.route_id, m.step_oid, m.meas_step, m.meas_step_seq_no, h.tracked_in, h.tracked_out, h.equip_id,
    t.equip_group_oid
  from cur c join h on h.lot_id = c.lot_id join meas m on m.route_step_oid = h.route_step_oid
  join tools t on t.equip_id = h.equip_id),
procs as (select distinct step_oid, design_id, process_oid, recipe_oid from recipe_links),
x as (
  select p.*, pr.process_oid, pr.recipe_oid from p
  left join procs pr on pr.step_oid = p.step_oid and pr.design_id = p.design_id),
y as (
  select x.*, rl.recipe_name, rl.program_id from x
  left join recipe_links rl on rl.step_oid = x.step_oid and rl.design_id = x.design_id
    and rl.process_oid = x.process_oid and rl.recipe_oid = x.recipe_oid and rl.equip_group_oid = x.equip_group_oid)
select distinct lot_id, rtrim(design_id) as design_id, route_id, current_step, current_step_seq_no, meas_step,
  meas_step_seq_no, case when tracked_out is not null then 'PASSED' else 'PENDING' end as step_status,
  tracked_in, tracked_out, equip_id, rtrim(recipe_name) as process_id, rtrim(program_id) as recipe_id
from y"""

_DOCUMENTED = """select distinct rtrim(lot_id) as lot_id, rtrim(meas_step) as meas_step, parameter_name, sample_date,
  viol_comment, viol_type, viol_desc from spc_viol where viol_type is not null"""

LOT_SPC_VIOLATIONS_SQL = f"""select * from ({_DOCUMENTED}) v
where lot_id in {_LOTS} and {_MEAS.format(c="meas_step")}"""

_LIST_ORDER_SQL = ("parameter_name asc nulls last, viol_type asc nulls last, viol_desc asc nulls last, "
                   "sample_date asc nulls last, viol_comment asc nulls last")

LOT_VIOLATION_LISTS_SQL = f"""select lot_id, meas_step, count(*) as n_violations,
  string_agg(parameter_name, ',' order by {_LIST_ORDER_SQL}) as parameter_names,
  string_agg(viol_type, ',' order by {_LIST_ORDER_SQL}) as viol_types,
  string_agg(viol_desc, ',' order by {_LIST_ORDER_SQL}) as viol_descs
from ({_DOCUMENTED}) v group by lot_id, meas_step"""

LEAD_LOT_STATUS_SQL = f"""with s as ({LOT_STEP_STATUS_SQL}),
v as ({LOT_SPC_VIOLATIONS_SQL}),
l as (
  select lot_id, meas_step,
    string_agg(parameter_name, ',' order by {_LIST_ORDER_SQL}) as parameter_names,
    string_agg(viol_type, ',' order by {_LIST_ORDER_SQL}) as viol_types,
    string_agg(viol_desc, ',' order by {_LIST_ORDER_SQL}) as viol_descs
  from v group by lot_id, meas_step)
select s.*,
  case when s.step_status = 'PASSED' then l.parameter_names end as parameter_names,
  case when s.step_status = 'PASSED' then l.viol_types end as viol_types,
  case when s.step_status = 'PASSED' then l.viol_descs end as viol_descs,
  case when s.step_status <> 'PASSED' then 'PENDING'
       when l.parameter_names is not null then 'OUT OF CONTROL'
       when starts_with(s.meas_step, 'INSP') then 'INSP parameters within control limit'
       when starts_with(s.meas_step, 'REVIEW') then 'REVIEW parameters within control limit'
       else 'within control limit' end as verdict
from s left join l on l.lot_id = s.lot_id and l.meas_step = s.meas_step"""

NEW_LEAD_LOTS_SQL = """select rtrim(lot_id) as lot_id, rtrim(meas_step) as meas_step, min(added_ts) as first_added_ts
from lead_watch w where meas_step is not null and not exists (
  select 1 from lead_report r where rtrim(r.lot_id) = rtrim(w.lot_id) and rtrim(r.meas_step) = rtrim(w.meas_step))
group by rtrim(lot_id), rtrim(meas_step)"""

SPC_VIOL_WEEKLY_TREND_SQL = """with r as (select distinct * from spc_viol where sample_date is not null),
w as (select *, strftime(cast(sample_date as date) + 3, '%G-%V') as ww from r)
select fab, viol_type_id, ww, max(viol_type) as viol_type,
  count(distinct (sample_id, viol_type_id, viol_comment, parameter_name, meas_step)) as violations,
  count(distinct sample_id) as samples, count(distinct lot_id) as lots
from w group by fab, viol_type_id, ww"""

_TIMED = """with p as (
  select distinct hist_oid, lot_id, route_step_oid, equip_id, tracked_in, tracked_out from lot_hist
  where equip_id is not null and tracked_out is not null and tracked_out >= tracked_in),
t as (
  select rtrim(r.step_name) as step_name, p.equip_id,
    (epoch_us(p.tracked_out) - epoch_us(p.tracked_in)) / 3600000000.0 as hours
  from p join route_steps r on r.route_step_oid = p.route_step_oid)"""

STEP_CYCLE_TIMES_SQL = f"""{_TIMED}
select step_name, equip_id, count(*) as passages, avg(hours) as mean_hours, max(hours) as max_hours
from t group by step_name, equip_id"""

LOT_ROUTE_CYCLE_SQL = """with p as (select distinct hist_oid, lot_id, route_step_oid, tracked_in, tracked_out from lot_hist),
g as (
  select rtrim(p.lot_id) as lot_id, rtrim(r.route_id) as route_id, count(*) as passages,
    min(p.tracked_in) as first_tracked_in, max(p.tracked_out) as max_out,
    count(*) filter (where p.tracked_out is null) as pending
  from p join route_steps r on r.route_step_oid = p.route_step_oid
  group by rtrim(p.lot_id), rtrim(r.route_id))
select lot_id, route_id, passages, first_tracked_in,
  case when pending = 0 then max_out end as last_tracked_out,
  case when pending = 0 then (epoch_us(max_out) - epoch_us(first_tracked_in)) / 3600000000.0 end as hours
from g"""

TOOL_IDLE_GAPS_SQL = """with p as (
  select distinct hist_oid, equip_id, tracked_in, tracked_out from lot_hist
  where equip_id is not null and tracked_out is not null),
w as (
  select *, cast(tracked_in as date) as day,
    max(tracked_out) over (partition by equip_id order by tracked_in, hist_oid
                           rows between unbounded preceding and 1 preceding) as prev_out
  from p),
g as (select *, case when tracked_in > prev_out
  then (epoch_us(tracked_in) - epoch_us(prev_out)) / 3600000000.0 end as idle from w)
select equip_id, day, count(*) as passages, count(idle) as idle_gaps, coalesce(sum(idle), 0.0) as idle_hours,
  max(idle) as max_gap_hours
from g group by equip_id, day"""

STEP_QUEUE_TIMES_SQL = """with p as (
  select distinct hist_oid, rtrim(lot_id) as lot_id, route_step_oid, tracked_in, tracked_out from lot_hist),
w as (
  select *, lag(tracked_out) over (partition by lot_id order by tracked_in, hist_oid) as prev_out from p)
select rtrim(r.step_name) as step_name, count(*) as passages,
  avg((epoch_us(w.tracked_in) - epoch_us(w.prev_out)) / 3600000000.0) as mean_queue_hours,
  max((epoch_us(w.tracked_in) - epoch_us(w.prev_out)) / 3600000000.0) as max_queue_hours
from w join route_steps r on r.route_step_oid = w.route_step_oid
where w.prev_out is not null
group by rtrim(r.step_name)"""

TOOL_UTILIZATION_SQL = """with p as (
  select distinct hist_oid, equip_id, tracked_in, tracked_out from lot_hist
  where equip_id is not null and tracked_out is not null and tracked_out >= tracked_in),
d as (
  select hist_oid, equip_id, tracked_in, tracked_out,
    cast(unnest(generate_series(cast(tracked_in as date), cast(tracked_out as date), interval 1 day)) as date) as day
  from p),
c as (
  select equip_id, day, hist_oid, greatest(tracked_in, cast(day as timestamp)) as s,
    least(tracked_out, cast(day + 1 as timestamp)) as e
  from d),
k as (select * from c where e > s),
w as (
  select *, max(e) over (partition by equip_id, day order by s, hist_oid
                         rows between unbounded preceding and 1 preceding) as prev_e
  from k),
n as (select *, greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(prev_e, s)))) as new_us from w)
select equip_id, day, count(*) as passages, sum(new_us) / 3600000000.0 as busy_hours,
  sum(new_us) / 86400000000.0 as utilization
from n group by equip_id, day"""

TOOL_WIP_COUNTS_SQL = """with o as (select distinct hist_oid, lot_id, equip_id, tracked_in from lot_hist
  where tracked_out is null and equip_id is not null)
select equip_id, count(*) as open_passages, count(distinct rtrim(lot_id)) as lots, min(tracked_in) as oldest_tracked_in
from o group by equip_id"""

LOT_FAULT_AND_SPC_SQL = """with s as (
  select rtrim(lot_id) as lot_id, count(distinct sample_id) as spc_samples,
    count(distinct (sample_id, viol_type_id)) as spc_violations
  from spc_viol group by rtrim(lot_id)),
f as (
  select rtrim(lot_id) as lot_id, count(distinct instance_id) as faults, count(distinct tool_id) as fault_tools,
    min(action_ts) as first_fault_ts
  from fault_events group by rtrim(lot_id))
select s.lot_id, s.spc_samples, s.spc_violations, f.faults, f.fault_tools, f.first_fault_ts
from s join f on f.lot_id = s.lot_id"""
