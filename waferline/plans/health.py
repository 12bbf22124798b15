"""One line per design for the latest week: SPC chart breaches beside drifting registers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..functions.weeks import lookback_weeks
from . import drift, spc_ooc


def design_health_summary(
    extract: DataFrame,
    wide: DataFrame,
    targets: DataFrame,
    as_of: str | dt.date = drift.DEFAULT_AS_OF,
    weeks: int = drift.DEFAULT_WEEKS,
) -> DataFrame:
    """Breached chart groups (all sites), drifting registers and the largest W1 mean shift.

    Designs are those with complete SPC rows or test readings; designs with nothing count 0.
    All inputs are reduced to one row per design before they meet.
    """
    designs = (
        spc_ooc.complete_rows(extract).select("design_id")
        .unionByName(wide.select("design_id"))
        .distinct()
    )
    breached = spc_ooc.latest_week_breaches(extract).groupBy("design_id").agg(
        F.count("*").alias("breached_charts")
    )
    rows = drift.param_drift(wide, targets, as_of, weeks)
    overall = rows.where(F.col("scope") == "overall")
    drifting = (
        drift.drift_breaches(overall, as_of)
        .groupBy("design_id").agg(F.count_distinct("register_id").alias("drifting_registers"))
    )
    w1 = lookback_weeks(drift.as_of_date(as_of), 1)[0]
    max_ms = overall.where(F.col("ww") == w1).groupBy("design_id").agg(F.max("ms").alias("max_ms"))
    return (
        designs.join(breached, "design_id", "left")
        .join(drifting, "design_id", "left")
        .join(max_ms, "design_id", "left")
        .select(
            "design_id",
            F.coalesce("breached_charts", F.lit(0)).cast("bigint").alias("breached_charts"),
            F.coalesce("drifting_registers", F.lit(0)).cast("bigint").alias("drifting_registers"),
            "max_ms",
        )
    )


def design_health_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return design_health_summary(
        read_table(spark, root, "spc_extract"),
        read_table(spark, root, "wafer_params"),
        read_table(spark, root, "param_targets"),
    )


DESIGN_HEALTH_SUMMARY_SQL = f"""with
lb as ({spc_ooc.LATEST_WEEK_BREACHES_SQL}),
db as ({drift.DRIFT_BREACHES_SQL}),
pd as ({drift.PARAM_DRIFT_SQL}),
designs as (
  select design_id from spc_extract where {" and ".join(f"{c} is not null" for c in spc_ooc.EXTRACT_COLUMNS)}
  union select design_id from wafer_params),
b as (select design_id, count(*) as n from lb group by design_id),
r as (select design_id, count(distinct register_id) as n from db where scope = 'overall' group by design_id),
x as (select design_id, max(ms) as max_ms from pd where scope = 'overall' and ww = '2026-04' group by design_id)
select d.design_id, coalesce(b.n, 0) as breached_charts, coalesce(r.n, 0) as drifting_registers, x.max_ms
from designs d left join b using (design_id) left join r using (design_id) left join x using (design_id)"""
