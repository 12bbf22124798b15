"""Weekly out-of-control (OOC) rates from the SPC chart extract.

The extract holds weekly summary rows per chart, tool and week. A rate is a ratio of sums,
``100 * sum(ooc_count) / sum(samples)``, per site, area, design, chart type and work week,
over the last fifteen weeks present in the data. The series, breach and detail reports all
start from that one aggregation.

Scale notes: the raw extract is aggregated once (partial aggregation before the shuffle),
and everything after that works on the aggregate, whose size is the number of chart groups
times weeks. The week axis and the latest week are scalar subqueries over at most fifteen
values, so no join or driver round trip is needed to apply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
from collections.abc import Sequence

from ..catalog import read_table
from ..functions.text import half_even_hundredths, percent_label
from ..operators.html import html_table_rows
from ..session import shared_path
from ..sources.snapshot import snapshot
from ..sources.versioned import publish, publish_and_read, read_current

EXTRACT_COLUMNS = (
    "ww", "fab", "area", "chart_type", "chart_id", "design_id",
    "process_tool", "step", "samples", "ooc_count", "parameter", "ooc_type",
)
SERIES_KEYS = ("fab", "area", "design_id", "chart_type")
RATE_COLUMNS = (*SERIES_KEYS, "ww", "samples", "ooc_count", "ooc_pct")
DETAIL_COLUMNS = (
    "area", "chart_type", "chart_id", "design_id", "process_tool",
    "step", "samples", "ooc_count", "parameter", "ooc_type",
)
AXIS_WEEKS = 15
DEFAULT_SITE = "FAB_A"

# Out-of-control limit in percent for each chart type.
OOC_LIMITS = {"CSPL": 1.0, "PML": 1.5, "Area": 2.5}


# ---------------------------------------------------------------------------------------
# building blocks


def complete_rows(extract: DataFrame) -> DataFrame:
    """Rows with no null in any of the twelve extract columns; repeated rows stay."""
    return extract.dropna("any", subset=list(EXTRACT_COLUMNS))


def ooc_pct(ooc_count: Column, samples: Column) -> Column:
    """``100 * ooc_count / samples``, null when samples is 0."""
    return F.try_divide(ooc_count.cast("bigint") * 100, samples.cast("bigint"))


def ooc_limit(chart_type: str | Column = "chart_type", limits: dict[str, float] | None = None) -> Column:
    """The chart type's limit from a literal map (no join); null for an unknown type."""
    limits = OOC_LIMITS if limits is None else limits
    pairs = [x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))]
    ct = F.col(chart_type) if isinstance(chart_type, str) else chart_type
    return F.create_map(*pairs)[ct]


def is_breach(pct: Column, limit: Column, samples: Column, ooc_count: Column) -> Column:
    """Above the limit strictly, or out-of-control samples with zero uploaded samples."""
    return ((samples == 0) & (ooc_count > 0)) | (F.coalesce(pct > limit, F.lit(False)))


def above_limit(samples: Column, ooc_count: Column, pct: Column, chart_type: Column) -> Column:
    """Whether a point is in breach; null where it has no rate or its chart type no limit."""
    limit = ooc_limit(chart_type)
    return F.when((samples == 0) & (ooc_count > 0), True).when(pct > limit, True).when(pct <= limit, False)


def axis_start(weeks: DataFrame, n: int = AXIS_WEEKS) -> Column:
    """Scalar subquery: the first week of the last ``n`` distinct non-null ``ww`` values."""
    last = weeks.where(F.col("ww").isNotNull()).select("ww").distinct().orderBy(F.desc("ww")).limit(n)
    return last.select(F.min("ww")).scalar()


def latest_week(weeks: DataFrame) -> Column:
    """Scalar subquery: the latest ``ww`` of a frame (partial max per task, no shuffle).

    The latest axis week is the latest week of the complete rows themselves, so callers
    pass the complete rows rather than the rates built from them.
    """
    return weeks.select(F.max("ww")).scalar()


def aggregate_rates(rows: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Sum samples and OOC counts per key and week; partial sums are combined map-side."""
    return (
        rows.groupBy(*keys, "ww")
        .agg(F.sum("samples").cast("bigint").alias("samples"), F.sum("ooc_count").cast("bigint").alias("ooc_count"))
        .withColumn("ooc_pct", ooc_pct(F.col("ooc_count"), F.col("samples")))
    )


# ---------------------------------------------------------------------------------------
# reports


def weekly_ooc_rate(extract: DataFrame, weeks: int = AXIS_WEEKS) -> DataFrame:
    """OOC percentage per site, area, design, chart type and week over the last ``weeks`` weeks.

    The week axis is taken from complete rows before any site or area filter.
    """
    rates = aggregate_rates(complete_rows(extract))
    return rates.where(F.col("ww") >= axis_start(rates, weeks)).select(*RATE_COLUMNS)


def week_axis(rates: DataFrame) -> DataFrame:
    """Distinct weeks of a rate frame (at most the axis length)."""
    return rates.select("ww").distinct()


def series_points(rates: DataFrame) -> DataFrame:
    """One row per series with its rate rows as a ``ww -> (samples, ooc_count, ooc_pct)`` map.

    Rates are already cut to the week axis, so a map holds at most the axis length.
    """
    point = F.struct("samples", "ooc_count", "ooc_pct")
    return rates.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("ww", point))).alias("points")
    )


def chosen_charts(
    rows: DataFrame,
    areas: Sequence[str] | None = None,
    designs: Sequence[str] | None = None,
    chart_types: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the chosen areas, designs and chart types; None chooses all."""
    for column, values in (("area", areas), ("design_id", designs), ("chart_type", chart_types)):
        if values is not None:
            rows = rows.where(F.col(column).isin(list(values)))
    return rows


def weekly_ooc_series(
    extract: DataFrame,
    site: str = DEFAULT_SITE,
    weeks: int = AXIS_WEEKS,
    areas: Sequence[str] | None = None,
    designs: Sequence[str] | None = None,
    chart_types: Sequence[str] | None = None,
) -> DataFrame:
    """Chart data: every series with at least one rate row, gap-filled over the week axis.

    Each series gets one row per axis week (values null where it has no rate), its chart-type
    limit, whether the point is above the limit, a percent label and the chart file name.
    Gap filling needs no join: each series' points are gathered into a small map, and the
    axis (an array-valued scalar subquery of at most ``weeks`` labels) is exploded against it.
    The axis is that of the whole extract, whichever areas, designs and chart types are chosen.
    """
    rates = aggregate_rates(chosen_charts(complete_rows(extract), areas, designs, chart_types))
    # One subquery serves both the cut and the gap filling, so the extract is read twice in all.
    last = week_axis(complete_rows(extract)).orderBy(F.desc("ww")).limit(weeks)
    axis = last.agg(F.array_sort(F.collect_set("ww")).alias("weeks")).scalar()
    return series_from_rates(rates.where(F.col("ww") >= F.get(axis, F.lit(0))), site, axis)


def series_from_rates(rates: DataFrame, site: str = DEFAULT_SITE, axis: Column | None = None) -> DataFrame:
    """Gap-filled chart series from an axis-cut rate table (see ``weekly_ooc_series``).

    ``axis`` is the sorted array of weeks; without it, the weeks of the rates are taken.
    """
    if axis is None:
        axis = week_axis(rates).agg(F.array_sort(F.collect_set("ww")).alias("weeks")).scalar()
    filled = series_points(rates).select(*SERIES_KEYS, F.explode(axis).alias("ww"), "points")
    point = F.col("points")[F.col("ww")]
    filled = filled.select(
        *SERIES_KEYS, "ww",
        point["samples"].alias("samples"), point["ooc_count"].alias("ooc_count"), point["ooc_pct"].alias("ooc_pct"),
    )
    limit = ooc_limit()
    above = above_limit(F.col("samples"), F.col("ooc_count"), F.col("ooc_pct"), F.col("chart_type"))
    label = percent_label(half_even_hundredths(F.col("ooc_count"), F.col("samples")))
    artifact = F.concat(
        F.lit(site.upper() + "_"), F.col("area"), F.lit("-"), F.col("design_id"),
        F.lit("-"), F.col("chart_type"), F.lit(".png"),
    )
    return filled.select(
        *RATE_COLUMNS,
        limit.alias("ooc_limit"),
        above.alias("above_limit"),
        F.when(F.col("ooc_pct").isNotNull(), label).alias("label"),
        artifact.alias("artifact"),
    )


def latest_week_breaches(extract: DataFrame) -> DataFrame:
    """Rate rows of the latest axis week, at every site, that breach their chart-type limit."""
    rows = complete_rows(extract)
    # The latest week is always on the axis, so the other weeks need not be read.
    return (
        aggregate_rates(rows.where(F.col("ww") == latest_week(rows)))
        .withColumn("ooc_limit", ooc_limit())
        .where(is_breach(F.col("ooc_pct"), F.col("ooc_limit"), F.col("samples"), F.col("ooc_count")))
        .select(*RATE_COLUMNS, "ooc_limit")
    )


def weekly_ooc_failed_charts(
    extract: DataFrame,
    site: str = DEFAULT_SITE,
    weeks: int = AXIS_WEEKS,
    areas: Sequence[str] | None = None,
    designs: Sequence[str] | None = None,
    chart_types: Sequence[str] | None = None,
) -> DataFrame:
    """Detail rows with OOC samples of one site's chart groups that breach in the latest week.

    The latest week is that of the whole table, whatever the site and the chosen areas, designs
    and chart types. Rows are joined to the breached groups on area, design and chart type (the
    site is fixed), and repeated detail rows stay repeated.
    """
    last = latest_week(complete_rows(extract))
    rows = chosen_charts(complete_rows(extract), areas, designs, chart_types)
    # Only the latest week matters here, and it always is on the axis.
    rates = aggregate_rates(rows.where((F.col("ww") == last) & (F.col("fab") == site)))
    return _breach_details(rows, rates, last, site)


def failed_charts_from_rates(rates: DataFrame, extract: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Breach detail rows using an already computed rate table for the breach test."""
    last = latest_week(rates)
    return _breach_details(complete_rows(extract), rates.where(F.col("fab") == site), last, site)


def _breach_details(rows: DataFrame, rates: DataFrame, last: Column, site: str) -> DataFrame:
    breached = (
        rates.where(F.col("ww") == last)
        .where(is_breach(F.col("ooc_pct"), ooc_limit(), F.col("samples"), F.col("ooc_count")))
        .select("area", "design_id", "chart_type")
    )
    detail = rows.where((F.col("fab") == site) & (F.col("ww") == last) & (F.col("ooc_count") > 0))
    return detail.join(breached, ["area", "design_id", "chart_type"], "left_semi").select(*DETAIL_COLUMNS)


def ooc_rate_by_tool(extract: DataFrame, weeks: int = AXIS_WEEKS) -> DataFrame:
    """Weekly OOC percentage per site, area and process tool, with the number of charts."""
    rows = complete_rows(extract)
    start = axis_start(rows, weeks)
    return (
        rows.where(F.col("ww") >= start)
        .groupBy("fab", "area", "process_tool", "ww")
        .agg(
            F.sum("samples").cast("bigint").alias("samples"),
            F.sum("ooc_count").cast("bigint").alias("ooc_count"),
            F.count_distinct("chart_id").alias("charts"),
        )
        .select(
            "fab", "area", "process_tool", "ww", "samples", "ooc_count",
            ooc_pct(F.col("ooc_count"), F.col("samples")).alias("ooc_pct"), "charts",
        )
    )


def ooc_rate_by_parameter(extract: DataFrame, weeks: int = AXIS_WEEKS) -> DataFrame:
    """Weekly OOC percentage per site, chart type and measured parameter over the week axis,
    with the number of charts, to find parameters that drive chart breaches."""
    rows = complete_rows(extract)
    return (
        rows.where(F.col("ww") >= axis_start(rows, weeks))
        .groupBy("fab", "chart_type", "parameter", "ww")
        .agg(
            F.sum("samples").cast("bigint").alias("samples"),
            F.sum("ooc_count").cast("bigint").alias("ooc_count"),
            F.count_distinct("chart_id").alias("charts"),
        )
        .select(
            "fab", "chart_type", "parameter", "ww", "samples", "ooc_count",
            ooc_pct(F.col("ooc_count"), F.col("samples")).alias("ooc_pct"), "charts",
        )
    )


def ooc_consecutive_breaches(extract: DataFrame, weeks: int = AXIS_WEEKS) -> DataFrame:
    """Series above their limit in the latest week, with how many axis weeks in a row.

    Each gap-filled series holds exactly one point per axis week (at most ``weeks``), so its
    points are gathered in week order and the streak is counted from the end with
    ``aggregate``; a null or false week ends it.
    """
    series = weekly_ooc_series(extract, DEFAULT_SITE, weeks)
    per = series.groupBy(*SERIES_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("ww", "above_limit", "ooc_pct"))).alias("pts")
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(True).alias("open"))

    def step(acc: Column, p: Column) -> Column:
        go_on = acc["open"] & F.coalesce(p["above_limit"], F.lit(False))
        return F.when(go_on, F.struct((acc["n"] + 1).alias("n"), F.lit(True).alias("open"))).otherwise(
            F.struct(acc["n"].alias("n"), F.lit(False).alias("open"))
        )

    streak = F.aggregate(F.reverse(F.col("pts")), start, step)["n"]
    counted = per.select(*SERIES_KEYS, "pts", streak.alias("streak"))
    return counted.where(F.col("streak") > 0).select(
        *SERIES_KEYS,
        F.col("streak").cast("int").alias("streak"),
        F.element_at("pts", F.size("pts") - F.col("streak") + 1)["ww"].alias("first_ww"),
        F.element_at("pts", -1)["ooc_pct"].alias("latest_pct"),
    )


def chart_breach_recurrence(extract: DataFrame, weeks: int = AXIS_WEEKS) -> DataFrame:
    """How often each chart series breached its limit over the axis weeks, to rank chronic charts.

    Per series (every site): weeks with a rate, weeks above the limit, the last week above it
    and the worst rate. Works on the gap-filled series, which stay partitioned by series.
    """
    series = weekly_ooc_series(extract, DEFAULT_SITE, weeks)
    above = F.coalesce(F.col("above_limit"), F.lit(False))
    return series.groupBy(*SERIES_KEYS).agg(
        F.count("samples").alias("weeks_with_rates"),
        F.count_if(above).alias("weeks_over"),
        F.max(F.when(above, F.col("ww"))).alias("last_breach_ww"),
        F.max("ooc_pct").alias("worst_pct"),
    )


def spc_extract_completeness(extract: DataFrame) -> DataFrame:
    """Per week (null week included): rows and samples lost to missing columns."""
    complete = F.lit(True)
    for c in EXTRACT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    only_type = F.col("ooc_type").isNull()
    for c in EXTRACT_COLUMNS:
        if c != "ooc_type":
            only_type = only_type & F.col(c).isNotNull()
    return extract.groupBy("ww").agg(
        F.count("*").alias("rows"),
        F.count_if(~complete).alias("incomplete_rows"),
        F.count_if(only_type).alias("ooc_type_only"),
        F.coalesce(F.sum("samples"), F.lit(0)).cast("bigint").alias("samples_all"),
        F.coalesce(F.sum(F.when(complete, F.col("samples"))), F.lit(0)).cast("bigint").alias("samples_kept"),
    )


# ---------------------------------------------------------------------------------------
# jobs: snapshot, weekly task, merged rate table, HTML tables


def rates_of_delivery(delivery: DataFrame) -> DataFrame:
    """Rates of one extract delivery over all its weeks (no fifteen-week cut)."""
    return aggregate_rates(complete_rows(delivery)).select(*RATE_COLUMNS)


def merge_rate_delivery(delivery: DataFrame, base: str) -> DataFrame:
    """Merge one delivery into the persistent rate table under ``base``; return the new table.

    Every week present in the delivery (any row with a week) has all its rows replaced by the
    delivery's rates for that week; other weeks stay. The merged table is written as a new
    version and published only once complete, so a failed merge leaves the table unchanged.
    Merging the same delivery twice gives the same table.
    """
    spark = delivery.sparkSession
    empty = spark.createDataFrame(
        [], "fab string, area string, design_id string, chart_type string, ww string, "
            "samples bigint, ooc_count bigint, ooc_pct double"
    )
    current = read_current(spark, base, empty)
    restated = delivery.where(F.col("ww").isNotNull()).select("ww").distinct()
    kept = current.join(restated, "ww", "left_anti").select(*RATE_COLUMNS)
    merged = kept.unionByName(rates_of_delivery(delivery))
    return spark.read.parquet(publish(merged, base)).select(*RATE_COLUMNS)


def report_time_text(latest: Column, report_time: dt.datetime | None = None) -> Column:
    """``L dd/MM/yyyy HH:mm:ss``: the latest axis week and the report time."""
    when = F.current_timestamp() if report_time is None else F.lit(report_time.isoformat(sep=" ")).cast("timestamp")
    return F.concat(latest, F.lit(" "), F.date_format(when, "dd/MM/yyyy HH:mm:ss"))


def weekly_spc_ooc_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    site: str = DEFAULT_SITE,
    areas: Sequence[str] | None = None,
    report_time: dt.datetime | None = None,
    designs: Sequence[str] | None = None,
    chart_types: Sequence[str] | None = None,
) -> DataFrame:
    """The weekly SPC task: freeze the extract, then publish rates, chart series and per-area
    breach details under ``out``; each run's outputs become the current versions in place of
    the previous run's. Returns the chart series of the requested areas, designs and chart types
    as written.
    """
    out = out or shared_path(spark, "weekly_spc_ooc", root)
    # The live extract is read once, to copy it; all that follows comes from the copy.
    # It is kept by week, so the breach details read the latest week's files alone.
    extract = snapshot(read_table(spark, root, "spc_extract"), f"{out}/extract_snapshot", partition_by="ww")
    # Series and breach tests read the small written rate table instead of re-aggregating.
    rates = publish_and_read(weekly_ooc_rate(extract), f"{out}/rates")
    series = chosen_charts(series_from_rates(rates, site), areas, designs, chart_types)
    written = publish_and_read(series, f"{out}/series")
    details = chosen_charts(failed_charts_from_rates(rates, extract, site), areas, designs, chart_types)
    tag = report_time_text(latest_week(rates), report_time)
    publish_and_read(details.withColumn("report_time", tag), f"{out}/breaches", partition_by="area")
    return written


def html_report_tables(extract: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """The per-area breach details of one site as HTML table fragments keyed by area."""
    details = weekly_ooc_failed_charts(extract, site)
    cols = [c for c in DETAIL_COLUMNS if c != "area"]
    return html_table_rows(details, ["area"], cols)


# ---------------------------------------------------------------------------------------
# entry points over a folder of tables


def snapshot_spc_extract_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Freeze the extract into a private copy and return the copy."""
    path = out or shared_path(spark, "spc_extract_snapshot", root)
    return snapshot(read_table(spark, root, "spc_extract"), path).select(*EXTRACT_COLUMNS)


def html_report_tables_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return html_report_tables(read_table(spark, root, "spc_extract"))


def weekly_ooc_rate_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return weekly_ooc_rate(read_table(spark, root, "spc_extract"))


def weekly_ooc_series_from_tables(spark: SparkSession, root: str, site: str = DEFAULT_SITE) -> DataFrame:
    return weekly_ooc_series(read_table(spark, root, "spc_extract"), site)


def weekly_ooc_failed_charts_from_tables(spark: SparkSession, root: str, site: str = DEFAULT_SITE) -> DataFrame:
    return weekly_ooc_failed_charts(read_table(spark, root, "spc_extract"), site)


def latest_week_breaches_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return latest_week_breaches(read_table(spark, root, "spc_extract"))


def ooc_rate_by_tool_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ooc_rate_by_tool(read_table(spark, root, "spc_extract"))


def ooc_rate_by_parameter_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ooc_rate_by_parameter(read_table(spark, root, "spc_extract"))


def ooc_consecutive_breaches_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return ooc_consecutive_breaches(read_table(spark, root, "spc_extract"))


def chart_breach_recurrence_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return chart_breach_recurrence(read_table(spark, root, "spc_extract"))


def spc_extract_completeness_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return spc_extract_completeness(read_table(spark, root, "spc_extract"))


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB) over the raw table, used by the tests to check the pipelines

_COMPLETE_CTE = "c as (select * from spc_extract where " + " and ".join(
    f"{c} is not null" for c in EXTRACT_COLUMNS
) + ")"

_RATES_CTE = f"""{_COMPLETE_CTE},
axis as (select ww from (select distinct ww from c) order by ww desc limit 15),
r as (
  select fab, area, design_id, chart_type, ww,
         cast(sum(samples) as bigint) as samples, cast(sum(ooc_count) as bigint) as ooc_count
  from c where ww in (select ww from axis) group by fab, area, design_id, chart_type, ww),
rates as (
  select *, 100 * ooc_count / nullif(samples, 0) as ooc_pct from r),
lim as (select * from (values ('CSPL', 1.0::double), ('PML', 1.5::double), ('Area', 2.5::double)) t(chart_type, ooc_limit))"""

WEEKLY_OOC_RATE_SQL = f"""with {_RATES_CTE}
select fab, area, design_id, chart_type, ww, samples, ooc_count, ooc_pct from rates"""

WEEKLY_OOC_SERIES_SQL = f"""with {_RATES_CTE},
series as (select distinct fab, area, design_id, chart_type from rates),
grid as (select s.*, a.ww from series s cross join axis a),
f as (
  select g.fab, g.area, g.design_id, g.chart_type, g.ww, r.samples, r.ooc_count, r.ooc_pct, l.ooc_limit
  from grid g
  left join rates r on r.fab = g.fab and r.area = g.area and r.design_id = g.design_id
    and r.chart_type = g.chart_type and r.ww = g.ww
  left join lim l on l.chart_type = g.chart_type),
h as (
  select *, (10000 * ooc_count) // nullif(samples, 0) as q0,
    10000 * ooc_count - ((10000 * ooc_count) // nullif(samples, 0)) * samples as rem
  from f),
q as (
  select *, q0 + case when 2 * rem > samples then 1 when 2 * rem = samples and q0 % 2 = 1 then 1 else 0 end as hq
  from h)
select fab, area, design_id, chart_type, ww, samples, ooc_count, ooc_pct, ooc_limit,
  case when samples = 0 and ooc_count > 0 then true when ooc_pct > ooc_limit then true
       when ooc_pct <= ooc_limit then false end as above_limit,
  case when ooc_pct is null then null else
    cast(hq // 100 as varchar) || '.' ||
    case when hq % 100 = 0 then '0' when hq % 10 = 0 then cast((hq % 100) // 10 as varchar)
         else lpad(cast(hq % 100 as varchar), 2, '0') end || '%' end as label,
  'FAB_A_' || area || '-' || design_id || '-' || chart_type || '.png' as artifact
from q"""

LATEST_WEEK_BREACHES_SQL = f"""with {_RATES_CTE}
select r.fab, r.area, r.design_id, r.chart_type, r.ww, r.samples, r.ooc_count, r.ooc_pct, l.ooc_limit
from rates r left join lim l on l.chart_type = r.chart_type
where r.ww = (select max(ww) from axis)
  and ((r.samples = 0 and r.ooc_count > 0) or r.ooc_pct > l.ooc_limit)"""

WEEKLY_OOC_FAILED_CHARTS_SQL = f"""with {_RATES_CTE},
b as (
  select r.area, r.design_id, r.chart_type from rates r left join lim l on l.chart_type = r.chart_type
  where r.fab = 'FAB_A' and r.ww = (select max(ww) from axis)
    and ((r.samples = 0 and r.ooc_count > 0) or r.ooc_pct > l.ooc_limit))
select c.area, c.chart_type, c.chart_id, c.design_id, c.process_tool, c.step, c.samples, c.ooc_count,
  c.parameter, c.ooc_type
from c
where c.fab = 'FAB_A' and c.ww = (select max(ww) from axis) and c.ooc_count > 0
  and exists (select 1 from b where b.area = c.area and b.design_id = c.design_id and b.chart_type = c.chart_type)"""

OOC_RATE_BY_TOOL_SQL = f"""with {_COMPLETE_CTE},
axis as (select ww from (select distinct ww from c) order by ww desc limit 15),
r as (
  select fab, area, process_tool, ww, cast(sum(samples) as bigint) as samples,
         cast(sum(ooc_count) as bigint) as ooc_count, count(distinct chart_id) as charts
  from c where ww in (select ww from axis) group by fab, area, process_tool, ww)
select fab, area, process_tool, ww, samples, ooc_count,
  100 * ooc_count / nullif(samples, 0) as ooc_pct, charts
from r"""

OOC_RATE_BY_PARAMETER_SQL = f"""with {_COMPLETE_CTE},
axis as (select ww from (select distinct ww from c) order by ww desc limit 15),
r as (
  select fab, chart_type, parameter, ww, cast(sum(samples) as bigint) as samples,
         cast(sum(ooc_count) as bigint) as ooc_count, count(distinct chart_id) as charts
  from c where ww in (select ww from axis) group by fab, chart_type, parameter, ww)
select fab, chart_type, parameter, ww, samples, ooc_count, 100 * ooc_count / nullif(samples, 0) as ooc_pct, charts
from r"""

OOC_CONSECUTIVE_BREACHES_SQL = f"""with s as ({WEEKLY_OOC_SERIES_SQL}),
pos as (select ww, row_number() over (order by ww) as p, count(*) over () as n from (select distinct ww from s)),
x as (select s.*, pos.p, pos.n from s join pos using (ww)),
g as (
  select fab, area, design_id, chart_type, max(n) as n,
    coalesce(max(case when not coalesce(above_limit, false) then p end), 0) as last_miss,
    bool_or(p = n and coalesce(above_limit, false)) as latest_above,
    max(case when p = n then ooc_pct end) as latest_pct
  from x group by fab, area, design_id, chart_type)
select g.fab, g.area, g.design_id, g.chart_type, cast(g.n - g.last_miss as integer) as streak,
  pos.ww as first_ww, g.latest_pct
from g join pos on pos.p = g.last_miss + 1
where g.latest_above"""

SNAPSHOT_SPC_EXTRACT_SQL = "select " + ", ".join(EXTRACT_COLUMNS) + " from spc_extract"

WEEKLY_SPC_OOC_JOB_SQL = WEEKLY_OOC_SERIES_SQL

CHART_BREACH_RECURRENCE_SQL = f"""with s as ({WEEKLY_OOC_SERIES_SQL})
select fab, area, design_id, chart_type, count(samples) as weeks_with_rates,
  count(*) filter (where coalesce(above_limit, false)) as weeks_over,
  max(ww) filter (where coalesce(above_limit, false)) as last_breach_ww, max(ooc_pct) as worst_pct
from s group by fab, area, design_id, chart_type"""

SPC_EXTRACT_COMPLETENESS_SQL = """select ww, count(*) as rows,
  count(*) filter (where not (""" + " and ".join(f"{c} is not null" for c in EXTRACT_COLUMNS) + """)) as incomplete_rows,
  count(*) filter (where ooc_type is null and """ + " and ".join(
    f"{c} is not null" for c in EXTRACT_COLUMNS if c != "ooc_type"
) + """) as ooc_type_only,
  cast(coalesce(sum(samples), 0) as bigint) as samples_all,
  cast(coalesce(sum(samples) filter (where """ + " and ".join(f"{c} is not null" for c in EXTRACT_COLUMNS) + """), 0) as bigint) as samples_kept
from spc_extract group by ww"""
