"""An index of all weekly out-of-control charts, with the rows behind each breach.

Engineers choose areas, designs and chart types; each combination has a chart, also if it has no
data yet. A narrower choice gives the same rows, only fewer, because rates, week axis and latest
week always come from the whole extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..operators.joins import join_small, materialize
from ..session import shared_path
from ..sources.versioned import publish_and_read
from .spc_ooc import (
    DETAIL_COLUMNS, EXTRACT_COLUMNS, OOC_LIMITS, SERIES_KEYS, complete_rows, is_breach, latest_week, ooc_limit, weekly_ooc_rate,
)

CHART = ("area", "design_id", "chart_type")


def chart_grid(
    rates: DataFrame, areas: Sequence[str] | None = None, designs: Sequence[str] | None = None,
    chart_types: Sequence[str] = tuple(OOC_LIMITS),
) -> DataFrame:
    """Every combination of area, design and chart type; None takes the values in the rates.

    Areas and designs are short catalogues, so they are gathered into one row and expanded.
    """
    chosen = lambda column, values: (
        F.collect_set(column) if values is None else F.array_distinct(F.array(*[F.lit(v) for v in values]).cast("array<string>"))
    )
    lists = rates.agg(
        chosen("area", areas).alias("area"), chosen("design_id", designs).alias("design_id"),
        chosen("chart_type", chart_types).alias("chart_type"),
    )
    for column in CHART:
        lists = lists.withColumn(column, F.explode(column))
    return lists


def weekly_ooc_chart_index(
    extract: DataFrame, out: str, areas: Sequence[str] | None = None, designs: Sequence[str] | None = None,
    chart_types: Sequence[str] = tuple(OOC_LIMITS),
) -> DataFrame:
    """One row per chart: its sites, points, latest rate, sites in breach and their detail rows.

    Publishes the index under ``out/index`` and the detail rows of breaches, repeated rows
    included, under ``out/details``, partitioned by area.
    """
    rates = materialize(weekly_ooc_rate(extract))
    # The latest week of complete rows is the latest one that has a rate.
    last = latest_week(rates)
    grid = chart_grid(rates, areas, designs, chart_types)
    in_last = F.col("ww") == last
    breach = in_last & is_breach(F.col("ooc_pct"), ooc_limit(), F.col("samples"), F.col("ooc_count"))
    state = rates.withColumn("latest", in_last).withColumn("breach", breach)
    charts = state.groupBy(*CHART).agg(
        F.count_distinct("fab").alias("sites"), F.count("ooc_pct").alias("points"),
        F.max(F.when(F.col("latest"), F.col("ooc_pct"))).alias("latest_pct"),
        F.array_sort(F.collect_set(F.when(F.col("breach"), F.col("fab")))).alias("breached"),
    )
    chosen = state.where("breach").select(*SERIES_KEYS).join(grid, list(CHART), "left_semi")
    rows = complete_rows(extract).where(in_last & (F.col("ooc_count") > 0))
    details = publish_and_read(
        join_small(rows, chosen, SERIES_KEYS, "left_semi").select("fab", *DETAIL_COLUMNS), f"{out}/details", partition_by="area"
    )
    counts = details.groupBy(*CHART).agg(F.count("*").alias("detail_rows"))
    index = grid.join(charts, list(CHART), "left").join(counts, list(CHART), "left")
    none = F.lit(0).cast("long")
    return publish_and_read(index.select(
        *CHART, F.coalesce("sites", none).alias("sites"), F.coalesce("points", none).alias("points"), "latest_pct",
        F.when(F.size("breached") > 0, F.array_join("breached", ",")).alias("breached_sites"),
        F.coalesce("detail_rows", none).alias("detail_rows"),
    ), f"{out}/index")


def weekly_ooc_chart_index_from_tables(spark: SparkSession, root: str, out: str | None = None, **choice) -> DataFrame:
    return weekly_ooc_chart_index(read_table(spark, root, "spc_extract"), out or shared_path(spark, "chart_index", root), **choice)


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB) with all charts

_COMPLETE = " and ".join(f"{c} is not null" for c in EXTRACT_COLUMNS)

WEEKLY_OOC_CHART_INDEX_SQL = f"""with rows as (select * from spc_extract where {_COMPLETE}),
axis as (select distinct ww from rows order by ww desc limit 15),
rates as (
  select fab, area, design_id, chart_type, ww, sum(samples) as samples, sum(ooc_count) as ooc_count,
    100 * sum(ooc_count) / nullif(sum(samples), 0) as ooc_pct, ww = (select max(ww) from rows) as latest,
    case chart_type when 'CSPL' then 1.0 when 'PML' then 1.5 when 'Area' then 2.5 end as ooc_limit
  from rows where ww in (select ww from axis) group by fab, area, design_id, chart_type, ww),
breaches as (select * from rates where latest and ((samples = 0 and ooc_count > 0) or ooc_pct > ooc_limit)),
grid as (select * from (select distinct area from rates), (select distinct design_id from rates),
  (select unnest(['CSPL', 'PML', 'Area']) as chart_type)),
details as (select r.area, r.design_id, r.chart_type, count(*) as n from rows r
  join breaches b using (fab, area, design_id, chart_type, ww) where r.ooc_count > 0 group by all)
select g.area, g.design_id, g.chart_type, count(distinct r.fab) as sites, count(r.ooc_pct) as points,
  max(r.ooc_pct) filter (where r.latest) as latest_pct,
  (select string_agg(fab, ',' order by fab) from breaches b where b.area = g.area and b.design_id = g.design_id
    and b.chart_type = g.chart_type) as breached_sites,
  coalesce(any_value(d.n), 0) as detail_rows
from grid g left join rates r using (area, design_id, chart_type) left join details d using (area, design_id, chart_type)
group by g.area, g.design_id, g.chart_type"""
