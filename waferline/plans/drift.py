"""Parameter drift: electrical test registers against their design targets.

The wide test table has one column per register and header prefix (``r1_NNNNN``,
``r2_NNNNN``). Per design and register, the first prefix is used when it holds any real value
for that design, else the second. Readings are turned into a long table (one row per reading
and register), labelled with their work week, and aggregated per design, register and week,
overall and per site, in one grouping-sets pass. Mean shift (``|mean - target| / sigma``) and
sigma ratio (``std / sigma``) compare each group with the design's first-listed target.

Scale notes: the prefix choice needs one pass over the wide table that aggregates to one row
per design (partial aggregation, tiny shuffle); it is joined back by design id through a
size-checked broadcast, so the wide table is never shuffled by design. Unpivoting is a narrow
per-row operation. Targets are a fixed dimension table. No loop over designs or registers runs on
the driver: both are group keys.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..session import shared_path
from ..sources.versioned import publish, publish_and_read
from ..functions.stats import mean_shift, sigma_ratio
from ..functions.text import two_decimals
from ..functions.weeks import as_date, lookback_weeks, week_label_from_end_time
from ..operators.joins import join_small

PREFIXES = ("r1", "r2")
_REGISTER_COLUMN = re.compile(r"^(r1|r2)_(\d{5})$")

DEFAULT_AS_OF = "2026-01-29"
DEFAULT_WEEKS = 10

# Mean-shift limit per register id; other registers have no limit.
MS_LIMITS = {
    "00101": 0.4,
    "00377": 0.2,
    "01002": 0.4,
    "02210": 0.2,
    "04400": 0.9,
    "07001": 0.3,
}

READING_COLUMNS = ("design_id", "fab", "lot_id", "substrate_id", "ww", "register_id", "value")
DRIFT_COLUMNS = (
    "design_id", "register_id", "ww", "scope", "fab", "n_values", "mean", "std", "ms", "sr", "ms_limit",
)


# ---------------------------------------------------------------------------------------
# the wide table


def register_id_of_header(header: str) -> str | None:
    """The five characters after the first ``(`` of a test header, when they are digits.

    ``TEST 2::Wafer::(00101) RES_0.88:Ohm(MEDIAN)`` -> ``00101``.
    """
    i = header.find("(")
    rid = header[i + 1:i + 6] if i >= 0 else ""
    return rid if len(rid) == 5 and rid.isdigit() else None


def register_columns(wide: DataFrame, header_prefixes: Sequence[str] | None = None) -> dict[str, dict[str, str]]:
    """Register id -> {"r1" | "r2": column name}, read from the schema (no data is touched).

    Columns are named ``r1_NNNNN`` / ``r2_NNNNN``, or, with ``header_prefixes``, carry the raw
    test headers ``<prefix>::<scope>::(NNNNN) <name>:<unit>(...)`` where the first prefix of
    the list plays ``r1`` and the second ``r2``.
    """
    out: dict[str, dict[str, str]] = {}
    for name in wide.columns:
        m = _REGISTER_COLUMN.match(name)
        if m:
            out.setdefault(m.group(2), {})[m.group(1)] = name
            continue
        for i, prefix in enumerate(header_prefixes or ()):
            rid = register_id_of_header(name) if name.startswith(prefix + "::") else None
            if rid and i < len(PREFIXES):
                out.setdefault(rid, {}).setdefault(PREFIXES[i], name)
    return dict(sorted(out.items()))


def _c(name: str) -> Column:
    """A column by its exact name; raw test headers hold dots and colons."""
    return F.col("`" + name.replace("`", "``") + "`")


def real_value(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def column_presence(wide: DataFrame, header_prefixes: Sequence[str] | None = None) -> DataFrame:
    """One row per design: for every register column, whether it holds a real value."""
    regs = register_columns(wide, header_prefixes)
    aggs = [
        F.max(real_value(_c(col))).alias(f"has_{col}")
        for cols in regs.values()
        for col in cols.values()
    ]
    return wide.groupBy("design_id").agg(*aggs)


def register_readings_long(
    wide: DataFrame,
    registers: Sequence[str] | None = None,
    keep: Column | None = None,
    header_prefixes: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per reading and chosen register with a real value, labelled with its week.

    Per design and register R: ``r1_R`` when it holds a real value in some row of the design,
    else ``r2_R``. ``registers`` limits the register ids (default: all in the schema).
    ``keep`` filters the readings before unpivoting; the prefix choice still looks at every
    row of the design, so a filter never changes which column is read. ``extra`` are named
    columns of the reading to return as well.
    """
    regs = register_columns(wide, header_prefixes)
    if registers is not None:
        regs = {r: c for r, c in regs.items() if r in set(registers)}
    chosen_cols = [c for cols in regs.values() for c in cols.values()]
    presence = column_presence(wide.select("design_id", *[_c(c) for c in chosen_cols]), header_prefixes)
    rows = wide if keep is None else wide.where(keep)
    # One row per design: checked and broadcast, so the wide table is never shuffled by
    # design, however unevenly its rows fall on designs.
    joined = join_small(rows, presence, "design_id", "left")
    entries = []
    for reg, cols in regs.items():
        first, second = cols.get("r1"), cols.get("r2")
        if first and second:
            value = F.when(_c(f"has_{first}"), _c(first)).otherwise(_c(second))
        else:
            value = _c(first or second)
        entries.append(F.struct(F.lit(reg).alias("register_id"), value.cast("double").alias("value")))
    if not entries:
        empty = F.array().cast("array<struct<register_id:string,value:double>>")
        entries_col = empty
    else:
        entries_col = F.array(*entries)
    long = joined.select(
        "design_id", "fab", "lot_id", "substrate_id",
        week_label_from_end_time("end_time", "ww_no").alias("ww"), *extra,
        F.inline(entries_col),
    )
    more = [c for c in long.columns if c not in READING_COLUMNS]
    return long.where(real_value(F.col("value"))).select(*READING_COLUMNS, *more)


def finite_readings_in_time(wide: DataFrame) -> DataFrame:
    """All readings without infinite values, with their ``end_ts`` (null where it is unreadable)."""
    end_ts = F.try_to_timestamp("end_time", F.lit("M/d/yyyy H:mm")).cast("timestamp_ntz").alias("end_ts")
    return register_readings_long(wide, extra=[end_ts]).where(F.abs("value") < float("inf"))


def wafer_params_quality(wide: DataFrame) -> DataFrame:
    """Per design and register column: rows, nulls, NaNs, present values and whether chosen."""
    regs = register_columns(wide)
    aggs = [F.count("*").alias("rows")]
    for cols in regs.values():
        for col in cols.values():
            aggs.append(F.count_if(F.col(col).isNull()).alias(f"nulls_{col}"))
            aggs.append(F.count_if(F.isnan(F.col(col))).alias(f"nans_{col}"))
    counts = wide.groupBy("design_id").agg(*aggs)
    entries = []
    for cols in regs.values():
        first, second = cols.get("r1"), cols.get("r2")
        for prefix, col in cols.items():
            present = F.col("rows") - F.col(f"nulls_{col}") - F.col(f"nans_{col}")
            if prefix == "r1" or not first:
                chosen = present > 0
            else:
                first_present = F.col("rows") - F.col(f"nulls_{first}") - F.col(f"nans_{first}")
                chosen = (first_present == 0) & (present > 0)
            entries.append(F.struct(
                F.lit(col).alias("column_name"),
                F.col(f"nulls_{col}").alias("nulls"),
                F.col(f"nans_{col}").alias("nans"),
                present.alias("present"),
                chosen.alias("chosen"),
            ))
    return counts.select("design_id", "rows", F.inline(F.array(*entries))).select(
        "design_id", "column_name", "rows", "nulls", "nans", "present", "chosen"
    )


# ---------------------------------------------------------------------------------------
# targets and statistics


def register_targets_resolved(targets: DataFrame) -> DataFrame:
    """One target per design and register: the lowest ``row_no`` wins; flags usable rows."""
    first = targets.groupBy("design_id", "register").agg(
        F.min(F.struct("row_no", "name", "target", "sigma")).alias("t")
    )
    return first.select(
        "design_id",
        F.lpad(F.col("register").cast("string"), 5, "0").alias("register_id"),
        F.col("t.row_no").alias("row_no"),
        F.col("t.name").alias("name"),
        F.col("t.target").alias("target"),
        F.col("t.sigma").alias("sigma"),
        (F.coalesce((F.col("t.target") != 0) & (F.col("t.sigma") != 0), F.lit(False))).alias("usable"),
    )


def week_stats(
    readings: DataFrame, extra: Sequence[Column] = (), keys: Sequence[str] = ("design_id", "register_id", "ww")
) -> DataFrame:
    """Count, mean and sample deviation per design, register and week, overall and per site.

    One grouping-sets pass; rows with a null site count in the overall grain only.
    """
    stats = readings.groupingSets([list(keys), [*keys, "fab"]], *keys, "fab").agg(
        F.grouping("fab").alias("_overall"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        *extra,
    )
    return (
        stats.where((F.col("_overall") == 1) | F.col("fab").isNotNull())
        .withColumn("scope", F.when(F.col("_overall") == 1, "overall").otherwise("site"))
        .drop("_overall")
    )


def register_week_stats(wide: DataFrame) -> DataFrame:
    """Mean, deviation, min and max of every register per design and week, all weeks."""
    readings = register_readings_long(wide).where(F.col("ww").isNotNull())
    stats = week_stats(readings, [F.min("value").alias("min_value"), F.max("value").alias("max_value")])
    return stats.select(
        "design_id", "register_id", "ww", "scope", "fab", "n_values", "mean", "std", "min_value", "max_value"
    )


def ms_limit(register_id: Column) -> Column:
    pairs = [x for k, v in MS_LIMITS.items() for x in (F.lit(k), F.lit(float(v)))]
    return F.create_map(*pairs)[register_id]


def _week_numbers(weeks: list[str]) -> Column:
    """Rows whose week number can give one of the labels; the test reaches the Parquet scan."""
    return F.col("ww_no").isin(sorted({int(w.split("-")[1]) for w in weeks}))


def param_drift(
    wide: DataFrame,
    targets: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    weeks: int = DEFAULT_WEEKS,
    designs: Sequence[str] | None = None,
    registers: Sequence[str] | None = None,
) -> DataFrame:
    """Weekly mean shift and sigma ratio per design and register, overall and per site.

    Keeps weeks W1..Wn before ``as_of`` (Wk = work week of ``as_of - 7k`` days). Groups
    without a usable target are left out. ``registers`` (five-digit ids) limits the columns read.
    """
    labels = lookback_weeks(as_of_date(as_of), weeks)
    if not labels:
        return _empty_drift(wide)
    if designs is not None:
        wide = wide.where(F.col("design_id").isin(list(designs)))
    readings = register_readings_long(wide, registers, _week_numbers(labels)).where(F.col("ww").isin(labels))
    return score_week_stats(week_stats(readings), targets)


def score_week_stats(stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Mean shift and sigma ratio of weekly statistics against their usable targets."""
    usable = register_targets_resolved(targets).where("usable").select("design_id", "register_id", "target", "sigma")
    return stats.join(usable, ["design_id", "register_id"]).select(
        "design_id", "register_id", "ww", "scope", "fab", "n_values", "mean", "std",
        mean_shift("mean", "target", "sigma").alias("ms"),
        sigma_ratio("std", "sigma").alias("sr"),
        ms_limit(F.col("register_id")).alias("ms_limit"),
    )


def _empty_drift(wide: DataFrame) -> DataFrame:
    schema = (
        "design_id string, register_id string, ww string, scope string, fab string, n_values bigint, "
        "mean double, std double, ms double, sr double, ms_limit double"
    )
    return wide.sparkSession.createDataFrame([], schema)


def as_of_date(value: str | dt.date) -> dt.date:
    return as_date(value)


def drift_report(drift: DataFrame) -> DataFrame:
    """Drift rows with two-decimal labels and the limit flag, as the report shows them."""
    return drift.select(
        *DRIFT_COLUMNS,
        two_decimals("ms").alias("ms_label"),
        two_decimals("sr").alias("sr_label"),
        (F.col("ms") > F.col("ms_limit")).alias("above_ms_limit"),
    )


def drift_breaches(drift: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Registers over their mean-shift limit in W1, with how many lookback weeks were over."""
    w1 = lookback_weeks(as_of_date(as_of), 1)[0]
    over = F.col("ms") > F.col("ms_limit")
    per_key = drift.where(F.col("ms_limit").isNotNull()).groupBy("design_id", "register_id", "scope", "fab").agg(
        F.count_if(over).cast("int").alias("weeks_over"),
        F.max(F.when((F.col("ww") == w1) & over, F.col("ms"))).alias("ms"),
        F.max("ms_limit").alias("ms_limit"),
    )
    return per_key.where(F.col("ms").isNotNull()).select(
        "design_id", "register_id", F.lit(w1).alias("ww"), "scope", "fab", "ms", "ms_limit", "weeks_over"
    )


def register_trend_slope(
    drift: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, weeks: int = DEFAULT_WEEKS
) -> DataFrame:
    """Least-squares slope of each register's weekly overall mean across the lookback weeks.

    Week positions run from 1 (oldest, Wn) to n (W1); ``slope`` is in register units per week
    and ``slope_ms`` the slope of the mean shift (``ms`` per week), so a register drifting
    toward its limit shows up before it crosses it. Registers with fewer than two weeks give
    no row.
    """
    labels = lookback_weeks(as_of_date(as_of), weeks)
    pos = F.create_map(*[x for i, w in enumerate(labels) for x in (F.lit(w), F.lit(float(weeks - i)))])
    overall = drift.where(F.col("scope") == "overall").withColumn("pos", pos[F.col("ww")])
    return (
        overall.groupBy("design_id", "register_id")
        .agg(
            F.count("*").alias("n_weeks"),
            F.regr_slope("mean", "pos").alias("slope"),
            F.regr_slope("ms", "pos").alias("slope_ms"),
        )
        .where(F.col("n_weeks") >= 2)
    )


def design_yield_proxy(wide: DataFrame, targets: DataFrame) -> DataFrame:
    """Per design and work week: wafers whose limited registers all stay within their limit.

    A reading is within when ``|value - target| / sigma <= ms_limit`` for a register with a
    mean-shift limit and a usable target; a wafer (lot, substrate) is within when all such
    readings are. Wafers without any such reading are not counted. Readings are reduced to
    one row per wafer before the per-design counts, so a large design is summed from partials.
    """
    usable = register_targets_resolved(targets).where("usable").select("design_id", "register_id", "target", "sigma")
    readings = register_readings_long(wide).where(F.col("ww").isNotNull())
    limited = readings.withColumn("ms_limit", ms_limit(F.col("register_id"))).where(F.col("ms_limit").isNotNull())
    scored = limited.join(usable, ["design_id", "register_id"]).withColumn(
        "within", mean_shift("value", "target", "sigma") <= F.col("ms_limit")
    )
    per_wafer = scored.groupBy("design_id", "ww", "lot_id", "substrate_id").agg(F.min("within").alias("within"))
    return per_wafer.groupBy("design_id", "ww").agg(
        F.count("*").alias("wafers"), F.count_if("within").alias("wafers_within"),
    ).withColumn("share_within", F.col("wafers_within") / F.col("wafers"))


def drift_site_gap(drift: DataFrame, site_a: str = "FAB_A", site_b: str = "FAB_B") -> DataFrame:
    """Per design, register and week: the two sites' mean shift and sigma ratio side by side."""
    sites = drift.where((F.col("scope") == "site") & F.col("fab").isin(site_a, site_b))
    side = sites.groupBy("design_id", "register_id", "ww").agg(
        F.max(F.when(F.col("fab") == site_a, F.col("ms"))).alias("ms_a"),
        F.max(F.when(F.col("fab") == site_a, F.col("sr"))).alias("sr_a"),
        F.max(F.when(F.col("fab") == site_b, F.col("ms"))).alias("ms_b"),
        F.max(F.when(F.col("fab") == site_b, F.col("sr"))).alias("sr_b"),
    )
    return side.select(
        "design_id", "register_id", "ww", "ms_a", "sr_a", "ms_b", "sr_b",
        (F.col("ms_a") - F.col("ms_b")).alias("ms_gap"),
        (F.col("sr_a") - F.col("sr_b")).alias("sr_gap"),
    )


def approx_register_quantiles(wide: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per design, register and week.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most n/accuracy, well
    inside the 1% allowed), so the cost does not grow with the size of a group.
    """
    readings = register_readings_long(wide).where(F.col("ww").isNotNull())
    q = readings.groupBy("design_id", "register_id", "ww").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        "design_id", "register_id", "ww", "n_values",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def param_drift_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    as_of: str | dt.date = DEFAULT_AS_OF,
    weeks: int = DEFAULT_WEEKS,
    designs: Sequence[str] | None = None,
    registers: Sequence[str] | None = None,
) -> DataFrame:
    """The parameter-monitoring report for the requested designs and registers.

    Reads the measurements and targets of those designs (the design filter reaches the scans),
    publishes the labelled drift table partitioned by design as the current version of
    ``out/drift`` and records ``as_of`` and the week list in ``out/run``. A design without
    rows in the lookback simply has no rows.
    """
    out = out or shared_path(spark, "param_drift", root)
    wide = read_table(spark, root, "wafer_params")
    targets = read_table(spark, root, "param_targets")
    if designs is not None:
        wide = wide.where(F.col("design_id").isin(list(designs)))
        targets = targets.where(F.col("design_id").isin(list(designs)))
    report = drift_report(param_drift(wide, targets, as_of, weeks, registers=registers))
    written = publish_and_read(report, f"{out}/drift", partition_by="design_id")
    run = spark.createDataFrame(
        [(str(as_of_date(as_of)), lookback_weeks(as_of_date(as_of), weeks), list(designs) if designs else None)],
        "as_of string, weeks array<string>, designs array<string>",
    )
    publish(run.coalesce(1), f"{out}/run", lambda df, path: df.write.mode("errorifexists").json(path))
    return written


# ---------------------------------------------------------------------------------------
# entry points over a folder of tables


def register_readings_long_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return register_readings_long(read_table(spark, root, "wafer_params"))


def register_targets_resolved_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return register_targets_resolved(read_table(spark, root, "param_targets"))


def register_week_stats_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return register_week_stats(read_table(spark, root, "wafer_params"))


def wafer_params_quality_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return wafer_params_quality(read_table(spark, root, "wafer_params"))


def param_drift_from_tables(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, weeks: int = DEFAULT_WEEKS,
    designs: Sequence[str] | None = None,
) -> DataFrame:
    return param_drift(read_table(spark, root, "wafer_params"), read_table(spark, root, "param_targets"),
                       as_of, weeks, designs)


def drift_breaches_from_tables(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                               weeks: int = DEFAULT_WEEKS) -> DataFrame:
    return drift_breaches(param_drift_from_tables(spark, root, as_of, weeks), as_of)


def register_trend_slope_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return register_trend_slope(param_drift_from_tables(spark, root))


def design_yield_proxy_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return design_yield_proxy(read_table(spark, root, "wafer_params"), read_table(spark, root, "param_targets"))


def drift_site_gap_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return drift_site_gap(param_drift_from_tables(spark, root))


def approx_register_quantiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_register_quantiles(read_table(spark, root, "wafer_params"))


# ---------------------------------------------------------------------------------------
# reference SQL (DuckDB), with the default parameters (as_of 2026-01-29, ten weeks)

_LONG_CTE = """u as (
  unpivot wafer_params on columns('^r[12]_[0-9]{5}$') into name col value v),
u2 as (
  select design_id, fab, lot_id, substrate_id, end_time, ww_no, substr(col, 4, 5) as register_id,
         substr(col, 1, 2) as prefix, v
  from u where not isnan(v)),
pick as (
  select design_id, register_id, case when bool_or(prefix = 'r1') then 'r1' else 'r2' end as prefix
  from u2 group by design_id, register_id),
long as (
  select u2.design_id, u2.fab, u2.lot_id, u2.substrate_id,
    case when try_strptime(u2.end_time, '%m/%d/%Y %H:%M') is null or u2.ww_no is null then null
         else cast(year(try_strptime(u2.end_time, '%m/%d/%Y %H:%M'))
                   + case when u2.ww_no = 1 and month(try_strptime(u2.end_time, '%m/%d/%Y %H:%M')) = 12 then 1 else 0 end
              as varchar) || '-' || lpad(cast(u2.ww_no as varchar), 2, '0') end as ww,
    u2.register_id, u2.v as value
  from u2 join pick on pick.design_id = u2.design_id and pick.register_id = u2.register_id
    and pick.prefix = u2.prefix)"""

REGISTER_READINGS_LONG_SQL = f"""with {_LONG_CTE}
select design_id, fab, lot_id, substrate_id, ww, register_id, value from long"""

REGISTER_TARGETS_RESOLVED_SQL = """select design_id, lpad(cast(register as varchar), 5, '0') as register_id,
  row_no, name, target, sigma, coalesce(target <> 0 and sigma <> 0, false) as usable
from (select *, row_number() over (partition by design_id, register order by row_no) as rn from param_targets)
where rn = 1"""

_STATS_CTE = f"""{_LONG_CTE},
s as (
  select design_id, register_id, ww, 'overall' as scope, null::varchar as fab, count(value) as n_values,
    avg(value) as mean, stddev_samp(value) as std, min(value) as min_value, max(value) as max_value
  from long where ww is not null group by design_id, register_id, ww
  union all
  select design_id, register_id, ww, 'site', fab, count(value), avg(value), stddev_samp(value),
    min(value), max(value)
  from long where ww is not null and fab is not null group by design_id, register_id, ww, fab)"""

REGISTER_WEEK_STATS_SQL = f"""with {_STATS_CTE}
select design_id, register_id, ww, scope, fab, n_values, mean, std, min_value, max_value from s"""

_LOOKBACK = "('2026-04', '2026-03', '2026-02', '2026-01', '2025-52', '2025-51', '2025-50', '2025-49', '2025-48', '2025-47')"

_DRIFT_CTE = f"""{_STATS_CTE},
t as ({REGISTER_TARGETS_RESOLVED_SQL}),
lim as (select * from (values ('00101', 0.4::double), ('00377', 0.2::double), ('01002', 0.4::double),
  ('02210', 0.2::double), ('04400', 0.9::double), ('07001', 0.3::double)) x(register_id, ms_limit)),
d as (
  select s.design_id, s.register_id, s.ww, s.scope, s.fab, s.n_values, s.mean, s.std,
    abs(s.mean - t.target) / t.sigma as ms, s.std / t.sigma as sr, lim.ms_limit
  from s join t on t.design_id = s.design_id and t.register_id = s.register_id and t.usable
  left join lim on lim.register_id = s.register_id
  where s.ww in {_LOOKBACK})"""

PARAM_DRIFT_SQL = f"""with {_DRIFT_CTE}
select design_id, register_id, ww, scope, fab, n_values, mean, std, ms, sr, ms_limit from d"""

DRIFT_BREACHES_SQL = f"""with {_DRIFT_CTE},
o as (
  select design_id, register_id, scope, fab, cast(count(*) filter (where ms > ms_limit) as integer) as weeks_over
  from d where ms_limit is not null group by design_id, register_id, scope, fab)
select d.design_id, d.register_id, d.ww, d.scope, d.fab, d.ms, d.ms_limit, o.weeks_over
from d join o on o.design_id = d.design_id and o.register_id = d.register_id and o.scope = d.scope
  and o.fab is not distinct from d.fab
where d.ww = '2026-04' and d.ms_limit is not null and d.ms > d.ms_limit"""

DRIFT_SITE_GAP_SQL = f"""with {_DRIFT_CTE},
g as (
  select design_id, register_id, ww,
    max(ms) filter (where fab = 'FAB_A') as ms_a, max(sr) filter (where fab = 'FAB_A') as sr_a,
    max(ms) filter (where fab = 'FAB_B') as ms_b, max(sr) filter (where fab = 'FAB_B') as sr_b
  from d where scope = 'site' and fab in ('FAB_A', 'FAB_B') group by design_id, register_id, ww)
select design_id, register_id, ww, ms_a, sr_a, ms_b, sr_b, ms_a - ms_b as ms_gap, sr_a - sr_b as sr_gap from g"""

PARAM_DRIFT_JOB_SQL = f"""with {_DRIFT_CTE}
select design_id, register_id, ww, scope, fab, n_values, mean, std, ms, sr, ms_limit,
  case when ms is null or isnan(ms) then null else printf('%.2f', ms) end as ms_label,
  case when sr is null or isnan(sr) then null else printf('%.2f', sr) end as sr_label,
  ms > ms_limit as above_ms_limit
from d"""

REGISTER_TREND_SLOPE_SQL = f"""with {_DRIFT_CTE},
p as (select * from (values {", ".join(f"('{w}', {10 - i}.0)" for i, w in enumerate(
    ['2026-04', '2026-03', '2026-02', '2026-01', '2025-52', '2025-51', '2025-50', '2025-49', '2025-48', '2025-47']))})
  x(ww, pos))
select design_id, register_id, count(*) as n_weeks, regr_slope(mean, pos) as slope, regr_slope(ms, pos) as slope_ms
from d join p using (ww) where scope = 'overall'
group by design_id, register_id having count(*) >= 2"""

DESIGN_YIELD_PROXY_SQL = f"""with {_LONG_CTE},
t as ({REGISTER_TARGETS_RESOLVED_SQL}),
lim as (select * from (values ('00101', 0.4::double), ('00377', 0.2::double), ('01002', 0.4::double),
  ('02210', 0.2::double), ('04400', 0.9::double), ('07001', 0.3::double)) x(register_id, ms_limit)),
s as (
  select l.design_id, l.ww, l.lot_id, l.substrate_id, abs(l.value - t.target) / t.sigma <= lim.ms_limit as within
  from long l join lim on lim.register_id = l.register_id
  join t on t.design_id = l.design_id and t.register_id = l.register_id and t.usable
  where l.ww is not null),
w as (select design_id, ww, lot_id, substrate_id, bool_and(within) as within from s
  group by design_id, ww, lot_id, substrate_id)
select design_id, ww, count(*) as wafers, count(*) filter (where within) as wafers_within,
  (count(*) filter (where within)) / count(*) as share_within
from w group by design_id, ww"""

WAFER_PARAMS_QUALITY_SQL = """with u as (
  select * from wafer_params unpivot include nulls (v for column_name in (columns('^r[12]_[0-9]{5}$')))),
c as (
  select design_id, column_name, count(*) as rows, count(*) filter (where v is null) as nulls,
    count(*) filter (where isnan(v)) as nans
  from u group by design_id, column_name),
p as (select *, rows - nulls - nans as present, substr(column_name, 4, 5) as register_id,
  substr(column_name, 1, 2) as prefix from c),
f as (select design_id, register_id, max(present) filter (where prefix = 'r1') as first_present from p
  group by design_id, register_id)
select p.design_id, p.column_name, p.rows, p.nulls, p.nans, p.present,
  case when p.prefix = 'r1' then p.present > 0
       else coalesce(f.first_present, 0) = 0 and p.present > 0 end as chosen
from p join f on f.design_id = p.design_id and f.register_id = p.register_id"""
