"""The drift report from its real start: one measurement and one target file per design.

A measurement file has one column per register, headed ``<prefix>::(NNNNN) <name>:<unit>(...)``.
Designs have different registers, so headers differ from file to file. All chosen files are still
read in one scan, which only adds up weekly statistics per header. Which header counts for a
register is decided afterwards, on those statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.weeks import lookback_weeks, week_label_from_end_time
from ..sources.files import csv_files_by_key, read_mixed_csv_files
from ..sources.versioned import publish_and_read
from .drift import DEFAULT_AS_OF, DEFAULT_WEEKS, DRIFT_COLUMNS, as_of_date, real_value, register_id_of_header, score_week_stats, week_stats

# Header prefixes of the test columns; the first one with a real value in a design counts.
HEADER_PREFIXES = ("PARAM", "PARAM 2")


def file_readings(
    spark: SparkSession, paths: dict[str, str], registers: Sequence[str] | None = None,
    header_prefixes: Sequence[str] = HEADER_PREFIXES,
) -> DataFrame:
    """One row per reading: design, site, week, register, place of its header's prefix, and value."""
    rows, headers = read_mixed_csv_files(spark, paths, "design_id")
    places = []
    for design, header in headers.items():
        tests = []
        for at, text in enumerate(header):
            prefix, found, _ = text.partition("::")
            register = register_id_of_header(text) if found and prefix in header_prefixes else None
            if register and (registers is None or register in registers):
                tests.append((at, register, header_prefixes.index(prefix)))
        places.append((design, *[header.index(name) for name in ("FAB", "WW", "EndDateTime")], tests))
    # One row per file.
    places = spark.createDataFrame(
        places, "design_id string, fab_at int, ww_at int, end_at int, tests array<struct<at:int,register_id:string,prefix:int>>"
    )
    cell = lambda at: F.get("cells", F.col(at))
    read = rows.join(F.broadcast(places), "design_id").select(
        "design_id", cell("fab_at").alias("fab"), cell("end_at").alias("end_time"),
        cell("ww_at").try_cast("int").alias("ww_no"), "cells", F.explode("tests").alias("test"),
    )
    value = F.get("cells", F.col("test.at")).try_cast("double")
    return read.select(
        "design_id", "fab", week_label_from_end_time("end_time", "ww_no").alias("ww"),
        F.col("test.register_id").alias("register_id"), F.col("test.prefix").alias("prefix"), value.alias("value"),
    ).where(real_value(F.col("value")))


def read_target_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Targets of the designs with ``row_no`` in file order; target files fit into one task each."""
    rows, headers = read_mixed_csv_files(spark, paths, "design_id")
    places = spark.createDataFrame(
        [(design, *[header.index(name) for name in ("Register", "Name", "Target", "Sigma")]) for design, header in headers.items()],
        "design_id string, register_at int, name_at int, target_at int, sigma_at int",
    )
    cell = lambda at: F.get("cells", F.col(at))
    return rows.withColumn("row_no", F.monotonically_increasing_id()).join(F.broadcast(places), "design_id").select(
        "design_id", "row_no", cell("register_at").try_cast("int").alias("register"), cell("name_at").alias("name"),
        cell("target_at").try_cast("double").alias("target"), cell("sigma_at").try_cast("double").alias("sigma"),
    )


def param_report_from_files(
    spark: SparkSession, measurements: str, targets: str, out: str, designs: Sequence[str] | None = None,
    registers: Sequence[str] | None = None, as_of: str | dt.date = DEFAULT_AS_OF, weeks: int = DEFAULT_WEEKS,
) -> DataFrame:
    """Weekly drift of the requested designs and registers, from the files in two folders.

    Files are named ``<design>.csv``, and only those of the chosen designs are read (default: all
    that have measurements). A requested design without a measurement file is an error; one without
    targets has no rows, and a register that a design lacks is skipped. The rows are those of
    ``param_drift``; they are published under ``out``, partitioned by design.
    """
    measured, aimed = csv_files_by_key(spark, measurements), csv_files_by_key(spark, targets)
    chosen = list(measured) if designs is None else list(dict.fromkeys(designs))
    missing = [design for design in chosen if design not in measured]
    if missing:
        raise FileNotFoundError(f"no measurement file for {missing}")
    aims = {design: aimed[design] for design in chosen if design in aimed}
    labels = lookback_weeks(as_of_date(as_of), weeks)
    readings = file_readings(spark, {design: measured[design] for design in chosen}, registers)
    stats = week_stats(readings, keys=("design_id", "register_id", "prefix", "ww"))
    # The first prefix with a value in any week of the design, also outside the lookback.
    first = F.min("prefix").over(Window.partitionBy("design_id", "register_id"))
    stats = stats.withColumn("first", first).where(F.col("prefix") == F.col("first")).where(F.col("ww").isin(labels))
    if aims:
        drift = score_week_stats(stats, read_target_files(spark, aims))
    else:
        schema = spark.createDataFrame([], "design_id string, row_no long, register int, name string, target double, sigma double")
        drift = score_week_stats(stats, schema)
    return publish_and_read(drift.select(*DRIFT_COLUMNS), out, partition_by="design_id")
