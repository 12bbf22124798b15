"""Tables kept in parts, such as weeks, of which an update writes only those it changes.

Each update writes its parts to a new folder and then one marker file that says where the current
rows of each part are. Unchanged parts stay where they are, and readers see all of an update or
nothing of it. One writer at a time may update a table. Part names go into folder names as they
are, so they hold only letters, digits, hyphens and underscores.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKERS = "version long, part string, path string"


def part_versions(spark: SparkSession, base: str) -> dict[str, tuple[int, str | None]]:
    """The version that last wrote each part, and its folder; None for a part that became empty."""
    try:
        markers = spark.read.schema(_MARKERS).json(f"{base}/_parts")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # nothing has been written yet
    latest = markers.groupBy("part").agg(F.max("version").alias("version"), F.max_by("path", "version").alias("path"))
    return {r.part: (r.version, r.path) for r in latest.collect()}


def read_parts(spark: SparkSession, base: str, schema: T.StructType, only: Sequence[str] | None = None) -> DataFrame:
    """The current rows of all parts, or of some."""
    versions = part_versions(spark, base)
    paths = [path for part, (_, path) in versions.items() if path and (only is None or part in only)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, base: str, part_col: str, parts: Sequence[str]) -> None:
    """Make ``rows`` the current rows of ``parts``; a part without rows becomes empty.

    ``part_col`` is the text column that names a row's part. Other parts are not touched.
    """
    if not parts:
        return
    spark, folder = rows.sparkSession, f"{base}/{uuid.uuid4().hex}"
    chosen = rows.where(F.col(part_col).isin(list(parts))).withColumn("_part", F.col(part_col))
    # Large parts are written by several tasks, small ones as one file.
    chosen.hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
    written = T.StructType([*rows.schema.fields, T.StructField("_part", T.StringType())])
    filled = {r[0] for r in spark.read.schema(written).parquet(folder).select("_part").distinct().collect()}
    version = 1 + max((v for v, _ in part_versions(spark, base).values()), default=0)
    markers = [(version, part, f"{folder}/_part={part}" if part in filled else None) for part in parts]
    spark.createDataFrame(markers, _MARKERS).coalesce(1).write.mode("append").json(f"{base}/_parts")
