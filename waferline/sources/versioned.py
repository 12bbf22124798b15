"""Versioned outputs: each write goes to a new folder and is published after it completes.

Layout under a base folder::

    base/v000001-<id>/... one folder per version attempt
    base/_published/...   one JSON marker row per published version

A version becomes current only once its marker is written, which happens after the version's
data was written completely. A failed write therefore leaves the current version as it was,
earlier versions stay readable, and nothing is ever deleted or overwritten: "replacing" an
output means publishing a newer version. Markers are written with Spark, so the base folder
can live on any file system Spark can write to. One writer at a time may publish to a base folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER_SCHEMA = "version long, path string"


def _markers(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(MARKER_SCHEMA).json(f"{base}/_published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing has been published yet


def current_version(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """(version, path) of the latest published version, or None."""
    markers = _markers(spark, base)
    if markers is None:
        return None
    row = markers.agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version")).first()
    if row is None or row.version is None:
        return None
    return int(row.version), row.path


def current_path(spark: SparkSession, base: str) -> str:
    cur = current_version(spark, base)
    if cur is None:
        raise FileNotFoundError(f"no published version under {base}")
    return cur[1]


def read_current(
    spark: SparkSession, base: str, initial: DataFrame | None = None, schema: StructType | None = None
) -> DataFrame:
    """The current version (Parquet), or ``initial`` when nothing has been published yet."""
    cur = current_version(spark, base)
    if cur is None:
        if initial is None:
            raise FileNotFoundError(f"no published version under {base}")
        return initial
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(cur[1])


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def publish(df: DataFrame, base: str, writer: Callable[[DataFrame, str], object] = write_parquet) -> str:
    """Write ``df`` with ``writer`` into a new version folder, then publish it; returns its path."""
    spark = df.sparkSession
    cur = current_version(spark, base)
    version = 1 if cur is None else cur[0] + 1
    # A unique folder per attempt: a retried write never collides with an abandoned one.
    path = f"{base}/v{version:06d}-{uuid.uuid4().hex[:12]}"
    writer(df, path)
    # One marker row, written by one task as one small file.
    marker = spark.createDataFrame([(version, path)], MARKER_SCHEMA).coalesce(1)
    marker.write.mode("append").json(f"{base}/_published")
    return path


def publish_and_read(df: DataFrame, base: str, partition_by: str | None = None) -> DataFrame:
    """Publish ``df`` as Parquet (optionally partitioned) and read the new version back.

    The schema is passed to the reader, so an empty result (no data files) reads back too.
    """
    def writer(frame: DataFrame, path: str) -> None:
        w = frame.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(path)

    path = publish(df, base, writer)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
