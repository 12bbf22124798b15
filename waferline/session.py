"""Session settings and shared output locations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the pipelines are written for: adaptive execution (runtime join selection,
# partition coalescing, skew splitting) and a fixed session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(input_bytes: int, executors_cores: int = 8000) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of Parquet input.

    Scan splits of 256 MB; shuffle partitions by input size, which adaptive execution then
    coalesces toward 256 MB each; skewed join partitions are split by adaptive execution;
    stream state is kept in RocksDB.
    """
    mb256 = 256 * 1024 * 1024
    # Shuffles carry pruned columns and partial aggregates, a small share of the input:
    # about one partition per 4 GB of input, at least two per core.
    partitions = max(2 * executors_cores, input_bytes // (16 * mb256))
    return {
        "spark.sql.files.maxPartitionBytes": str(mb256),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(mb256),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * mb256),
        # Stream state (the load-port join keeps every request event) lives on local disk in
        # RocksDB instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        **RECOMMENDED_CONF,
    }


def build_session(master: str | None = None, app_name: str = "waferline", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for the queries started inside, then the session's own setting again."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder set on the SparkContext, or None (also where no context is
    reachable from Python, as with a remote session)."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder inside the SQL
    warehouse location, which is shared storage wherever tables are kept.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or context_checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_waferline_work"
    return root.rstrip("/")


def shared_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job's outputs under the shared checkpoint folder.

    ``keys`` (for example the input folder) are hashed into the name, so a rerun on the same
    input lands in the same place and replaces its earlier output, while runs on different
    inputs do not collide.
    """
    tag = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{checkpoint_root(spark)}/waferline/{job}/{tag}"
