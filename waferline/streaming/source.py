"""Files that arrive in a folder, read as a stream in batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_arrivals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source``; one of the two limits may bound a micro-batch.

    Each micro-batch has a fixed cost for its state and its commit. A limit in bytes makes their
    number follow the amount of data, whatever number of files a delivery is split into.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source)
