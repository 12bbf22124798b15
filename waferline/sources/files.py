"""Per-key measurement files whose column sets differ from key to key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_folder(base: str, key_col: str, key: str) -> str:
    """Folder of one key's file under ``base`` (``<base>/<key_col>=<key>``)."""
    return f"{base.rstrip('/')}/{key_col}={key}"


def read_keyed_files(
    spark: SparkSession,
    base: str,
    key_col: str,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Read every key's file under ``base`` into one frame, aligning columns by name.

    The key comes from the folder name (``<key_col>=<key>``), so Spark adds it as a column and
    prunes folders when ``keys`` is given. Parquet footers are merged, so a column missing from
    one key's file reads as null there. ``columns`` fixes the output columns and their order;
    names that no file has come out as null doubles.
    """
    reader = spark.read.option("mergeSchema", "true").option("basePath", base)
    paths = [base] if keys is None else [key_folder(base, key_col, k) for k in keys]
    # Spark guesses the key's type from the folder names; as text, a key such as 0123 stays whole.
    found = reader.parquet(*paths).schema
    fields = [T.StructField(f.name, T.StringType()) if f.name == key_col else f for f in found.fields]
    df = reader.schema(T.StructType(fields)).parquet(*paths)
    if columns is None:
        return df
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast("double").alias(c) for c in columns])


def write_keyed_file(df: DataFrame, base: str, key_col: str, key: str) -> str:
    """Write one key's rows (without the key column) as that key's new file."""
    path = key_folder(base, key_col, key)
    df.drop(key_col).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def read_keyed_csv_files(
    spark: SparkSession,
    paths_by_key: dict[str, str],
    key_col: str,
    missing_tokens: Sequence[str] | None = None,
) -> DataFrame:
    """Read one headed Windows-1252 CSV per key and align their differing columns by name.

    Each file keeps its own header; columns absent from a file are null there, and the key
    becomes a column. All values stay text (decoded, missing-value tokens as null), to be
    typed by the caller. One scan per key: keys are a short catalogue such as designs.
    """
    from functools import reduce

    from .csv import MISSING_TOKENS, cp1252_from_latin1, cp1252_from_latin1_text, missing_to_null

    tokens = MISSING_TOKENS if missing_tokens is None else missing_tokens
    frames = []
    for key, path in paths_by_key.items():
        raw = (
            spark.read.option("header", True).option("encoding", "ISO-8859-1").option("quote", '"')
            .option("escape", '"').option("multiLine", True).csv(path)
        )
        cols = [
            missing_to_null(cp1252_from_latin1(F.col("`" + c.replace("`", "``") + "`")), tokens)
            .alias(cp1252_from_latin1_text(c))
            for c in raw.columns
        ]
        frames.append(raw.select(*cols).withColumn(key_col, F.lit(key)))
    if not frames:
        raise ValueError("no files to read")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def csv_files_by_key(spark: SparkSession, base: str) -> dict[str, str]:
    """The CSV files directly under ``base`` by their name without ``.csv``.

    A file may also be a folder of part files, as Spark writes them. Only names are read.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    name = F.regexp_extract("path", r"([^/]+)\.csv(/[^/]*)?$", 1)
    found = listed.select(name.alias("key")).where("key <> ''").distinct().collect()
    return {row.key: f"{base.rstrip('/')}/{row.key}.csv" for row in sorted(found)}


def read_mixed_csv_files(spark: SparkSession, paths_by_key: Mapping[str, str], key_col: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """All rows of headed Windows-1252 CSV files whose headers differ, in one scan.

    Returns the rows as ``key_col`` and ``cells`` (texts in the file's column order, null for
    missing-value tokens), and each file's header. Keys are a short catalogue such as designs:
    only their first lines are read one by one. Fields hold no line breaks, so that large files
    are split over many tasks.
    """
    from .csv import cp1252_from_latin1, cp1252_from_latin1_text, missing_to_null

    reader = lambda: (
        spark.read.option("header", True).option("encoding", "ISO-8859-1").option("quote", '"').option("escape", '"')
    )
    headers = {key: [cp1252_from_latin1_text(c) for c in reader().csv(path).columns] for key, path in paths_by_key.items()}
    if not headers:
        raise ValueError("no files to read")
    columns = [f"c{i}" for i in range(max(map(len, headers.values())))]
    rows = reader().schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(list(paths_by_key.values()))
    key = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.csv(/[^/]*)?$", 1)
    cells = F.array(*[missing_to_null(cp1252_from_latin1(F.col(c))) for c in columns])
    return rows.select(F.url_decode(key).alias(key_col), cells.alias("cells")), headers
