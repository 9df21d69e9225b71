"""Read the stored tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.schema import TABLE_SCHEMAS

BATCH_BYTES = 128 * 1024 * 1024  # stored size of the files that a backlog's micro-batch takes


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Table `name` without rows, with its fixed schema."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def spread_rows(df: DataFrame) -> DataFrame:
    """`df` over the default parallelism, if its scan has fewer tasks than that."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True, missing: str = "error") -> DataFrame:
    """Read table `name` from `tables_dir` (one Parquet file or folder per table).

    Known tables are read with their fixed schema so that column pruning and
    filter push-down reach the Parquet scan and no types are inferred.

    A Parquet row group cannot be split, so a table stored as a few large row
    groups scans in fewer tasks than there are cores.  With `spread`, such a
    scan is spread round-robin over the default parallelism; a table stored
    in many files or row groups (the normal case for large data) already
    scans in enough tasks and is left alone.

    With ``missing="empty"`` a table that isn't stored yet reads as one without
    rows; otherwise Spark reports the missing path.
    """
    if missing == "empty" and not table_exists(spark, tables_dir, name):
        return empty_table(spark, name)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return spread_rows(df) if spread else df


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1,
                 batch_bytes: int | None = None) -> DataFrame:
    """Read table `name` as a file stream with its fixed schema.

    The path is given as a one-match glob so that a table stored as a single
    Parquet file and one stored as a folder of files both work as a stream
    source; new files landing under a folder arrive as new micro-batches.

    A micro-batch takes `max_files_per_trigger` files.  With `batch_bytes` it
    takes files up to that size in all instead: a micro-batch has a cost of its
    own, which a backlog of many small files should not pay for each of them.
    """
    path = table_path(tables_dir, name)
    glob = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if batch_bytes is None else ("maxBytesPerTrigger", batch_bytes)
    reader = spark.readStream.option(*limit)
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(glob)
