"""The legacy master-table CSV: export and import with fixed types.

The legacy files are UTF-8 with a byte-order mark, a header, an unnamed
leading index column, minimal quoting, and salaries that may be written as
``500.0``.  Import reads every column as text, keeps the known posting
columns by name (others, such as unnamed index columns, are dropped), turns
``''`` into null and casts through ``double`` so ``500.0`` becomes 500.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.ordering import ordinal
from jobscope.schema import POSTINGS

BOM = "﻿"

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_COLUMNS = [f.name for f in POSTINGS.fields if f.name != "dataset"]


def write_master_csv(master: DataFrame, path: str) -> None:
    """One CSV file per dataset (folder ``dataset=<name>``), rows in ``pos`` order.

    The unnamed index column is named with the byte-order mark, so the header
    line starts with the mark and then a comma, as legacy readers expect.
    Each dataset goes to one writer task: the format is one file per corpus.
    """
    indexed = ordinal(master, ["dataset"], "pos", "_row")
    out = indexed.select("dataset", "_row", (F.col("_row") - 1).cast("string").alias(BOM),
                         *[F.col(c).cast("string").alias(c) for c in _EXPORT_COLUMNS])
    (out.repartition("dataset").sortWithinPartitions("dataset", "_row").drop("_row")
     .write.mode("overwrite").options(**_CSV_OPTIONS).partitionBy("dataset").csv(path))


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Import master CSV files with the posting schema; adds ``row_no`` (file order)."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")  # keep keywords such as "007" as text
    try:
        raw = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    raw = raw.withColumn("_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    present = set(raw.columns)
    cols = []
    for field in POSTINGS.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.nullif(F.col(field.name).cast("string"), F.lit(""))
        if field.dataType.typeName() in ("integer", "long"):
            number = text.try_cast("double")
            value = F.when(F.isnan(number), None).otherwise(number).cast(field.dataType)
        else:
            value = text.cast(field.dataType)
        cols.append(value.alias(field.name))
    typed = raw.select("_file", "_seq", *cols)
    return ordinal(typed, ["_file"], "_seq", "row_no").drop("_file", "_seq")
