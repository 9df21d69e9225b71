"""Helpers shared by the corpus operators: normalised text, word counts, row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"  # a run of characters other than ASCII white space


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is; null counts as empty.

    Texts of ASCII characters only take the fast path of ``lower``.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def count_words(text: Column) -> Column:
    """Number of words split at ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def held_out(key: Column, folds: int = 5) -> Column:
    """True for the rows kept away from every fit: one fold of `folds` by checksum of the key."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0


def map_columns(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply `function` to every Arrow batch of `df`; `schema` names the columns it returns."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                yield function(part)

    return df.mapInArrow(batches, schema)


def without_ids(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of `docs` whose `key` isn't in `dropped`, with the columns of `docs`.

    The rows stay in place where Spark finds the ids small enough to send to
    every task.
    """
    ids = dropped.select(F.col(key).alias("_dropped")).distinct()
    return docs.join(ids, docs[key] == ids["_dropped"], "left_anti")
