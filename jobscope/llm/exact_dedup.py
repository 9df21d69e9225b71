"""Exact duplicates by a tree merge of digest runs.

Every scan task's rows form one run of text digests.  A run holds a digest
once, with the id that would stay and the number of copies.  Runs then merge
in :data:`ROUNDS` rounds, several at a time, until one run per digest is left;
each merge keeps the winning id of its inputs.  The winners travel back down the
same tree to the rows.  However many copies a text has, a task of any round
sees at most one row of it for each run it merges, and on the way down each
copy meets only the winner's row of its own run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import ascii_lower, without_ids
from jobscope.session import materialize

ROUNDS = 3  # 32 scan tasks merge by fours, a million by hundreds

_KEY = ["_digest", "_bytes"]


def digest_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One stored row per document: its id, row number, text digest and length, and run number."""
    text = ascii_lower(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).select(
        "_id", F.unhex(F.sha2(F.col("_text").cast("binary"), 256)).alias("_digest"),
        F.octet_length("_text").alias("_bytes"),
        F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("_run"))
    return materialize(rows, "digest-runs")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int | None = None) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per row of `docs`: `id_col`, ``keep_id`` (largest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of
    the normalised text).  Null and empty texts are equal.  Of repeated rows
    with the winning id exactly one is kept; a null id loses to any other.
    Other columns are ignored, whatever their names.  An empty table gives an
    empty result.

    A group needs equal SHA-256 digests and equal lengths, so no text is
    compared again.  `fan_in` runs merge into one; by default as many as finish
    in :data:`ROUNDS` rounds.
    """
    rows = digest_rows(docs, id_col, text_col)
    best = F.max(F.struct("_id", "_row")).alias("_best")
    levels = [rows.groupBy(*_KEY, "_run").agg(best, F.count(F.lit(1)).alias("_n"))]
    runs = (rows.agg(F.max("_run")).first()[0] or 0) + 1
    fan_in = fan_in or max(2, math.ceil(runs ** (1 / ROUNDS) - 1e-9))
    merge = [F.max("_best").alias("_best"), F.sum("_n").alias("_n")]
    while runs > 1:
        runs = -(-runs // fan_in)
        levels.append(levels[-1].withColumn("_run", F.floor(F.col("_run") / fan_in)).groupBy(*_KEY, "_run").agg(*merge))

    winners = levels.pop().where("_n > 1")  # a text without copies needs no way back down
    while levels:
        below = levels.pop().select(*_KEY, F.col("_run").alias("_child"), F.floor(F.col("_run") / fan_in).alias("_run"))
        winners = below.join(winners, [*_KEY, "_run"]).select(*_KEY, F.col("_child").alias("_run"), "_best", "_n")

    joined = rows.join(winners, [*_KEY, "_run"], "left")
    alone = F.col("_best").isNull()
    return joined.select(
        F.col("_id").alias(id_col),
        F.when(alone, F.col("_id")).otherwise(F.col("_best._id")).alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("_best._row") == F.col("_row"))).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row left of every group of equal texts.

    Rows are told apart by id.  Where an id repeats or is null, they are told
    apart by id and text.
    """
    found = materialize(exact_duplicates(docs, id_col, text_col), "exact-duplicates")
    kept = found.where("kept").select(id_col)
    gone = found.where("not kept").select(id_col)
    unclear = gone.join(kept, id_col, "left_semi").union(gone.where(F.col(id_col).isNull()))
    repeated = materialize(unclear.select(F.col(id_col).alias("_repeated")).distinct(), "repeated-ids")
    left = without_ids(docs, gone.join(kept, id_col, "left_anti"), id_col)
    if repeated.isEmpty():
        return left
    among = F.col(id_col).eqNullSafe(F.col("_repeated"))
    digest = "_".join(["sha256", *docs.columns])  # no column has this name
    stay = found.where("kept").join(repeated, among, "left_semi").select(F.col(id_col).alias("_stays"), F.col("text_sha256").alias("_stays_sha256"))
    once = (left.join(repeated, among, "left_semi")
            .withColumn(digest, F.sha2(ascii_lower(F.col(text_col)).cast("binary"), 256))
            .join(stay, F.col(id_col).eqNullSafe(F.col("_stays")) & (F.col(digest) == F.col("_stays_sha256")), "left_semi")
            .dropDuplicates([id_col, digest]).drop(digest))
    return left.join(repeated, among, "left_anti").unionByName(once)
