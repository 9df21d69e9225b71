"""Exact nearest vectors by inner product: columnar branch and bound.

Vectors are stored in vertical blocks, one row of values for each dimension.
Blocks of candidates are dealt into groups and blocks of queries into bands; a
task takes one group and one band, both of bounded size, and keeps each query's
best scores from one block to the next.  It adds up products one slice of
dimensions after another.  By the Cauchy-Schwarz inequality the dimensions still
to come can add at most the product of the two vectors' remaining lengths, so a
candidate whose sum plus that bound stays below the query's k-th best score so
far is left out of the later slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import materialize

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
BLOCK_VALUES = 1 << 19  # values of a block at most, for vectors with many dimensions
GROUP = 8  # candidate blocks that a task holds
BAND = 64  # query blocks that pass them
TASKS = 100_000  # beyond that, a task takes several pairs of group and band in turn
SLICE = 16  # dimensions added between two prunings

_BLOCK = "dims int, ids binary, columns binary"


def _scaled(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))


def _finite(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & good


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vertical blocks of up to `size` vectors with the same number of dimensions, ``turn`` counting those of a task."""

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dims: int) -> pd.DataFrame:
            rows = waiting.pop(dims)
            columns = np.ascontiguousarray(np.stack([v for _, v in rows], axis=1))
            return pd.DataFrame({"dims": [dims], "ids": [np.array([i for i, _ in rows], np.int64).tobytes()],
                                 "columns": [columns.tobytes()]})

        for part in parts:
            for key, vector in zip(part["id"], part["vector"]):
                rows = waiting.setdefault(len(vector), [])
                rows.append((key, np.asarray(vector, np.float64)))
                if len(rows) >= min(size, max(1, BLOCK_VALUES // len(vector))):
                    yield block(len(vector))
        for dims in list(waiting):
            yield block(dims)

    turn = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return vectors.mapInPandas(build, _BLOCK).select("*", F.spark_partition_id().alias("task"), turn.alias("turn"))


def _dealt(blocks: DataFrame, each: int, least: int) -> tuple[DataFrame, int]:
    """Deal stored blocks evenly into groups of about `each`, or smaller ones while there are fewer than `least`."""
    n, tasks = blocks.agg(F.count(F.lit(1)), F.coalesce(F.max("task"), F.lit(0)) + 1).first()
    groups = max(1, -(-n // each), min(n, least))
    return blocks.withColumn("share", ((F.col("turn") * tasks + F.col("task")) % groups).cast("int")), groups


class Best:
    """The `k` highest scores that each query of a block has met, from one block of candidates to the next."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, step: int = SLICE) -> None:
        self.query_ids, self.queries, self.k, self.step = query_ids, queries, k, step
        self.rest = remaining_lengths(queries, step)
        self.ids = [np.empty(0, np.int64)] * len(query_ids)
        self.scores = [np.empty(0)] * len(query_ids)

    def meet(self, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray) -> None:
        """Take in a block of candidates; `columns` has a row for each dimension, `rest` its remaining lengths."""
        k, step, dims = self.k, self.step, len(columns)
        first = self.queries[:step].T @ columns[:step]
        for q, query_id in enumerate(self.query_ids):
            query, known = self.queries[:, q], self.scores[q]
            floor = known[-1] if len(known) == k else None
            alive = np.flatnonzero(ids != query_id)
            sums = first[q, alive]
            for n, start in enumerate(range(0, dims, step)):
                if n:
                    sums = sums + query[start:start + step] @ columns[start:start + step, alive]
                if start + step >= dims:
                    continue
                if floor is None and len(alive) > k:
                    # Finish the most promising k: their worst score is a floor for the result.
                    lead = alive[np.argpartition(-sums, k - 1)[:k]]
                    floor = (query @ columns[:, lead]).min()
                if floor is not None:
                    keep = sums + self.rest[n, q] * rest[n, alive] * (1 + 1e-9) + 1e-6 >= floor
                    alive, sums = alive[keep], sums[keep]
            if len(alive):
                found, scores = np.concatenate([self.ids[q], ids[alive]]), np.concatenate([known, sums])
                order = np.lexsort((found, -scores))[:k]
                self.ids[q], self.scores[q] = found[order], scores[order]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": np.repeat(self.query_ids, [len(i) for i in self.ids]),
                             "id": np.concatenate(self.ids), "score": np.concatenate(self.scores).astype(np.int64)})


def remaining_lengths(columns: np.ndarray, step: int = SLICE) -> np.ndarray:
    """For each slice, the length of every vector over the dimensions after it."""
    return np.sqrt(np.stack([(columns[s + step:] ** 2).sum(axis=0) for s in range(0, len(columns), step)]))


def _search(k: int):
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, []
        for part in parts:
            for row in part.itertuples():
                if group != (row.cell, row.dims):
                    group, held = (row.cell, row.dims), []
                ids, columns = np.frombuffer(row.ids, np.int64), np.frombuffer(row.columns).reshape(row.dims, -1)
                if not row.asks:
                    # Copies, so that the batch they came in can go.
                    held.append((ids.copy(), columns.copy(), remaining_lengths(columns)))
                elif held:
                    best = Best(ids, columns, k)
                    for block in held:
                        best.meet(*block)
                    yield best.rows()

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The `k` highest integer inner products of every query row with all other rows.

    Each component x counts as floor(`scale` * x).  Returns ``query_id``,
    ``rank`` from 1, `id_col` and ``score``; equal scores rank by smaller id,
    and a query with fewer than `k` partners lists them all.  Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do rows
    without an id.  Only vectors of equal length meet.  A row never meets rows
    of its own id; an id stored more than once is listed once for each row.
    Scores are exact while their magnitude stays below 2**53.

    A group of candidate blocks and a band of query blocks make up one task's
    work, which returns `k` rows for each query at most.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & _finite(F.col(vector_col)))
    columns = [F.col(id_col).cast("bigint").alias("id"), _scaled(F.col(vector_col), scale).alias("vector")]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    queries, bands = _dealt(materialize(_blocks(usable.where(is_query).select(*columns), QUERY_BLOCK), "query-blocks"), BAND, 1)
    candidates, groups = _dealt(materialize(_blocks(usable.select(*columns), CANDIDATE_BLOCK), "candidate-blocks"), GROUP, cores)
    block = ["dims", "ids", "columns"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = (candidates.select("share", every(bands).alias("band"), F.lit(False).alias("asks"), *block)
             .unionAll(queries.select(every(groups).alias("share"), F.col("share").alias("band"), F.lit(True).alias("asks"), *block))
             .select((F.col("share").cast("bigint") * bands + F.col("band")).alias("cell"), "asks", *block))
    tasks = min(groups * bands, TASKS)
    found = (cells.repartitionById(tasks, (F.col("cell") % tasks).cast("int")).sortWithinPartitions("cell", "dims", "asks")
             .mapInPandas(_search(k), "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
