"""The best matches of many queries in large corpora, without a row for every pair.

A common term is held by a good part of a corpus and asked for by many queries,
so a join on terms gives a row for nearly every query and posting.  Here the
postings of a corpus are split into blocks and its queries into bands.  A block
and a band meet in one task, which adds up the products term by term and returns
the best `k` postings of each query.  What is shuffled are the term weights, once
for each band, the queries, once for each block, and those `k` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from jobscope.operators.index import AskedWeights
from jobscope.session import materialize

BLOCK = 2_000_000  # term weights in a block of postings
BAND = 32_000      # queries in a band
ROWS = 500_000     # matches that a task hands on at a time, where all are asked for
CELL = ("dataset", "block", "band")


class Block:
    """The postings that hold each term, for one block of a corpus."""

    def __init__(self, lists: pa.Table):
        held = lists["held"].combine_chunks()
        self.terms = lists["term"].combine_chunks()
        self.starts = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))])
        held = held.flatten()
        # Numbered in the order of `pos`: of two numbers, the higher is the newer posting.
        self.pos, self.number = np.unique(held.field("pos").to_numpy(zero_copy_only=False), return_inverse=True)
        self.weight = held.field("weight").to_numpy(zero_copy_only=False)
        self.salary = None
        if held.type.get_field_index("salary_from") >= 0:
            self.salary = np.zeros(len(self.pos), np.int64)
            self.salary[self.number] = held.field("salary_from").to_numpy(zero_copy_only=False)
        self.sums = np.zeros(len(self.pos))

    def cosines(self, lists: Sequence[tuple[int, int, float]], among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The postings (only those `among` the given ones) that hold any of a field's terms, and their cosines.

        A term is given by the bounds of its list and its weight in the query.
        """
        if among is None and len(lists) == 1:
            start, end, weight = lists[0]
            return self.number[start:end], weight * self.weight[start:end]
        for start, end, weight in lists:
            self.sums[self.number[start:end]] += weight * self.weight[start:end]
        if among is None:
            among = (np.flatnonzero(self.sums) if 8 * sum(end - start for start, end, _ in lists) > len(self.sums)
                     else np.unique(np.concatenate([self.number[start:end] for start, end, _ in lists])))
        found = self.sums[among]
        for start, end, _ in lists:
            self.sums[self.number[start:end]] = 0.0
        return among, found


def _best(scores: np.ndarray, k: int, digits: int) -> np.ndarray:
    """Where the `k` highest rounded scores stand; of equal ones, the last."""
    if len(scores) <= k:
        return np.arange(len(scores))
    rounded = np.round(scores, digits)
    least = np.partition(rounded, len(rounded) - k)[len(rounded) - k]
    above = np.flatnonzero(rounded > least)
    return np.concatenate([above, np.flatnonzero(rounded == least)[len(above) - k:]])


def _scores(queries: pa.Table, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's row, the postings of the block that match it, and their scores."""
    asked = queries["terms"].combine_chunks()
    ends = np.cumsum(asked.value_lengths().to_numpy(zero_copy_only=False)).tolist()
    asked = asked.flatten()
    at = pc.index_in(asked.field("term"), value_set=block.terms).fill_null(-1).to_numpy(zero_copy_only=False)
    # A term that no posting of the block holds has an empty list.
    starts = np.where(at >= 0, block.starts[at], 0).tolist()
    stops = np.where(at >= 0, block.starts[at + 1], 0).tolist()
    fields, weights = asked.field("field").to_pylist(), asked.field("qweight").to_pylist()
    floors = queries["min_salary"].to_pylist() if block.salary is not None else None
    first = 0
    for row, end in enumerate(ends):
        by_field: dict[int, list[tuple[int, int, float]]] = {}
        sizes: dict[int, int] = {}
        for i in range(first, end):
            by_field.setdefault(fields[i], []).append((starts[i], stops[i], weights[i]))
            sizes[fields[i]] = sizes.get(fields[i], 0) + stops[i] - starts[i]
        first = end
        if not all(sizes.values()):
            continue
        found = score = None
        for field in sorted(sizes, key=sizes.get):
            found, cosine = block.cosines(by_field[field], found)
            score = cosine if score is None else score * cosine
            if not score.all():
                found, score = found[score != 0.0], score[score != 0.0]
        if floors is not None:
            paid = block.salary[found] >= floors[row]
            found, score = found[paid], score[paid]
        yield row, found, score


def _hits(queries: pa.Table, block: Block, some: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """A row for each of the given matches."""
    rows = np.repeat([row for row, _, _ in some], [len(found) for _, found, _ in some])
    hits = queries.select(["query_id", "dataset", "min_salary"]).take(pa.array(rows))
    return (hits.append_column("pos", pa.array(block.pos[np.concatenate([found for _, found, _ in some])]))
            .append_column("score", pa.array(np.concatenate([score for _, _, score in some]))))


def _meet(k: int, digits: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def meet(queries: pa.Table, lists: pa.Table) -> pa.Table:
        if not len(queries) or not len(lists):
            return schema.empty_table()
        block = Block(lists)
        kept = []
        for row, found, score in _scores(queries, block):
            best = _best(score, k, digits)
            kept.append((row, found[best], score[best]))
        return _hits(queries, block, kept) if kept else schema.empty_table()

    return meet


def _meet_all(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pa.Table.from_batches(batches)
        asks = pc.is_valid(both["terms"])
        queries, lists = both.filter(asks), both.filter(pc.invert(asks))
        if not len(queries) or not len(lists):
            return
        block = Block(lists)
        some, size = [], 0
        for match in _scores(queries, block):
            some.append(match)
            size += len(match[1])
            if size >= rows:
                yield from _hits(queries, block, some).combine_chunks().to_batches()
                some, size = [], 0
        if some:
            yield from _hits(queries, block, some).combine_chunks().to_batches()

    return meet


def _cells(asked: DataFrame, weights: DataFrame | AskedWeights, fields: Sequence[str], salaries: DataFrame | None,
           block: int, band: int) -> tuple[DataFrame, DataFrame, StructType]:
    """The queries and the postings of every term by block and band, and the columns of a match."""
    # Every weight is positive.  The filter is what makes Spark look up the
    # asked terms' folders of a stored index at run time and read no others.
    bucket = [c for c in asked.columns if c == "bucket"]
    terms = asked.where("qweight > 0").select("dataset", "field", "term", *bucket).distinct()
    held = weights.of(terms) if isinstance(weights, AskedWeights) else weights.join(terms, ["dataset", "field", "term", *bucket])
    numbered: Column = F.concat_ws(":", F.array_position(F.array(*[F.lit(f) for f in fields]), F.col("field")), "term")
    values = ["pos", "weight"]
    if salaries is not None:
        held = held.join(salaries.where("salary_from is not null"), ["dataset", "pos"])
        values.append("salary_from")
    held = materialize(held.select("dataset", numbered.alias("term"), *values), "asked-weights")
    queries = (asked.groupBy("query_id", "dataset", "min_salary")
               .agg(F.collect_list(F.struct("field", numbered.alias("term"), "qweight")).alias("terms")))

    parts = lambda size: (1 + F.floor(F.count(F.lit(1)) / size)).cast("int")
    sizes = (held.groupBy("dataset").agg(parts(block).alias("blocks"))
             .join(asked.select("dataset", "query_id").distinct().groupBy("dataset").agg(parts(band).alias("bands")), "dataset"))
    sizes = materialize(sizes, "corpus-sizes")
    share = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    lists = (held.join(sizes, "dataset").withColumn("block", share("pos", "blocks"))
             .groupBy("dataset", "block", "bands", "term").agg(F.sort_array(F.collect_list(F.struct(*values))).alias("held"))
             .select("dataset", "block", every("bands").alias("band"), "term", "held"))
    queries = (queries.join(sizes, "dataset").withColumn("band", share("query_id", "bands"))
               .select("dataset", every("blocks").alias("block"), "band", "query_id", "min_salary", "terms"))
    schema = StructType([*[queries.schema[c] for c in ("query_id", "dataset", "min_salary")],
                         StructField("pos", LongType()), StructField("score", DoubleType())])
    return queries, lists, schema


def best_matches(asked: DataFrame, weights: DataFrame | AskedWeights, k: int, fields: Sequence[str], digits: int,
                 salaries: DataFrame | None = None, block: int = BLOCK, band: int = BAND) -> DataFrame:
    """``(query_id, dataset, min_salary, pos, score)``: a few rows for each query, its `k` best matches among them.

    `asked` holds ``(query_id, dataset, min_salary, field, term, qweight)`` of
    every query and is read more than once, so it should be stored.  Only
    postings that share a term in each of the query's fields match; the score is
    the product of the cosines.  Scores count as rounded to `digits` places, and
    of equal ones the highest ``pos`` is best.  With `salaries` (``dataset, pos,
    salary_from``), only postings that reach the query's ``min_salary`` match.
    """
    queries, lists, schema = _cells(asked, weights, fields, salaries, block, band)
    return (queries.groupBy(*CELL).cogroup(lists.groupBy(*CELL))
            .applyInArrow(_meet(k, digits, to_arrow_schema(schema)), schema))


def all_matches(asked: DataFrame, weights: DataFrame | AskedWeights, fields: Sequence[str], block: int = BLOCK, band: int = BAND,
                rows: int = ROWS) -> DataFrame:
    """``(query_id, dataset, min_salary, pos, score)``: every posting that shares a term in each of a query's fields.

    The result has a row for every match, but only the term weights and the
    queries are shuffled.  A task hands on about `rows` matches at a time, so its
    memory doesn't grow with them.  `asked` is that of :func:`best_matches`.
    """
    queries, lists, schema = _cells(asked, weights, fields, None, block, band)
    return (lists.unionByName(queries, allowMissingColumns=True).groupBy(*CELL)
            .applyInArrow(_meet_all(rows), schema))
