"""Link texts that share most of their word n-grams: a grouped prefix join.

Two sets with a Jaccard similarity of at least t share k of their first
n - ceil(t * n) + k members, whatever total order "first" refers to.  Here the
members rare in the corpus come first, so few unrelated texts meet, and k grows
with the size, so that long texts don't meet over a few common phrases.

Texts with equal sets are one member of the join, and members with equal
prefixes and sizes form one group.  Groups that share a prefix entry are
compared by a 512-bit signature: every n-gram flips one bit, so two sets differ
in at least as many n-grams as their signatures in bits.  What passes is
expanded to members and checked against the whole sets.

Large clusters of near copies are first tied together through a few leaders.
After that only pairs whose members aren't connected yet are looked for, which
loses no component and avoids forming all pairs of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_columns
from jobscope.llm.components import connected_components
from jobscope.session import materialize

PER_SHARED = 50  # one more shared prefix entry is asked for with every so many n-grams
COUNTERS = 1 << 21  # counters of the n-gram frequency table; its size doesn't depend on the corpus
_CHUNK = 8192
_SIGNATURE = [f"s{i}" for i in range(8)]
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class _WordHashes(dict):
    """A 64-bit hash for each word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def ngram_set(text: str | None, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct n-grams of `words` words, A-Z lower-cased.

    A text with fewer words is a single n-gram; one without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    n = min(words, len(h))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total = (total ^ h[i:len(h) - n + 1 + i]) * _MIX[i % 4]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _frequencies(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """For each counter, the magnitude (log2) of the n-gram occurrences that fall on it over all of `docs`.

    Each task sends its counters in chunks.  They are added in two rounds, a
    thousand tasks at a time, so that no task ever adds more than about a thousand
    rows.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        hashes, counts = _WordHashes(), np.zeros(COUNTERS, np.int64)
        for part in parts:
            for start in range(0, part.num_rows, 500):
                sets = [ngram_set(t, words, hashes) for t in part.column(0).slice(start, 500).to_pylist()]
                counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        if counts.any():
            small = np.minimum(counts, 65_535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTERS // _CHUNK), pa.int32()),
                                              pa.array([c.tobytes() for c in small.reshape(-1, _CHUNK)], pa.binary())], ["chunk", "counts"])

    def merge(kind: type) -> callable:
        def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            total = reduce(add, (np.frombuffer(c, kind).astype(np.int64) for c in rows["counts"]))
            return pd.DataFrame({"chunk": [key[0]], "counts": [total.tobytes()]})
        return merged

    schema = "chunk int, counts binary"
    chunks = (docs.select(text_col).mapInArrow(count, schema).withColumn("slot", F.floor(F.spark_partition_id() / 1000))
              .groupBy("chunk", "slot").applyInPandas(merge(np.uint16), schema)
              .groupBy("chunk").applyInPandas(merge(np.int64), schema).toPandas())
    total = np.zeros((COUNTERS // _CHUNK, _CHUNK), np.int64)
    for chunk, counts in zip(chunks["chunk"], chunks["counts"]):
        total[chunk] = np.frombuffer(counts, np.int64)
    return np.log2(total.ravel() + 1).astype(np.uint8)


def _signatures(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Each row's set size, set digest, signature and prefix, stored."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, text_col, words))

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes = describe.__dict__.setdefault("hashes", _WordHashes())
        sizes, digests, bits, prefixes = [], [], [], []
        for text in part.column(1).to_pylist():
            s = ngram_set(text, words, hashes)
            n = len(s)
            first = n - -(-percent * n // 100) + 1 + n // PER_SHARED if n else 0
            rarity = (shared.value[s % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(58)) | (s >> np.uint64(6))
            prefix = s[np.argpartition(rarity, min(first, n) - 1)[:first]] if n else s
            flips = np.bincount((s >> np.uint64(40)).astype(np.int64) & 511, minlength=512) & 1
            sizes.append(n)
            digests.append(blake2b(s.tobytes(), digest_size=16).digest())
            bits.append(np.packbits(flips.astype(np.uint8)).view(np.int64))
            prefixes.append(np.sort(prefix).view(np.int64))
        columns = np.stack(bits, axis=1)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
             pa.array(prefixes, pa.list_(pa.int64())), *(pa.array(c) for c in columns)], ["id", "n", "digest", "prefix", *_SIGNATURE])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return materialize(map_columns(rows, describe, "id bigint, n int, digest binary, prefix array<bigint>, "
                                   + ", ".join(f"{s} bigint" for s in _SIGNATURE)), "ngram-signatures")


def _bits_apart(a: str, b: str) -> Column:
    return reduce(add, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SIGNATURE])


def _close(a: str, b: str, percent: int, slack: Column | int = 0) -> Column:
    """Sizes and signatures allow two sets to be similar; `slack` bits more are allowed for groups."""
    x, y = F.col(f"{a}.n"), F.col(f"{b}.n")
    return ((100 * F.least(x, y) >= percent * F.greatest(x, y))
            & ((100 + percent) * (_bits_apart(a, b) - slack) <= (100 - percent) * (x + y)))


def _verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole sets are similar.  Texts are read again for the ids in question only."""
    pairs = materialize(pairs.select("a", "b").distinct(), "ngram-pairs")
    ids = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "ngram-pair-ids")

    def as_set(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes = as_set.__dict__.setdefault("hashes", _WordHashes())
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(
            [ngram_set(t, words, hashes).tobytes() for t in part.column(1).to_pylist()], pa.binary())], ["id", "members"])

    # Rows that share an id count once, with the set of any one of them.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi")
    sets = materialize(map_columns(texts, as_set, "id bigint, members binary"), "ngram-sets")

    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        good = []
        for x, y in zip(part.column(2), part.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * common >= percent * (len(x) + len(y) - common))
        return part.select(["a", "b"]).filter(pa.array(good))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b").select("a", "b", "x", "y"))
    return materialize(map_columns(both, compare, "a bigint, b bigint"), "ngram-links")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts connected by links of at least `percent` % Jaccard similarity of their n-grams of `words` words.

    Returns one row per row of `docs`: `id_col`, ``n_shingles`` (distinct n-grams)
    and ``component_id``, the smallest id reachable by links.  A text without
    words is linked with nothing, not even its like.  Other columns are ignored.
    Ids are whole numbers; a null id is never linked.
    """
    rows = _signatures(docs, id_col, text_col, words, percent)
    usable = rows.where("n > 0 and id is not null")
    members = usable.groupBy("n", "digest").agg(
        F.min("id").alias("id"), F.first("prefix").alias("prefix"), *[F.first(s).alias(s) for s in _SIGNATURE])
    groups = members.groupBy("n", "prefix").agg(F.min("id").alias("group"))
    members = materialize(members.join(groups, ["n", "prefix"]), "ngram-members")
    slim = members.drop("prefix", "digest")

    # How far a group's members lie from its leader, the member that names it.
    leaders = slim.where("id = group")
    spread = (slim.alias("m").join(leaders.alias("g"), F.col("m.group") == F.col("g.id"))
              .groupBy(F.col("m.group").alias("group")).agg(F.max(_bits_apart("m", "g")).alias("spread")))
    entries = members.where("id = group").select("group", F.explode("prefix").alias("token"))
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("c"), F.min_by("group", F.xxhash64("group", "token")).alias("lead")).where("c > 1")
    postings = materialize(entries.join(shared, "token").select("token", "group", "lead"), "ngram-postings")

    # First links: each member with its group's leader; each group with the closest leader of a shared prefix entry,
    # and with the first one in an order common to all groups, so that most groups of a cluster agree on a few.
    ahead = materialize(postings.where("group <> lead").select("group", "lead").distinct()
                        .join(leaders.alias("a"), "group").join(leaders.withColumnRenamed("group", "lead").alias("b"), "lead")
                        .where(_close("a", "b", percent))
                        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), _bits_apart("a", "b").alias("bits"),
                                # Long sets flip all bits at random; for them the signature can't tell a likely leader.
                                ((100 - percent) * (F.col("a.n") + F.col("b.n")) < (100 + percent) * 200).alias("telling")),
                        "ngram-leads")
    led = (ahead.groupBy("a").agg(F.min_by("b", "bits").alias("b"))
           .union(ahead.where("telling").groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))))
    own = slim.where("id <> group").select(F.col("id").alias("a"), F.col("group").alias("b"))
    first = _verified(own.union(led), docs, id_col, text_col, words, percent)
    parts = materialize(connected_components(first), "ngram-parts")

    # Then all pairs between what isn't connected yet.
    placed = materialize(slim.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id")), "ngram-placed")
    state = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    compared = materialize(leaders.drop("id").join(spread, "group").join(state, "group"), "ngram-groups")
    open_tokens = (postings.join(state, "group").groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h"))
                   .where("l <> h").select("token"))
    left = materialize(postings.select("token", "group").join(open_tokens, "token").join(compared, "group"), "ngram-open")
    apart = ~((F.col("a.low") == F.col("a.high")) & (F.col("b.low") == F.col("b.high")) & (F.col("a.low") == F.col("b.low")))
    near = (left.alias("a").join(left.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("a.group") < F.col("b.group")) & apart
                                 & _close("a", "b", percent, F.col("a.spread") + F.col("b.spread")))
            .groupBy(F.col("a.group").alias("g"), F.col("b.group").alias("h"))
            .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("a.n", "b.n")).alias("n"))
            .where(F.col("shared") > F.floor(F.col("n") / PER_SHARED)).select("g", "h"))
    near = near.union(state.where("low <> high").select("group", "group"))
    expanded = (near.join(placed.alias("a"), F.col("g") == F.col("a.group"))
                .join(placed.alias("b"), (F.col("h") == F.col("b.group")) & (F.col("a.component") != F.col("b.component"))
                      & ((F.col("g") < F.col("h")) | (F.col("a.id") < F.col("b.id"))) & _close("a", "b", percent)))
    second = _verified(expanded.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), docs, id_col, text_col, words, percent)

    # Many links may join two parts; one is enough.
    of = lambda end: placed.select(F.col("id").alias(end), F.col("component").alias(f"part_{end}"))
    bridges = second.join(of("a"), "a").join(of("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct()
    merged = connected_components(bridges).select(F.col("id").alias("component"), F.col("component").alias("whole"))
    final = placed.join(merged, "component", "left").select(F.col("id").alias("member"), F.coalesce("whole", "component").alias("component"))
    named = (members.select("n", "digest", F.col("id").alias("member")).join(final, "member")
             .select("n", "digest", "component"))
    return (rows.select("id", "n", "digest").join(named, ["n", "digest"], "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("bigint").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
