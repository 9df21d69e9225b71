"""A Merkle manifest of a dataset, and the proof of every row.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves
of one more tree.  A node is known by the interval of leaf ranks it covers, so
its ancestors are the nodes whose intervals contain its own, and its siblings
are what is left of its parent's interval without its own.  Both are found by
joins within the stretch of ranks that one parent can cover.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import materialize

FAN_OUT = 16  # nodes under one parent, at most

_SIBLINGS = "array<struct<before: string, after: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a row's values, each written as its length in bytes, ``:`` and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _join_digests(digests: Column) -> Column:
    return F.array_join(digests, "")


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """`leaves`, stored, with ``rank`` from 0 within ``tree`` and the tree's ``size``.

    A range shuffle sorts all leaves by tree and `order`, so a tree of any size
    spreads over tasks.  A leaf's rank is its place in its task plus the leaves of
    its tree in earlier tasks.
    """
    spread = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = materialize(spread.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()),
                         "manifest-leaves")
    parts = stored.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    shifts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored.join(shifts, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The parents of each level, lowest first: ``tree, size, low, high, digest`` and their ``children``.

    A level holds the trees that have more than one node below it.
    """
    nodes = leaves.select("tree", "size", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest")
    largest, span, levels = leaves.agg(F.max("size")).first()[0] or 0, 1, []
    while span < largest:
        span *= fan_out
        children = F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children")
        parents = (nodes.where(F.col("high") - F.col("low") < F.col("size"))
                   .groupBy("tree", "size", F.floor(F.col("low") / span).alias("stretch")).agg(children)
                   .select("tree", "size", F.col("children")[0]["low"].alias("low"),
                           F.element_at("children", -1)["high"].alias("high"),
                           F.sha2(_join_digests(F.transform("children", lambda c: c["digest"])).cast("binary"), 256).alias("digest"),
                           "children"))
        levels.append(materialize(parents, "manifest-level"))
        nodes = levels[-1]
    return levels


def _with_siblings(nodes: DataFrame, parents: DataFrame | None, span: int) -> DataFrame:
    """`nodes` (``tree, low, high``) with the ``siblings`` of each and of all its ancestors, lowest level first.

    `parents` are the nodes of the next level, which cover at most `span` leaves,
    with siblings of their own.  A node without a parent is the root of its tree.
    """
    if parents is None:
        return nodes.withColumn("siblings", F.array().cast(_SIBLINGS))
    above = parents.select(F.col("tree").alias("_tree"), F.col("low").alias("_low"), F.col("high").alias("_high"), "children",
                           F.col("siblings").alias("_above"))
    contained = ((F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / span) == F.floor(F.col("_low") / span))
                 & (F.col("low") >= F.col("_low")) & (F.col("high") <= F.col("_high")))
    before = F.transform(F.filter("_children", lambda c: c["high"] <= F.col("low")), lambda c: c["digest"])
    after = F.transform(F.filter("_children", lambda c: c["low"] >= F.col("high")), lambda c: c["digest"])
    own = F.struct(_join_digests(before).alias("before"), _join_digests(after).alias("after"))
    siblings = F.when(F.col("_tree").isNull(), F.array().cast(_SIBLINGS)).otherwise(F.concat(F.array(own), "_above"))
    joined = nodes.join(above.withColumnRenamed("children", "_children"), contained, "left")
    return joined.withColumn("siblings", siblings).drop("_tree", "_low", "_high", "_children", "_above")


def _proofs(leaves: DataFrame, levels: list[DataFrame], fan_out: int) -> DataFrame:
    """`leaves` with ``siblings`` up to the root of their tree."""
    parents = None
    for level in range(len(levels), 0, -1):
        parents = _with_siblings(levels[level - 1], parents, fan_out ** (level + 1))
        if level > 1:
            parents = materialize(parents.select("tree", "low", "high", "children", "siblings"), "manifest-siblings")
    nodes = leaves.withColumn("low", F.col("rank")).withColumn("high", F.col("rank") + 1)
    return _with_siblings(nodes, parents, fan_out)


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    roots = leaves.where("size = 1").select("tree", F.col("digest").alias("root"))
    for level in levels:
        roots = roots.union(level.where("high - low = size").select("tree", "digest"))
    return roots


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a leaf's `digest` leads to, hashing it with its siblings level by level."""
    return F.aggregate(siblings, digest,
                       lambda under, s: F.sha2(F.concat(s["before"], under, s["after"]).cast("binary"), 256))


def prove_rows(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
               received: Mapping[str, str] | None = None, fan_out: int = FAN_OUT) -> DataFrame:
    """Build the manifest of `docs` and check every row as it was received against the root.

    A leaf is the :func:`row_digest` of `columns`.  Within a group of `group_col`,
    leaves ascend by `id_col`; every `fan_out` of them have one parent, and so
    on up to the group's root.  The groups' roots, by group with null first, form
    the last tree.  `received` names, for a column, the column with the value that
    arrived in its place.

    Returns one row per row of `docs`: `id_col`, ``leaf``, ``subroot`` (the group's),
    ``root``, ``siblings`` (for each level upward, the joined digests before and
    after the row's own branch), ``folded_root`` (from the received values and the
    siblings) and ``verified``.  Rows with equal ids are ordered by their digests;
    a null id comes first.  Nulls differ from empty texts.  An empty table gives
    an empty result.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # never null, and null comes first
    leaves = _ranked(docs.select(tree.alias("tree"), F.col(id_col).alias("id"),
                                 row_digest([F.col(c) for c in columns]).alias("digest"),
                                 row_digest([F.col(received.get(c, c)) for c in columns]).alias("arrived")), ["id", "digest"])
    levels = _levels(leaves, fan_out)
    subroots = _ranked(_roots(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                                     F.col("root").alias("digest")), ["group"])
    upper = _levels(subroots, fan_out)
    groups = materialize(
        _proofs(subroots, upper, fan_out).join(_roots(subroots, upper), "tree")
        .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("siblings").alias("_upper")),
        "manifest-groups")
    rows = _proofs(leaves, levels, fan_out).join(groups, "tree").withColumn("siblings", F.concat("siblings", "_upper"))
    folded = rows.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "siblings",
                         fold(F.col("arrived"), F.col("siblings")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
