"""Find credentials in texts through an inverted index of trigrams.

Most rules can only match where certain three-letter strings occur.  Each
rule's pattern is turned into a Boolean query over such trigrams; intersecting
the posting lists of the query leaves the few documents in which the pattern
has to be tried.  Rules without a mandatory trigram are tried everywhere.
"""

from __future__ import annotations

import re._parser as patterns
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import materialize

# Alternatives of one literal part of a pattern that are told apart.
ALTERNATIVES = 64
# Letters from the most to the least frequent in English; digits and most signs are rarer still in prose.
FREQUENT = " -etaoinshrdlcumwfgypbvkjxqz"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the characters that `group` of a match needs at least."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host", r"(?:ghp|gho|github_pat)_[A-Za-z0-9_]{30,}"),
)

Query = list[list[frozenset[str]]]  # all of: any of: every trigram


def _spellings(nodes) -> set[str] | None:
    """All lower-cased strings a part of a pattern can match, or None if they can't be listed."""
    found = {""}
    for kind, value in nodes:
        if kind is patterns.LITERAL:
            part = {chr(value).lower()}
        elif kind is patterns.SUBPATTERN:
            part = _spellings(value[-1])
        elif kind is patterns.BRANCH:
            branches = [_spellings(b) for b in value[1]]
            part = None if None in branches else set().union(*branches)
        elif kind is patterns.MAX_REPEAT and value[:2] == (0, 1):
            part = _spellings(value[2])
            part = part and part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams of a lower-cased text without which `pattern` can't match it; empty if there are none."""
    query: Query = []
    run: set[str] = {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            query.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(run)])

    for node in patterns.parse(pattern):
        part = _spellings([node])
        if part is not None and len(run) * len(part) <= ALTERNATIVES:
            run = {a + b for a in run for b in part}
        else:
            close()
            run = {""} if part is None else part
    close()
    return query


def fewest_trigrams(queries: dict[str, Query]) -> dict[str, Query]:
    """The same queries with one trigram left of each literal.

    Each trigram costs a search of every text, and one is enough to rule out
    most of them.  Those that stand for the most literals are taken first, so
    that spellings of one word share theirs, and of those the rarest letters.
    """
    literals = {literal for query in queries.values() for clause in query for literal in clause}
    rarity = lambda t: sum(FREQUENT.find(c) if c in FREQUENT else len(FREQUENT) for c in t)
    chosen: dict[frozenset[str], frozenset[str]] = {}
    while waiting := literals - chosen.keys():
        held = Counter(t for literal in waiting for t in literal)
        best = max(held, key=lambda t: (held[t], rarity(t), t))
        chosen |= {literal: frozenset([best]) for literal in waiting if best in literal}
    return {kind: [list({chosen[literal]: None for literal in clause}) for clause in query] for kind, query in queries.items()}


def trigram_index(docs: DataFrame, trigrams: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """Stored postings ``(trigram, id)`` of the given trigrams over all of `docs`."""
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return materialize(texts.select("id", present.alias("found")).select(F.explode("found").alias("trigram"), "id"),
                       "trigram-postings")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``(id, kinds)``: the documents whose postings satisfy each kind's query, as merged posting lists."""
    merged = index.groupBy("id").agg(F.collect_set("trigram").alias("_t"))
    every = lambda literal: reduce(and_, [F.array_contains("_t", t) for t in sorted(literal)])
    holds = {kind: reduce(and_, [reduce(or_, map(every, clause)) for clause in query]) for kind, query in queries.items()}
    kinds = F.array_compact(F.array(*[F.when(c, F.lit(kind)) for kind, c in holds.items()]))
    return merged.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(text: Column, rule: SecretRule) -> Column:
    """For each match from left to right: characters since the last one, its own, and those of the rule's group."""
    pattern = F.lit(rule.pattern)
    return F.when(F.regexp_like(text, pattern), F.zip_with(
        F.split(text, rule.pattern, -1),
        F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part")),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match["whole"]).alias("whole"),
                                    F.length(match["part"]).alias("part"))))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Spans of every rule in every whole text.

    Returns `id_col` and ``spans``, an array of ``(start, kind_no, kind, end)`` in
    code points, end exclusive, by start and then by the rules' order.  Matches
    of one kind are leftmost and don't overlap; those too short for their rule
    are dropped.  A null or empty text has no spans.  Repeated rows each get a
    row; other columns are ignored.

    Only ids and lengths are regrouped.  The texts meet the candidates' ids,
    which Spark sends to every task while they are small, and else by a shuffle.
    """
    queries = fewest_trigrams({r.kind: trigram_query(r.pattern) for r in rules})
    indexed = {kind: q for kind, q in queries.items() if q}
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if indexed:
        trigrams = sorted({t for q in indexed.values() for clause in q for literal in clause for t in literal})
        likely = materialize(candidates(trigram_index(docs, trigrams, id_col, text_col), indexed), "secret-candidates")
        likely = likely.withColumnRenamed("id", "likely_id")  # rows without an id share one list of candidates
        texts = texts.join(likely, F.col("id").eqNullSafe(F.col("likely_id")), "left").drop("likely_id")
    else:
        texts = texts.withColumn("kinds", F.lit(None).cast("array<string>"))
    found = [F.when(F.array_contains("kinds", r.kind), _matches(F.col("text"), r)) if r.kind in indexed
             else _matches(F.col("text"), r) for r in rules]
    rows = materialize(texts.select("id", F.monotonically_increasing_id().alias("row"), F.array(*found).alias("found")),
                       "secret-matches")

    matches = (rows.select("row", F.posexplode("found").alias("kind_no", "list"))
               .select("row", "kind_no", F.posexplode("list").alias("n", "m")).where("m.whole is not null")
               .select("row", "kind_no", "n", "m.*"))
    order = Window.partitionBy("row", "kind_no").orderBy("n")
    end = F.sum(F.col("gap") + F.col("whole")).over(order)
    least, kinds = (F.array(*[F.lit(v) for v in values]) for values in zip(*((r.least, r.kind) for r in rules)))
    spans = (matches.withColumn("end", end).where(F.col("part") >= F.get(least, F.col("kind_no")))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("whole")).alias("start"), "kind_no", F.get(kinds, F.col("kind_no")).alias("kind"), "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,kind_no:int,kind:string,end:bigint>>")
    return rows.select("id", "row").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))
