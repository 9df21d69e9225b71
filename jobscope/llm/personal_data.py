"""Remove personal data, and the words that give it away.

Addresses and numbers are found by their form.  Other words can identify the
same person: a name that stands beside their address.  Counts over the whole
corpus tell how strongly a word reveals an address or number: the share of the
word's documents in which the two stand together, and the bits of information
that meeting the word gives about it.  Every word that ever stands beside one is
judged.  Those above both limits are found wherever they occur, also in
documents without the address, and are generalised or, if many documents show
that they reveal almost surely, removed.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_columns
from jobscope.session import materialize

KINDS = ("email", "ip", "card", "phone")  # found by form
TERM = "term"  # found by what it reveals

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where a run of digits does; saying so keeps long runs from being read again for every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")

NEAR = 80  # characters on either side in which a word counts as standing beside an address or number
SHARE, BITS = 0.5, 5.0  # least share of the word's documents, and least information, of a revealing word
REMOVED_SHARE = 0.9  # from this share on, a word is removed rather than generalised
FILTER_BITS = 22  # size of the filter that passes over words which can't be revealing, as a power of two


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Find each address from its @ outwards, so that a long word without one is read once."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done


def find_by_form(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of addresses and numbers, by kind and then by start."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return spans


def _entity(kind: str, value: str) -> str:
    """One spelling for each address or number."""
    return f"{kind}:{value.lower() if kind == 'email' else re.sub('[^0-9.]' if kind == 'ip' else '[^0-9]', '', value)}"


def _blank(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """`text` with white space in place of the spans, so that only the words around them are left, in their places."""
    out, done = [], 0
    for start, end in sorted(spans):
        if end > done:
            out += [text[done:start], " " * (end - max(start, done))]
            done = end
    return "".join(out) + text[done:]


def _evidence(docs: DataFrame, text_col: str) -> DataFrame:
    """Words beside an address or number: ``entity, term``, once for each document.

    Each document also gives one row without a term for every entity it holds.
    """

    def near(part: pa.RecordBatch) -> pa.RecordBatch:
        entities, terms = [], []
        for text in part.column(0).to_pylist():
            spans = find_by_form(text or "")
            around = list(_WORD.finditer(_blank(text, (s[1:] for s in spans)))) if spans else []
            starts, ends = [m.start() for m in around], [m.end() for m in around]
            found: dict[str, set[str | None]] = {}
            for kind, start, end in spans:
                beside = around[bisect_right(ends, start - NEAR):bisect_left(starts, end + NEAR)]
                found.setdefault(_entity(kind, text[start:end]), {None}).update(m.group().lower() for m in beside)
            for entity, words in found.items():
                entities += [entity] * len(words)
                terms += words
        return pa.RecordBatch.from_arrays([pa.array(entities, pa.string()), pa.array(terms, pa.string())], ["entity", "term"])

    return map_columns(docs.select(text_col), near, "entity string, term string")


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for every checksum of the terms.  Its size is fixed; it may let other words through, but misses none."""
    places = terms.select((F.crc32(F.col("term").cast("binary")) % (1 << FILTER_BITS)).cast("int").alias("p")).distinct().toPandas()["p"]
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[places.to_numpy(np.int64)] = True
    return np.packbits(bits)


class _Likely(dict):
    """Remembers for each word whether the filter lets it through."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __missing__(self, word: str) -> bool:
        place = zlib.crc32(word.encode()) % (1 << FILTER_BITS)
        if len(self) > 300_000:
            self.clear()
        self[word] = found = bool(self.bits[place >> 3] >> (7 - (place & 7)) & 1)
        return found


def _document_counts(docs: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """``term, documents``: in how many rows of `docs` each of the terms occurs outside addresses.

    A task sends one row for each term.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_term_filter(terms))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, counts = _Likely(bits.value), Counter()
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                                  ["term", "n"])
        for part in parts:
            for text in part.column(0).to_pylist():
                text = text or ""
                words = _WORD.findall(_blank(text, _emails(text)) if "@" in text else text)
                counts.update(w for w in {w.lower() for w in set(words)} if likely[w])
            if len(counts) > 200_000:
                yield pack()
                counts.clear()
        yield pack()

    return docs.select(text_col).mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("documents"))


def revealing_terms(docs: DataFrame, text_col: str = "text", share: float = SHARE, bits: float = BITS) -> DataFrame:
    """Words that reveal an address or number: ``term, entity_kind, share, bits``.

    Every pair that stands together anywhere is judged, however rare.  With n
    the word's documents and k those in which the two stand together, the share
    is (k + 1) / (n + 2).  That lies on the same side of one half as k / n, but
    comes near 1 only with many documents, so thin evidence generalises a word
    and doesn't remove it.  With q the share of all documents that hold the
    address or number, the word gives log2(k / n / q) bits.
    """
    pairs = materialize(_evidence(docs, text_col).groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")), "disclosure-pairs")
    entities = pairs.where("term is null").select("entity", F.col("together").alias("entity_documents"))
    pairs = pairs.where("term is not null")
    counts = _document_counts(docs, text_col, pairs.select("term"))
    likely = (pairs.join(counts, "term").withColumn("share", (F.col("together") + 1) / (F.col("documents") + 2))
              .where(F.col("share") >= share))
    found = (likely.join(entities, "entity")
             .select("term", F.substring_index("entity", ":", 1).alias("entity_kind"), "share",
                     F.log2(F.col("together") / F.col("documents") * docs.count() / F.col("entity_documents")).alias("bits"))
             .where(F.col("bits") >= bits))
    best = F.max(F.struct("share", "bits", "entity_kind")).alias("b")
    return materialize(found.groupBy("term").agg(best).select("term", "b.entity_kind", "b.share", "b.bits"), "revealing-terms")


def find_personal_data(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    `terms` are the revealing words of the corpus (:func:`revealing_terms`,
    measured on `docs` by default).  Returns `id_col`, ``row`` (a number of its
    own for each row), ``by_form``, an array of ``(kind, start, end)`` by kind and
    start, and ``revealing``, an array of ``(start, end, term, entity_kind, share)``
    by start; words inside an address aren't listed again.  Places are code points, end exclusive.  Null and empty texts have
    no spans.  Other columns are ignored.
    """
    terms = revealing_terms(docs, text_col) if terms is None else terms
    bits = docs.sparkSession.sparkContext.broadcast(_term_filter(terms))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    word = pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, any_term = _Likely(bits.value), bool(bits.value.any())
        for part in parts:
            by_form, words = [], []
            for text in part.column(1).to_pylist():
                spans = find_by_form(text or "")
                by_form.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                words.append([{"term": w, "start": m.start(), "end": m.end()}
                              for m in _WORD.finditer(_blank(text or "", (s[1:] for s in spans)))
                              if likely[w := m.group().lower()]] if any_term else [])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(by_form, pa.list_(span)), pa.array(words, pa.list_(word))],
                                             ["id", "by_form", "words"])

    rows = docs.select(F.col(id_col).alias("id"), text_col)
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, "
                                  "by_form array<struct<kind:string,start:bigint,end:bigint>>, "
                                  "words array<struct<term:string,start:bigint,end:bigint>>")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    revealing = (found.select("row", F.explode("words").alias("w")).select("row", "w.*").join(terms, "term")
                 .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "term", "entity_kind", "share"))).alias("revealing")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,term:string,entity_kind:string,share:double>>")
    return found.join(revealing, "row", "left").select(F.col("id").alias(id_col), "row", "by_form", F.coalesce("revealing", none).alias("revealing"))


def redact(text: str, by_form: list, revealing: list, removed_share: float = REMOVED_SHARE) -> str:
    """`text` with addresses and numbers replaced by their kind, and revealing words generalised or removed."""
    spans = [(s["start"], s["end"], f"[{s['kind']}]") for s in by_form]
    spans += [(s["start"], s["end"], "" if s["share"] >= removed_share else f"[near {s['entity_kind']}]") for s in revealing]
    out, done = [], 0
    for start, end, new in sorted(spans):
        if start >= done:
            out += [text[done:start], new]
        done = max(done, end)
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and the sanitised `text_col` of every row of `docs`; ids are expected to be unique."""
    found = find_personal_data(docs, None, id_col, text_col).select(id_col, "by_form", "revealing")

    @F.udf("string", useArrow=True)
    def clean(text, by_form, revealing):
        return None if text is None else redact(text, by_form or [], revealing or [])

    return docs.select(id_col, text_col).join(found, id_col, "left").select(id_col, clean(text_col, "by_form", "revealing").alias(text_col))
