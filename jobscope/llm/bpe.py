"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

A text is split into pieces; the symbols of a piece form a doubly linked list,
and a heap holds the merge rank of every neighbouring pair.  The lowest rank is
merged first; heap entries whose symbols have changed since are skipped.  This
takes n log n steps for a piece of n bytes, so a text without any space is no
special case.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.common import map_columns

# The published split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"



def latin_1_pieces() -> re.Pattern:
    """:data:`PIECES` for texts of U+0000 to U+00FF, with each class spelled out.

    The standard library's engine splits such texts several times faster.
    """
    members = {r"\s": regex.compile(r"\s"), r"\p{L}": regex.compile(r"\p{L}"), r"\p{N}": regex.compile(r"\p{N}")}
    spelled = {name: "".join(rf"\x{c:02x}" for c in range(256) if kind.match(chr(c))) for name, kind in members.items()}
    pattern = PIECES.replace(r"[^\s\p{L}\p{N}]", "[^" + "".join(spelled.values()) + "]").replace(r"\S", rf"[^{spelled[r'\s']}]")
    for name, characters in spelled.items():
        pattern = pattern.replace(name, f"[{characters}]")
    return re.compile(pattern)


# Pieces remembered by each Python worker, and their greatest length in characters.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 40
ROWS = 500  # documents whose tokens a worker holds at once


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class BytePairEncoder:
    """Encode and decode with the vocabulary, merges and added tokens of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        self.definition = definition
        self._pieces: dict[str, array] = {}

    def __reduce__(self):
        return BytePairEncoder, (self.definition,)

    @cached_property
    def _tables(self):
        model, added = (d := json.loads(self.definition))["model"], d["added_tokens"]
        symbols = byte_symbols()
        spelled = {token: bytes(symbols[c] for c in token) for token in model["vocab"]}
        ids = {spelled[token]: i for token, i in model["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ranks = {(ids[spelled[a]], ids[spelled[b]]): rank for rank, (a, b) in enumerate(merges)}
        merged = [ids[spelled[a] + spelled[b]] for a, b in merges]
        strings = {i: s for s, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        specials = {t["content"]: t["id"] for t in added}
        marks = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        return [ids[bytes([b])] for b in range(256)], ranks, merged, strings, specials, marks, regex.compile(PIECES).findall, latin_1_pieces().findall

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge the bytes of one piece, lowest rank first and leftmost among equals."""
        first, ranks, merged = self._tables[:3]
        symbols, end = [first[b] for b in piece], len(piece)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        # A queue entry holds a rank and the place of its left symbol in one number.
        queue = [ranks[pair] * end + left for left, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, left = divmod(heapq.heappop(queue), end)
            right = after[left]
            if right == end or ranks.get((symbols[left], symbols[right])) != rank:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = merged[rank], None
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (found := ranks.get((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(queue, found * end + left)
            if left and (found := ranks.get((symbols[before[left]], symbols[left]))) is not None:
                heapq.heappush(queue, found * end + before[left])
        return [s for s in symbols if s is not None]

    def _encode_plain(self, text: str) -> bytes:
        known, found = self._pieces, []
        try:
            text.encode("latin-1")
            split = self._tables[7]
        except UnicodeEncodeError:
            split = self._tables[6]
        for piece in split(text):
            ids = known.get(piece)
            if ids is None:
                ids = array("I", self.encode_piece(piece.encode())).tobytes()
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> array:
        """Token ids of `text`.  Added tokens spelled out in the text become their own id."""
        specials, marks = self._tables[4:6]
        ids, start = [], 0
        for mark in marks.finditer(text) if marks else ():
            ids += [self._encode_plain(text[start:mark.start()]), array("I", [specials[mark.group()]]).tobytes()]
            start = mark.end()
        ids.append(self._encode_plain(text[start:] if start else text))
        return array("I", b"".join(ids))

    def decode(self, ids) -> str:
        """Concatenate the ids' strings; bytes that form no character become U+FFFD."""
        return b"".join(map(self._tables[3].__getitem__, ids)).decode("utf-8", "replace")


def load_encoder(spark: SparkSession, path: str) -> BytePairEncoder:
    """Read a tokenizer's JSON file from any store that Spark reads."""
    return BytePairEncoder(spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0])


def tokenize_documents(docs: DataFrame, encoder: BytePairEncoder, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """`id_col`, ``ids`` (array of token ids) and ``decoded`` text of every document.

    Whole texts are encoded; a null text counts as empty and has no ids.
    Repeated rows are encoded one by one, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p.slice(i, ROWS) for p in parts for i in range(0, p.num_rows, ROWS)):
            ids = [shared.value.encode(text.as_py() or "") for text in part.column(1)]
            ends = pa.array(accumulate(map(len, ids), initial=0), pa.int32())
            tokens = pa.array(np.frombuffer(b"".join(x.tobytes() for x in ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, tokens),
                 pa.array([shared.value.decode(x) for x in ids], pa.string())], ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, encoder: BytePairEncoder, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode and decode every document, and return digests of both in place of the values.

    Columns: `id_col`, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8), both in lower-case hex.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def digest(part: pa.RecordBatch) -> pa.RecordBatch:
        counts, encoded, decoded = [], [], []
        for text in part.column(1).to_pylist():
            ids = shared.value.encode(text or "")
            counts.append(len(ids))
            encoded.append(hashlib.sha256(little_endian(ids)).hexdigest())
            decoded.append(hashlib.sha256(shared.value.decode(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                           pa.array(decoded, pa.string())], ["id", "n", "ids", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (map_columns(rows, digest, f"id {kind}, n bigint, ids string, text string")
            .toDF(id_col, "n_tokens", "ids_sha256", "decoded_sha256"))


def little_endian(ids: array) -> bytes:
    import sys
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()
