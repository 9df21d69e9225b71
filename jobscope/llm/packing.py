"""Pack tokenised documents into training sequences of one length, in their stored order.

The documents of a task follow each other as one stream of tokens, and the stream
is cut into sequences at document or sentence ends.  Dynamic programming over the
possible cuts finds those with the least padding plus penalties for documents cut
in two.  The best start for a sequence that ends at a given cut comes from a
monotone queue, so the work grows with the number of possible cuts alone.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.bpe import PIECES, BytePairEncoder, byte_symbols

LENGTH = 2048  # tokens in a sequence
CUT = 8  # a document cut at a sentence's end costs as much as this many tokens of padding
BROKEN = 24  # the same for a cut within a sentence
SHORT = 64  # the same for each sequence, so that few are short
UNBROKEN = 64  # tokens after which a sentence without an end may be cut
BUFFER = 1 << 20  # tokens that a task gathers before it packs them
LONG_WORD = 4_000  # characters; the fast library's time grows with the square of a word's length

_SENTENCE_ENDS = tuple(end.encode() for end in (".", "!", "?", "…", "。", "！", "？", "\n", ".\"", "!\"", "?\""))


class StreamEncoder:
    """Token ids of whole texts, and where their sentences end, by a tokenizer's JSON file."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self):
        return StreamEncoder, (self.definition,)

    @cached_property
    def _tables(self):
        tokenizer, symbols = json.loads(self.definition), byte_symbols()
        added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in added}
        encoding = tiktoken.Encoding("stream", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
        size = max([*ranks.values(), *added.values()]) + 1
        ends, spaces = np.zeros(size, bool), np.zeros(size, bool)
        for token, i in ranks.items():
            ends[i], spaces[i] = token.endswith(_SENTENCE_ENDS), token[:1].isspace()
        return encoding, ends, spaces

    @cached_property
    def _slow(self) -> BytePairEncoder:
        return BytePairEncoder(self.definition)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of `text`; added tokens spelled out in it become their own id."""
        if len(text) <= LONG_WORD or max(map(len, text.split(" "))) <= LONG_WORD:
            try:
                return self._tables[0].encode_to_numpy(text, allowed_special="all").astype(np.uint32)
            except ValueError:  # white space beyond the library's stack
                pass
        return np.asarray(self._slow.encode(text), np.uint32)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Places in `ids` after a sentence's last token."""
        _, ends, spaces = self._tables
        return np.flatnonzero(ends[ids[:-1]] & spaces[ids[1:]]) + 1


def possible_cuts(documents: np.ndarray, sentences: np.ndarray, unbroken: int = UNBROKEN) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut and what each cut costs: after documents (free), sentences and long stretches without either.

    `documents` holds the ends of all documents, `sentences` those of sentences.
    """
    cost = np.full(int(documents[-1]) + 1, -1)
    cost[sentences] = CUT
    cost[documents] = cost[0] = 0
    places = np.flatnonzero(cost >= 0)
    inner = np.maximum(0, (np.diff(places) - 1) // unbroken)  # cuts to add in each gap
    nth = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    cost[np.repeat(places[:-1], inner) + unbroken * nth] = BROKEN
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cheapest way to cut a stream into sequences: indices into `places`, the first and the last included.

    A sequence of `length` tokens or of a power of two needs no padding; any other
    is padded to `length`.  Neighbouring places are at most `length` apart.
    """
    exact: dict[int, list[int]] = {}  # cuts that lie a smaller power of two before each cut
    for power in range((length - 1).bit_length()):
        at = np.searchsorted(places, places - (1 << power))
        for j in np.flatnonzero(places[at] == places - (1 << power)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    place, cost = places.tolist(), costs.tolist()
    total, came = [0], [0]
    queue = deque([(place[0], place[0], 0)])  # (cost so far plus place, place, index), cheapest first
    for j in range(1, len(place)):
        end = place[j]
        while queue[0][1] < end - length:
            queue.popleft()
        best, start = queue[0][0] + length - end, queue[0][2]
        for i in exact.get(j, ()):
            if total[i] < best:
                best, start = total[i], i
        best += cost[j] + SHORT
        total.append(best)
        came.append(start)
        while queue and queue[-1][0] >= best + end:
            queue.pop()
        queue.append((best + end, end, j))
    chosen = [len(place) - 1]
    while chosen[-1]:
        chosen.append(came[chosen[-1]])
    return chosen[::-1]


class _Packer:
    """Packs the documents of one task as they come."""

    def __init__(self, encoder: StreamEncoder, length: int, end_id: int, task: int, kind: pa.DataType):
        self.encoder, self.length, self.end_id, self.kind = encoder, length, end_id, kind
        self.sequence = task << 40
        self.waiting: list[tuple] = []  # (document id, tokens left, place of the first one in its document, tokens of the document)
        self.tokens = 0

    def add(self, key, text: str | None) -> None:
        ids = np.append(self.encoder.encode(text or ""), np.uint32(self.end_id))
        self.waiting.append((key, ids, 0, len(ids)))
        self.tokens += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all finished sequences; the newest ones stay open until the `last` call."""
        keys, parts, skipped, sizes = zip(*self.waiting)
        stream, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        places, costs = possible_cuts(ends, self.encoder.sentence_ends(stream), min(UNBROKEN, self.length))
        cuts = places[choose_cuts(places, costs, self.length)]
        if not last:
            cuts = cuts[cuts <= max(0, len(stream) - 8 * self.length)]
        done = int(cuts[-1])
        starts = np.union1d(cuts[:-1], np.append(0, ends)[:-1])
        starts = starts[starts < done]
        document = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right") - 1
        begins = np.append(0, ends)[:-1] - np.array(skipped)
        stops = np.append(starts[1:], done) if len(starts) else starts
        tokens = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((np.append(starts, done) * 4).astype(np.int32)),
                                                                  pa.py_buffer(stream[:done].astype("<u4"))])
        columns = [pa.array([keys[d] for d in document.tolist()], self.kind), starts - begins[document], stops - starts,
                   np.array(sizes)[document], self.sequence + sequence, starts - cuts[sequence], tokens]
        self.sequence += len(cuts) - 1
        first = int(np.searchsorted(ends, done, "right"))
        self.waiting = list(self.waiting[first:])
        if self.waiting and done > (begin := int(ends[first]) - len(parts[first])):
            key, ids, skip, size = self.waiting[0]
            self.waiting[0] = key, ids[done - begin:], skip + done - begin, size
        self.tokens = len(stream) - done
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                          ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])


def pack_documents(docs: DataFrame, encoder: StreamEncoder, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, end_id: int = 1, buffer: int = BUFFER) -> DataFrame:
    """Cut all documents into sequences of at most `length` tokens with little padding.

    A document is its text's tokens and `end_id`; null and empty texts are `end_id`
    alone.  Returns one row per piece of a document: `id_col`, ``start`` (its
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``tokens`` (its ids, as little-endian
    unsigned 32-bit integers).  Every token lies in one piece, and the pieces of a
    sequence follow each other without a gap.

    Documents are packed where they are read, in stored order, so nothing is
    shuffled and a task that is run again gives the same sequences.  Rows that share
    an id are documents of their own.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for part in parts:
            packer = packer or _Packer(shared.value, length, end_id, TaskContext.get().partitionId(), part.column(0).type)
            for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                packer.add(key, text.as_py())
                if packer.tokens >= buffer:
                    yield packer.pack(last=False)
        if packer and packer.waiting:
            yield packer.pack(last=True)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
                                 "tokens binary").withColumnRenamed("id", id_col)
