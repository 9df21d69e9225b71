"""Build metadata and plain-text conversion records from web responses.

Each response gives two derivative records in the WARC 1.1 format.  Both name
the response they were made from in ``WARC-Refers-To``, and carry its address
and payload digest, so they can be joined with the source archive later.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_columns

# Where content that no reader sees begins and ends, by element; the empty name stands for comments.
_HIDING = re.compile(r"<(script|style|template|noscript|svg)(?=[\s/>])|<!--", re.I)
_HIDING_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "svg")} | {"": re.compile("-->")}
_HIDING_TO_END = frozenset(("script", "style", ""))  # these hide the rest of the page if nothing ends them
# The rest of a tag after its name; what it has matched is never tried again, so broken tags cost no more than others.
_ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
_TAG_END = re.compile(_ATTRIBUTES)
_TAG = re.compile(r"<(/?[a-zA-Z][a-zA-Z0-9]*+)" + _ATTRIBUTES + r"|<[!?][^>]*+>")
# Elements that begin and end a line of their own.
_BLOCKS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())


class _Breaks(dict):
    """What stands for a tag in plain text, by the tag's name: a line break for block elements, else nothing."""

    def __missing__(self, name: str | None) -> str:
        text = "\n" if (name or "").strip("/").lower() in _BLOCKS else ""
        if len(self) < 10_000:
            self[name] = text
        return text


_BREAKS = _Breaks()
_TITLE, _TITLE_END = re.compile(r"<title(?=[\s>])", re.I), re.compile(r"</title\s*>", re.I)
_LINK = re.compile(r"<(?:a|link|img|iframe)\b[^<>]*?\s(?:href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\slang\s*=\s*[\"']?([A-Za-z-]+)", re.I)

_SCHEMA = ("key {key}, record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
           "content_type string, content_length bigint, block_digest string, source_digest string, source_headers string, "
           "block string, record string")


def without_hidden(page: str) -> str:
    """`page` with white space in place of scripts, styles, comments and other content that no reader sees.

    A self-closed svg is empty, and an unclosed template, noscript or svg hides nothing.
    Each part of the page is searched once for each kind of end, however broken it is.
    """
    parts, done, at, unclosed, last_tag = [], 0, 0, set(), page.rfind(">")
    while begin := _HIDING.search(page, at):
        at, name = begin.end(), (begin[1] or "").lower()
        if name:
            if at > last_tag:
                continue
            tag = _TAG_END.match(page, at)
            at = tag.end() if tag else page.find(">", at) + 1
        if name in unclosed or name == "svg" and page[at - 2] == "/":
            continue
        end = _HIDING_ENDS[name].search(page, at)
        if end is None and name not in _HIDING_TO_END:
            unclosed.add(name)
            continue
        parts.append(page[done:begin.start()])
        at = done = end.end() if end else len(page)
    return " ".join([*parts, page[done:]])


def plain_text(visible: str) -> str:
    """The readable text of a page without hidden content: a line for each block element, entities decoded once."""
    tags_end = visible.rfind(">") + 1  # no tag ends after this
    parts = _TAG.split(visible[:tags_end].replace("\n", " "))  # text and tag names by turns
    parts.append(visible[tags_end:].replace("\n", " "))
    parts[1:-1:2] = map(_BREAKS.__getitem__, parts[1:-1:2])
    lines = [" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n")]
    return "\n".join(filter(None, lines))


def page_title(visible: str) -> str | None:
    """The text of the first title element, or null."""
    if not (name := _TITLE.search(visible)) or (begin := visible.find(">", name.end()) + 1) == 0 \
            or not (end := _TITLE_END.search(visible, begin)):
        return None
    return " ".join(html.unescape(visible[begin:end.start()]).split())


def page_metadata(visible: str) -> dict:
    """Title, declared language and outgoing links, in page order, of a page without hidden content."""
    language = _LANGUAGE.search(visible)
    return {"title": page_title(visible),
            "language": language[1] if language else None,
            "links": [html.unescape(next(x for x in m.groups() if x is not None)) for m in _LINK.finditer(visible)]}


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC readers expect."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_id(*parts: str) -> str:
    """A record identifier that is the same in every run over the same source."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(parts))}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def derivatives(created: str, key, url: str | None, page: str | None, date: str | None = None, response_id: str | None = None,
                headers: str | None = None) -> Iterator[tuple]:
    """The metadata record and the conversion record of one response, as rows of :func:`build_derivatives`."""
    body, target = page or "", _one_line(url or "")
    payload, visible = body.encode("utf-8", "replace"), without_hidden(body)
    source_digest = digest(payload)
    source = response_id or record_id("response", str(key), target, source_digest)
    metadata = page_metadata(visible) | {"payload-length": len(payload), "response-date": date, "http-headers": headers}
    for kind, content_type, block in (("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
                                      ("conversion", "text/plain; charset=utf-8", plain_text(visible))):
        content = block.encode("utf-8", "replace")
        own, block_digest = record_id(kind, source), digest(content)
        fields = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Target-URI": target,
                  "WARC-Date": created, "WARC-Block-Digest": block_digest, "WARC-Source-Payload-Digest": source_digest,
                  "Content-Type": content_type, "Content-Length": len(content)}
        head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
        yield (key, kind, own, source, url, created, content_type, len(content), block_digest, source_digest, headers, block,
               f"WARC/1.1\r\n{head}\r\n{content.decode()}\r\n\r\n")


def build_derivatives(responses: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                      date_col: str | None = None, response_id_col: str | None = None,
                      headers_col: str | None = None, created: datetime | None = None) -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for every row of `responses`.

    Columns: `id_col`, ``record_type``, ``record_id``, ``refers_to`` (the
    response's own id, or one derived from its key, address and digest),
    ``target_uri``, ``warc_date`` (`created`, by default the time of the call, in UTC,
    the same for all records of a run), ``content_type``, ``content_length`` (bytes),
    ``block_digest``, ``source_digest`` (of the response's payload),
    ``source_headers``, ``block`` and ``record`` (the whole WARC record).

    The metadata block holds the page's title, language and links and the
    response's date and headers where their columns are named.

    A null page counts as empty and still gives both records; a null address is
    left out of the header.  Repeated rows give repeated records with equal
    ids.  Other columns are ignored.
    """
    written = (created or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    optional = [(F.col(c).cast("string") if c else F.lit(None).cast("string")) for c in (date_col, response_id_col, headers_col)]
    rows = responses.select(F.col(id_col).alias("key"), F.col(url_col), F.col(body_col), *optional).toDF(
        "key", "url", "page", "date", "response", "headers")

    def convert(part: pa.RecordBatch) -> pa.RecordBatch:
        made = [row for values in zip(*(c.to_pylist() for c in part.columns)) for row in derivatives(written, *values)]
        types = [part.column(0).type, *[pa.string()] * 6, pa.int64(), *[pa.string()] * 5]
        names = [x.split(" ")[0] for x in _SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)

    return map_columns(rows, convert, _SCHEMA.format(key=rows.schema["key"].dataType.simpleString())) \
        .withColumnRenamed("key", id_col)


def write_warc(records: DataFrame, path: str) -> None:
    """Store the ``record`` column as gzipped WARC files, one for each task, under the new folder `path`."""
    # The writer ends every record with the two empty lines that close it.
    records.select(F.regexp_replace("record", r"\r\n\r\n\z", "")).write.option("lineSep", "\r\n\r\n") \
        .option("compression", "gzip").text(path)
