"""Vector search against brute force, and derivative records read back by their fields."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import random
import time
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobscope.llm import top_k as vector_search
from jobscope.llm.top_k import top_k
from jobscope.llm.warc import build_derivatives, derivatives, page_metadata, plain_text, without_hidden, write_warc


@pytest.mark.parametrize("sizes", [{}, {"QUERY_BLOCK": 16, "CANDIDATE_BLOCK": 24, "GROUP": 3, "BAND": 2, "TASKS": 5}])
def test_top_k_equals_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():  # many small blocks, several of them in one task
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(8)]
    vectors = [[c + rng.gauss(0, 0.1) for c in rng.choice(centres)] for _ in range(500)]
    vectors += [None, [], [1.0, None], [math.nan] * 40, [math.inf] * 40, [0.0] * 40, [1.0, 2.0], [2.0, 1.0], *[vectors[0]] * 30]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id bigint, embedding array<double>, ids string, part int").repartition(3)
    good = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in good if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    got = [tuple(r) for r in top_k(table, F.col("vec_id") % 5 == 0).collect()]
    assert sorted(got) == sorted(expected)


def test_derivatives_refer_to_their_response(spark, tmp_path):
    page = ('<html lang="en"><head><title>A &amp; B</title><script>var x = "<p>no</p>";</script></head>'
            '<body><h1>Caf&eacute;</h1><p>one <b>two</b> &#38;lt;</p><a href="/next?a=1&amp;b=2">next</a></body></html>')
    # Made-up responses; the second has neither page nor address.
    pages = spark.createDataFrame([(1, "http://a.example/", page, "<urn:uuid:1>"), (2, None, None, None)],
                                  "page_id bigint, url string, html string, response string")
    records = build_derivatives(pages, response_id_col="response",
                                created=datetime(2026, 5, 4, 3, 2, 1, tzinfo=timezone.utc))
    rows = {(r.page_id, r.record_type): r for r in records.collect()}
    assert len(rows) == 4
    text, meta = rows[1, "conversion"], rows[1, "metadata"]
    assert text.block == "A & B\nCafé\none two &lt;\nnext"
    assert text.refers_to == meta.refers_to == "<urn:uuid:1>" and text.record_id != meta.record_id
    assert json.loads(meta.block)["links"] == ["/next?a=1&b=2"] and json.loads(meta.block)["language"] == "en"
    assert text.source_digest == "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    assert text.content_length == len(text.block.encode())
    assert rows[2, "conversion"].block == "" and rows[2, "conversion"].refers_to.startswith("<urn:uuid:")
    write_warc(records, str(tmp_path / "warc"))
    stored = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    refers, found = 0, 0
    while stored:  # each record ends where its length says, with two empty lines after it
        head, _, rest = stored.partition(b"\r\n\r\n")
        version, *fields = head.decode().split("\r\n")
        fields = dict(f.split(": ", 1) for f in fields)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2026-05-04T03:02:01Z"
        block, stored = rest[:int(fields["Content-Length"])], rest[int(fields["Content-Length"]):]
        assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert stored[:4] == b"\r\n\r\n"
        found, refers, stored = found + 1, refers + (fields["WARC-Refers-To"] == "<urn:uuid:1>"), stored[4:]
    assert (found, refers) == (4, 2)


@pytest.mark.parametrize("part", ["<title>", "<script ", "<!x ", "<html ", "<svg ", "<template>", "<noscript>x", "<a '\"", "<!--", "<a href "])
def test_broken_pages_take_seconds(part):
    for page in (part * (5_000_000 // len(part)), part * (5_000_000 // len(part)) + ">"):
        start = time.perf_counter()
        assert len(list(derivatives("2026-01-01T00:00:00Z", 1, None, page))) == 2
        assert time.perf_counter() - start < 20


def test_only_hidden_content_is_left_out_of_a_page():
    link = '<p>read on <a href="/more">more</a></p>'
    for before in ('<svg width="1"/>', '<svg title="a > b" />', '<svg-icon name="x"></svg-icon>', "<template-x>", "<svg>", "<noscript>", "<template>",
                   "<svg>drawn</svg>", "<svg/><svg>drawn</svg>", "<script>a < b</script>", "<!-- <svg> -->", "<svg><style>a</style>"):
        page = without_hidden(f"<p>start</p>{before}{link}")
        assert plain_text(page) == "start\nread on more", before
        assert page_metadata(page)["links"] == ["/more"], before
    assert plain_text(without_hidden("<p>start</p> <!-- never closed")) == "start"
    for before in ("<script>", "<STYLE type='text/css'>", "<!--"):
        assert plain_text(without_hidden(f"<p>start</p>{before}{link}")) == "start", before
