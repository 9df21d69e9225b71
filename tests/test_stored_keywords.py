"""Keywords that look like numbers or dates stay text when a partitioned table is read back."""

from __future__ import annotations

import pytest

from jobscope.functions.html import decode_entities, definition_value


def test_entities_are_decoded_once(spark):
    # Made-up values.
    rows = [("&euro;5 caf&eacute;", "€5 café"), ("&#38;lt; &amp;lt;", "&lt; &lt;"), ("&unknown; & &#x41;&#0;", "&unknown; & A�"), ("R&D", "R&D")]
    table = spark.createDataFrame(rows, "raw string, text string")
    assert [r[0] for r in table.select(decode_entities(table.raw)).collect()] == [t for _, t in rows]


def test_label_inside_markup(spark):
    table = spark.createDataFrame([("<dl><dt>x</dt><dd>no</dd><dt><span>勤務地</span></dt> <dd>東京</dd></dl>",)], "block string")
    assert table.select(definition_value(table.block, "勤務地")).first()[0] == "東京"
