"""Column expressions that pull values out of stored HTML pages.

The page layouts are flat, so regular expressions plus Spark's higher-order
array functions are enough; the one nested structure (a ``div`` that holds
other ``div`` elements) is closed by counting open and close tags in an
``aggregate``.  All of it runs on the JVM with no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip sees it: Unicode White_Space plus
# the four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# Named character references, as the standard library lists them.
NAMED_ENTITIES = {f"&{name};": chr(code) for name, code in {**name2codepoint, "apos": 0x27}.items()}
_NUMERIC_ENTITY = r"&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"
_NAMED_ENTITY = r"&[A-Za-z][A-Za-z0-9]{1,9};"
_SPLIT = "\u0001"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with `value` computed once per row, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def strip_tags(text: Column) -> Column:
    """Delete every substring from ``<`` to the next ``>``."""
    return F.regexp_replace(text, r"<[^>]*>", "")


def strip_outer_space(text: Column) -> Column:
    """Strip Unicode white space (newline, tab, U+00A0, U+3000, ...) at both ends."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def clean_markup(text: Column) -> Column:
    """Drop tags, strip outer white space, then delete every U+3000."""
    return F.regexp_replace(strip_outer_space(strip_tags(text)), "　", "")


def _decode_numeric(piece: Column) -> Column:
    """``&#NNN;`` or ``&#xHH;`` to its character, via the UTF-32 bytes of the code point."""
    body = F.regexp_extract(piece, r"^&#([xX]?)([0-9a-fA-F]+);$", 2)
    is_hex = F.regexp_extract(piece, r"^&#([xX]?)", 1) != ""
    code = F.when(is_hex, F.conv(body, 16, 10)).otherwise(body).cast("bigint")
    valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "utf-32")
    return F.when(valid, char).otherwise(F.lit("�"))


def decode_entities(text: Column) -> Column:
    """Decode numeric and named character references, each once, so ``&amp;lt;`` gives ``&lt;``."""
    return once(text, lambda t: F.when(F.instr(t, "&") > 0, _decode_references(t)).otherwise(t))


def _decode_references(text: Column) -> Column:
    marked = F.regexp_replace(text, f"({_NUMERIC_ENTITY}|{_NAMED_ENTITY})", f"{_SPLIT}$1{_SPLIT}")
    names = F.create_map(*[F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair])
    decoded = F.transform(F.split(marked, _SPLIT, -1), lambda p: (
        F.when(p.rlike(f"^{_NUMERIC_ENTITY}$"), _decode_numeric(p))
        .when(p.startswith("&"), F.coalesce(F.try_element_at(names, p), p))
        .otherwise(p)))
    return F.array_join(decoded, "")


def _class_word(word: str) -> str:
    """Pattern for a ``class`` attribute whose value holds `word` as one of its words."""
    return rf"""\bclass\s*=\s*(["'])(?:[^"']*\s)?{word}(?:\s[^"']*)?\1"""


def _class_exact(value: str) -> str:
    """Pattern for a ``class`` attribute equal to `value`."""
    return rf"""\bclass\s*=\s*(["']){value}\1"""


def element_inner(html: Column, tag: str, class_word: str) -> Column:
    """Inner markup of the first `tag` element whose class list holds `class_word`.

    Null when there is no such element.  Suits elements that do not nest
    inside themselves (``p``, ``h1``, ``h2``, ``dd``).
    """
    pattern = rf"(?is)<{tag}\b[^>]*{_class_word(class_word)}[^>]*>(.*?)</{tag}\s*>"
    return F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 2))


def element_text(html: Column, tag: str, class_word: str | None = None) -> Column:
    """Text of the first matching element: tags removed, entities decoded, not trimmed.

    Empty text or a missing element gives null.
    """
    if class_word is None:
        pattern = rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>"
        inner = F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))
    else:
        inner = element_inner(html, tag, class_word)
    return F.nullif(decode_entities(strip_tags(inner)), F.lit(""))


def div_block(html: Column, class_value: str, exact: bool = True) -> Column:
    """Outer markup of the first ``div`` with the given class, to its matching end tag.

    With ``exact`` the class attribute must equal `class_value`; otherwise it
    must hold it as one word.  Nested ``div`` elements are balanced by a
    running depth over the open and close tags; a page cut off before the end
    tag keeps everything to its end.  Null when there is no such ``div``.
    """
    attr = _class_exact(class_value) if exact else _class_word(class_value)
    return once(F.regexp_extract(html, rf"(?is)<div\b[^>]*{attr}[^>]*>.*", 0), lambda rest: F.when(rest != "", _first_div(rest)))


def _first_div(rest: Column) -> Column:
    """The ``div`` that `rest` starts with, to its matching end tag."""
    pieces = F.split(rest, r"(?i)(?=<div\b|</div\s*>)", -1)
    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"), F.lit(False).alias("done"))

    def step(acc, piece):
        opens = piece.rlike(r"(?i)^<div\b")
        closes = piece.rlike(r"(?i)^</div")
        depth = acc["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)
        close_len = F.length(F.regexp_extract(piece, r"(?i)^</div\s*>", 0))
        ends_here = closes & (depth == 0)
        length = acc["length"] + F.when(ends_here, close_len).otherwise(F.length(piece))
        return F.when(acc["done"], acc).otherwise(
            F.struct(depth.alias("depth"), length.alias("length"), ends_here.alias("done")))

    folded = F.aggregate(pieces, init, step)
    return F.substring(rest, F.lit(1), folded["length"])


def split_keep(text: Column, delimiter_pattern: str) -> Column:
    """Split `text` at each match of `delimiter_pattern`, keeping the matches as pieces.

    Like Python's ``re.split`` with a capturing group: empty pieces between
    adjacent delimiters and at either end are kept.
    """
    marked = F.regexp_replace(text, f"({delimiter_pattern})", f"{_SPLIT}$1{_SPLIT}")
    return F.split(marked, _SPLIT, -1)


def titled_sections(block: Column, titles: Sequence[str], heading_pattern: str) -> Column:
    """Fold the pieces of `block` into ``array<struct<title, body>>``.

    A piece containing any title (as a substring, body text included) makes
    the next piece that title's value; when several titles occur, the last in
    `titles` wins.  A piece used as a value is not tested, and a later value
    for the same title replaces the earlier one.  Values are cleaned with
    :func:`clean_markup`.  Sections come out in `titles` order.
    """
    pieces = split_keep(block, heading_pattern)
    n = len(titles)

    def title_index(piece: Column) -> Column:
        expr = None
        for i in reversed(range(n)):
            cond = F.instr(piece, titles[i]) > 0
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr.otherwise(F.lit(-1))

    init = F.struct(F.lit(-1).alias("pending"),
                    *[F.lit(None).cast("string").alias(f"s{i}") for i in range(n)])

    def step(acc, piece):
        pending = acc["pending"]
        return F.struct(
            F.when(pending >= 0, F.lit(-1)).otherwise(title_index(piece)).alias("pending"),
            *[F.when(pending == i, clean_markup(piece)).otherwise(acc[f"s{i}"]).alias(f"s{i}")
              for i in range(n)])

    found = once(F.aggregate(pieces, init, step), lambda folded: F.filter(
        F.array(*[F.struct(F.lit(titles[i]).alias("title"), folded[f"s{i}"].alias("body")) for i in range(n)]),
        lambda s: s["body"].isNotNull()))
    return F.when(pieces.isNotNull(), found)


def definition_value(block: Column, label: str) -> Column:
    """Cleaned text of the ``dd`` after the first ``dt`` whose whole text is `label`.

    White space between the ``dt`` and the ``dd`` is optional.  Tags are
    removed, entities decoded, then the value is cleaned like
    :func:`clean_markup`.  A missing label gives null.
    """
    tags = r"(?:<(?!/?d[td]\b)[^>]*>)*"
    pattern = rf"(?s)<dt\b[^>]*>{tags}{label}{tags}</dt\s*>\s*<dd\b[^>]*>(.*?)</dd\s*>"
    raw = F.when(block.rlike(pattern), F.regexp_extract(block, pattern, 1))
    return clean_markup(decode_entities(strip_tags(raw)))


def url_path(url: Column) -> Column:
    """The path of an absolute or site-relative URL (no scheme, host, query or fragment)."""
    no_host = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "")
    return F.regexp_replace(no_host, r"[?#].*$", "")


def posting_id(url: Column) -> Column:
    """Posting id from a URL path with ``/`` read as ``-``.

    The first ``digits-digits``, else the first ``word-digits`` (word: Unicode
    letters, numbers, ``_``; digits: 0-9), else null.
    """
    dashed = F.translate(url_path(url), "/", "-")
    return F.coalesce(F.regexp_substr(dashed, F.lit(r"[0-9]+-[0-9]+")),
                      F.regexp_substr(dashed, F.lit(r"[\p{L}\p{N}_]+-[0-9]+")))
