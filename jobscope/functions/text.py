"""Column expressions for Japanese/Latin text: tokens, index terms, widths.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no row reaches a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in analyser: maximal runs of Han characters; of Katakana characters
# and the prolonged sound mark; of Latin letters, decimal digits of any
# script and "_".  Every run counts as a noun.
TOKEN_PATTERN = r"\p{IsHan}+|[\p{IsKatakana}ー]+|[\p{IsLatin}\p{Nd}_]+"

# Index terms: runs of two or more Unicode letters, numbers or "_", taken
# from the lower-cased, space-joined tokens.  One-character tokens and
# symbol-only tokens such as "C++" disappear; "Node.js" gives two terms.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Characters of any token: a run of them holds tokens written together.
TOGETHER_PATTERN = r"[\p{IsHan}\p{IsKatakana}ー\p{IsLatin}\p{Nd}_]+"

# Full-width ASCII forms U+FF01..U+FF5E and their ASCII counterparts
# U+0021..U+007E, in code-point order.
FULL_WIDTH_ASCII = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH_ASCII = "".join(chr(c) for c in range(0x21, 0x7F))

# Full-width and ASCII decimal digits.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _escape_regex_literal(word: str) -> str:
    """Escape a word for use as a literal inside a Java regular expression."""
    return "".join("\\" + ch if not ch.isalnum() and ord(ch) < 128 else ch for ch in word)


def normalize_dictionary(words: Iterable[str | None]) -> list[str]:
    """Dictionary words stripped of outer white space, deduplicated, longest first.

    Case and width are kept: a lower-case or full-width variant is its own
    word.  Ties in length are broken by code point so the pattern is stable.
    """
    cleaned = {w.strip() for w in words if w is not None}
    cleaned.discard("")
    return sorted(cleaned, key=lambda w: (-len(w), w))


def _longest_of(words: Sequence[str], depth: int = 4) -> str:
    """A pattern for the longest of `words` (sorted by code point) that a text goes on with.

    Words are told apart by their first `depth` characters, and characters by
    halving their range, so that a text isn't compared with every word at every
    place.
    """
    if len(words) <= 8 or depth == 0:
        return "|".join(_escape_regex_literal(w) for w in sorted(words, key=len, reverse=True))
    branches = [(first, _longest_of([w[1:] for w in same], depth - 1))
                for first, same in groupby(filter(None, words), key=lambda w: w[0])]

    def choice(some: list[tuple[str, str]]) -> str:
        if len(some) == 1:
            return f"{_escape_regex_literal(some[0][0])}(?:{some[0][1]})"
        low, high = some[:len(some) // 2], some[len(some) // 2:]
        return f"(?=[\\x{{{ord(low[0][0]):x}}}-\\x{{{ord(low[-1][0]):x}}}])(?:{choice(low)})|{choice(high)}"

    return choice(branches) + ("|" if "" in words else "")


def token_pattern(dictionary: Iterable[str] = ()) -> str:
    """The tokeniser pattern; dictionary words, longest first, win at each point."""
    words = normalize_dictionary(dictionary)
    return f"{_longest_of(sorted(words))}|{TOKEN_PATTERN}" if words else TOKEN_PATTERN


def tokenize(text: Column, dictionary: Iterable[str] = ()) -> Column:
    """Noun tokens of `text`, left to right; null stays null."""
    return F.regexp_extract_all(text, F.lit(token_pattern(dictionary)), 0)


def compounds(text: Column) -> Column:
    """Every two successive tokens of `text` with no character between them, joined; null gives an empty array."""
    together = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOGETHER_PATTERN), 0)
    tokens = F.transform(together, lambda run: F.regexp_extract_all(run, F.lit(TOKEN_PATTERN), 0))
    return F.flatten(F.transform(tokens, lambda t: F.zip_with(
        F.slice(t, F.lit(1), F.size(t) - 1), F.slice(t, F.lit(2), F.size(t) - 1), lambda a, b: F.concat(a, b))))


def index_terms(tokens: Column) -> Column:
    """Index terms of a token array: join with spaces, lower-case, re-split.

    A null token array is an empty document and gives an empty array.
    """
    joined = F.lower(F.array_join(F.coalesce(tokens, F.array().cast("array<string>")), " "))
    return F.regexp_extract_all(joined, F.lit(TERM_PATTERN), 0)


def text_terms(text: Column) -> Column:
    """Index terms taken straight from raw text (no noun analysis first)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)


def normalize_width(text: Column) -> Column:
    """Map full-width ASCII forms (U+FF01..U+FF5E) to ASCII; all else unchanged."""
    return F.translate(text, FULL_WIDTH_ASCII, HALF_WIDTH_ASCII)


def ascii_digits(text: Column) -> Column:
    """Map full-width digits to ASCII digits."""
    return F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def is_supplied(text: Column) -> Column:
    """A query field counts as supplied when it is neither null nor ''."""
    return text.isNotNull() & (text != F.lit(""))
