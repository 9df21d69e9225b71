"""Salary range parsing: "500万円～800万円" gives 500 and 800 (units of 10,000 yen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.functions.text import ascii_digits

# The text must start with: digits, 万円, FULLWIDTH TILDE (U+FF5E), digits, 万円.
# Anything else -- a 年収 prefix, thousands commas, WAVE DASH (U+301C),
# 応相談 -- does not parse.  Text after the match is ignored.
SALARY_PATTERN = r"^([0-9]+)万円～([0-9]+)万円"


def salary_range(text: Column) -> Column:
    """``struct<salary_from int, salary_to int, error boolean>`` from salary text.

    Full-width digits are mapped to ASCII first.  A null text gives nulls and
    ``error = false``; a text that does not parse gives nulls and
    ``error = true``.  A reversed range is kept as written.
    """
    t = ascii_digits(text)
    matched = t.rlike(SALARY_PATTERN)
    lo = F.when(matched, F.regexp_extract(t, SALARY_PATTERN, 1).try_cast("int"))
    hi = F.when(matched, F.regexp_extract(t, SALARY_PATTERN, 2).try_cast("int"))
    ok = lo.isNotNull() & hi.isNotNull()
    return F.struct(
        F.when(ok, lo).alias("salary_from"),
        F.when(ok, hi).alias("salary_to"),
        (text.isNotNull() & ~F.coalesce(ok, F.lit(False))).alias("error"),
    )
