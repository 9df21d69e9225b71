"""Tokenising with user dictionaries of any size."""

import random

from pyspark.sql import functions as F

from jobscope.functions import text as tx


def test_same_tokens_as_trying_every_word(spark):
    rng = random.Random(5)
    letters = "ab漢字カー.+ \\]-^🚀"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(600)]
    texts = ["".join(rng.choices(letters + "xyz、", k=rng.randint(0, 80))) for _ in range(300)] + [None, ""]
    for chosen in (words, words[:30], ["a", "ab", "abb"], [" ", ""]):
        cleaned = tx.normalize_dictionary(chosen)
        every_word = "|".join(["\\Q" + w + "\\E" for w in cleaned] + [tx.TOKEN_PATTERN])
        rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
            tx.tokenize(F.col("text"), chosen).alias("found"),
            F.regexp_extract_all("text", F.lit(every_word), 0).alias("expected")).collect()
        assert [r.found for r in rows] == [r.expected for r in rows]


def test_dictionary_of_300_000_words(spark):
    rng = random.Random(6)
    kanji = [chr(c) for c in range(0x4E00, 0x6E00)]
    words = sorted({"".join(rng.choices(kanji, k=rng.randint(2, 6))) for _ in range(300_000)})
    used = rng.sample([w for w in words if len(w) == 6], 2_000)
    texts = spark.createDataFrame([("、".join(used),)], "text string")
    assert texts.select(tx.tokenize(F.col("text"), words).alias("t")).first().t == used
