"""Corpus jobs over a folder of stored tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (bpe, exact_dedup, mixing, ngram_join, packing, personal_data, quality, secret_scan, top_k,
                          toxicity, warc)
from jobscope.llm.common import held_out


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _scored(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def _spans(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with rules learnt from the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    return _scored(quality.score_documents(docs, quality.train(docs, _table(spark, tables_dir, "labels"))))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_k.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary in the folder TOKENIZER_DIR, and decode it again."""
    encoder = bpe.load_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.token_digests(_table(spark, tables_dir, "documents"), encoder)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learnt from the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    return _scored(toxicity.score_documents(docs, toxicity.train(docs, _table(spark, tables_dir, "labels"))))


def locate_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of what has a known form, and of revealing words."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("by_form", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    terms = F.transform("revealing", lambda s: F.struct(F.lit(personal_data.TERM).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *map(count, personal_data.KINDS), _digest(_spans(F.col("by_form"))).alias("base_sha256"),
                        _spans(F.concat("by_form", terms)).alias("spans"))


def page_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text conversion records of every stored web page."""
    return warc.build_derivatives(_table(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by sharing 90 % of their runs of three words."""
    return ngram_join.similar_texts(_table(spark, tables_dir, "documents"), words=3, percent=90)


def locate_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and places by rule."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        _digest(_spans(F.filter("spans", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
                        _spans(F.col("spans")).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2 and 3 over the sources takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens, with a checksum of every piece."""
    definition = bpe.load_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).definition
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), packing.StreamEncoder(definition))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
