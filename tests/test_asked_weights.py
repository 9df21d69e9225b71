"""Searches work out the weights of their own terms, and stored steps leave no shuffle files."""

from __future__ import annotations

import time

import pytest
from jobscope.session import materialize


def _rows(weights):
    return {(r.field, r.term, r.pos): r.weight for r in weights.collect()}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    java = spark._jvm.scala.jdk.javaapi.CollectionConverters

    def files():
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f.getName() for f in java.asJava(manager.getAllFiles()) if f.getName().startswith("shuffle_")}

    before = files()
    materialize(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 10  # they are deleted in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
