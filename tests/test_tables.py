"""Merged tables equal a merge by hand, and buckets that a merge doesn't touch keep their files."""

import os
import random
import tempfile

from pyspark.sql import functions as F
from changelane.sources.tables import Warehouse
from tests.compare import diff

SCHEMA = "k long, v string"


def files(table):
    return set(table.inputFiles())


def test_merges_write_touched_buckets_only(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    rng = random.Random(1)
    want = {k: "first" for k in range(100)}
    by_tens = F.floor(F.col("k") / 10)
    wh.write_table(spark.createDataFrame(list(want.items()), SCHEMA), "t")
    for step in range(4):
        before = files(wh.table("t"))
        batch = {rng.randint(95, 120 + step): f"step {step}" for _ in range(8)}
        want |= batch
        merged = wh.merge_by_key(spark.createDataFrame(list(batch.items()), SCHEMA), "t", "k", by_tens)
        assert {r.k: r.v for r in merged.collect()} == want and merged.count() == len(want)
        if step:
            assert len(before & files(merged)) >= 9
    # A full write replaces the buckets, and the next merge starts from it.
    wh.write_table(spark.createDataFrame([(1, "x")], SCHEMA), "t")
    assert wh.table("t").count() == 1
    assert wh.merge_by_key(spark.createDataFrame([(2, "y")], SCHEMA), "t", "k", by_tens).count() == 2


def test_a_merged_batch_is_stored_once(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    frame = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    wh.write_table(frame((1, "a"), (2, "b"), (None, "c")), "t")
    for _ in range(2):
        merged = wh.merge_by_key(frame((2, "new"), (3, "d")), "t", "k", F.col("k"))
        assert sorted((r.v for r in merged.collect())) == ["a", "c", "d", "new"]
    assert wh.merge_by_key(frame(), "t", "k", F.col("k")).count() == 4
    assert set(os.listdir(root)) == {"t", "t__buckets"}


def test_rows_of_keys_can_go_and_null_is_a_key(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    frame = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    wh.replace_by_key(frame((1, "a"), (1, "b"), (None, "c"), (2, "d")), "t", "k", frame().select("k"))
    wh.replace_by_key(frame((None, "e")), "t", "k", frame((1, ""), (None, "")).select("k"))
    assert sorted((r.v for r in wh.table("t").collect())) == ["d", "e"]


def test_the_first_merge_writes_a_table_once(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    wh.merge_by_key(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), "t", "k")
    assert os.listdir(root) == ["t"] and wh.table("t").count() == 2
