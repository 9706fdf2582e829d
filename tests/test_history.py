"""Replay removal and SCD2 validity, including the split of hot keys."""

import random

from pyspark.sql import functions as F

from changelane.functions.time import OPEN_END_MICROS
from changelane.operators.history import dedup_replays, scd2_validity
from changelane.operators.mapping import ColumnSpec
from changelane.operators.skew import SEGMENT, cuts, in_segments
from changelane.operators.temporal import next_event
from changelane.plans.staging import staging_model
from tests.compare import spark_rows

SCHEMA = "_offset string, k string, v string, _updated_micros string"


def test_replay_under_another_key_keeps_later_update(spark):
    rows = [("1", "a", "x", "10"), ("1", "b", "y", "20"), ("2", "a", "z", "15"), ("2", "a", "z", "15")]
    out = dedup_replays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["_offset"], r["k"]) for r in out) == [("1", "b"), ("2", "a")]


def test_offsets_compare_as_numbers(spark):
    rows = [("9", "a", "x", "100"), ("10", "a", "y", "100"), ("10", "a", "y", "99")]
    out = dedup_replays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["_offset"], r["_updated_micros"]) for r in out) == [("10", "100"), ("9", "100")]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "o long, k string, u long")


def test_tied_update_times_give_empty_interval(spark):
    v = scd2_validity(_versions(spark, [(9, "j", 5), (10, "j", 5), (3, None, 1), (4, None, 2)]), "k", "u", "o")
    got = {r["o"]: (r["row_valid_from"], r["row_valid_to"], r["row_is_active"]) for r in v.collect()}
    assert got[9] == (5, 5, 0)
    assert got[10] == (5, OPEN_END_MICROS, 1)
    assert got[3] == (1, 2, 0) and got[4] == (2, OPEN_END_MICROS, 1)


def test_intervals_tile_time_with_one_active_row(spark):
    rows = [(i, f"k{i % 7}", (i * 37) % 50) for i in range(200)]
    v = scd2_validity(_versions(spark, rows), "k", "u", "o")
    bad = (
        v.groupBy("k")
        .agg(F.sum("row_is_active").alias("active"), F.min("row_valid_from").alias("lo"),
             F.sum(F.col("row_valid_to") - F.col("row_valid_from")).alias("span"))
        .where((F.col("active") != 1) | (F.col("lo") + F.col("span") != F.lit(OPEN_END_MICROS)))
    )
    assert bad.count() == 0


def test_hot_key_split_gives_the_same_intervals(spark):
    # One key holds most rows; a tiny group limit forces the split path.
    rows = [(i, "hot" if i % 5 else f"k{i}", (i * 7919) % 997) for i in range(600)]
    rows += [(1000 + i, None, i % 3) for i in range(40)]
    df = _versions(spark, rows)
    plain = spark_rows(scd2_validity(df, "k", "u", "o"))
    split = spark_rows(scd2_validity(df, "k", "u", "o", max_group_rows=16))
    assert plain == split


def test_next_event_is_strict_and_split_safe(spark):
    starts = spark.createDataFrame(
        [("s1", "c", 10), ("s2", "c", 20), ("s3", "c", 50), ("s4", None, 1)] +
        [(f"h{i}", "hot", i * 3) for i in range(300)],
        "id string, c string, t long",
    )
    ends = spark.createDataFrame(
        [("c", 20, "e1"), ("c", 30, "e0"), ("c", 30, "e2")] + [("hot", i * 5, f"x{i}") for i in range(200)],
        "c string, t long, eid string",
    )
    got = {r["id"]: (r["_next_at"], r["_next_eid"]) for r in next_event(starts, ends, "c", "t", "t", ["eid"]).collect()}
    assert got["s1"] == (20, "e1")       # strictly later
    assert got["s2"] == (30, "e0")       # ties go to the smallest payload
    assert "s3" not in got and "s4" not in got
    split = next_event(starts, ends, "c", "t", "t", ["eid"], max_group_rows=8)
    assert spark_rows(split) == spark_rows(next_event(starts, ends, "c", "t", "t", ["eid"]))
    # brute force for the hot key
    for i in range(300):
        later = [j * 5 for j in range(200) if j * 5 > i * 3]
        want = (min(later), f"x{min(later) // 5}") if later else None
        assert got.get(f"h{i}") == want


def test_next_event_finds_ends_beyond_ranges_without_any(spark):
    starts = spark.createDataFrame([("k", t) for t in range(100)], "c string, t long")
    ends = spark.createDataFrame([("k", t, t) for t in range(1000, 1020)], "c string, t long, eid long")
    for limit in (8, 30, 1000):
        got = next_event(starts, ends, "c", "t", "t", ["eid"], max_group_rows=limit).collect()
        assert sorted((r["t"], r["_next_eid"]) for r in got) == [(t, 1000) for t in range(100)]


def test_segments_hold_equally_many_rows_whatever_their_times(spark):
    # One outlying time, many equal times and a NULL key.
    times = [*range(900), 10**15] + [5] * 300
    rows = [(i, "k" if i % 3 else None, t) for i, t in enumerate(times)]
    df = _versions(spark, rows)
    place = F.struct("u", "o")
    found = in_segments(df, cuts(df, "k", place, 16), "k", place)
    sizes = [r["count"] for r in found.groupBy("k", SEGMENT).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) == 16
    got = {r["o"]: r["row_valid_to"] for r in scd2_validity(df, "k", "u", "o", max_group_rows=16).collect()}
    for key in ("k", None):
        own = sorted((u, o) for o, k, u in rows if k == key)
        assert [got[o] for _, o in own] == [u for u, _ in own[1:]] + [OPEN_END_MICROS]


def test_next_event_equals_brute_force_for_any_segment_size(spark):
    rng = random.Random(4)
    starts = [(i, rng.choice("aaab"), rng.choice([5, rng.randint(0, 400)])) for i in range(300)] + [(900, None, 1), (901, "a", None)]
    ends = [(rng.choice("aaac"), rng.choice([7, rng.randint(0, 400)]), rng.choice([None, *range(9)])) for _ in range(300)] + [("a", 10**15, 1), (None, 500, 1)]
    want = {}
    for i, k, t in starts:
        later = [(e, p is not None, p or 0) for c, e, p in ends if k is not None and c == k and t is not None and e > t]
        if later:
            e, known, p = min(later)
            want[i] = (e, p if known else None)
    s, e = spark.createDataFrame(starts, "id int, c string, t long"), spark.createDataFrame(ends, "c string, t long, p int")
    for rows in (2, 16, 100, 10**6):
        got = next_event(s, e, "c", "t", "t", ["p"], max_group_rows=rows).collect()
        assert {r["id"]: (r["_next_at"], r["_next_p"]) for r in got} == want and len(got) == len(want), rows


def test_staging_shuffles_whole_rows_once(spark):
    """Made-up changes with replays, copies and moved offsets equal a plain reading, and one exchange alone carries all columns."""
    rng = random.Random(6)
    rows = [(str(rng.randint(1, 90)), rng.choice(["a", "b", "c", None]), str(t), str(t)) for t in rng.sample(range(1000), 300)]
    rows += rows[::7]
    log = spark.createDataFrame(rows, SCHEMA)
    specs = [ColumnSpec("_offset", "offset", "NUMBER", 1), ColumnSpec("k", "id", "VARCHAR", 2), ColumnSpec("v", "v", "VARCHAR", 3)]
    last = {}
    for o, k, v, u in rows:
        last[o] = max(last.get(o, (-1,)), (int(u), int(o), k, v), key=lambda x: x[0])
    want = set()
    for key in ("a", "b", "c", None):
        own = sorted(x[:2] + x[3:] for x in last.values() if x[2] == key)
        ends = [x[0] for x in own[1:]] + [OPEN_END_MICROS]
        want |= {(o, key, v, u, end, int(end == OPEN_END_MICROS)) for (u, o, v), end in zip(own, ends, strict=True)}
    for limit in (16, 10**6):
        staged = staging_model(log, specs, "k", max_group_rows=limit)
        got = [tuple(r) for r in staged.collect()]
        assert set(got) == want and len(got) == len(want)
    plan = staging_model(log, specs, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 4
