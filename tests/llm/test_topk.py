"""Searches are compared with scores computed one by one."""

import random

from pyspark.sql import functions as F

from changelane.llm import topk


def brute_force(queries, candidates, k):
    out = {}
    for q, v in queries:
        scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in candidates if i != q]
        out[q] = [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_all_blocks_give_the_brute_force_answer(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-9, 9) for _ in range(10)]) for i in range(150)]
    rows += [(i, rows[i % 3][1]) for i in range(150, 190)]  # ties
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    odd = spark.createDataFrame([(None, [1] * 10), (500, None)], "id long, vector array<long>")
    queries = frame.where("id % 7 = 0")
    for block, step in ((20, 3), (1000, 16)):
        got = topk.top_k(queries, frame.union(odd), 6, query_block=block, candidate_block=block, dimension_block=step)
        found = {}
        for r in got.orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        assert found == brute_force([r for r in rows if r[0] % 7 == 0], rows, 6)


def test_few_candidates_and_none(spark):
    frame = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [0, 0])], "id long, vector array<long>")
    got = topk.top_k(frame, frame, 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 3), (1, 2, 3, 0), (2, 1, 1, 3), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert topk.top_k(frame.where("false"), frame, 5).count() == 0
    assert topk.top_k(frame, frame.where("false"), 5).count() == 0


def test_quantised_leaves_out_odd_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("-inf")]), (5, None), (6, [])]
    frame = spark.createDataFrame(rows, "i int, v array<float>")
    got = {r.i: r.q for r in frame.select("i", topk.quantised(F.col("v"), 64).alias("q")).collect()}
    assert got == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
