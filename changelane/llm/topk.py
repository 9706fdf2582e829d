"""Exact top-k inner-product search over whole tables, by branch and bound on blocks of dimensions.

Queries and candidates are dealt into blocks, and every query block meets
every candidate block in a task of its own.  There the candidates lie in
vertical layout, one row per dimension.  A query adds up its products
dimension block by dimension block; after each one, candidates whose partial
sum plus the most that the remaining mass of both vectors can add (the
Cauchy-Schwarz bound) stays below the query's k-th best score are dropped, and
the survivors are compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null where the vector or a component is null or not finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, odd), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, short ones padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, step: int) -> Iterator[pd.DataFrame]:
    width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
    wanted, ids = _matrix(queries["vector"], width), candidates["id"].to_numpy()
    by_dimension = np.ascontiguousarray(_matrix(candidates["vector"], width).T)
    cuts = list(range(0, width, step))
    rest = {c: np.sqrt((by_dimension[c:] ** 2).sum(axis=0)) for c in cuts[1:]}
    probe = slice(0, min(len(ids), 16 * k))
    for own, query in zip(queries["id"].to_numpy(), wanted, strict=True):
        first = np.sort((query @ by_dimension[:, probe])[ids[probe] != own])
        floor = first[-k] if len(first) >= k else -np.inf
        alive, partial = np.flatnonzero(ids != own), None
        for cut in cuts:
            part = slice(cut, cut + step)
            block = by_dimension[part] if len(alive) == len(ids) else by_dimension[part][:, alive]
            partial = query[part] @ block + (0 if partial is None else partial)
            if cut + step < width:
                most = partial + np.sqrt((query[cut + step :] ** 2).sum()) * rest[cut + step][alive]
                keep = most >= floor - 1  # a whole score is at least 1 apart, rounding is not
                alive, partial = alive[keep], partial[keep]
        best = _best(partial, ids[alive], k)
        yield pd.DataFrame({"query_id": own, "vec_id": ids[alive][best], "score": partial[best].astype(np.int64)})


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_block: int = 2_048,
    candidate_block: int = 8_192,
    dimension_block: int = 16,
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all candidates.

    Both inputs have columns ``id`` and ``vector``, an array of whole numbers
    whose products sum to less than 2**53.  Candidates with the query's own id
    are left out, ties go to the smaller id, and a query with fewer than k
    candidates gets them all.  Rows without id or vector take no part; a vector
    shorter than others counts as padded with zeros.  Repeated rows count each.
    """
    queries = queries.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    candidates = candidates.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    across = max(1, -(-queries.count() // query_block))
    down = max(1, -(-candidates.count() // candidate_block))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    left = queries.select("id", "vector", deal(across).alias("q"), every(down).alias("c"))
    right = candidates.select("id", "vector", every(across).alias("q"), deal(down).alias("c"))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = list(_search(own, others, k, dimension_block)) if len(own) and len(others) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
