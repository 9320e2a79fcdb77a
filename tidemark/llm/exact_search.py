"""The exact nearest vectors of many queries, by a uniform threshold in three phases.

The components are cut into slices. A score is the sum of one inner product per
slice, so each query has as many score lists as there are slices.

1. Each task gathers the top of its score lists and scores what stands there. The
   k-th best of these scores over all tasks is a safe cutoff: the true k-th score
   is not lower.
2. A vector that reaches the cutoff must have its share of it, the cutoff over the
   number of slices, on one list at least. Each task collects those entries.
3. Their scores are added up over all slices, and the k best are ranked.

Queries and vectors are dealt to blocks, and each pair of blocks is a task of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import stored
from tidemark.llm.vectors import matrix, whole_vectors

#: Slices that the components are cut into.
SLICES = 2
#: Most vectors, and most queries, of a block.
BLOCK = 1 << 16
#: Scores that a task holds at once, about.
HELD = 1 << 22
#: Scores beyond this, which the type long holds, stop there.
LONG = (1 << 63) - 1

_GATHERED = pa.schema([("query_id", pa.int64()), ("scores", pa.list_(pa.int64()))])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _score_lists(queries: pa.Table, vectors: pa.Table, width: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Some queries at a time, and a matrix (query, vector) of partial scores for each slice.

    Numbers are floats that hold every sum exactly, or Python integers where none do.
    A query's own vector scores minus infinity.
    """
    asked, given = matrix(queries["x"], width), matrix(vectors["x"], width)
    largest = width * max(map(abs, (int(asked.min(initial=0)), int(asked.max(initial=0))))) * max(
        map(abs, (int(given.min(initial=0)), int(given.max(initial=0)))))
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else object
    asked, given = asked.astype(kind), given.astype(kind)
    _, own_query, own_vector = np.intersect1d(queries["vec_id"], vectors["vec_id"], return_indices=True)
    edges = [width * k // SLICES for k in range(SLICES + 1)]
    step = max(1, HELD // max(1, len(given)))
    for begin in range(0, len(asked), step):
        some = slice(begin, min(begin + step, len(asked)))
        lists = [asked[some, a:b] @ given[:, a:b].T for a, b in zip(edges, edges[1:])]
        own = (own_query >= some.start) & (own_query < some.stop)
        for scores in lists:
            scores[own_query[own] - begin, own_vector[own]] = -np.inf
        yield some, lists


def _gather(k: int, width: int):
    """Phase 1: the ``k`` best scores among the tops of a task's lists, for each query."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, gathered = queries["vec_id"].to_numpy(), []
        if len(ids) and vectors.num_rows:
            top = min(k + 1, vectors.num_rows)
            for some, lists in _score_lists(queries, vectors, width):
                places = np.sort(np.hstack([np.argpartition(-scores, top - 1, axis=1)[:, :top] for scores in lists]))
                scores = sum(np.take_along_axis(part, places, 1) for part in lists)
                scores[:, 1:][places[:, 1:] == places[:, :-1]] = -np.inf  # on several lists
                best = -np.sort(-scores, axis=1)[:, :k]
                gathered += [[min(int(s), LONG) for s in row if s >= -LONG] for row in best.tolist()]
        return pa.Table.from_arrays([pa.array(ids[:len(gathered)]), pa.array(gathered, _GATHERED.types[1])],
                                    schema=_GATHERED)
    return run


def _resolve(k: int, width: int):
    """Phases 2 and 3: the ``k`` best vectors of a task that reach the cutoff, for each query."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, given = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        cutoff = [-np.inf if c is None else c for c in queries["cutoff"].to_pylist()]
        share = np.array([c if c == -np.inf else -(-c // SLICES) for c in cutoff], object)[:, None]
        cutoff, found = np.array(cutoff, object), [(ids[:0], ids[:0], ids[:0])]
        for some, lists in _score_lists(queries, vectors, width) if len(ids) and len(given) else ():
            least = share[some].astype(lists[0].dtype)
            row, place = np.nonzero(np.logical_or.reduce([scores >= least for scores in lists]))
            scores = sum(part[row, place] for part in lists)
            reach = (scores > -np.inf) & (scores >= cutoff[some].astype(scores.dtype)[row])
            row, place, scores = row[reach], place[reach], scores[reach]
            order = np.lexsort((given[place], -scores, row))
            row, place, scores = row[order], place[order], scores[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, place, scores = (part[rank < k] for part in (row, place, scores))
            found.append((ids[some][row], given[place], np.array([max(-LONG, min(int(s), LONG)) for s in scores.tolist()], np.int64)))
        return pa.Table.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], schema=_FOUND)
    return run


def exact_top_k(embeddings: DataFrame, asked, k: int = 20, factor: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of highest score for each query.

    ``embeddings`` has ``vec_id`` and ``embedding``; rows for which the column
    ``asked`` is true are the queries, all other rows than a query's own are searched.
    A component c counts as ``floor(factor * c)``, and the score is the inner
    product of these whole numbers. Ties go to the smaller ``vec_id``; with fewer
    than ``k`` other vectors all are returned. Vectors that are null or hold null
    or non-finite components take no part; missing components of shorter ones count
    as 0. Of rows that repeat a ``vec_id``, the one with the greatest vector counts.
    """
    vectors = stored(whole_vectors(embeddings, factor).groupBy("vec_id").agg(F.max("x").alias("x")), "vectors")
    queries = stored(vectors.where(asked), "queries")
    n, n_asked, width = vectors.agg(F.count("*"), F.count_if(asked), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = F.lit(max(-(-n // BLOCK), min(parallel, n), 1))
    query_blocks = F.lit(max(-(-n_asked // BLOCK), 1))

    def every(count):
        return F.explode(F.sequence(F.lit(0), count - 1))

    def dealt(count):
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def pairs_of_blocks(queries: DataFrame):
        left = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))
        right = vectors.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
        return left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block"))

    gathered = pairs_of_blocks(queries).applyInArrow(_gather(k, width), "query_id long, scores array<long>")
    best = Window.partitionBy("query_id").orderBy(F.desc("cutoff"))
    cutoffs = (gathered.select("query_id", F.explode("scores").alias("cutoff"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") == k)
               .select(F.col("query_id").alias("vec_id"), "cutoff"))
    found = pairs_of_blocks(queries.join(stored(cutoffs, "cutoffs"), "vec_id", "left")).applyInArrow(
        _resolve(k, width), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
