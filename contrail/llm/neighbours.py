"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells.

Vectors are grouped by their nearest pivot. The count and radius of each cell bound the score of
any vector in it, so each query goes only to cells that may hold one of its best matches, and
those cells are searched exhaustively.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contrail.llm.blocks import stream_blocks

#: Pivots, which are vectors of the table.
PIVOTS = 256
#: Vectors that one task holds at a time; larger cells are split. Queries stream past them.
BLOCK_VECTORS = 20_000


@dataclass(frozen=True)
class Cells:
    """Pivots with their ids, and the radius and size of the cell around each."""

    ids: np.ndarray
    pivots: np.ndarray
    radius: np.ndarray
    sizes: np.ndarray


def quantize(vector: Column, steps: int = 256) -> Column:
    """The integer vector ``floor(steps * x)``; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Rows of vectors as a matrix; shorter vectors end in zeros."""
    if isinstance(column, pa.Array):
        if len(flat := column.flatten()) == len(column) * width and pa.compute.all(pa.compute.equal(column.value_lengths(), width)).as_py():
            return flat.to_numpy().reshape(-1, width).astype(float)
        rows = column.to_numpy(zero_copy_only=False)
    else:
        rows = column.to_numpy()
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, equal ones by ascending id."""
    if len(scores) > k:
        rest = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return rest[np.lexsort((ids[rest], -scores[rest]))[:k]]
    return np.lexsort((ids, -scores))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector",
                pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, equal scores by ascending id. Takes integer
    vectors (see :func:`quantize`) whose products stay below 2**53. Rows with a null vector or id take no
    part; of vectors with different lengths the shorter end in zeros. Rows with the query's own id are no
    candidates; other repeated ids count as rows of their own. A query with fewer candidates gets them all.
    """
    spark = vectors.sparkSession
    data = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("is_query")) \
        .where("vec_id is not null and vector is not null")
    width = data.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = data.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    result = "query_id long, rank int, vec_id long, score long"
    if chosen.empty:
        return spark.createDataFrame([], result)
    points = _matrix(chosen["vector"], width)
    half_norms = (points ** 2).sum(axis=1) / 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            cell = (rows @ points.T - half_norms).argmax(axis=1)
            distance = np.sqrt(((rows - points[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)],
                                             ["vec_id", "vector", "is_query", "cell", "distance"])

    placed = data.mapInArrow(assign, "vec_id long, vector array<long>, is_query boolean, cell long, distance double")
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()  # a row for each pivot
    radius, sizes = np.zeros(len(points)), np.zeros(len(points), np.int64)
    radius[summary["cell"]], sizes[summary["cell"]] = summary["radius"], summary["n"]
    cells = Cells(chosen["vec_id"].to_numpy(), points, radius, sizes)
    blocks = sizes // BLOCK_VECTORS + 1
    first = np.cumsum(blocks) - blocks  # the number of each cell's first block

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            query, cell = np.nonzero(cells_to_search(cells, ids, rows, k))
            copies = blocks[cell]
            query, cell = np.repeat(query, copies), np.repeat(cell, copies)
            block = first[cell] + np.arange(len(cell)) - np.repeat(np.cumsum(copies) - copies, copies)
            passing = pa.StructArray.from_arrays([pa.array(ids[query]), batch.column(1).take(pa.array(query))], ["vec_id", "vector"])
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), passing], ["block", "passing"])

    of_cell = lambda values: F.array(*(F.lit(int(v)) for v in values))[F.col("cell").cast("int")]
    dealt = placed.select((of_cell(first) + F.pmod(F.xxhash64("vec_id"), of_cell(blocks))).cast("int").alias("block"), F.struct("vec_id", "vector").alias("stored"))
    sent = data.where("is_query").select("vec_id", "vector").mapInArrow(send, "block int, passing struct<vec_id: long, vector: array<long>>")

    def hold(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return rows["vec_id"].to_numpy(), _matrix(rows["vector"].combine_chunks(), width).T

    def search(held: tuple[np.ndarray, np.ndarray], queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, stored_rows = held
        asked, rows, found = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width), []
        for start in range(0, len(asked), 64):
            scores = rows[start:start + 64] @ stored_rows
            for query, line in zip(asked[start:start + 64], scores):
                other = np.flatnonzero(ids != query)
                best = other[_best(line[other], ids[other], k)]
                found.append((np.full(len(best), query), ids[best], line[best].astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    tasks = int(min(blocks.sum(), max(PIVOTS, sizes.sum() // BLOCK_VECTORS)))
    local = stream_blocks(dealt, sent, tasks, hold, search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def cells_to_search(cells: Cells, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query and cell, whether the cell may hold one of the query's ``k`` best matches.

    A vector at distance r from pivot p scores at most q.p + |q| r. The query's scores with the pivots,
    which are vectors themselves, tell what the k-th best match reaches at least.
    """
    scores = queries @ cells.pivots.T
    reached = np.where(ids[:, None] == cells.ids, -np.inf, scores)
    least = np.partition(reached, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(queries), -np.inf)
    most = scores + np.linalg.norm(queries, axis=1)[:, None] * cells.radius
    slack = 1 + 1e-9 * np.abs(most)  # for rounding
    return (most + slack >= least[:, None]) & (cells.sizes > 0)
