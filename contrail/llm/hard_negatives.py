"""Hard-negative mining with Fagin's threshold algorithm.

A block of vectors is kept as one sorted list for each dimension. For an anchor, the lists are read from the
end that its component's sign favours; each row met is scored in full. The scores that the last places
read could reach together bound every row not met yet, so reading stops once no such row can enter a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contrail.llm.blocks import count_blocks, stream_past
from contrail.llm.folders import written

#: Places of each list that are read first; each further step reads as many again as all before.
FIRST_DEPTH = 32


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integer vectors as a matrix; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class SortedLists:
    """A block of vectors with one list of its rows for each dimension, in ascending order of that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")  # so that of equal scores the smaller id comes first
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0).T.astype(np.int32)
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The positions of the ``k`` highest scores within each window (both ends included), and the scores of the rows met.

        Only ``eligible`` rows count. Equal scores come by ascending id.
        """
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores, depth = np.zeros(n, bool), np.full(n, np.nan), 0
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(windows)
        open_windows = [i for i, (low, high) in enumerate(windows) if low <= high]
        while open_windows and n:
            further = min(n, max(FIRST_DEPTH, 2 * depth))
            seen = np.zeros(n, bool)
            seen[self.order[up, n - further:n - depth]] = True
            seen[self.order[down, depth:further]] = True
            depth = further
            if depth == n:
                seen[:] = True  # an anchor of zeros reads no list
            fresh = np.flatnonzero(seen & ~met & eligible)
            met |= seen
            scores[fresh] = self.vectors[fresh] @ anchor
            threshold = anchor[up] @ self.values[up, n - depth] + anchor[down] @ self.values[down, depth - 1]
            for i in list(open_windows):
                low, high = windows[i]
                inside = np.flatnonzero((scores >= low) & (scores <= high))  # not a number for rows not met
                kth = np.partition(scores[inside], -k)[-k] if len(inside) >= k else low
                if depth == n or threshold < kth:
                    rest = inside[scores[inside] >= kth]
                    found[i] = rest[np.argsort(-scores[rest], kind="stable")][:k]
                    open_windows.remove(i)
        return found, scores


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least_percent: int = 80, most_percent: int = 100,
                        vec_id: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """For each anchor and each of its ``k`` best rows of the same label, the ``k`` best rows of other labels that come close to it.

    A row's score is its inner product with the anchor. A negative's score must lie between ``least_percent`` and
    ``most_percent`` of the positive's, ends included. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, ranks from 1; higher scores come first, equal ones by ascending id. Takes integer vectors whose products
    stay below 2**46; of vectors with different lengths the shorter end in zeros.

    Rows without id, label or vector take no part. An anchor's own id is no candidate. Other repeated ids count as rows
    of their own, but of anchors with one id only the one with the smallest label and vector is searched for. Anchors without
    positives, and positives without negatives, have no rows. Other columns are not read.
    """
    spark = vectors.sparkSession
    data = written(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"),
                                  is_anchor.alias("is_anchor")).where("vec_id is not null and label is not null and vector is not null"), "labelled-vectors")
    rows, width = data.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = count_blocks(rows, spark.sparkContext.defaultParallelism)
    anchors = (data.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
               .select(F.col("vec_id").alias("anchor_id"), "own.label", "own.vector"))

    def hold(table: pa.Table) -> SortedLists:
        return SortedLists(table["vec_id"].to_numpy(), table["label"].to_numpy().astype(object), matrix(table["vector"], width))

    def positives(held: SortedLists, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for anchor, label, row in zip(batch["anchor_id"].to_pylist(), batch["label"].to_pylist(), matrix(batch["vector"], width)):
            (best,), scores = held.best(row, (held.labels == label) & (held.ids != anchor), [(-np.inf, np.inf)], k)
            found += [(anchor, int(held.ids[i]), int(scores[i])) for i in best]
        yield _rows(found, ["anchor_id", "vec_id", "score"])

    def negatives(held: SortedLists, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for anchor, label, row, best in zip(batch["anchor_id"].to_pylist(), batch["label"].to_pylist(), matrix(batch["vector"], width),
                                            batch["positives"].to_pylist()):
            windows = [(-(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in best]
            near, scores = held.best(row, (held.labels != label) & (held.ids != anchor), windows, k)
            found += [(anchor, p["rank"], int(held.ids[i]), int(scores[i])) for p, window in zip(best, near) for i in window]
        yield _rows(found, ["anchor_id", "positive", "vec_id", "score"])

    stored = data.select("vec_id", "label", "vector")
    first = _ranked(stream_past(stored, anchors, blocks, "vec_id", hold, positives, "anchor_id long, vec_id long, score long"), k, "anchor_id")
    chosen = written(first.groupBy("anchor_id").agg(F.collect_list(F.struct("rank", "vec_id", "score")).alias("positives")), "positives")  # k at most
    passing = anchors.join(chosen, "anchor_id")
    second = _ranked(stream_past(stored, passing, blocks, "vec_id", hold, negatives, "anchor_id long, positive int, vec_id long, score long"),
                     k, "anchor_id", "positive")
    positive = chosen.select("anchor_id", F.explode("positives").alias("p")).select(
        "anchor_id", F.col("p.rank").alias("positive"), F.col("p.vec_id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    return second.join(positive, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _rows(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = np.array(found, np.int64).reshape(-1, len(names)).T
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "positive" else pa.int64()) for n, c in zip(names, columns)], names)


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best of what all blocks found for each key."""
    order = W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
