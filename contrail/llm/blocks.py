"""Comparing rows with whole tables: stored rows stay in blocks, and the others stream past them.

Every stored row is shuffled once, however many rows are compared with it. A task holds one block
and one batch of the rows that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stored rows that a task holds at a time, and the least that are worth a task of their own.
BLOCK_ROWS = 32_768
LEAST_ROWS = 1_024


def count_blocks(rows: int, tasks: int) -> int:
    """Blocks for a table of so many rows: as many as keep all tasks busy, and more where a block would grow too large."""
    return max(-(-rows // BLOCK_ROWS), min(tasks, rows // LEAST_ROWS), 1)


def stream_past(stored: DataFrame, passing: DataFrame, blocks: int, key: str, hold: Callable[[pa.Table], object],
                compare: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Send every passing row to every block of stored rows.

    Stored rows are dealt to ``blocks`` by a hash of ``key``, so equal vectors or labels do not gather. See :func:`stream_blocks`.
    """
    dealt = stored.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), F.struct(*(stored[c] for c in stored.columns)).alias("stored"))
    sent = passing.select(F.struct(*(passing[c] for c in passing.columns)).alias("passing"))
    return stream_blocks(dealt, sent.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "passing"), blocks, hold, compare, schema)


def stream_blocks(dealt: DataFrame, sent: DataFrame, tasks: int, hold: Callable[[pa.Table], object],
                  compare: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Hold the stored rows of each block in turn, and compare with them the rows sent to that block.

    Takes ``block, stored`` and ``block, passing`` with blocks numbered from 0 and rows as structs. ``hold`` turns the
    stored rows of a block into what ``compare`` needs; ``compare`` gets that and each batch of passing rows. A block without stored
    rows yields nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, at = [], None, None
        for batch in batches:
            block = batch.column(0).to_numpy()
            for part in sorted(set(block.tolist())):  # rows come in the order of blocks, stored ones first
                chosen = batch.filter(pa.array(block == part))
                if part != at:
                    rows, held, at = [], None, part
                fresh, asked = (chosen.column(i).drop_null() for i in (1, 2))
                if len(fresh):
                    rows.append(pa.RecordBatch.from_struct_array(fresh))
                if len(asked) and rows:
                    held, rows = hold(pa.Table.from_batches(rows)), []
                if len(asked) and held is not None:
                    yield from compare(held, pa.RecordBatch.from_struct_array(asked))

    both = dealt.unionByName(sent, allowMissingColumns=True)
    return (both.repartitionById(tasks, F.col("block") % tasks).sortWithinPartitions("block", F.col("passing").isNotNull())
            .select("block", "stored", "passing").mapInArrow(run, schema))
