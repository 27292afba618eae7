"""Hard negatives against a search of all pairs, on rows made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, anchor_id string"


def expected(rows, is_anchor, k=5, least=80):
    rows = [(i, label, np.array(v)) for i, label, v, *_ in rows if None not in (i, label) and v is not None]
    width = max((len(v) for *_, v in rows), default=0)
    rows = [(i, label, np.pad(v, (0, width - len(v))).astype(int)) for i, label, v in rows]
    out = set()
    for a, label, v in rows:
        if is_anchor(a):
            scored = sorted((-int(v @ w), i, other == label) for i, other, w in rows if i != a)
            for p, positive, _ in [s for s in scored if s[2]][:k]:
                near = [s for s in scored if not s[2] and least * -p <= 100 * -s[0] <= 100 * -p][:k]
                out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


def test_matches_a_search_of_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.integers(-60, 60, (4, 6))
    rows = [(i, int(random.integers(0, 3)), (centres[i % 4] + random.integers(-30, 30, 6)).tolist(), "x") for i in range(2600)]
    rows += [(3000 + i, i % 3, rows[0][2], "x") for i in range(40)]  # equal scores
    rows += [(4000, 1, None, "x"), (4100, None, [1] * 6, "x"), (None, 1, [1] * 6, "x"), (4200, 2, [0] * 6, "x"), (4300, 0, [50, -9], "x"), (4400, 7, [3] * 6, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    assert len(found) > 200 and len(set(found)) == len(found)
    assert {tuple(r) for r in found} == expected(rows, lambda i: i % 100 == 0)


def test_reading_stops_early_where_the_threshold_allows():
    random = np.random.default_rng(6)
    vectors = random.integers(-5, 5, (5000, 4)).astype(float)
    vectors[:8] = 90
    lists = SortedLists(np.arange(5000), np.zeros(5000), vectors)
    (best,), scores = lists.best(np.full(4, 10.0), np.ones(5000, bool), [(-np.inf, np.inf)], 5)
    assert best.tolist() == [0, 1, 2, 3, 4] and np.isfinite(scores).sum() < 500


def test_empty_table_and_lone_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1], "x"), (1, 1, [2], "x"), (2, 1, [], "x")], SCHEMA), F.lit(True)).count() == 0
