"""Importance of model inputs and the choice of a forest's size. All flights here are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from contrail.operators.model import SLOT_NAMES, ForestParams, training_partitions
from contrail.plans.models import load_model

SMALL = ForestParams(num_trees=5, max_depth=3, min_max_bins=8, feature_subset="all")


@pytest.fixture(scope="module")
def features(spark):
    """Flights of a year that arrive as late as they left, whatever the airline; some lack an input or a date."""
    draw, rows = random.Random(4), []
    for i in range(1_200):
        day = date(2016, 1, 1) + timedelta(days=i * 366 // 1_200)
        delay = draw.choice([-20.0, -5.0, 10.0, 60.0])
        rows.append((day, "AA", draw.choice(["ATL", "BOS"]), draw.choice(["JFK", "SFO"]), delay, delay, 500.0, day.day, day.isoweekday(), day.timetuple().tm_yday))
    rows += [rows[-1]] * 3 + [(*rows[-1][:4], float("nan"), *rows[-1][5:]), (None, *rows[-1][1:9], None)]
    return spark.createDataFrame(rows, "FlightDate date, Carrier string, Origin string, Dest string, DepDelay double, ArrDelay double, "
                                       "Distance double, DayOfMonth int, DayOfWeek int, DayOfYear int")


def test_partitions_grow_slower_than_the_training_rows():
    assert [training_partitions(n) for n in (0, 49_999, 50_000, 440_000)] == [1, 1, 2, 9]
    assert [training_partitions(n) for n in (4_500_000, 45_000_000)] == [24, 46]
