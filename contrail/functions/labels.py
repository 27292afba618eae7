"""The arrival-delay classes shared by training, scoring and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Class boundaries in minutes of arrival delay: below -15, [-15, 0), [0, 30), 30 and more.
DELAY_SPLITS = (-15.0, 0.0, 30.0)

#: Readable name of each class, by class number.
DELAY_CLASS_NAMES = ("early", "slightly early", "slightly late", "very late")


def delay_bucket(delay: Column) -> Column:
    """Arrival delay in minutes as its class 0.0 to 3.0; null for null or NaN.

    ``+ 0.0`` turns -0.0 into 0.0 so that both fall in class 2, as in SQL.
    """
    v = delay + F.lit(0.0)
    expr = F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double"))
    for klass, split in enumerate(DELAY_SPLITS):
        expr = expr.when(v < split, F.lit(float(klass)))
    return expr.otherwise(F.lit(float(len(DELAY_SPLITS))))


def delay_class_name(prediction: Column) -> Column:
    """Readable name of a predicted class; null for null or any other value."""
    expr = None
    for klass, name in enumerate(DELAY_CLASS_NAMES):
        cond = prediction == F.lit(float(klass))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
