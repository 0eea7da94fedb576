"""Point-in-circle predicates in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def squared_norm(x, y) -> Column:
    """``x*x + y*y`` in double; null when either is null, NaN when either is NaN."""
    x, y = _col(x).cast("double"), _col(y).cast("double")
    return x * x + y * y


def within_radius(x, y, radius=1.0) -> Column:
    """True when (x, y) lies strictly inside the circle of ``radius`` about the origin.

    A point on the circle is outside; a null coordinate gives null and a NaN
    coordinate gives false. ``radius`` may be a number or a column.
    """
    r = _col(radius).cast("double") if not isinstance(radius, (int, float)) else F.lit(float(radius))
    return squared_norm(x, y) < r * r


def valid_unit_point(x, y) -> Column:
    """Both coordinates non-null, not NaN and in [0, 1)."""
    x, y = _col(x), _col(y)
    def ok(c):
        return c.isNotNull() & ~F.isnan(c) & (c >= 0.0) & (c < 1.0)
    return ok(x) & ok(y)


def invalid_reason(x, y) -> Column:
    """Why a point fails :func:`valid_unit_point`: the first of null, NaN, range."""
    x, y = _col(x), _col(y)
    return (F.when(x.isNull() | y.isNull(), F.lit("null_coordinate"))
            .when(F.isnan(x) | F.isnan(y), F.lit("nan_coordinate"))
            .when((x < 0.0) | (x >= 1.0) | (y < 0.0) | (y >= 1.0), F.lit("out_of_range")))
